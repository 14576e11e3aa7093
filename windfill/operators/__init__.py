"""Table operators: dedup, filters, windowing, manifest analytics and consolidation."""
