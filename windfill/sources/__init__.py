"""Sources and sinks: declared-schema table reads, CSV and Parquet round trips, the store
(raw zone, manifest, curated tables, snapshots, quarantine), legacy CSV import and the
remote fetch stage."""
