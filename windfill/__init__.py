"""windfill: windowed backfill, incremental ingestion and keep-last curation of dated tables on Spark.

The library plans day, week and month windows over date ranges, lands each window's rows in an
append-only raw zone with a run manifest, splits windows whose response reached a row cap,
resumes interrupted runs from the manifest, and consolidates the raw zone into curated tables
with deterministic keep-last deduplication, in batch or with Structured Streaming.
"""

from windfill.datasets import DATASETS, DatasetSpec

__all__ = ["DATASETS", "DatasetSpec"]
