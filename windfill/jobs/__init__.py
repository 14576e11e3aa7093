"""Jobs a data team runs: dimension snapshots, event backfills, consolidation, the full
ingestion entry point, and named reports over a folder of source tables."""
