"""Structured Streaming forms of ingestion and consolidation: feeds are read as streams,
each micro-batch is written idempotently under its batch id, and progress lives in a
checkpoint, so any batching and any number of restarts give the batch result."""
