"""Structured Streaming jobs that ingest, score and monitor log rows with exactly-once semantics."""
