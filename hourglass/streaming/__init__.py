"""Structured Streaming jobs: a continuously maintained daily rollup and an exactly-once hourly ingest."""
