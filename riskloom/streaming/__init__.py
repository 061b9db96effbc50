"""Structured Streaming jobs: request scoring, live counters and feed,
transaction ingest and streaming behavioural features."""
