"""Structured Streaming jobs: view upkeep, CSV ingestion, producers and consumers."""
