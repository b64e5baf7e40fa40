"""Multi-step jobs: warehouse loads, replays, change batches, ingestion, models."""
