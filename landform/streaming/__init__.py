"""Structured Streaming jobs: file-source streams with checkpointed progress and idempotent upserts."""
