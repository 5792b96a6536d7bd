"""Incremental cohort jobs on Structured Streaming with checkpointed state and idempotent sinks."""
