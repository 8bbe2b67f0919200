"""Structured Streaming jobs with checkpoints and idempotent per-batch sinks."""
