"""Structured Streaming jobs that persist their results to tables and resume from checkpoints."""
