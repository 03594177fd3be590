"""Structured Streaming jobs. All are checkpointed and safe to restart."""
