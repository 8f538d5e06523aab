"""Structured Streaming jobs over the play topic, with checkpoints and snapshot tables."""
