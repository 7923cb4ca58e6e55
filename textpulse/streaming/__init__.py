"""Structured Streaming jobs with checkpoints, restartable without loss or duplication."""
