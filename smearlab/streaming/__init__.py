"""Structured Streaming jobs that incrementally update their results as images, scores and epoch logs arrive."""
