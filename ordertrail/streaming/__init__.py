"""Structured Streaming jobs. Each run resumes from a checkpoint and processes available data."""
