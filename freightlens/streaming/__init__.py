"""Continuous jobs on Structured Streaming: running counts, upserts and file landing."""
