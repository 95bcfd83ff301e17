"""Structured Streaming jobs: the batch operators applied to data as it arrives."""
