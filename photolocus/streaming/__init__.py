"""Structured Streaming versions of the jobs, for streams of photos, predictions and images."""
