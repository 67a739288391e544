"""Structured Streaming jobs that apply landed snapshots as they arrive."""
