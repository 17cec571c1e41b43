"""Structured Streaming jobs: live refresh of the work log and live upload counts."""
