"""Structured Streaming jobs: the fetch log and landed batch files as streams."""
