"""Structured Streaming jobs: bars, scoring and monitoring over tables read as streams."""
