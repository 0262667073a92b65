"""Structured Streaming jobs over laboratory report files."""
