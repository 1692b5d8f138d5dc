"""Structured Streaming jobs that keep the marts current as postings arrive."""
