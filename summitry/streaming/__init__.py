"""Structured Streaming variants: staging, cache appends and yearly statistics as rows arrive."""
