"""Structured Streaming jobs: routing, keyed tables, live enrichment, the whole app."""
