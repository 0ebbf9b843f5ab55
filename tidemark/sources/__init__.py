"""Readers for the stored logs, in batch and as streams."""
