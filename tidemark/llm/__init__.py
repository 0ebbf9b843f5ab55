"""Preparing text for language-model training: filters, near-copy removal, extraction, scoring and encoding.

Each module holds one operator with its own interface; ``jobs`` applies the
operators to a folder of stored tables.  Nothing outside this package imports it.
"""
