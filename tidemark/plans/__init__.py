"""End-to-end jobs over the stored tables, each a function of (spark, folder)."""
