"""Whole jobs over a folder of tables: one function per query, taking (spark, root)."""
