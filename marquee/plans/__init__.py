"""Whole jobs over the tables under a root folder, with DuckDB statements of their results."""
