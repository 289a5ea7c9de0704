"""Readers and writers: stored tables, CSV files and the daily feed."""
