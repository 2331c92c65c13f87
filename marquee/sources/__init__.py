"""Readers: the project's Parquet tables, landed feed pages and the live feed."""
