"""Helpers for comparing query results with independent SQL computed by DuckDB."""
