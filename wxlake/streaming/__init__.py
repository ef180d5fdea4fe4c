"""Structured Streaming jobs that keep stored tables and products current as rows arrive."""
