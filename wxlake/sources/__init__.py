"""Readers of stored tables and landed feed payloads, and writers of products."""
