"""Operators for preparing text and vector collections as training data."""
