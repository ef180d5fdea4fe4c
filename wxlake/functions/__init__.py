"""Column expressions: unit conversions, condition codes, time keys and flags."""
