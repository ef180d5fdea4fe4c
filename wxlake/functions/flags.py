"""Provenance: source bit masks inside plans, letters at the edge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_SOURCE_BITS = 8


def bit(b) -> Column:
    """Mask with one source bit set (``b`` is an int column or literal)."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("shiftleft", F.lit(1), b)


def letters(mask, alphabet: tuple[str, int]) -> Column:
    """Sorted distinct letters of the sources in ``mask``; NULL when the mask is NULL.

    ``alphabet`` is (first letter, bit that receives it); higher bits get later letters.
    """
    first, first_bit = alphabet
    m = F.col(mask) if isinstance(mask, str) else mask
    parts = []
    for b in range(first_bit, N_SOURCE_BITS):
        letter = chr(ord(first) + b - first_bit)
        parts.append(F.when(m.bitwiseAND(1 << b) != 0, F.lit(letter)))
    return F.when(m.isNotNull() & (m != 0), F.concat_ws("", *parts))


def letter(bit_col, alphabet: tuple[str, int]) -> Column:
    """Letter of a single source bit index."""
    first, first_bit = alphabet
    b = F.col(bit_col) if isinstance(bit_col, str) else bit_col
    return F.when(b.isNotNull(), F.char(F.lit(ord(first) - first_bit) + b))
