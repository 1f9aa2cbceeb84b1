"""Zipped unnest: expand two arrays side by side, by position.

Two ``explode`` calls in one projection would pair every element of one list
with every element of the other.  Here the lists are zipped: row j pairs the
j-th elements, the shorter list is padded with NULL, and a NULL list counts as
empty (``arrays_zip`` alone would turn the whole result NULL).  Two empty lists
give no row.  Everything is a JVM generator over the row's own arrays, so it
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _or_empty(arr: Column, element_type: str) -> Column:
    return F.coalesce(arr, F.array().cast(f"array<{element_type}>"))


def zip_arrays(left: Column, right: Column, left_name: str, right_name: str,
               left_type: str = "string", right_type: str = "string") -> Column:
    """An array of ``struct<left_name, right_name>`` pairing the arrays by position."""
    return F.arrays_zip(
        _or_empty(left, left_type).alias(left_name),
        _or_empty(right, right_type).alias(right_name),
    )


def zipped_inline(left: Column, right: Column, left_name: str, right_name: str,
                  left_type: str = "string", right_type: str = "string") -> Column:
    """Generator giving one row per position, with columns ``left_name`` and ``right_name``."""
    return F.inline(zip_arrays(left, right, left_name, right_name, left_type, right_type))


def zipped_posexplode(left: Column, right: Column, left_name: str, right_name: str,
                      left_type: str = "string", right_type: str = "string") -> Column:
    """Generator giving ``(pos, pair)`` per position, ``pos`` counting from 0."""
    return F.posexplode(zip_arrays(left, right, left_name, right_name, left_type, right_type))
