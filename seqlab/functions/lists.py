"""Ordered, distinct, comma-joined lists built from a grouped aggregation.

A list such as the kits of a library orders distinct values by *another*
column, each value at its smallest key.  It is computed in two aggregations:
first one row per (group, value) with the smallest key, which Spark combines
map-side so a hot group never holds its raw rows; then one small sorted array
per group holding only the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_sorted(entries: Column, sep: str = ",") -> Column:
    """Join the ``value`` fields of an array of (key, value) structs, sorted by
    key then value; NULL for an empty array."""
    values = F.transform(F.array_sort(entries), lambda e: e["value"])
    return F.when(F.size(entries) > 0, F.array_join(values, sep))


def ordered_distinct_concat(entries: Column, sep: str = ",") -> Column:
    """Sort (s, k, value) structs, keep each value at its first position and
    join them; NULL for an empty array."""
    values = F.array_distinct(F.transform(F.array_sort(entries), lambda e: e["value"]))
    return F.when(F.size(entries) > 0, F.array_join(values, sep))
