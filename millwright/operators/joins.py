"""Joins of facts to the machine dimension, and summaries to machines.

Facts match machines by exact `machine_id` text. Both joins are left outer
joins on one equality key, so Catalyst picks the strategy: adaptive query
execution broadcasts the dimension or summary side only when its measured
size is under the broadcast threshold, and falls back to a shuffled
sort-merge join above it, splitting a skewed key's partition when one
machine dominates the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def enrich(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add dimension columns to every fact row; unmatched facts keep nulls.

    A key that repeats in `dim` repeats the fact once per dimension row.
    """
    return fact.join(dim.select(key, *columns), key, "left")


def attach(dim: DataFrame, summaries: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join per-key summaries onto the dimension.

    Summaries must have one row per key. Dimension rows without facts get
    null summaries; summaries of keys absent from the dimension drop out.
    """
    out = dim
    for s in summaries:
        out = out.join(s, key, "left")
    return out
