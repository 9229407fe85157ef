"""Joins used to enrich fact rows: lookups with defaults.

Spark's planner broadcasts a side when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans at run time from actual shuffle sizes,
so a lookup that grows with the data falls back to a sort-merge join. Lookups joined on keys with
few distinct values are broadcast explicitly, but only after their size is checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast after its size has been checked.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``lookup`` only after counting it; beyond ``max_rows`` it is returned
    as is and the planner picks a shuffle join (with AQE skew handling).

    Used for lookups joined on keys with few distinct values (a category dictionary, one ETo
    row per day, the tree list), where a sort-merge join would put each key's fact rows in
    one task.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def attach(df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left",
           defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Join ``other`` on equal key columns and fill its unmatched or null values with defaults.

    SQL equality is used, so a null key never matches. Every match is a row (fan-out kept).
    """
    out = df.join(other, list(on), how)
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out
