"""Time-series operators: resampling to fixed bins, densifying, label spans and trimming."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveprep.operators.enrich import broadcast_if_small
from groveprep.functions.timestamps import (
    SECONDS_PER_DAY,
    bin_index,
    bin_start,
    midnight_origin,
)
from groveprep.runtime import materialize

AggSpec = str | Callable[[str], Column]

_SIMPLE = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "median": F.median,
    "std": F.stddev_samp,
}


def _aggregate(name: str, how: AggSpec, order: Column) -> Column:
    """One resampling aggregate; ``last``/``first`` are the last/first non-null value in ``order``."""
    c = F.col(name)
    if callable(how):
        return how(name).alias(name)
    if how in _SIMPLE:
        return _SIMPLE[how](c).alias(name)
    if how == "sum":
        # null for an all-null bin here; resample() turns it (and empty bins) into 0
        return F.sum(c).alias(name)
    if how == "count":
        return F.count(c).alias(name)
    if how == "last":
        return F.max_by(c, F.when(c.isNotNull(), order)).alias(name)
    if how == "first":
        return F.min_by(c, F.when(c.isNotNull(), order)).alias(name)
    raise ValueError(f"unknown aggregation: {how!r}")


def first_midnights(df: DataFrame, key: str, ts: str) -> DataFrame:
    """The midnight before the first row of each series, from which its bins are counted; stored, as it is read more than once."""
    return materialize(df.groupBy(key).agg(F.min(midnight_origin(ts)).alias("_origin")))


def resample(df: DataFrame, key: str, ts: str, every_seconds: int, scheme: Mapping[str, AggSpec],
             order_by: Sequence[str], dense: bool = True, constant: Sequence[str] = (), origins: DataFrame | None = None) -> DataFrame:
    """Aggregate each series ``key`` into left-closed bins of ``every_seconds`` labelled by their start.

    Bins start at midnight of the series' first day. ``scheme`` maps a column to ``mean``,
    ``sum``, ``last``, ``first``, ``min``, ``max``, ``count``, ``median``, ``std`` or a
    function of the column name returning an aggregate ``Column``. ``last`` and ``first``
    read the total order ``order_by``. With ``dense`` every bin between a series' first and
    last non-empty bin is a row: ``sum`` and ``count`` are 0 there and everything else null.

    ``constant`` names attributes that never change within a series (e.g. derived from its
    key): they are grouped on rather than aggregated, which keeps the aggregation hash-based
    (``last`` over text needs a sort-based aggregate), and are null on empty bins.

    ``origins`` holds the first midnight of each series (:func:`first_midnights`). It only matters where bins don't divide a day, and is
    looked for in ``df`` if it isn't given; pass it where ``df`` is the result of joins, so that they run once.

    Where bins divide a day, ``df`` may bring their numbers along as ``_bin``, so that rows which it holds together by bin stay where they are.

    The aggregation is partial (map-side) before its shuffle, so a series holding a large
    share of all rows does not land whole in one task; after it, a series has at most one
    row per bin, which bounds the per-series window that finds the gaps.
    """
    if SECONDS_PER_DAY % every_seconds == 0:
        origin = None
        rows = df
    else:
        # one row per series; broadcast once its size is checked so a hot series is not one task
        rows = df.join(broadcast_if_small(first_midnights(df, key, ts) if origins is None else origins), key)
        origin = F.col("_origin")
    order = F.struct(*[F.col(c) for c in order_by])
    binned = rows if origin is None and "_bin" in rows.columns else rows.withColumn("_bin", bin_index(ts, every_seconds, origin))
    group = [key, "_bin"] + (["_origin"] if origin is not None else [])
    aggs = [_aggregate(c, how, order) for c, how in scheme.items() if c != key]
    out = binned.groupBy(*group, *constant).agg(*aggs)
    sum_cols = [c for c, how in scheme.items() if how in ("sum", "count") and c != key]
    value_cols = [c for c in scheme if c not in (key, ts)]
    if dense:
        out = with_empty_bins(out, key, (*constant, *value_cols))
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in sum_cols})
    start = bin_start(F.col("_bin"), every_seconds, origin)
    return out.select(key, start.alias(ts), *constant, *value_cols)


def with_empty_bins(bins: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``bins`` and, for each series ``key``, a row for every number ``_bin`` missing between its first and last one; ``values`` are null there."""
    # one pass: each bin row also emits the empty bins up to the next non-empty one;
    # only the bin's own row keeps its values
    w = Window.partitionBy(key).orderBy("_bin")
    # never before the bin itself, where a series has several rows for one
    nxt = F.greatest(F.coalesce(F.lead("_bin").over(w) - 1, F.col("_bin")), F.col("_bin"))
    out = (bins.withColumn("_last", nxt)
           .withColumn("_own", F.col("_bin"))
           .withColumn("_bin", F.explode(F.sequence(F.col("_bin"), F.col("_last")))))
    own = F.col("_bin") == F.col("_own")
    return out.withColumns({c: F.when(own, F.col(c)) for c in values})


def label_span(df: DataFrame, time_col: str, label_col: str) -> DataFrame:
    """One row: first and last time carrying a non-null label (both null when there is none)."""
    return df.where(F.col(label_col).isNotNull()).agg(
        F.min(time_col).alias("first_label"), F.max(time_col).alias("last_label"))


def trim_to_label_span(df: DataFrame, time_col: str, label_col: str, lookback_seconds: int) -> DataFrame:
    """Keep rows with ``first label - lookback <= t <= last label``; bounds are global.

    The two bounds are evaluated once (one small aggregation; only two values reach the
    driver) and applied as literal predicates. Materialize an expensive input first, as the
    pipelines do, so it is not computed twice; the predicates then filter the stored rows and
    do not reach the sources. No label at all gives no rows.
    """
    lo, hi = label_span(df, time_col, label_col).first()
    if lo is None:
        return df.where(F.lit(False))
    t = F.col(time_col).cast("timestamp_ntz")
    lo_t = F.lit(lo).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(lookback_seconds).cast("decimal(18,6)"))
    return df.where((t >= lo_t) & (t <= F.lit(hi).cast("timestamp_ntz")))
