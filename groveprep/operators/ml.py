"""ML preparation: global ordering, first-appearance codes, splits, label masks and min-max scaling.

Fitted state (the category dictionary and the scaler) is always a small table that can be
saved and applied to new data. Only values bounded by the number of columns or groups reach
the driver (a fitted scaler row per column, a split size); dictionaries stay distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveprep.functions.timestamps import cutoff_instant
from groveprep.operators.enrich import BROADCAST_ROW_LIMIT
from groveprep.runtime import materialize


def rank_in_order(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                  out: str = "pos") -> DataFrame:
    """Number the rows of each group 0, 1, 2... in ``order``, without sending a group to one task.

    The rows are range-partitioned on ``groups + order``; each range is numbered locally and
    shifted by the row counts of the ranges before it. Only the per-range counts (at most
    groups x partitions rows, and ``groups`` is a handful of column or split names) are
    broadcast. The ranged rows are checkpointed first so both uses see the same partitions.
    ``order`` must be a total order for the numbering to be deterministic.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # no explicit count: AQE merges adjacent small ranges, so partitions follow the data size
    ranged = (df.repartitionByRange(*[F.col(g) for g in groups], *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged)
    local = Window.partitionBy("_part", *groups).orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local) - 1)
    counts = ranged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), [*groups, "_part"])
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_local", "_offset"))


def fit_ordinal(df: DataFrame, cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Dictionary ``(column, value, code)``: 0-based codes in order of first appearance.

    Rows are read in the total order ``order_by``; each distinct value of each column
    (null included, as its own category) gets the rank of its first row. Only distinct
    values are ranked, and the ranking is distributed (:func:`rank_in_order`).
    """
    first = F.min(F.struct(*[F.col(o) for o in order_by])).alias("_first")
    parts = [df.groupBy(F.col(c).cast("string").alias("value")).agg(first)
             .select(F.lit(c).alias("column"), "value", "_first") for c in cols]
    firsts = parts[0]
    for p in parts[1:]:
        firsts = firsts.unionByName(p)
    return rank_in_order(firsts, ["column"], ["_first"], "code").select("column", "value", "code")


def apply_ordinal(df: DataFrame, dictionary: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each of ``cols`` by its code (null-safe match, so the null category is coded).

    A column's dictionary is broadcast when its checked size allows (all columns are sized in
    one small job): a low-cardinality category would otherwise send all rows of one value to
    one task. Larger dictionaries use the planner's shuffle join.
    """
    sizes = {r["column"]: r["n"] for r in
             dictionary.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c in cols:
        d = dictionary.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias("_value"), F.col("code").alias("_code"))
        if sizes.get(c, 0) <= BROADCAST_ROW_LIMIT:
            d = F.broadcast(d)
        out = (out.join(d, out[c].cast("string").eqNullSafe(d["_value"]), "left")
               .withColumn(c, F.col("_code")).drop("_value", "_code"))
    return out.select(*df.columns)


def time_split(df: DataFrame, time_col: str, cutoff: str, split_col: str = "split") -> DataFrame:
    """``train`` for rows at or before the cutoff's first instant; later rows become both ``val`` and ``test``.

    One pass: each later row is emitted twice by an ``explode``; rows with a null time get no split.
    """
    t = F.col(time_col).cast("timestamp_ntz")
    names = F.when(t <= cutoff_instant(cutoff), F.array(F.lit("train"))).otherwise(
        F.array(F.lit("val"), F.lit("test")))
    return df.where(t.isNotNull()).withColumn(split_col, F.explode(names))


def half_month_label_mask(df: DataFrame, time_col: str, label_col: str, split_col: str = "split",
                          last_val_day: int = 14) -> DataFrame:
    """Val keeps labels on days 1..``last_val_day`` of the month, test on the later days; train unchanged."""
    day = F.dayofmonth(F.col(time_col).cast("timestamp_ntz"))
    s = F.col(split_col)
    keep = (s == "train") | ((s == "val") & (day <= last_val_day)) | ((s == "test") & (day > last_val_day))
    return df.withColumn(label_col, F.when(keep, F.col(label_col)))


def seeded_order(id_col: str, seed: int = 42) -> Column:
    """A fixed pseudo-random order of ids: md5 of ``"<seed>:<id>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def holdout_split(df: DataFrame, series_col: str, field_col: str, held_out: str = "0",
                  seed: int = 42) -> DataFrame:
    """One row per series: ``train`` unless its field is ``held_out``; the held-out field's
    series are put in a seeded pseudo-random order and the first ``floor(n/2)`` are ``val``,
    the rest ``test``. A null field counts as a different field."""
    series = df.groupBy(series_col).agg(F.max(F.col(field_col).cast("string")).alias(field_col))
    held = F.coalesce(F.col(field_col) == F.lit(held_out), F.lit(False))
    train = series.where(~held).withColumn("split", F.lit("train"))
    candidates = series.where(held).withColumn("_group", F.lit("holdout")).withColumn("_key", seeded_order(series_col, seed))
    n = candidates.agg(F.count(F.lit(1))).scalar()
    ranked = rank_in_order(candidates, ["_group"], ["_key", series_col], "_pos")
    valtest = ranked.withColumn("split", F.when(F.col("_pos") < F.floor(n / 2), F.lit("val")).otherwise(F.lit("test")))
    cols = [series_col, field_col, "split"]
    return train.select(*cols).unionByName(valtest.select(*cols))


def series_positions(df: DataFrame, split_col: str, series_col: str, time_col: str,
                     splits: Sequence[str] = ("val", "test"), out: str = "pos") -> DataFrame:
    """0-based position of each row of ``splits`` in (series, time) order; other rows get null."""
    sel = F.col(split_col).isin(*splits)
    ranked = rank_in_order(df.where(sel), [split_col], [series_col, time_col], out)
    rest = df.where(~sel | F.col(split_col).isNull()).withColumn(out, F.lit(None).cast("long"))
    return ranked.unionByName(rest)


def fit_minmax(train: DataFrame, cols: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """Scaler ``(column, min, max, has_nulls)`` from training rows only, nulls skipped. One pass.

    ``lists`` names columns that hold lists of values; their range is that of all values.
    """
    aggs = []
    for c in (*cols, *lists):
        low, high, null = (F.array_min(c), F.array_max(c), F.exists(c, lambda x: x.isNull())) if c in lists else (F.col(c), F.col(c), F.col(c).isNull())
        aggs += [F.min(low).cast("double").alias(f"{c}__min"), F.max(high).cast("double").alias(f"{c}__max"),
                 (F.count_if(null) > 0).alias(f"{c}__nulls")]
    row = train.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`, `{c}__nulls`" for c in (*cols, *lists))
    return row.selectExpr(f"stack({len(cols) + len(lists)}, {stack}) as (column, min, max, has_nulls)")


def apply_minmax(df: DataFrame, scaler: DataFrame, cols: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """``2 * (x - min) / (max - min) - 1`` per fitted column; no clipping; null stays null;
    a column constant in train (max = min) gives null instead of a division error.

    In the columns named in ``lists``, every value of the list is scaled. The fitted table has one row per column, so it is read once and applied as literals,
    keeping the scaling inside whole-stage code generation.
    """
    fitted = {r["column"]: (r["min"], r["max"]) for r in scaler.where(F.col("column").isin(*cols, *lists)).collect()}

    def scale(x: Column, name: str) -> Column:
        low, high = (F.lit(v).cast("double") for v in fitted.get(name, (None, None)))
        return F.lit(2.0) * F.try_divide(x - low, high - low) - F.lit(1.0)

    def scale_all(name: str) -> Column:
        return F.transform(name, lambda x: scale(x, name))

    return df.withColumns({c: scale(F.col(c), c) for c in cols} | {c: scale_all(c) for c in lists})


def rename_entries(table: DataFrame, mapping: Mapping[str, str], col: str = "column") -> DataFrame:
    """Rename the entries of a fitted table (scaler or dictionary) after a column rename."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return table.withColumn(col, expr)


def harmonize_schema(df: DataFrame, mapping: Mapping[str, str], flag_cols: Sequence[str]) -> DataFrame:
    """Rename columns to another dataset's names and add 0/1 missing flags (nulls are not filled)."""
    renamed = df.withColumnsRenamed(dict(mapping))
    return renamed.withColumns({f"{c}_missing": F.col(c).isNull().cast("int") for c in flag_cols})


def merge_datasets(own: DataFrame, other: DataFrame, shared: Sequence[str], id_col: str,
                   tag_col: str = "croptype", own_tag: int = 1, other_tag: int = 0,
                   offset: int | None = None, min_offset: int = 1000) -> DataFrame:
    """Append another split dataset's ``shared`` columns to ``own``, split by split.

    The other dataset's series ids are shifted so they never collide with ours: by
    ``offset`` if given, else by ``greatest(min_offset, max(own id) + 1)``; rows are tagged.
    Columns absent on one side are null.
    """
    if offset is None:
        shift = F.greatest(F.lit(min_offset).cast("long"),
                           F.coalesce(own.agg(F.max(id_col)).scalar().cast("long") + 1, F.lit(min_offset).cast("long")))
    else:
        shift = F.lit(offset).cast("long")
    theirs = (other.select("split", *shared)
              .withColumn(id_col, F.col(id_col).cast("long") + shift)
              .withColumn(tag_col, F.lit(other_tag)))
    mine = own.withColumn(tag_col, F.lit(own_tag))
    return mine.unionByName(theirs, allowMissingColumns=True)


def union_splits(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append two split datasets split by split, aligning columns by name (absent ones null)."""
    return first.unionByName(second, allowMissingColumns=True)


def time_index(df: DataFrame, series_col: str, order_by: Sequence[str], out: str = "time_idx") -> DataFrame:
    """0-based position of each row within its series in ``order_by`` (rows count, not elapsed time)."""
    w = Window.partitionBy(series_col).orderBy(*order_by)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("long"))
