"""Row-level cleaning: sentinels, NaN, constant fills, masks, patches, flags and ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveprep.functions.timestamps import shift_days


def nan_to_null(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def sentinel_filter(df: DataFrame, cols: Sequence[str], sentinel: float = -1.0) -> DataFrame:
    """Keep rows whose ``cols`` are all non-null and none equals ``sentinel``.

    A null channel drops the row; NaN is a value and passes. The predicate is a plain
    conjunction, so Catalyst pushes it into the Parquet scan.
    """
    cond = None
    for c in cols:
        term = F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))
        cond = term if cond is None else cond & term
    return df.where(cond)


def fill_constants(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column with a fixed value; stored values are left as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()})


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(how="any", subset=list(cols))


def mask_below(df: DataFrame, col: str, lower: float, flag: str | None = None) -> DataFrame:
    """Null ``col`` where it is strictly below ``lower``; the row stays.

    With ``flag`` set, a 0/1 column records which rows were masked so the count can be
    reported without a second pass over the input.
    """
    out = df
    if flag:
        out = out.withColumn(flag, F.coalesce((F.col(col) < F.lit(lower)).cast("int"), F.lit(0)))
    return out.withColumn(col, F.when(~(F.col(col) < F.lit(lower)) | F.col(col).isNull(), F.col(col)))


def patch_timestamps(df: DataFrame, id_col: str, ts_col: str, corrections: Mapping[int, int]) -> DataFrame:
    """Move the time of listed records by a whole number of days (``{id: days}``).

    The correction list is a parameter of fixed size, so it is applied as a ``CASE``
    expression rather than a join.
    """
    if not corrections:
        return df
    shift = None
    for rid, days in corrections.items():
        cond = F.col(id_col) == F.lit(rid)
        shift = F.when(cond, F.lit(days)) if shift is None else shift.when(cond, F.lit(days))
    return df.withColumn(ts_col, F.when(shift.isNotNull(), shift_days(ts_col, shift)).otherwise(F.col(ts_col)))


def missing_indicators(df: DataFrame, cols: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """Add ``<col>_missing``: 1 where the value is null, else 0."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in cols})


def impute_by_pattern(df: DataFrame, fills: Mapping[str, float], exclude_suffix: str = "_missing") -> DataFrame:
    """Fill nulls of every column whose name contains a pattern with that pattern's value.

    ``{"avg_moist": 1.0, "avg_soil_temp": -10.0}`` fills all moisture and temperature
    columns in one projection; flag columns are skipped.
    """
    updates = {}
    for c in df.columns:
        if c.endswith(exclude_suffix):
            continue
        for pattern, value in fills.items():
            if pattern in c:
                updates[c] = F.coalesce(F.col(c), F.lit(float(value)))
                break
    return df.withColumns(updates)


def between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``, both ends included; null never qualifies."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return df.where(F.col(col).between(lo_c, hi_c))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (null equals null)."""
    return df.distinct()


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)
