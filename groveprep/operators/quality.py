"""Series screening and data checks.

Screening rules judge whole series, never single rows. They are evaluated with windows
partitioned by the series key: one shuffle, no join back, and a task holds one series at a
time (bounded by the series' length, e.g. days in a season), not one hot sensor's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCREENING_RULES = ("saturated", "all_null", "short", "gapped")


class DataCheckError(RuntimeError):
    """A strict data check found violations."""


def series_flags(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                 floor: float = -199.0, min_rows: int = 20, step_days: int = 1) -> DataFrame:
    """Add one boolean column per screening rule, constant within each series.

    * ``saturated``: any value ``<= floor`` (the probe lost contact); nulls never trigger it
    * ``all_null``: every value is null
    * ``short``: fewer than ``min_rows`` rows, null readings and repeated rows included
    * ``gapped``: ordered by time, some step between consecutive rows is not exactly
      ``step_days`` days (a repeated date is a step of 0)
    """
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(time_col)
    step = F.datediff(F.col(time_col), F.lag(time_col).over(ordered))
    with_step = df.withColumn("_bad_step", F.coalesce(step != F.lit(step_days), F.lit(False)))
    return with_step.select(
        "*",
        F.coalesce(F.max(F.col(value_col) <= F.lit(floor)).over(whole), F.lit(False)).alias("saturated"),
        (F.count(value_col).over(whole) == 0).alias("all_null"),
        (F.count(F.lit(1)).over(whole) < F.lit(min_rows)).alias("short"),
        F.max("_bad_step").over(whole).alias("gapped"),
    ).drop("_bad_step")


def drop_failing_series(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                        rules: Sequence[str] = SCREENING_RULES, **thresholds) -> DataFrame:
    """Rows of series that pass every rule in ``rules``, unchanged and with multiplicity kept."""
    flagged = series_flags(df, keys, time_col, value_col, **thresholds)
    bad = None
    for r in rules:
        bad = F.col(r) if bad is None else bad | F.col(r)
    return flagged.where(~bad).select(*df.columns)


def first_failed_rule(rules: Sequence[str] = SCREENING_RULES):
    expr = None
    for r in rules:
        expr = F.when(F.col(r), F.lit(r)) if expr is None else expr.when(F.col(r), F.lit(r))
    return expr.otherwise(F.lit("kept"))


def screening_report(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str,
                     rules: Sequence[str] = SCREENING_RULES, **thresholds) -> DataFrame:
    """Series counted under the first rule they fail, plus ``kept`` and ``total``; zeros shown."""
    flagged = series_flags(df, keys, time_col, value_col, **thresholds)
    per_series = flagged.groupBy(*keys).agg(*[F.max(r).alias(r) for r in rules])
    reasons = per_series.select(first_failed_rule(rules).alias("reason"))
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    names = list(rules) + ["kept"]
    row = counts.agg(*[F.sum(F.when(F.col("reason") == r, F.col("n"))).alias(r) for r in names],
                     F.sum("n").alias("total"))
    stack = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in names + ["total"])
    return row.selectExpr(f"stack({len(names) + 1}, {stack}) as (reason, n_series)")


def drop_series_with_blank_row(df: DataFrame, series: str | Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Drop a whole series (one key column or several) when any one row has all ``value_cols`` null."""
    blank = None
    for c in value_cols:
        blank = F.col(c).isNull() if blank is None else blank & F.col(c).isNull()
    keys = [series] if isinstance(series, str) else list(series)
    w = Window.partitionBy(*keys)
    return (df.withColumn("_blank", F.max(blank).over(w))
            .where(~F.col("_blank")).drop("_blank"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Keys that occur in more than one row, with their count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``n_nulls`` and ``has_nulls`` (NaN and sentinels are values)."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return (row.selectExpr(f"stack({len(cols)}, {stack}) as (column, n_nulls)")
            .withColumn("has_nulls", F.col("n_nulls") > 0))


def nulls_remaining(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns among ``cols`` that still hold nulls, with their count; empty when clean."""
    return null_counts(df, cols).where(F.col("has_nulls")).select("column", "n_nulls")


def enforce_empty(report: DataFrame, what: str) -> DataFrame:
    """Strict mode: fail the run when a check report has any row; otherwise return it."""
    if not report.isEmpty():
        sample = [r.asDict() for r in report.limit(5).collect()]
        raise DataCheckError(f"{what}: violations found, e.g. {sample}")
    return report
