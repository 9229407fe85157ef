"""What every training-set pipeline returns, and the shared split / encode / scale tail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.operators.ml import (
    apply_minmax,
    apply_ordinal,
    fit_minmax,
    fit_ordinal,
    half_month_label_mask,
    holdout_split,
    time_split,
)
from groveprep.runtime import materialize
from groveprep.sources.files import write_dataset


@dataclass
class TrainingSet:
    """Train, val and test rows in one table (``split`` column), plus the fitted state."""

    splits: DataFrame
    scaler: DataFrame
    dictionary: DataFrame | None
    series_col: str
    time_col: str

    def split(self, name: str) -> DataFrame:
        """Rows of one split (``train``, ``val`` or ``test``) without the split column."""
        return self.splits.where(F.col("split") == name).drop("split")

    def save(self, root: str, name: str) -> dict[str, str]:
        """Write the splits (val and test in series, time order), scaler and dictionary under
        ``root``; a rerun replaces earlier output. Returns the paths written."""
        return write_dataset(self.splits, self.scaler, self.dictionary, root, name,
                             sort_by=[self.series_col, self.time_col])


def encode(df: DataFrame, cols: Sequence[str], order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fit first-appearance codes on the whole table (before the split) and apply them.

    The ranking inside the fit is checkpointed, so the dictionary is cheap to re-derive.
    """
    if not cols:
        return df, None
    dictionary = fit_ordinal(df, cols, order_by)
    return apply_ordinal(df, dictionary, cols), dictionary


def split_and_scale(df: DataFrame, time_col: str, label_col: str, cutoff: str,
                    scaled_cols: Sequence[str], stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Time split with half-month label masking, then min-max scaling fitted on train only.

    The split table is checkpointed because it feeds both the scaler fit and its application, unless ``df`` is ``stored``
    already: then splitting it again costs less than writing its later rows twice. The scaler itself is one small aggregate over it, evaluated once as a scalar subquery.
    """
    split = half_month_label_mask(time_split(df, time_col, cutoff), time_col, label_col)
    split = split if stored else materialize(split)
    scaler = fit_minmax(split.where(F.col("split") == "train"), scaled_cols)
    return apply_minmax(split, scaler, scaled_cols), scaler


def holdout_split_and_scale(df: DataFrame, series_col: str, field_col: str, held_out: str,
                            scaled_cols: Sequence[str], seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Split by held-out field instead of time: other fields train; the held-out field's series
    are halved into val and test (seeded order). Labels are not masked. Then min-max scaling
    fitted on train only.

    The per-series assignment has one row per series; joining it back is an equi-join on the
    series id that the planner broadcasts only while it is small.
    """
    assignment = holdout_split(df, series_col, field_col, held_out, seed).select(series_col, "split")
    split = materialize(df.join(assignment, series_col))
    scaler = fit_minmax(split.where(F.col("split") == "train"), scaled_cols)
    return apply_minmax(split, scaler, scaled_cols), scaler
