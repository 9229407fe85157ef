"""Merged dataset: the daily sub-daily-dataset training set renamed to the depth dataset's
schema and appended, split by split, to a depth training set, so one model can train on both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from groveprep.operators.ml import harmonize_schema, merge_datasets, rename_entries
from groveprep.plans.common import TrainingSet

# Daily sub-daily-dataset column -> depth dataset column.
TO_DEPTH_NAMES = {
    "vmc_10": "avg_moist_30",
    "vmc_30": "avg_moist_60",
    "treatment": "irrigation_treatment",
    "eto_mm": "ETo",
    "precip_mm": "precip_daily",
    "irr_mm": "irrigation_amount",
    "avg_swp": "swp_mpa",
}
FLAGGED = ("avg_moist_30", "avg_moist_60")
SHARED = (*TO_DEPTH_NAMES.values(), "avg_moist_30_missing", "avg_moist_60_missing",
          "composite_group_id", "time_idx")


def harmonize(ts: TrainingSet) -> TrainingSet:
    """Rename splits, scaler and dictionary entries to the depth names; add missing flags."""
    splits = harmonize_schema(ts.splits, TO_DEPTH_NAMES, FLAGGED)
    dictionary = rename_entries(ts.dictionary, TO_DEPTH_NAMES) if ts.dictionary is not None else None
    return TrainingSet(splits, rename_entries(ts.scaler, TO_DEPTH_NAMES), dictionary, ts.series_col, ts.time_col)


def merged_training_set(own: TrainingSet, depth_splits: DataFrame) -> TrainingSet:
    """Append the depth splits' shared columns (ids offset, ``croptype`` 0) to the harmonized own set (``croptype`` 1).

    Each dataset keeps its own scaling and codes; the appended rows have no date.
    """
    h = harmonize(own)
    merged = merge_datasets(h.splits, depth_splits, SHARED, "composite_group_id")
    return TrainingSet(merged, h.scaler, h.dictionary, h.series_col, h.time_col)
