"""Jobs that combine both datasets: the daily sub-daily-dataset training set harmonized to the
depth schema and appended, split by split, to a depth training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groveprep.operators.ml import merge_datasets, union_splits
from groveprep.plans import depth, fusion, merged
from groveprep.sources.tables import DEPTH_TABLES, read_tables

DAILY_CUTOFF = "2010-07"


def _fusion_daily(spark, root):
    names = ["vol_water_content", "trees", "daily_meteo", "irrigation", "tree_swp"]
    return fusion.daily_pipeline(read_tables(spark, root, names), DAILY_CUTOFF)


def _depth(spark, root, vwc=False):
    return depth.training_set(read_tables(spark, root, DEPTH_TABLES), vwc=vwc)


def merged_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Daily orange training set in the depth schema with the depth training set appended per split."""
    return merged.merged_training_set(_fusion_daily(spark, root), _depth(spark, root).splits).splits


def merged_training_set_vwc(spark: SparkSession, root: str) -> DataFrame:
    """As the merged training set, appending the water-content depth training set."""
    return merged.merged_training_set(_fusion_daily(spark, root), _depth(spark, root, vwc=True).splits).splits


def merge_split_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The merge step alone: depth splits' shared columns appended with offset ids and a crop tag."""
    own = merged.harmonize(_fusion_daily(spark, root)).splits
    return merge_datasets(own, _depth(spark, root).splits, merged.SHARED, "composite_group_id")


def union_split_sets(spark: SparkSession, root: str) -> DataFrame:
    """Two split datasets appended split by split, columns aligned by name (absent ones null)."""
    own = merged.harmonize(_fusion_daily(spark, root)).splits
    return union_splits(own, _depth(spark, root).splits)
