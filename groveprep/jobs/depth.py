"""Jobs over the depth (pear orchard) tables. Each takes ``(spark, root)``, where ``root``
holds the source tables as Parquet, and returns a lazy DataFrame."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from groveprep.functions.keys import composite_key
from groveprep.functions.soil import pressure_to_head as head_cm
from groveprep.functions.soil import water_retention
from groveprep.operators import enrich
from groveprep.plans import depth
from groveprep.runtime import checkpoint_root
from groveprep.sources.sql import sql_source
from groveprep.sources.tables import DEPTH_TABLES, read_table, read_tables

# Spark SQL text of the depth extract, used by the SQL-text source job.
DEPTH_EXTRACT_SQL = Path(__file__).with_name("sql") / "depth_extract_spark.sql"


def _t(spark, root, name):
    return read_table(spark, root, name)


def _tables(spark, root):
    return read_tables(spark, root, DEPTH_TABLES)


def _means(spark, root, with_count=True) -> DataFrame:
    return depth.daily_means(_t(spark, root, "soil_moisture"), _t(spark, root, "field_sensor"), with_count)


def depth_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean moisture and temperature per orchard, plot, depth and day, with the number of readings."""
    return _means(spark, root)


def station_rain_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain of every station allocated to an orchard."""
    return depth.rain_by_orchard(_t(spark, root, "station_daily"))


def eto_daily_global(spark: SparkSession, root: str) -> DataFrame:
    """Reference evapotranspiration per day and station, with how many such rows share the day."""
    eto = depth.eto_by_date(_t(spark, root, "station_daily"))
    return eto.withColumn("n_on_date", F.count(F.lit(1)).over(Window.partitionBy("date")))


def _day_keys(spark, root) -> DataFrame:
    return _means(spark, root, with_count=False).select(*depth.DAY_KEYS)


def yearly_treatment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation and pruning treatment of each plot-depth-day from the plot's yearly treatment, with defaults."""
    joined = enrich.attach(_day_keys(spark, root), depth.yearly_treatments(_t(spark, root, "treatment")),
                           ["plot_id", "measurement_year"], "left",
                           {"irrigation_treatment": "FI", "pruning_treatment": "NRP"})
    return joined.select(*depth.DAY_KEYS, "irrigation_treatment", "pruning_treatment")


def plot_irrigation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation gifts of each plot-depth-day (0 when none)."""
    joined = enrich.attach(_day_keys(spark, root), depth.daily_irrigation(_t(spark, root, "irrigation_intervention")),
                           ["plot_id", "measurement_date"], "left", {"irrigation_amount": 0.0})
    return joined.select(*depth.DAY_KEYS, "irrigation_amount")


def plot_label_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stem water potential labels of each plot-depth-day."""
    joined = enrich.attach(_day_keys(spark, root), depth.daily_labels(_t(spark, root, "swp")),
                           ["plot_id", "measurement_date"], "left")
    return joined.select(*depth.DAY_KEYS, "swp_mpa")


def composite_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Series id of each plot-depth-day: orchard, plot, depth and year joined by underscores."""
    keys = _day_keys(spark, root)
    return keys.withColumn("composite_group_id", composite_key(list(depth.SERIES_KEYS)))


def select_series(spark: SparkSession, root: str, min_rows: int = 30) -> DataFrame:
    """Rows of the depth series with at least ``min_rows`` days, counted over the daily means in the same pass.

    A series is named by its full key: rows that lack a part of it belong to none.
    """
    means = _means(spark, root).dropna(subset=list(depth.SERIES_KEYS))
    counted = means.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*depth.SERIES_KEYS)))
    return counted.where(F.col("_rows") >= min_rows).drop("_rows")


def pressure_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Each soil water potential reading also in centimetres of water."""
    sm = _t(spark, root, "soil_moisture")
    return sm.select("sensor_id", "measurement_date", "depth_cm", "soil_moisture",
                     head_cm("soil_moisture").alias("head_cm"))


def water_retention_convert(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean soil water potential converted to water content with the orchard's retention curve."""
    means = _means(spark, root, with_count=False)
    sites = depth.orchard_attributes(_t(spark, root, "field_sensor")).select("orchard_id", "orchard_name")
    return means.join(enrich.broadcast_if_small(sites), "orchard_id", "left").select(
        "orchard_id", "plot_id", "depth_cm", "measurement_date", "orchard_name", "avg_moist",
        water_retention("avg_moist", "orchard_name").alias("vwc"))


def depth_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily depth rows with site, ETo, rain, treatment, irrigation and label attached."""
    return depth.feature_table(_tables(spark, root))


def fill_constants(spark: SparkSession, root: str) -> DataFrame:
    """The depth extract with missing treatments and irrigation amounts set to their defaults."""
    return depth.fill_defaults(depth_feature_table(spark, root))


def time_step(spark: SparkSession, root: str) -> DataFrame:
    """Days since the previous row of each depth series (0 for a repeated day)."""
    ft = depth_feature_table(spark, root)
    w = Window.partitionBy(*depth.SERIES_KEYS).orderBy("measurement_date")
    return ft.select(*depth.DAY_KEYS,
                     F.datediff("measurement_date", F.lag("measurement_date").over(w)).alias("step_days"))


def drop_saturated_series(spark: SparkSession, root: str) -> DataFrame:
    """Depth rows of series that never reach the probe's saturation floor."""
    return depth.screen(depth_feature_table(spark, root), ["saturated"])


def drop_all_null_series(spark: SparkSession, root: str) -> DataFrame:
    """Depth rows of series with at least one moisture value."""
    return depth.screen(depth_feature_table(spark, root), ["all_null"])


def drop_short_series(spark: SparkSession, root: str) -> DataFrame:
    """Depth rows of series with at least 20 rows."""
    return depth.screen(depth_feature_table(spark, root), ["short"])


def drop_gapped_series(spark: SparkSession, root: str) -> DataFrame:
    """Depth rows of series with one row per consecutive day."""
    return depth.screen(depth_feature_table(spark, root), ["gapped"])


def depth_series_screening_report(spark: SparkSession, root: str) -> DataFrame:
    """Depth series counted under the first screening rule they fail, plus kept and total."""
    return depth.screening_report(depth_feature_table(spark, root))


def _screened_filled(spark, root) -> DataFrame:
    return depth.screen(depth.fill_defaults(depth_feature_table(spark, root)))


def depth_pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Screened depth rows as one row per plot and day with a moisture column per depth."""
    return depth.pivot_depths(_screened_filled(spark, root))


def drop_blank_row_series(spark: SparkSession, root: str) -> DataFrame:
    """Wide series without a day that lacks moisture at every depth."""
    return depth.drop_blank_rows(depth_pivot_wide(spark, root))


def missing_indicators_impute(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with missing-moisture flags, then moisture filled with 1 and temperature with -10."""
    imputed = depth.impute(drop_blank_row_series(spark, root))
    return imputed.select(*depth.WIDE_KEYS, *depth.WIDE_VALUE_COLUMNS,
                          *[f"{c}_missing" for c in depth.MOIST_COLUMNS])


def pivot_not_null_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Wide columns still holding nulls after filling (none in a correct run); strict mode fails on any."""
    imputed = depth.impute(drop_blank_row_series(spark, root))
    return depth.not_null_report(imputed, strict)


def depth_rejoin_after_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with the depth-independent columns restored from the long table."""
    return depth.restore_attributes(depth.pivot_depths(_screened_filled(spark, root), carry=depth.ATTRIBUTES))


def depth_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Train, val and test rows of the depth job, encoded and scaled."""
    return depth.training_set(_tables(spark, root)).splits


def depth_training_set_vwc(spark: SparkSession, root: str) -> DataFrame:
    """The depth job with moisture converted to water content before the split."""
    return depth.training_set(_tables(spark, root), vwc=True).splits


def depth_long_training_set(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Train, val and test rows with a series per soil depth, encoded and scaled; saved with scaler and dictionary."""
    ts = depth.training_set(_tables(spark, root), pivot=False)
    ts.save(out_root or f"{checkpoint_root(spark)}/groveprep/datasets", "depth_long")
    return ts.splits.select("split", *depth.DAY_KEYS, "avg_moist", "avg_soil_temp", *depth.ATTRIBUTES, depth.SERIES, "month", "time_idx")


def sql_text_source(spark: SparkSession, root: str) -> DataFrame:
    """The depth extract written as Spark SQL text in a file, run over the named source tables."""
    return sql_source(spark, _tables(spark, root), query_path=str(DEPTH_EXTRACT_SQL))


def depth_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split of the depth training set and wide series dropped for blank rows."""
    return depth.run_counts(_tables(spark, root))
