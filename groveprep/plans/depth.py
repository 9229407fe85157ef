"""Depth pipeline: daily soil probes at several depths joined to site, weather, treatments,
irrigation and sparse labels; bad series screened out; pivoted to one row per plot and day.

Stages (each usable alone):

1. ``daily_means`` - readings located in plots, averaged per plot, depth and day
2. ``feature_table`` - plus orchard, ETo (on the date alone), rain, treatment, irrigation, label
3. ``screen`` / ``screening_report`` - drop saturated, all-null, short and gapped series
4. ``pivot_depths`` / ``drop_blank_rows`` / ``impute`` / ``restore_attributes`` - the wide table
5. ``training_set`` - codes, month, time index, optional water-content conversion, split, scaling
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.functions.keys import composite_key
from groveprep.functions.soil import ORCHARD_CURVES, RetentionCurve, water_retention
from groveprep.functions.timestamps import to_calendar_date
from groveprep.operators.clean import fill_constants, impute_by_pattern, missing_indicators
from groveprep.operators.enrich import broadcast_if_small
from groveprep.operators.ml import time_index
from groveprep.operators.quality import (
    drop_failing_series,
    drop_series_with_blank_row,
    enforce_empty,
    nulls_remaining,
    screening_report as _screening_report,
)
from groveprep.operators.reshape import CARRIED, explode_carried, pivot_wide
from groveprep.plans.common import TrainingSet, encode, holdout_split_and_scale, split_and_scale
from groveprep.runtime import materialize

DEPTHS = (30, 60, 90)
DAY_KEYS = ("orchard_id", "plot_id", "depth_cm", "measurement_year", "measurement_date")
SERIES_KEYS = ("orchard_id", "plot_id", "depth_cm", "measurement_year")
WIDE_KEYS = ("orchard_id", "plot_id", "measurement_date")
SERIES = "composite_group_id"
LABEL = "swp_mpa"
# Defaults for missing treatments and irrigation in the depth extract.
FILLS = {"pruning_treatment": "NRP", "irrigation_treatment": "FI", "irrigation_amount": 0.0}
# Fill values after the pivot: moisture columns get 1, temperature columns get -10.
WIDE_FILLS = {"avg_moist": 1.0, "avg_soil_temp": -10.0}
MOIST_COLUMNS = tuple(f"avg_moist_{d}" for d in DEPTHS)
WIDE_VALUE_COLUMNS = (*MOIST_COLUMNS, "avg_soil_temp_30")
ATTRIBUTES = ("orchard_name", "soil_text_0to30cm", "ETo", "precip_daily", "irrigation_treatment",
              "pruning_treatment", "irrigation_amount", LABEL)
FEATURE_COLUMNS = (*DAY_KEYS, "avg_moist", "avg_soil_temp", *ATTRIBUTES)
# The same for one row per depth.
LONG_SCALED = ("avg_moist", "avg_soil_temp", "ETo", LABEL, "precip_daily", "irrigation_amount")
ENCODED = ("composite_group_id", "pruning_treatment", "irrigation_treatment")
SCALED = (*MOIST_COLUMNS, "avg_soil_temp_30", "ETo", LABEL, "precip_daily", "irrigation_amount")


def placed_sensors(field_sensor: DataFrame) -> DataFrame:
    """Sensors with a plot, and the plot's orchard; unplaced sensors are left out."""
    return field_sensor.where(F.col("plot_id").isNotNull()).select("sensor_id", "plot_id", "orchard_id")


def daily_means(soil_moisture: DataFrame, field_sensor: DataFrame, with_count: bool = True) -> DataFrame:
    """Mean moisture and temperature per (orchard, plot, depth, year, day), nulls skipped.

    Saturated values are averaged like any other; repeated rows weigh as often as they
    occur. The aggregation runs partially before its shuffle.
    """
    # one row per sensor; broadcast after a size check so a sensor with most readings is not one task
    located = soil_moisture.join(broadcast_if_small(placed_sensors(field_sensor)), "sensor_id")
    aggs = [F.avg("soil_moisture").alias("avg_moist"), F.avg("soil_temp").alias("avg_soil_temp")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return located.groupBy(*DAY_KEYS).agg(*aggs)


def orchard_attributes(field_sensor: DataFrame) -> DataFrame:
    """One row per orchard: its name and soil texture, taken from its sensors.

    A sensor with the value missing does not make a second orchard row; the non-null value
    is used (the greatest one, should sensors ever disagree).
    """
    return (field_sensor.where(F.col("orchard_id").isNotNull()).groupBy("orchard_id")
            .agg(F.max("orchard_name").alias("orchard_name"),
                 F.max("soil_text_0to30cm").alias("soil_text_0to30cm")))


def eto_by_date(station_daily: DataFrame) -> DataFrame:
    """Every station row with a reference evapotranspiration value, by calendar date."""
    return station_daily.where(F.col("eto").isNotNull()).select(
        to_calendar_date("measurement_date").alias("date"), "sensor_id", F.col("eto").alias("ETo"))


def rain_by_orchard(station_daily: DataFrame) -> DataFrame:
    """Daily rain of the stations allocated to an orchard; unallocated stations give nothing."""
    return station_daily.where(F.col("orchard_id").isNotNull()).select(
        "orchard_id", to_calendar_date("measurement_date").alias("date"), "sensor_id", "precip_daily")


def yearly_treatments(treatment: DataFrame) -> DataFrame:
    return treatment.select("plot_id", F.col("treatment_year").alias("measurement_year"),
                            "irrigation_treatment", "pruning_treatment")


def daily_irrigation(irrigation_intervention: DataFrame) -> DataFrame:
    return irrigation_intervention.select(
        "plot_id", to_calendar_date("irrigation_date").alias("measurement_date"), "irrigation_amount")


def daily_labels(swp: DataFrame) -> DataFrame:
    return swp.select("plot_id", to_calendar_date("measurement_date").alias("measurement_date"), LABEL)


def feature_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (plot, depth, day) and per match of every attached fact (fan-out kept).

    The readings are aggregated first, so every later join sees one row per plot-depth-day.
    ETo joins on the date alone (inner: days without ETo vanish); rain on (date, orchard);
    treatment on (plot, year); irrigation and label on (plot, date), all left.
    """
    means = daily_means(tables["soil_moisture"], tables["field_sensor"], with_count=False)
    # joined on the date alone: few keys, so broadcast it once its size is checked
    eto = broadcast_if_small(eto_by_date(tables["station_daily"]).select(
        F.col("date").alias("measurement_date"), "ETo"))
    rain = rain_by_orchard(tables["station_daily"]).select(
        "orchard_id", F.col("date").alias("measurement_date"), "precip_daily")
    # a handful of orchards: a shuffle join on orchard_id would use as many tasks as orchards
    out = (means.join(broadcast_if_small(orchard_attributes(tables["field_sensor"])), "orchard_id")
           .join(eto, "measurement_date")
           .join(rain, ["measurement_date", "orchard_id"], "left")
           .join(yearly_treatments(tables["treatment"]), ["plot_id", "measurement_year"], "left")
           .join(daily_irrigation(tables["irrigation_intervention"]), ["plot_id", "measurement_date"], "left")
           .join(daily_labels(tables["swp"]), ["plot_id", "measurement_date"], "left"))
    return out.select(*FEATURE_COLUMNS)


def fill_defaults(df: DataFrame, fills: Mapping[str, object] = FILLS) -> DataFrame:
    return fill_constants(df, fills)


def screen(df: DataFrame, rules: Sequence[str] = ("saturated", "all_null", "short", "gapped"),
           floor: float = -199.0, min_rows: int = 20) -> DataFrame:
    """Rows of the depth series that pass every screening rule in ``rules``."""
    return drop_failing_series(df, SERIES_KEYS, "measurement_date", "avg_moist", rules,
                               floor=floor, min_rows=min_rows)


def screening_report(df: DataFrame, floor: float = -199.0, min_rows: int = 20) -> DataFrame:
    return _screening_report(df, SERIES_KEYS, "measurement_date", "avg_moist", floor=floor, min_rows=min_rows)


def pivot_depths(screened: DataFrame, depths: Sequence[int] = DEPTHS, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (orchard, plot, day): moisture per depth and temperature at the shallowest depth.

    ``carry`` keeps the distinct combinations of depth-independent columns per day for
    :func:`restore_attributes`.
    """
    wide = pivot_wide(screened, WIDE_KEYS, "depth_cm",
                      {"avg_moist": list(depths), "avg_soil_temp": [depths[0]]}, carry=carry)
    year = F.year("measurement_date")
    extra = [CARRIED] if carry else []
    return wide.select(*WIDE_KEYS, year.alias("measurement_year"), *MOIST_COLUMNS, "avg_soil_temp_30",
                       composite_key(["orchard_id", "plot_id", year]).alias(SERIES), *extra)


def restore_attributes(wide: DataFrame) -> DataFrame:
    """Wide rows times the distinct depth-independent combinations of their day (carried
    through the pivot), as a left join on (orchard, plot, day) to those combinations would give."""
    return explode_carried(wide)


def drop_blank_rows(wide: DataFrame) -> DataFrame:
    """Drop a wide series when any single day lacks moisture at every depth.

    The series is identified by its key parts (orchard, plot, year), which name the same
    series as its text id and let the window reuse a partitioning by (orchard, plot).
    """
    return drop_series_with_blank_row(wide, ["orchard_id", "plot_id", "measurement_year"], MOIST_COLUMNS)


def impute(wide: DataFrame, fills: Mapping[str, object] = WIDE_FILLS) -> DataFrame:
    """Missing flags for the moisture columns, then moisture and temperature filled with constants (1 and -10 by default)."""
    return impute_by_pattern(missing_indicators(wide, MOIST_COLUMNS), fills)


def not_null_report(imputed: DataFrame, strict: bool = False) -> DataFrame:
    report = nulls_remaining(imputed, WIDE_VALUE_COLUMNS)
    return enforce_empty(report, "nulls after filling the wide depth table") if strict else report


def wide_table(tables: Mapping[str, DataFrame], strict: bool = False, fills: Mapping[str, object] = FILLS,
               wide_fills: Mapping[str, object] = WIDE_FILLS) -> DataFrame:
    """Extract, fill, screen, pivot, drop blank-row series, flag and fill, rejoin.

    The daily table is hash-partitioned once by (orchard, plot): the screening windows, the
    pivot and the blank-row window all key on supersets of it, so none of them shuffles again,
    and the depth-independent columns travel through the pivot instead of being re-joined.
    A partition holds whole plots, bounded by days x depths, not by the raw reading volume
    (readings were aggregated per day before).
    """
    daily = fill_defaults(feature_table(tables), fills).repartition("orchard_id", "plot_id")
    wide = impute(drop_blank_rows(pivot_depths(screen(daily), carry=ATTRIBUTES)), wide_fills)
    if strict:
        not_null_report(wide.drop(CARRIED), strict=True)
    return restore_attributes(wide)


def long_table(tables: Mapping[str, DataFrame], fills: Mapping[str, object] = FILLS) -> DataFrame:
    """Extract, fill and screen, without the pivot: one row per plot, depth and day, and a series per depth. Missing readings stay null."""
    daily = screen(fill_defaults(feature_table(tables), fills).repartition("orchard_id", "plot_id"))
    return daily.withColumn(SERIES, composite_key(list(SERIES_KEYS)))


def to_water_content(df: DataFrame, curves: Mapping[str, RetentionCurve] = ORCHARD_CURVES,
                     cols: Sequence[str] = MOIST_COLUMNS, site_col: str = "orchard_name") -> DataFrame:
    """Convert soil water potential columns (kPa) to volumetric water content by site curve."""
    return df.withColumns({c: water_retention(c, site_col, curves) for c in cols})


def training_set(tables: Mapping[str, DataFrame], cutoff: str = "2009", vwc: bool = False,
                 curves: Mapping[str, RetentionCurve] = ORCHARD_CURVES, strict: bool = False,
                 held_out_orchard: str | None = None, pivot: bool = True, scaled: Sequence[str] | None = None,
                 encoded: Sequence[str] = ENCODED, fills: Mapping[str, object] = FILLS,
                 wide_fills: Mapping[str, object] = WIDE_FILLS) -> TrainingSet:
    """Depth job end to end: wide table, codes, month, time index, optional conversion, split, scaling.

    Without ``pivot`` every depth keeps rows and series of its own, and missing readings stay null. ``scaled`` and ``encoded`` name the columns to scale and
    to code. ``fills`` are the values for missing treatments and irrigation, by column; ``wide_fills`` those for readings still missing after the pivot, by the
    beginning of the column's name.

    By default the split is by time; with ``held_out_orchard`` the other orchards train and the
    held-out orchard's series are halved into val and test.
    """
    table = materialize(wide_table(tables, strict, fills, wide_fills) if pivot else long_table(tables, fills))
    return training_set_from_table(table, cutoff, vwc, curves, held_out_orchard, scaled, encoded)


def training_set_from_table(table: DataFrame, cutoff: str = "2009", vwc: bool = False,
                            curves: Mapping[str, RetentionCurve] = ORCHARD_CURVES, held_out_orchard: str | None = None,
                            scaled: Sequence[str] | None = None, encoded: Sequence[str] = ENCODED) -> TrainingSet:
    """Codes, month, time index, optional conversion, split and scaling of a (materialized) wide or long table."""
    long = "depth_cm" in table.columns
    scaled = scaled if scaled is not None else LONG_SCALED if long else SCALED
    coded, dictionary = encode(table, encoded, list(DAY_KEYS) if long else list(WIDE_KEYS))
    dated = coded.withColumn("month", F.month("measurement_date"))
    indexed = time_index(dated, SERIES, ["measurement_date", LABEL, "irrigation_amount", "ETo", "precip_daily"])
    if vwc:
        indexed = to_water_content(indexed, curves, ["avg_moist"] if long else MOIST_COLUMNS)
    if held_out_orchard is not None:
        splits, scaler = holdout_split_and_scale(indexed, SERIES, "orchard_id", held_out_orchard, scaled)
    else:
        splits, scaler = split_and_scale(indexed, "measurement_date", LABEL, cutoff, scaled)
    return TrainingSet(splits, scaler, dictionary, SERIES, "measurement_date")


def run_counts(tables: Mapping[str, DataFrame], cutoff: str = "2009") -> DataFrame:
    """Rows per split of the depth training set (val and test hold the same rows, so the total
    counts them twice) and the number of wide series dropped because a day lacked every depth.
    The depth chain is built once and shared by the counts and the training set."""
    daily = fill_defaults(feature_table(tables)).repartition("orchard_id", "plot_id")
    pivot = materialize(pivot_depths(screen(daily), carry=ATTRIBUTES))
    wide = materialize(restore_attributes(impute(drop_blank_rows(pivot))))
    n_before = pivot.select("orchard_id", "plot_id", "measurement_year").distinct().count()
    n_after = wide.select("orchard_id", "plot_id", "measurement_year").distinct().count()
    splits = training_set_from_table(wide, cutoff).splits
    row = splits.agg(*[F.count_if(F.col("split") == s).alias(f"rows_{s}") for s in ("train", "val", "test")],
                     F.count(F.lit(1)).alias("rows_total"))
    row = row.withColumn("series_dropped_blank_rows", F.lit(n_before - n_after).cast("long"))
    names = ["rows_train", "rows_val", "rows_test", "rows_total", "series_dropped_blank_rows"]
    stack = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")
