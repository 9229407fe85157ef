"""Fusion pipeline: sub-daily probe feeds aligned with weather, irrigation and sparse labels.

Stages (each a function of DataFrames, composable on its own):

1. ``curate_probe_feed`` / ``curate_halfhourly_weather`` - typed, cleaned sources
2. ``daily_rollup`` or ``subdaily_bins`` - align readings with weather and aggregate
3. ``daily_features`` / ``subdaily_features`` - irrigation (0 when none) and masked labels
4. ``prepare`` - trim to the labelled span, calendar columns, series id
5. ``training_set`` - time index, codes, split, label mask, scaling
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveprep.functions.keys import composite_key, integer_of_text, integer_text, last_token, value_by_rule
from groveprep.functions.timestamps import (
    anchor_at,
    bin_index,
    bin_start,
    from_epoch_micros,
    calendar_parts,
    cutoff_instant,
    interval_seconds,
    parse_mixed_timestamps,
    round_to_step,
    to_calendar_date,
)
from groveprep.operators.clean import (
    drop_null_rows,
    fill_constants,
    mask_below,
    nan_to_null,
    patch_timestamps,
    sentinel_filter,
)
from groveprep.operators.quality import duplicate_keys, enforce_empty
from groveprep.operators.enrich import broadcast_if_small
from groveprep.operators.ml import apply_minmax, apply_ordinal, fit_minmax, rank_in_order, time_index
from groveprep.operators.temporal import SECONDS_PER_DAY, AggSpec, first_midnights, resample, trim_to_label_span, with_empty_bins
from groveprep.plans.common import TrainingSet, encode, holdout_split_and_scale, split_and_scale
from groveprep.runtime import materialize, store
from groveprep.sources.tables import PROBE_CHANNELS

HALF_HOUR_SECONDS = 1800
WEATHER_MEASURES = ("avg_temp", "avg_humidity", "wind_speed", "wind_dir", "radiation",
                    "dew_point_kpa", "precipitation")
# Database-feed trees whose irrigation treatment differs from the default treatment.
TREATMENT_BY_TREE = {"3_2_0": "1"}
DEFAULT_TREATMENT = "3"
# Known bad half-hourly weather records: record id -> correction in days.
WEATHER_CORRECTIONS = {112546: -1}
# Stem water potential labels below this (MPa) are implausible and masked.
LABEL_FLOOR = -2.0
LABEL = "avg_swp"
# How far a row's treatment counts where several feeds describe one tree.
CLAIM = "_claim"
SERIES = "composite_group_id"
ENCODED = ("composite_group_id", "treatment")
DAILY_SCALED = ("vmc_10", "vmc_30", "vmc_50", "vmc_70", "temp", "avg_swp", "precip_mm", "eto_mm", "irr_mm")
SUBDAILY_SCALED = ("vmc_10", "vmc_30", "vmc_50", "vmc_70", "avg_temp", "avg_swp", "dew_point_kpa",
                   "wind_speed", "radiation", "precipitation", "irr_mm")
DAILY_COLUMNS = ("tree_id", "date", "treatment", "field_id", "plot_id", *PROBE_CHANNELS,
                 "temp", "precip_mm", "eto_mm")
BIN_COLUMNS = ("tree_id", "datetime", "treatment", "field_id", "date", "plot_id", *PROBE_CHANNELS,
               *WEATHER_MEASURES)


def curate_probe_feed(readings: DataFrame, treatment_by_tree: Mapping[str, str] = TREATMENT_BY_TREE,
                      default_treatment: str = DEFAULT_TREATMENT, sentinel: float = -1.0,
                      keep_order_columns: bool = False, drop_invalid: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Valid readings on the half-hour grid with day, treatment and field.

    Drops rows with a missing or ``-1`` channel; NaN passes the filter and becomes null.
    ``date`` is taken from the raw time, before rounding. ``treatment`` comes from the feed
    when it carries one, else from the per-tree rule. ``field_id`` is the last ``_`` part of
    the tree id, as it stands. ``drop_invalid=False`` keeps every row, and ``also`` names
    further columns to keep. ``keep_order_columns`` also keeps the raw time and record id,
    which order readings that round to the same half hour.
    """
    kept = sentinel_filter(readings, PROBE_CHANNELS, sentinel) if drop_invalid else readings
    rule = value_by_rule("tree_id", treatment_by_tree, default_treatment)
    treatment = F.coalesce(integer_text("treatment"), rule) if "treatment" in readings.columns else rule
    cols = [
        F.col("tree_id"),
        to_calendar_date("datetime").alias("date"),
        round_to_step("datetime", HALF_HOUR_SECONDS).alias("datetime"),
        *[nan_to_null(c).alias(c) for c in PROBE_CHANNELS],
        treatment.alias("treatment"),
        last_token("tree_id").alias("field_id"),
    ]
    cols += [F.col(c) for c in also]
    if keep_order_columns:
        rid = F.col("id") if "id" in readings.columns else F.lit(None).cast("long")
        cols += [F.col("datetime").alias("raw_datetime"), rid.alias("id")]
    return kept.select(*cols)


def curate_halfhourly_weather(weather: DataFrame,
                              corrections: Mapping[int, int] = WEATHER_CORRECTIONS) -> DataFrame:
    """Half-hourly weather with parsed times (floored to the second) and known bad records fixed."""
    parsed = weather.withColumn("datetime", parse_mixed_timestamps("datetime"))
    patched = patch_timestamps(parsed, "id", "datetime", corrections)
    return patched.select("datetime", "field_id", *WEATHER_MEASURES)


def with_tree_plots(curated: DataFrame, trees: DataFrame) -> DataFrame:
    """Each reading with its tree's ``plot_id`` (left, exact id match; unknown trees get null).

    The tree list is broadcast once its size is checked: a shuffle join on the tree id would
    put every reading of a high-rate logger in one task.
    """
    return curated.join(broadcast_if_small(trees.select("tree_id", "plot_id")), "tree_id", "left")


def join_halfhourly_weather(readings: DataFrame, weather: DataFrame, bin_seconds: int | None = None) -> DataFrame:
    """Left join curated weather on (half-hour, field), the field text read as an integer.

    A twice-logged weather record joins twice; no match keeps the reading with null weather.

    With ``bin_seconds``, readings and weather meet by field and bin, and the half-hour is compared there. The result keeps both keys, ``_field_key`` and ``_bin``:
    whoever groups by them finds the rows of a bin together and needs no second shuffle of all readings.
    """
    w = weather.withColumnRenamed("datetime", "_wtime").withColumnRenamed("field_id", "_wfield")
    keyed = readings.withColumn("_field_key", integer_of_text("field_id"))
    if bin_seconds is not None:
        w = w.select("*", bin_index("_wtime", bin_seconds).alias("_wbin")).withColumn("_wfield", F.col("_wfield").cast(keyed.schema["_field_key"].dataType))
        keyed = keyed.withColumn("_bin", bin_index("datetime", bin_seconds))
        # the half-hour is no key of the join, or it would deal the rows of a bin to many places
        cond = ((keyed["_bin"] == w["_wbin"]) & (keyed["_field_key"] == w["_wfield"])
                & (keyed["datetime"] >= w["_wtime"]) & (keyed["datetime"] <= w["_wtime"]))
        return keyed.join(w, cond, "left").drop("_wtime", "_wfield", "_wbin")
    # SQL equality written as a null-safe match guarded on the reading side: no not-null filter
    # is inferred for the weather side, so its parsed time is computed once, not twice
    cond = (keyed["datetime"].eqNullSafe(w["_wtime"]) & keyed["_field_key"].eqNullSafe(w["_wfield"])
            & keyed["datetime"].isNotNull() & keyed["_field_key"].isNotNull())
    return keyed.join(w, cond, "left").drop("_wtime", "_wfield", "_field_key")


def daily_rollup(curated: DataFrame, trees: DataFrame, daily_meteo: DataFrame) -> DataFrame:
    """Per tree and day: mean channels and the mean daily weather of the tree's field.

    Every reading of a (tree, day) joins the same weather rows, so the means over the
    joined rows equal the means of the readings and of the weather taken apart. The plan
    therefore aggregates readings per (tree, day) before any join - the join then sees one
    row per tree-day instead of one per reading - and aggregates weather per (day, field).
    """
    means = [F.avg(c).alias(c) for c in PROBE_CHANNELS]
    if CLAIM in curated.columns:  # feeds may state different treatments for one tree-day
        per_day = curated.groupBy("tree_id", "date", "field_id").agg(F.max_by("treatment", CLAIM).alias("treatment"), *means)
    else:
        # treatment and field derive from the tree id: grouping on them keeps a hash aggregate
        per_day = curated.groupBy("tree_id", "date", "treatment", "field_id").agg(*means)
    weather = daily_meteo.groupBy(F.col("date").alias("_wdate"), F.col("field_id").alias("_wfield")).agg(
        F.avg("temp").alias("temp"), F.avg("precip_mm").alias("precip_mm"), F.avg("eto_mm").alias("eto_mm"))
    keyed = per_day.withColumn("_field_key", integer_of_text("field_id"))
    cond = (keyed["date"] == weather["_wdate"]) & (keyed["_field_key"] == weather["_wfield"])
    joined = keyed.join(weather, cond, "left")
    return with_tree_plots(joined, trees).select(*DAILY_COLUMNS)


def subdaily_bins(curated: DataFrame, trees: DataFrame, weather: DataFrame,
                  sample_rate: str = "4h", dense: bool = True, scheme: Mapping[str, AggSpec] | None = None) -> DataFrame:
    """Readings joined to half-hourly weather, resampled per tree into bins, dense by default.

    Means of the channels and weather measures, summed precipitation (0 for empty bins),
    and the last non-null treatment, field, day and plot in (half-hour, raw time, id) order.
    Treatment and field derive from the tree id, so they are constant per tree and grouped on; the plot comes from the one-row-per-tree
    list once the readings are binned; the day derives from the raw time,
    so the last one in time order is the latest. That keeps the aggregation hash-based. Where
    several feeds describe the trees, a bin takes the last treatment stated in it instead.
    ``scheme`` changes how channels and weather measures are aggregated, e.g. ``{"radiation": "max"}``.

    Means and sums over bins that divide a day need no join of all readings with the weather, see :func:`summed_bins`.
    """
    changed = dict(scheme or {})
    if unknown := set(changed) - {*PROBE_CHANNELS, *WEATHER_MEASURES}:
        raise ValueError(f"not a channel or weather measure: {sorted(unknown)}")
    seconds = interval_seconds(sample_rate)
    even = SECONDS_PER_DAY % seconds == 0
    scheme = {"date": "max"}
    scheme.update({c: "mean" for c in (*PROBE_CHANNELS, *WEATHER_MEASURES[:-1])})
    scheme["precipitation"] = "sum"
    scheme.update(changed)
    constant = ("treatment", "field_id")
    order = ["datetime", "raw_datetime", "id"]
    if CLAIM in curated.columns:
        scheme["treatment"], constant, order = "last", constant[1:], [*order, CLAIM]
    elif even and all(scheme[c] in ("mean", "sum") for c in (*PROBE_CHANNELS, *WEATHER_MEASURES)):
        return _with_bin_plots(summed_bins(curated, weather, seconds, scheme, dense), trees)
    origins = None if even else first_midnights(curated, "tree_id", "datetime")
    readings = join_halfhourly_weather(curated, weather, seconds if even else None)
    if even:
        constant = (*constant, "_field_key")
    binned = resample(readings, "tree_id", "datetime", seconds, scheme, order_by=order, dense=dense, constant=constant, origins=origins)
    return _with_bin_plots(binned, trees)


def _with_bin_plots(binned: DataFrame, trees: DataFrame) -> DataFrame:
    # the day tells bins with readings from the empty ones, which have no plot either
    plot = F.when(F.col("date").isNotNull(), F.col("plot_id")).alias("plot_id")
    return with_tree_plots(binned, trees).select(*[plot if c == "plot_id" else c for c in BIN_COLUMNS])


def summed_bins(curated: DataFrame, weather: DataFrame, seconds: int, scheme: Mapping[str, str], dense: bool) -> DataFrame:
    """Readings joined to half-hourly weather and resampled per tree, where ``scheme`` takes means and sums only and bins divide a day.

    Readings are summed per tree and bin before they meet the weather, so bins are shuffled instead of readings. Each bin counts its readings by
    half-hour, which says how much the weather of each half-hour weighs. Readings of a half-hour that was logged several times count as often.
    """
    slots = -(-seconds // HALF_HOUR_SECONDS)  # half-hours that a bin can hold
    half_hour = bin_index("datetime", HALF_HOUR_SECONDS)
    # weather between two half-hours meets no reading
    on_grid = F.col("datetime") == round_to_step("datetime", HALF_HOUR_SECONDS)
    logged = weather.select(F.col("field_id").cast("long").alias("_field_key"), F.when(on_grid, half_hour).alias("_half_hour"),
                            bin_index("datetime", seconds).alias("_bin"), *WEATHER_MEASURES)
    repeated = logged.groupBy("_field_key", "_half_hour").agg(F.count(F.lit(1)).alias("_times")).where("_times > 1")

    readings = (curated.withColumns({"_field_key": integer_of_text("field_id"), "_half_hour": half_hour, "_bin": bin_index("datetime", seconds)})
                .join(broadcast_if_small(materialize(repeated)), ["_field_key", "_half_hour"], "left"))
    key = ["tree_id", "_bin", "treatment", "field_id", "_field_key"]
    slot = F.pmod("_half_hour", F.lit(slots))
    times = F.coalesce("_times", F.lit(1))
    summed = readings.groupBy(*key).agg(
        F.max("date").alias("date"), F.array(*[F.count_if(slot == i) for i in range(slots)]).alias("_seen"), *_weighted(PROBE_CHANNELS, scheme, times))

    seen = F.get("_seen", slot.cast("int"))
    out = summed.join(logged, ["_field_key", "_bin"], "left").groupBy(*key).agg(
        *[F.max(c).alias(c) for c in ("date", *PROBE_CHANNELS)], *_weighted(WEATHER_MEASURES, scheme, F.when(seen > 0, seen)))
    measures = (*PROBE_CHANNELS, *WEATHER_MEASURES)
    if dense:
        out = with_empty_bins(out, "tree_id", ("treatment", "field_id", "date", *measures))
    out = out.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in measures if scheme[c] == "sum"})
    return out.select("tree_id", bin_start(F.col("_bin"), seconds).alias("datetime"), "treatment", "field_id", "date", *measures)


def _weighted(cols: Sequence[str], scheme: Mapping[str, str], weight: Column) -> list[Column]:
    """The sum or mean of each column, whichever ``scheme`` says, with rows counting ``weight`` times."""
    out = []
    for c in cols:
        total = F.sum(F.col(c) * weight)
        out.append((total if scheme[c] == "sum" else F.try_divide(total, F.sum(F.when(F.col(c).isNotNull(), weight)))).alias(c))
    return out


def attach_irrigation(df: DataFrame, irrigation: DataFrame) -> DataFrame:
    """Left join irrigation on (day, plot, treatment, field) compared as integers; 0 when none.

    A key present twice in the export gives two rows. On sub-daily bins the full daily
    amount repeats on each bin of the day.
    """
    irr = irrigation.select(F.col("date").alias("_idate"), F.col("plot_id").alias("_iplot"),
                            F.col("field_id").alias("_ifield"), F.col("treatment").alias("_itreat"), "irr_mm")
    keyed = (df.withColumn("_field_key", integer_of_text("field_id"))
             .withColumn("_treat_key", integer_of_text("treatment").cast("int")))
    cond = ((keyed["date"] == irr["_idate"]) & (keyed["plot_id"] == irr["_iplot"])
            & (keyed["_field_key"] == irr["_ifield"]) & (keyed["_treat_key"] == irr["_itreat"]))
    joined = keyed.join(broadcast_if_small(irr), cond, "left")
    return (joined.withColumn("irr_mm", F.coalesce(F.col("irr_mm"), F.lit(0.0)))
            .select(*df.columns, "irr_mm"))


def daily_labels(tree_swp: DataFrame) -> DataFrame:
    """Labels reduced to (day, tree, value, treatment text), exact repeats removed."""
    return tree_swp.select(to_calendar_date("date").alias("date"), "tree_id", LABEL,
                           integer_text("treatment").alias("treatment")).distinct()


def irrigation_totals(irrigation: DataFrame) -> DataFrame:
    """Irrigation with the gifts of one day, plot, treatment and field summed, so that a day joins one row."""
    return irrigation.groupBy("date", "plot_id", "field_id", "treatment").agg(F.sum(F.coalesce("irr_mm", F.lit(0.0))).alias("irr_mm"))


def noon_labels(tree_swp: DataFrame) -> DataFrame:
    """Daily labels stamped at 12:00 of their day, to match the bin starting at noon."""
    return daily_labels(tree_swp).withColumn("datetime", anchor_at("date", 12)).drop("date")


def daily_features(rollup: DataFrame, irrigation: DataFrame, tree_swp: DataFrame,
                   masked_flag: str | None = None) -> DataFrame:
    """Daily rows with irrigation and the label; labels below the floor are nulled, rows kept."""
    with_irr = attach_irrigation(rollup, irrigation)
    labelled = with_irr.join(daily_labels(tree_swp), ["date", "tree_id", "treatment"], "left")
    cols = [*DAILY_COLUMNS, "irr_mm", LABEL]
    return mask_below(labelled.select(*cols), LABEL, LABEL_FLOOR, masked_flag)


def subdaily_features(bins: DataFrame, irrigation: DataFrame, tree_swp: DataFrame,
                      masked_flag: str | None = None) -> DataFrame:
    """Bins with the day's irrigation and noon labels; bins without weather are removed."""
    with_irr = attach_irrigation(bins, irrigation)
    labelled = with_irr.join(broadcast_if_small(noon_labels(tree_swp)), ["datetime", "tree_id", "treatment"], "left")
    kept = drop_null_rows(labelled.select(*BIN_COLUMNS, "irr_mm", LABEL), ["avg_temp", "avg_humidity"])
    return mask_below(kept, LABEL, LABEL_FLOOR, masked_flag)


def prepare(features: DataFrame, time_col: str = "date", window_size: str = "120h",
            hourly: bool = False, stored: bool = False) -> DataFrame:
    """Trim to ``[first label - window, last label]`` (global bounds), add calendar columns and the series id.

    The features are written first, unless they are ``stored`` already: they feed both the bounds and the kept rows.
    """
    trimmed = trim_to_label_span(features if stored else store(features), time_col, LABEL, interval_seconds(window_size))
    parts = calendar_parts(time_col, ("month", "year", "hour") if hourly else ("month", "year"))
    out = trimmed.withColumns(parts)
    return out.withColumn(SERIES, composite_key(["tree_id", "year"]))


def training_set(prepared: DataFrame, time_col: str = "date", cutoff: str = "2010-07",
                 scaled: Sequence[str] = DAILY_SCALED, encoded: Sequence[str] = ENCODED,
                 held_out_field: str | None = None) -> TrainingSet:
    """Time index, first-appearance codes, split, min-max scaling.

    By default the split is by time (train up to ``cutoff``, later rows in both val and test
    with half-month label masks). With ``held_out_field`` the split is by field instead: the
    other fields train, the held-out field's series are halved into val and test.
    """
    # written after the time index: it feeds the dictionary fit, the codes and the split
    indexed = store(time_index(prepared, SERIES, [time_col, LABEL, "irr_mm"]))
    if held_out_field is not None:
        # codes are taken before the split in both modes; series ids stay text for the hold-out order
        splits, scaler = holdout_split_and_scale(indexed, SERIES, "field_id", held_out_field, scaled)
        coded, dictionary = encode(splits, encoded, ["tree_id", time_col])
        return TrainingSet(coded, scaler, dictionary, SERIES, time_col)
    coded, dictionary = encode(indexed, encoded, ["tree_id", time_col])
    splits, scaler = split_and_scale(coded, time_col, LABEL, cutoff, scaled, stored=True)
    return TrainingSet(splits, scaler, dictionary, SERIES, time_col)


def curated_feeds(tables: Mapping[str, DataFrame], extra_feeds: Sequence[DataFrame] = (),
                  keep_order_columns: bool = False) -> DataFrame:
    """The database feed plus any probe exports (e.g. read with ``sources.read_csv_layouts``),
    appended by column name.

    Exports come without invalid readings marked, so all their rows stay. With exports, the rows carry how far their
    treatment counts where feeds disagree: the database feed's first, then that of the export's highest ``line``.
    """
    out = curate_probe_feed(tables["vol_water_content"], keep_order_columns=keep_order_columns)
    if extra_feeds:
        out = out.withColumn(CLAIM, F.lit(2**62))
    for feed in extra_feeds:
        line = F.coalesce(F.col("line").cast("long"), F.lit(-1)) if "line" in feed.columns else F.lit(-1).cast("long")
        curated = curate_probe_feed(feed.withColumn(CLAIM, line), keep_order_columns=keep_order_columns, drop_invalid=False, also=(CLAIM,))
        out = out.unionByName(curated)
    return out


def near_labels(feed: DataFrame, tree_swp: DataFrame, window_size: str) -> DataFrame:
    """The readings that the trim to the labelled span can keep, with a day to spare on either side.

    The label table is small and its usable dates enclose those that survive the joins, so its two bounds can be applied to the
    source, where they reach the scan as pushed filters.
    """
    usable = tree_swp.where(F.col(LABEL) >= LABEL_FLOOR).agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
    if usable.a is None:
        return feed
    spare = timedelta(days=1)
    first = usable.a - timedelta(seconds=interval_seconds(window_size)) - 2 * spare
    return feed.where(F.col("datetime").between(F.lit(first).cast("timestamp_ntz"), F.lit(usable.b + 2 * spare).cast("timestamp_ntz")))


def check_irrigation_keys(df: DataFrame, time_col: str, strict: bool) -> None:
    """Strict mode: fail when a (tree, time, treatment) key repeats after the irrigation join."""
    if strict:
        enforce_empty(duplicate_keys(df, ["tree_id", time_col, "treatment"]),
                      "repeated (tree, time, treatment) keys after the irrigation join")


def daily_pipeline(tables: Mapping[str, DataFrame], cutoff: str = "2010-07", window_size: str = "120h",
                   held_out_field: str | None = None, extra_feeds: Sequence[DataFrame] = (),
                   fill_missing: Mapping[str, object] | None = None, strict: bool = False,
                   scaled: Sequence[str] = DAILY_SCALED, encoded: Sequence[str] = ENCODED) -> TrainingSet:
    """Sub-daily probes rolled up per tree and day with daily weather, irrigation and labels.

    ``fill_missing`` fills nulls of the prepared table per column before encoding;
    ``strict`` fails the run when a tree-day key repeats after the irrigation join;
    ``scaled`` and ``encoded`` name the columns to scale and to code.
    """
    tables = {**tables, "vol_water_content": near_labels(tables["vol_water_content"], tables["tree_swp"], window_size)}
    extra_feeds = [near_labels(feed, tables["tree_swp"], window_size) for feed in extra_feeds]
    curated = curated_feeds(tables, extra_feeds)
    rollup = daily_rollup(curated, tables["trees"], tables["daily_meteo"])
    check_irrigation_keys(attach_irrigation(rollup, tables["irrigation"]), "date", strict)
    features = daily_features(rollup, tables["irrigation"], tables["tree_swp"])
    prepared = prepare(features, "date", window_size)
    if fill_missing:
        prepared = fill_constants(prepared, fill_missing)
    return training_set(prepared, "date", cutoff, scaled, encoded, held_out_field)


def coverage_report(curated: DataFrame, step_seconds: int = HALF_HOUR_SECONDS) -> DataFrame:
    """Per tree: first and last grid slot with a reading, slots covered, slots expected between
    them, and the longest run of empty slots. Readings are reduced to distinct (tree, slot)
    pairs first, so a high-rate logger weighs no more than any other tree."""
    step = step_seconds * 1000000
    slots = curated.select("tree_id", bin_index("datetime", step_seconds).alias("slot")).distinct()
    w = Window.partitionBy("tree_id").orderBy("slot")
    gaps = slots.withColumn("gap", F.col("slot") - F.lag("slot").over(w) - 1)
    return gaps.groupBy("tree_id").agg(
        F.min("slot").alias("_first"), F.max("slot").alias("_last"), F.count(F.lit(1)).alias("slots_covered"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_slots"),
    ).select(
        "tree_id",
        from_epoch_micros(F.col("_first") * F.lit(step)).alias("first_slot"),
        from_epoch_micros(F.col("_last") * F.lit(step)).alias("last_slot"),
        "slots_covered",
        (F.col("_last") - F.col("_first") + 1).alias("slots_expected"),
        "longest_gap_slots",
    )


def subdaily_pipeline(tables: Mapping[str, DataFrame], cutoff: str = "2010-07", sample_rate: str = "4h",
                      window_size: str = "120h", extra_feeds: Sequence[DataFrame] = (),
                      fill_missing: Mapping[str, object] | None = None, strict: bool = False,
                      held_out_field: str | None = None, scheme: Mapping[str, AggSpec] | None = None,
                      scaled: Sequence[str] = SUBDAILY_SCALED, encoded: Sequence[str] = ENCODED) -> TrainingSet:
    """Probes and half-hourly weather resampled per tree, with irrigation and noon labels.

    ``scheme`` changes how columns are aggregated in a bin; ``scaled`` and ``encoded`` name the columns to scale and to code.
    """
    if SECONDS_PER_DAY % interval_seconds(sample_rate) == 0:  # else bins are counted from a tree's first reading, which must stay
        tables = {**tables, "vol_water_content": near_labels(tables["vol_water_content"], tables["tree_swp"], window_size)}
        extra_feeds = [near_labels(feed, tables["tree_swp"], window_size) for feed in extra_feeds]
    curated = curated_feeds(tables, extra_feeds, keep_order_columns=True)
    weather = curate_halfhourly_weather(tables["halfhourly_meteo"])
    # empty bins have no weather and would be dropped with the features
    bins = subdaily_bins(curated, tables["trees"], weather, sample_rate, dense=False, scheme=scheme)
    check_irrigation_keys(attach_irrigation(bins, tables["irrigation"]), "datetime", strict)
    features = subdaily_features(bins, tables["irrigation"], tables["tree_swp"])
    prepared = prepare(features, "datetime", window_size, hourly=True)
    if fill_missing:
        prepared = fill_constants(prepared, fill_missing)
    return training_set(prepared, "datetime", cutoff, scaled, encoded, held_out_field)


def prediction_set(tables: Mapping[str, DataFrame], scaler: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every tree-day, labelled or not, with the codes and ranges that a training set was fitted with.

    A series or treatment that training never saw has no code (null). Values beyond the training range go beyond -1 and 1.
    """
    rollup = daily_rollup(curate_probe_feed(tables["vol_water_content"]), tables["trees"], tables["daily_meteo"])
    days = attach_irrigation(rollup, irrigation_totals(tables["irrigation"])).withColumns(calendar_parts("date", ("month", "year")))
    # the index may have to wait for codes: series without one still count their own rows
    indexed = time_index(days.withColumn(SERIES, composite_key(["tree_id", "year"])), SERIES, ["date"])
    scaled = [c for c in DAILY_SCALED if c != LABEL]
    return apply_minmax(apply_ordinal(indexed, dictionary, ENCODED), scaler, scaled)


SEQUENCE_MEASURES = (*PROBE_CHANNELS, "avg_temp", "dew_point_kpa", "wind_speed", "radiation", "precipitation", "irr_mm")


def label_sequences(tables: Mapping[str, DataFrame], cutoff: str = "2010-07", steps: int = 30, sample_rate: str = "4h") -> tuple[DataFrame, DataFrame]:
    """Each usable label with the bins that its tree went through before it, as one list per measure, and the fitted scaler.

    The lists hold ``steps`` values, oldest first; the label's own bin isn't among them, and a bin without readings or weather is null.
    Labels up to ``cutoff`` train; later ones are val on days 1-14 of their month and test on the others. Every label looks for its bins by tree and
    time, so the join sees ``steps`` rows a label and one row a bin, however dense the readings are.
    """
    seconds = interval_seconds(sample_rate)
    feed = near_labels(tables["vol_water_content"], tables["tree_swp"], f"{steps * seconds // 3600}h")
    bins = subdaily_bins(curate_probe_feed(feed, keep_order_columns=True), tables["trees"], curate_halfhourly_weather(tables["halfhourly_meteo"]), sample_rate, dense=False)
    kept = store(drop_null_rows(attach_irrigation(bins, irrigation_totals(tables["irrigation"])), ["avg_temp", "avg_humidity"]))
    usable = noon_labels(tables["tree_swp"]).where((F.col(LABEL) >= LABEL_FLOOR) & ~F.isnan(LABEL))
    labels = kept.select("tree_id", "datetime", "treatment").join(broadcast_if_small(usable), ["tree_id", "datetime", "treatment"]).distinct()

    key = ["tree_id", "datetime", "treatment", LABEL]
    ago = labels.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    at = F.expr(f"timestampadd(SECOND, (_step - {steps}) * {seconds}, datetime)")
    past = kept.select(F.col("tree_id"), F.col("datetime").alias("_at"), *[nan_to_null(c).alias(c) for c in SEQUENCE_MEASURES])
    rows = ago.withColumn("_at", at).join(past, ["tree_id", "_at"], "left").groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("_step", *SEQUENCE_MEASURES))).alias("_past"))
    late = F.when(F.dayofmonth("datetime") <= 14, "val").otherwise("test")
    split = F.when(F.col("datetime") <= cutoff_instant(cutoff), "train").otherwise(late)
    rows = store(rows.select(split.alias("split"), *key, *[F.col("_past")[c].alias(c) for c in SEQUENCE_MEASURES]))
    scaler = fit_minmax(rows.where("split = 'train'"), [LABEL], SEQUENCE_MEASURES)
    return apply_minmax(rows, scaler, [LABEL], SEQUENCE_MEASURES), scaler


READING = ("tree_id", "datetime", "treatment", *PROBE_CHANNELS)


def database_readings(readings: DataFrame) -> DataFrame:
    """The probe database feed as it was received, with the treatment of each tree."""
    treatment = value_by_rule("tree_id", TREATMENT_BY_TREE, DEFAULT_TREATMENT).cast("int")
    return readings.withColumn("treatment", treatment).select("id", *READING)


def import_readings(held: DataFrame, export: DataFrame) -> DataFrame:
    """``held`` and the readings of ``export`` that it doesn't hold yet, each once, with ids after the highest one.

    Readings are equal if tree, time, treatment and all channels are, null and NaN included. Rows that are held already stay as they are, repeats too.
    """
    new = materialize(export.select(*READING).subtract(held.select(*READING)))
    highest = F.lit(held.agg(F.max("id")).first()[0] or 0)
    numbered = rank_in_order(new.withColumn("_all", F.lit(0)), ["_all"], READING, "_n")
    return held.unionByName(numbered.select((highest + 1 + F.col("_n")).alias("id"), *READING))
