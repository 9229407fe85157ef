"""Jobs over the sub-daily (orange orchard) tables. Each takes ``(spark, root)``, where
``root`` holds the source tables as Parquet, and returns a lazy DataFrame."""

from __future__ import annotations

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from groveprep.functions.keys import date_text, integer_text, last_token, value_by_rule
from groveprep.functions.timestamps import (
    anchor_at,
    calendar_parts,
    parse_mixed_timestamps,
    round_to_step,
    to_calendar_date,
)
from groveprep.operators import clean, ml, quality, temporal
from groveprep.plans import fusion, reports
from groveprep.plans.merged import FLAGGED, TO_DEPTH_NAMES
from groveprep.plans.common import TrainingSet
from groveprep.runtime import checkpoint_root, materialize
from groveprep.sources.files import SPLITS, read_fitted, write_dataset, write_fitted
from groveprep.sources.published import publish, published
from groveprep.sources.tables import PROBE_CHANNELS, read_table, read_tables

DAILY_CUTOFF = "2010-07"
OUTLIER_LOG = "reports/label_outliers/versions"
log = logging.getLogger(__name__)


def curated_tables_root(spark: SparkSession, root: str) -> str:
    """Where the tables curated from ``root`` are written: a folder of their own under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/groveprep/tables/{sha256(root.encode()).hexdigest()[:16]}"


def _t(spark, root, name):
    return read_table(spark, root, name)


# -- ingest -------------------------------------------------------------------------------

def probe_feed_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Curate the probe feed and write it as a table (replaced on rerun); return the table."""
    curated = fusion.curate_probe_feed(_t(spark, root, "vol_water_content"))
    path = f"{out_root or curated_tables_root(spark, root)}/probe_readings"
    curated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def halfhourly_weather_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Curate half-hourly weather and write it as a table (replaced on rerun); return the table."""
    curated = fusion.curate_halfhourly_weather(_t(spark, root, "halfhourly_meteo"))
    path = f"{out_root or curated_tables_root(spark, root)}/halfhourly_weather"
    curated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sentinel_filter(spark: SparkSession, root: str) -> DataFrame:
    """Probe readings whose four channels are all present and none is the invalid marker -1 (NaN passes)."""
    return clean.sentinel_filter(_t(spark, root, "vol_water_content"), PROBE_CHANNELS)


def round_half_hour(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's raw time next to its nearest half hour, exact quarter-hour ties to the even half hour."""
    v = _t(spark, root, "vol_water_content")
    return v.select("id", "datetime", round_to_step("datetime", fusion.HALF_HOUR_SECONDS).alias("rounded"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Month, year, hour and day of month of each reading's raw time, without zone conversion."""
    v = _t(spark, root, "vol_water_content")
    parts = calendar_parts("datetime", ("month", "year", "hour", "day"))
    return v.select("id", *[c.alias(n) for n, c in parts.items()])


def treatment_by_tree_rule(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation treatment of each database-feed tree from the per-tree rule (the listed tree is 1, others 3)."""
    trees = _t(spark, root, "vol_water_content").select("tree_id").distinct()
    return trees.select("tree_id", value_by_rule("tree_id", fusion.TREATMENT_BY_TREE,
                                                 fusion.DEFAULT_TREATMENT).alias("treatment"))


def last_token_field(spark: SparkSession, root: str) -> DataFrame:
    """Field of each tree: the text after the last underscore of its id, white space kept."""
    trees = _t(spark, root, "vol_water_content").select("tree_id").distinct()
    return trees.select("tree_id", last_token("tree_id").alias("field_id"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count per column of the raw probe feed, to see how complete each channel is."""
    return quality.null_counts(_t(spark, root, "vol_water_content"))


def parse_mixed_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather timestamp text parsed from any of the accepted layouts, floored to the second."""
    w = _t(spark, root, "halfhourly_meteo")
    return w.select("id", "datetime", parse_mixed_timestamps("datetime").alias("parsed"))


def patch_known_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Parsed weather times with the known bad records moved by their correction."""
    w = _t(spark, root, "halfhourly_meteo").select("id", parse_mixed_timestamps("datetime").alias("datetime"))
    return clean.patch_timestamps(w, "id", "datetime", fusion.WEATHER_CORRECTIONS)


def drop_incomplete_weather(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly weather records that carry both temperature and humidity."""
    w = _t(spark, root, "halfhourly_meteo")
    return clean.drop_null_rows(w, ["avg_temp", "avg_humidity"]).select(
        "id", "field_id", "datetime", "avg_temp", "avg_humidity")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather reduced to the columns the daily join needs, in a fixed order."""
    return clean.project(_t(spark, root, "daily_meteo"), ["date", "field_id", "temp", "precip_mm", "eto_mm"])


def between_dates(spark: SparkSession, root: str, lo: str = "2010-01-01", hi: str = "2010-03-31") -> DataFrame:
    """Daily weather rows in a date range, both ends included."""
    d = _t(spark, root, "daily_meteo")
    return clean.between(d, "date", F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Irrigation keys written as canonical text (plain integers, ISO dates) so they match keys built elsewhere."""
    irr = _t(spark, root, "irrigation")
    return irr.select(date_text("date").alias("date"), integer_text("plot_id").alias("plot_id"),
                      integer_text("field_id").alias("field_id"), integer_text("treatment").alias("treatment"),
                      "irr_mm")


def to_calendar_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Label timestamps truncated to their calendar day."""
    s = _t(spark, root, "tree_swp")
    return s.select(to_calendar_date("date").alias("date"), "tree_id", "avg_swp", "treatment")


def anchor_at_noon(spark: SparkSession, root: str) -> DataFrame:
    """Each label stamped at noon of its day, the time of the sub-daily bin it belongs to."""
    s = _t(spark, root, "tree_swp")
    return s.select("tree_id", "treatment", "avg_swp", anchor_at("date", 12).alias("datetime"))


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels reduced to calendar days with exact repeats removed; differing values on a day both stay."""
    s = _t(spark, root, "tree_swp")
    return clean.distinct_rows(s.select(to_calendar_date("date").alias("date"), "tree_id", "avg_swp", "treatment"))


def mask_label_outliers(spark: SparkSession, root: str, counted: Observation | None = None, out_root: str | None = None) -> DataFrame:
    """Labels below the floor nulled (rows kept), and a report of how many they are.

    The number is logged and saved as ``labels_masked`` (:func:`masked_label_report` reads it). With ``counted``, it is instead left to the caller as a metric of
    that name, filled when the result is first computed.
    """
    s = _t(spark, root, "tree_swp").select("date", "tree_id", "treatment", "avg_swp")
    masked = clean.mask_below(s, "avg_swp", fusion.LABEL_FLOOR, flag="_masked")
    total = F.coalesce(F.sum("_masked"), F.lit(0)).cast("long").alias("labels_masked")
    if counted is not None:
        return masked.observe(counted, total).drop("_masked")
    masked = materialize(masked)
    report = masked.agg(total, F.count(F.lit(1)).alias("labels"))
    publish(datasets_root(spark, out_root), OUTLIER_LOG, {"report": (report, "reports/label_outliers/{version}.json")})
    found = masked_label_report(spark, out_root)
    log.info("%d of %d labels are below %s and were masked", found["labels_masked"], found["labels"], fusion.LABEL_FLOOR)
    return masked.drop("_masked")


def masked_label_report(spark: SparkSession, out_root: str | None = None) -> dict[str, int]:
    """The numbers of masked and of all labels, as last reported."""
    path = published(spark, datasets_root(spark, out_root), OUTLIER_LOG)["report"]
    return spark.read.schema("labels_masked long, labels long").json(path).first().asDict()


# -- alignment ------------------------------------------------------------------------------

def tree_attributes_join(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with the plot of their tree; unknown trees keep their readings with a null plot."""
    curated = fusion.curate_probe_feed(_t(spark, root, "vol_water_content"))
    return fusion.with_tree_plots(curated, _t(spark, root, "trees")).select(*curated.columns, "plot_id")


def subdaily_weather_join(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with the half-hourly weather of their field and half hour."""
    curated = fusion.curate_probe_feed(_t(spark, root, "vol_water_content"))
    weather = fusion.curate_halfhourly_weather(_t(spark, root, "halfhourly_meteo"))
    return fusion.join_halfhourly_weather(curated, weather).select(
        "tree_id", "datetime", "avg_temp", "avg_humidity", "precipitation")


def _rollup(spark, root) -> DataFrame:
    t = read_tables(spark, root, ["vol_water_content", "trees", "daily_meteo"])
    return fusion.daily_rollup(fusion.curate_probe_feed(t["vol_water_content"]), t["trees"], t["daily_meteo"])


def fusion_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per tree and day: mean probe channels and mean daily weather of the tree's field."""
    return _rollup(spark, root)


def _daily_features(spark, root, masked_flag=None) -> DataFrame:
    return fusion.daily_features(_rollup(spark, root), _t(spark, root, "irrigation"),
                                 _t(spark, root, "tree_swp"), masked_flag)


def fusion_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily tree rows with the day's irrigation (0 when none) and the label, implausible labels masked."""
    return _daily_features(spark, root)


def irrigation_key_check(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """(tree, day, treatment) keys repeated after the irrigation join; strict mode fails on any."""
    joined = fusion.attach_irrigation(_rollup(spark, root), _t(spark, root, "irrigation"))
    report = quality.duplicate_keys(joined, ["tree_id", "date", "treatment"])
    return quality.enforce_empty(report, "repeated keys after the irrigation join") if strict else report


def label_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last day that carries a usable label."""
    return temporal.label_span(_daily_features(spark, root), "date", fusion.LABEL)


def label_span_trim(spark: SparkSession, root: str) -> DataFrame:
    """Daily features from the look-back before the first label to the last label, with month and year."""
    features = materialize(_daily_features(spark, root))
    trimmed = temporal.trim_to_label_span(features, "date", fusion.LABEL, 120 * 3600)
    return trimmed.withColumns(calendar_parts("date", ("month", "year")))


def _prepared(spark, root) -> DataFrame:
    return fusion.prepare(_daily_features(spark, root), "date", "120h")


def time_index(spark: SparkSession, root: str) -> DataFrame:
    """Position of each row in its tree-year series, counting rows, not elapsed days."""
    indexed = ml.time_index(_prepared(spark, root), fusion.SERIES, ["date", "avg_swp", "irr_mm"])
    return indexed.select("tree_id", "date", fusion.SERIES, "time_idx")


def ordinal_encode_categories(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fit first-appearance codes, save the dictionary as JSON and return it as stored."""
    dictionary = ml.fit_ordinal(_prepared(spark, root), fusion.ENCODED, ["tree_id", "date"])
    return write_fitted(dictionary, datasets_root(spark, out_root), "daily_categories", "dictionary")


def _split(spark, root, cutoff) -> DataFrame:
    return ml.time_split(_prepared(spark, root), "date", cutoff)


def time_split_assign(spark: SparkSession, root: str, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Rows up to the cutoff as train; later rows as both val and test."""
    return _split(spark, root, cutoff).select("tree_id", "date", "avg_swp", "split")


def _masked(spark, root, cutoff) -> DataFrame:
    return ml.half_month_label_mask(_split(spark, root, cutoff), "date", fusion.LABEL)


def half_month_label_mask(spark: SparkSession, root: str, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Split rows with val labels kept on days 1-14 and test labels on days 15-31."""
    return _masked(spark, root, cutoff).select("tree_id", "date", "avg_swp", "split")


def minmax_fit(spark: SparkSession, root: str, out_root: str | None = None, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Fit the scaler on train rows, save it as JSON and return it as stored."""
    train = _split(spark, root, cutoff).where(F.col("split") == "train")
    return write_fitted(ml.fit_minmax(train, fusion.DAILY_SCALED), datasets_root(spark, out_root), "daily_ranges", "scaler")


def minmax_apply(spark: SparkSession, root: str, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Every split scaled to [-1, 1] by the training range, without clipping."""
    split = _split(spark, root, cutoff)
    scaler = ml.fit_minmax(split.where(F.col("split") == "train"), fusion.DAILY_SCALED)
    masked = ml.half_month_label_mask(split, "date", fusion.LABEL)
    scaled = ml.apply_minmax(masked, scaler, fusion.DAILY_SCALED)
    return scaled.select("tree_id", "date", "split", *PROBE_CHANNELS, "temp", "avg_swp", "precip_mm",
                         "eto_mm", "irr_mm")


def holdout_field_split(spark: SparkSession, root: str, held_out: str = "0") -> DataFrame:
    """Series of the held-out field halved into val and test in a seeded order; other fields train."""
    return ml.holdout_split(_prepared(spark, root), fusion.SERIES, "field_id", held_out)


def series_sort(spark: SparkSession, root: str, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Position of val and test rows in (series, day) order, as the saved files are ordered."""
    masked = _masked(spark, root, cutoff).select("split", fusion.SERIES, "date")
    return ml.series_positions(masked, "split", fusion.SERIES, "date")


def harmonize_schema(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed daily rows renamed to the depth dataset's column names, with missing-moisture flags."""
    trimmed = label_span_trim(spark, root)
    return ml.harmonize_schema(trimmed, TO_DEPTH_NAMES, FLAGGED)


def run_counts(spark: SparkSession, root: str, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Rows per split (val and test hold the same rows, so the total counts them twice) and masked labels."""
    flagged = materialize(_daily_features(spark, root, masked_flag="_masked"))
    split = ml.time_split(fusion.prepare(flagged, stored=True), "date", cutoff)
    row = split.agg(*[F.count_if(F.col("split") == s).alias(f"rows_{s}") for s in SPLITS],
                                   F.count(F.lit(1)).alias("rows_total"))
    n_masked = flagged.agg(F.coalesce(F.sum("_masked"), F.lit(0)).cast("long")).scalar()
    out = row.withColumn("labels_masked", n_masked)
    names = [f"rows_{s}" for s in SPLITS] + ["rows_total", "labels_masked"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return out.selectExpr(f"stack({len(names)}, {stack}) as (metric, value)")


# -- sub-daily ------------------------------------------------------------------------------

def _bins(spark, root) -> DataFrame:
    t = read_tables(spark, root, ["vol_water_content", "trees", "halfhourly_meteo"])
    curated = fusion.curate_probe_feed(t["vol_water_content"], keep_order_columns=True)
    weather = fusion.curate_halfhourly_weather(t["halfhourly_meteo"])
    return fusion.subdaily_bins(curated, t["trees"], weather, "4h")


def fusion_subdaily_bins(spark: SparkSession, root: str) -> DataFrame:
    """Readings with half-hourly weather resampled per tree into dense 4-hour bins."""
    return _bins(spark, root)


def fusion_subdaily_features(spark: SparkSession, root: str) -> DataFrame:
    """4-hour bins with the day's irrigation and noon labels; bins without weather removed."""
    return fusion.subdaily_features(_bins(spark, root), _t(spark, root, "irrigation"), _t(spark, root, "tree_swp"))


# -- training sets --------------------------------------------------------------------------

def daily_training(spark: SparkSession, root: str) -> TrainingSet:
    """The daily training set with its fitted scaler and dictionary."""
    return fusion.daily_pipeline(read_tables(spark, root, fusion_tables()), DAILY_CUTOFF)


def fusion_tables():
    """Source tables read by the sub-daily jobs."""
    return ["vol_water_content", "trees", "daily_meteo", "halfhourly_meteo", "irrigation", "tree_swp"]


def fusion_daily_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Train, val and test rows of the daily job, encoded and scaled."""
    return daily_training(spark, root).splits


def fusion_subdaily_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Train, val and test rows of the 4-hour job, encoded and scaled."""
    return fusion.subdaily_pipeline(read_tables(spark, root, fusion_tables()), DAILY_CUTOFF).splits


def write_training_set(ts: TrainingSet, out_root: str, name: str) -> DataFrame:
    """Write splits, scaler and dictionary; return one row per artifact with the row count read back."""
    spark = ts.splits.sparkSession
    paths = ts.save(out_root, name)
    counts = None
    for artifact in (*SPLITS, "scaler", "dictionary"):
        reader = spark.read.parquet if artifact in SPLITS else spark.read.json
        c = reader(paths[artifact]).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(artifact).alias("artifact"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def training_set_write(spark: SparkSession, root: str, out_root: str | None = None,
                       name: str = "fusion_daily") -> DataFrame:
    """Write the daily training set (splits, scaler, dictionary) and report the rows stored per artifact."""
    return write_training_set(daily_training(spark, root), datasets_root(spark, out_root), name)


def datasets_root(spark: SparkSession, out_root: str | None = None) -> str:
    """Where datasets and their fitted state are saved unless a folder is given."""
    return out_root or f"{checkpoint_root(spark)}/groveprep/datasets"


def fusion_daily_holdout_training_set(spark: SparkSession, root: str, held_out: str = "0") -> DataFrame:
    """The daily training set split by held-out field instead of by time."""
    tables = read_tables(spark, root, fusion_tables())
    return fusion.daily_pipeline(tables, DAILY_CUTOFF, held_out_field=held_out).splits


def probe_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tree: half-hour slots covered by valid readings, slots expected, longest gap."""
    return fusion.coverage_report(fusion.curate_probe_feed(_t(spark, root, "vol_water_content")))


def fusion_feeds_training_set(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The daily training set from the database feed and the probe exports together; saved with its scaler and dictionary."""
    tables = read_tables(spark, root, fusion_tables())
    ts = fusion.daily_pipeline(tables, DAILY_CUTOFF, extra_feeds=[_t(spark, root, "probe_export")])
    ts.save(datasets_root(spark, out_root), "fusion_feeds")
    return ts.splits


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct label, the rows it stands for, and whether the daily job can use it or why not."""
    curated = fusion.curate_probe_feed(_t(spark, root, "vol_water_content"))
    return reports.label_fates(_t(spark, root, "tree_swp"), curated)


def probe_feeds_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The probe database feed against the exports, tree by tree."""
    return reports.feeds_agreement(_t(spark, root, "vol_water_content"), _t(spark, root, "probe_export"))


def plot_water_supply(spark: SparkSession, root: str) -> DataFrame:
    """Monthly irrigation and rain of each plot and treatment against the evaporative demand of its field."""
    return reports.water_supply(_t(spark, root, "irrigation"), _t(spark, root, "daily_meteo"))


def fusion_label_sequences(spark: SparkSession, root: str, out_root: str | None = None, cutoff: str = DAILY_CUTOFF) -> DataFrame:
    """Each usable label with the 30 four-hour steps before it, split and scaled; saved with the scaler."""
    rows, scaler = fusion.label_sequences(read_tables(spark, root, fusion_tables()), cutoff)
    write_dataset(rows, scaler, None, datasets_root(spark, out_root), "fusion_sequences", sort_by=["tree_id", "datetime"])
    return rows


def fusion_daily_prediction_set(spark: SparkSession, root: str, out_root: str | None = None, trained: str | None = None) -> DataFrame:
    """Every tree-day prepared for a model, with the scaler and codes saved by the training job; written and returned.

    ``trained`` names the saved daily training set that the model has learned from. Without it, the training job runs first and saves one.
    """
    datasets = datasets_root(spark, out_root)
    if trained is None:
        trained = "fusion_daily"
        daily_training(spark, root).save(datasets, trained)
    scaler, dictionary = read_fitted(spark, datasets, trained)
    days = fusion.prediction_set(read_tables(spark, root, fusion_tables()), scaler, dictionary)
    paths = publish(datasets, "processed/daily_prediction/versions", {"days": (days, "processed/daily_prediction/{version}/days.parquet")})
    return spark.read.parquet(paths["days"])


def probe_exports_import(spark: SparkSession, root: str, out_root: str | None = None, export: DataFrame | None = None) -> DataFrame:
    """The readings of the probe database after the exports were taken into it, written as a table of which earlier versions stay readable.

    The first import starts from the database feed, each later one from the table of the one before. ``export`` is a delivery; by default, all
    exports beside the feed. Readings that are there already are not added again.
    """
    tables, log_folder = out_root or curated_tables_root(spark, root), "merged_readings/versions"
    earlier = published(spark, tables, log_folder)
    held = spark.read.parquet(earlier["readings"]) if earlier else fusion.database_readings(_t(spark, root, "vol_water_content"))
    merged = fusion.import_readings(held, _t(spark, root, "probe_export") if export is None else export)
    return spark.read.parquet(publish(tables, log_folder, {"readings": (merged, "merged_readings/{version}.parquet")})["readings"])
