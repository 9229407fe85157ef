"""Reports on the source tables: which labels can be used, how two probe feeds agree, how much water plots got."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.functions.keys import integer_of_text
from groveprep.functions.timestamps import to_calendar_date
from groveprep.operators.clean import nan_to_null
from groveprep.plans.fusion import LABEL, LABEL_FLOOR, curate_probe_feed
from groveprep.sources.tables import PROBE_CHANNELS

# Readings whose half-hours one task sums up at a time, at about 500 bytes each.
READINGS_PER_TASK = 500_000


def label_fates(tree_swp: DataFrame, curated: DataFrame, floor: float = LABEL_FLOOR) -> DataFrame:
    """Each distinct label with the number of rows it stands for and why the daily training set can or can't use it.

    The first that holds: ``no_value``, ``outlier`` (below ``floor``), ``no_readings`` (the tree has none on that day),
    ``other_treatment`` (the tree is under another one), else ``used``. Readings are reduced to tree-days before they meet the labels.
    """
    labels = (tree_swp.groupBy(to_calendar_date("date").alias("date"), "tree_id", "treatment", LABEL)
              .agg(F.count(F.lit(1)).alias("n_rows")))
    days = curated.groupBy("tree_id", "date").agg(F.max("treatment").cast("int").alias("_treatment"), F.lit(True).alias("_read"))
    fate = (F.when(F.col(LABEL).isNull() | F.isnan(LABEL), "no_value").when(F.col(LABEL) < floor, "outlier")
            .when(F.col("_read").isNull(), "no_readings").when(~F.col("treatment").eqNullSafe(F.col("_treatment")), "other_treatment")
            .otherwise("used"))
    return labels.join(days, ["tree_id", "date"], "left").select("date", "tree_id", "treatment", LABEL, "n_rows", fate.alias("fate"))


def feeds_agreement(readings: DataFrame, export: DataFrame) -> DataFrame:
    """Per tree: how many readings the database feed and the exports hold, how many half-hours they share, how far their means differ there, and
    on how many shared days an export states another treatment.

    Both feeds are appended and reduced to one row per tree and half-hour in the same aggregation, so that a
    half-hour of either feed alone needs no outer join. Few readings share a half-hour, so sums in the tasks that read them would save nothing and
    fill their memory. The readings are brought together first, in as many tasks as their number asks for.
    """
    tasks = (readings.count() + export.count()) // READINGS_PER_TASK + 1
    both = (curate_probe_feed(readings).withColumn("_export", F.lit(False))
            .unionByName(curate_probe_feed(export, drop_invalid=False).withColumn("_export", F.lit(True))))
    own, other = ~F.col("_export"), F.col("_export")
    slots = both.select("tree_id", "datetime", "_export", *PROBE_CHANNELS).repartition(tasks, "tree_id", "datetime").groupBy("tree_id", "datetime").agg(
        F.count_if(own).alias("_own"), F.count_if(other).alias("_other"),
        *[F.avg(F.when(side, F.col(c))).alias(f"{name}_{c}") for c in PROBE_CHANNELS for name, side in (("_own", own), ("_other", other))])
    shared = (F.col("_own") > 0) & (F.col("_other") > 0)
    apart = [F.avg(F.abs(F.col(f"_own_{c}") - F.col(f"_other_{c}"))).alias(c.replace("vmc", "diff")) for c in PROBE_CHANNELS]
    trees = slots.groupBy("tree_id").agg(F.sum("_own").alias("n_feed"), F.sum("_other").alias("n_export"), F.count_if(shared).alias("n_shared"), *apart)
    # the database feed's treatment is one per tree: an export names another one if its least or greatest differs
    # numbers instead of text, whose greatest value takes a sort of all readings
    stated = both.withColumn("treatment", integer_of_text("treatment")).groupBy("tree_id", "date").agg(
        F.max(F.when(own, F.col("treatment"))).alias("_own"), F.min(F.when(other, F.col("treatment"))).alias("_least"),
        F.max(F.when(other, F.col("treatment"))).alias("_most"))
    differs = (F.col("_least") != F.col("_own")) | (F.col("_most") != F.col("_own"))
    days = stated.groupBy("tree_id").agg(F.count_if(differs).alias("n_treatment_days"))
    return trees.join(days, "tree_id")


def water_supply(irrigation: DataFrame, daily_meteo: DataFrame) -> DataFrame:
    """Monthly irrigation and rain of each plot and treatment against the evapotranspiration of its field.

    Every month in which the field has weather gets a row, with 0 where nothing was irrigated. Repeated weather rows of a day count
    once (their mean); ``n_days`` says how many days have both rain and evapotranspiration.
    """
    month = F.trunc("date", "month").alias("month")
    key = ["plot_id", "field_id", "treatment"]
    gifts = irrigation.groupBy(*key, month).agg(F.coalesce(F.sum(nan_to_null("irr_mm")), F.lit(0.0)).alias("irr_mm"))
    days = daily_meteo.groupBy("field_id", "date").agg(*[F.avg(nan_to_null(c)).alias(c) for c in ("precip_mm", "eto_mm")])
    weather = days.groupBy("field_id", month).agg(F.sum("precip_mm").alias("precip_mm"), F.sum("eto_mm").alias("eto_mm"),
                                                  F.count_if(F.col("precip_mm").isNotNull() & F.col("eto_mm").isNotNull()).alias("n_days"))
    grid = gifts.select(*key).distinct().join(weather, "field_id")
    out = grid.join(gifts, [*key, "month"], "left").withColumn("irr_mm", F.coalesce("irr_mm", F.lit(0.0)))
    ratio = F.try_divide(F.col("irr_mm") + F.col("precip_mm"), F.col("eto_mm"))
    return out.select(*key, "month", "irr_mm", "precip_mm", "eto_mm", "n_days", ratio.alias("supply_ratio"))
