"""Settings of the pipelines, what they report, and the data sets that join both crops."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from groveprep.functions.soil import ORCHARD_CURVES
from groveprep.jobs import fusion as fj
from groveprep.jobs import merged as mj
from groveprep.plans import depth, fusion
from groveprep.sources import read_tables
from groveprep.sources.tables import DEPTH_TABLES, SCHEMAS
from groveprep.streaming import probe_feed


def _rounded(df):
    return sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())


def test_masked_labels_are_counted(spark, sf001):
    counted = Observation()
    rows = fj.mask_label_outliers(spark, sf001, counted).collect()
    below = read_tables(spark, sf001, ["tree_swp"])["tree_swp"].where("avg_swp < -2").count()
    assert counted.get["labels_masked"] == below and len(rows) > below


def test_subdaily_settings_and_pruning(spark, sf001, monkeypatch):
    tables = read_tables(spark, sf001, fj.fusion_tables())
    tables["tree_swp"] = tables["tree_swp"].where(F.col("date").between("2009-07-10", "2009-08-20"))
    chosen = dict(cutoff="2009-08", scaled=("vmc_10",), encoded=("treatment",))
    highest = fusion.subdaily_pipeline(tables, scheme={"radiation": "max"}, **chosen).splits
    assert dict(highest.dtypes)["composite_group_id"] == "string" and min(r["count"] for r in highest.groupBy("split").count().collect()) > 0
    monkeypatch.setattr(fusion, "near_labels", lambda feed, *_: feed)
    mean = fusion.subdaily_pipeline(tables, **chosen).splits
    assert _rounded(highest.drop("radiation")) == _rounded(mean.drop("radiation"))
    keys = ["tree_id", "datetime", "split"]
    both = highest.select(*keys, F.col("radiation").alias("highest")).join(mean.select(*keys, "radiation"), keys)
    assert both.where("highest < radiation - 1e-6").isEmpty() and not both.where("highest > radiation + 1").isEmpty()
    with pytest.raises(ValueError, match="colour"):
        fusion.subdaily_pipeline(tables, scheme={"colour": "max"})


def test_depth_rows_without_pivot_hold_converted_moisture(spark, sf001):
    tables = read_tables(spark, sf001, DEPTH_TABLES)
    raw, converted = (depth.training_set(tables, vwc=vwc, pivot=False, scaled=("ETo",), encoded=()).splits for vwc in (False, True))
    keys = ["composite_group_id", "time_idx", "split"]
    assert raw.select("depth_cm").distinct().count() > 1
    rows = raw.select(*keys, "orchard_name", "avg_moist").join(converted.select(*keys, F.col("avg_moist").alias("vwc")), keys).where("avg_moist < 0").limit(200).collect()
    assert rows
    for r in rows:
        c = ORCHARD_CURVES[r.orchard_name]
        head = abs(r.avg_moist) * 10.1972
        expected = c.theta_r + (c.theta_s - c.theta_r) / (1 + (c.alpha * head) ** c.n) ** (1 - 1 / c.n)
        assert r.vwc == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("job, vwc", [(mj.merged_training_set, False), (mj.merged_training_set_vwc, True)])
def test_merged_sets_keep_all_rows_and_series_apart(spark, sf001, job, vwc):
    merged = job(spark, sf001)
    added = depth.training_set(read_tables(spark, sf001, DEPTH_TABLES), vwc=vwc).splits
    own = fj.fusion_daily_training_set(spark, sf001)
    counts = {(r.croptype, r.split): r["count"] for r in merged.groupBy("croptype", "split").count().collect()}
    assert counts == {(crop, r.split): r["count"] for crop, df in ((0, added), (1, own)) for r in df.groupBy("split").count().collect()}
    shared = merged.groupBy("split", "composite_group_id").agg(F.count_distinct("croptype").alias("n")).where("n > 1")
    assert shared.isEmpty()
    moisture = lambda df: _rounded(df.select("split", "avg_moist_30", "time_idx"))
    assert moisture(merged.where("croptype = 0")) == moisture(added)


def test_all_bins_are_rewritten_now_and_then(spark, tmp_path):
    start = datetime(2009, 6, 1)
    for day in (0, 1, 1, 2):
        spark.createDataFrame([(day, "1_1_0", start + timedelta(days=day), 0.2, 0.2, 0.2, 0.2)], SCHEMAS["vol_water_content"]).write.mode("append").parquet(str(tmp_path / "in"))
        probe_feed.start_bins(probe_feed.read_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "bins"), str(tmp_path / "state"), whole_every=3).awaitTermination()
    assert {r.datetime: r.n for r in probe_feed.read_bins(spark, str(tmp_path / "bins")).collect()} == {start: 1, start + timedelta(days=1): 2, start + timedelta(days=2): 1}
    whole = spark.read.parquet(str(tmp_path / "bins")).where("whole = 'true'")
    assert whole.groupBy("batch_id").count().first()["count"] >= 2
