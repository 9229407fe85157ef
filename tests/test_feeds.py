"""Two probe feeds for one tree, late readings, separate outputs and pruned scans; small readings are made up for the tests."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from groveprep.jobs import fusion as jobs
from groveprep.plans import fusion, reports
from groveprep.sources import read_tables
from groveprep.sources.tables import SCHEMAS
from groveprep.streaming import probe_feed

START = datetime(2009, 6, 1)


def _tables(spark):
    """A tree read by the database feed (treatment 3 by rule) on one day and by an export (1, then 3) on two."""
    feed = [(i, "1_1_0", START + timedelta(hours=12 + i), 0.2, 0.2, 0.2, 0.2) for i in range(3)]
    export = [(i, "1_1_0", START + timedelta(hours=10 + 9 * i), 0.4, None, 0.4, 0.4, 1 if i < 3 else 3) for i in range(4)]
    return ({"vol_water_content": spark.createDataFrame(feed, SCHEMAS["vol_water_content"])}, spark.createDataFrame(export, SCHEMAS["probe_export"]),
            spark.createDataFrame([("1_1_0", 7)], "tree_id string, plot_id long"))


def test_one_row_per_day_and_bin_from_two_feeds(spark):
    tables, export, trees = _tables(spark)
    meteo = spark.createDataFrame([], SCHEMAS["daily_meteo"])
    days = fusion.daily_rollup(fusion.curated_feeds(tables, [export]), trees, meteo).orderBy("date").collect()
    assert [(r.date.day, r.treatment, round(r.vmc_10, 3), r.vmc_30 and round(r.vmc_30, 3)) for r in days] == [(1, "3", 0.28, 0.2), (2, "3", 0.4, None)]
    weather = fusion.curate_halfhourly_weather(spark.createDataFrame([], SCHEMAS["halfhourly_meteo"]))
    bins = fusion.subdaily_bins(fusion.curated_feeds(tables, [export], keep_order_columns=True), trees, weather).collect()
    starts = [r.datetime for r in bins]
    assert len(starts) == len(set(starts)) and min(starts) == START + timedelta(hours=8)


def test_reading_exactly_forty_days_late_counts(spark, tmp_path):
    def land(i, when):
        row = [(i, "1_1_0", when, 0.2, 0.2, 0.2, 0.2)]
        spark.createDataFrame(row, SCHEMAS["vol_water_content"]).write.mode("append").parquet(str(tmp_path / "in"))
        probe_feed.start_bins(probe_feed.read_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "bins"), str(tmp_path / "state")).awaitTermination()

    late = START + timedelta(hours=3, minutes=30)
    land(1, late + timedelta(days=40))
    land(2, late + timedelta(days=40))
    land(3, late)
    assert {r.datetime: r.n for r in probe_feed.read_bins(spark, str(tmp_path / "bins")).collect()} == {START: 1, START + timedelta(days=40): 2}


def test_curated_tables_have_folders_of_their_own(spark):
    assert jobs.curated_tables_root(spark, "/a") != jobs.curated_tables_root(spark, "/b")


def test_pruning_by_label_dates_changes_nothing(spark, sf001, monkeypatch):
    tables = read_tables(spark, sf001, jobs.fusion_tables())
    labels = tables["tree_swp"].where(F.col("date").between("2009-07-10", "2009-08-20"))
    pruned = fusion.near_labels(tables["vol_water_content"], labels, "120h")
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in pruned._jdf.queryExecution().toString()
    tables["tree_swp"] = labels
    got = fusion.daily_pipeline(tables, "2009-08").splits
    counts = {r.split: r["count"] for r in got.groupBy("split").count().collect()}
    assert min(counts["train"], counts["val"], counts["test"]) > 0 and counts["val"] == counts["test"]
    monkeypatch.setattr(fusion, "near_labels", lambda feed, *_: feed)
    whole = fusion.daily_pipeline(tables, "2009-08").splits
    rounded = lambda df: sorted(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())
    assert rounded(got) == rounded(whole)


def test_feeds_are_compared_in_tasks_of_bounded_size(spark, capsys, monkeypatch):
    tables, export, _ = _tables(spark)
    monkeypatch.setattr(reports, "READINGS_PER_TASK", 2)
    found = reports.feeds_agreement(tables["vol_water_content"], export)
    found.explain()
    plan = capsys.readouterr().out
    assert re.search(r"Exchange hashpartitioning\(tree_id#\d+, datetime#\d+, 4\), REPARTITION_BY_NUM", plan)
    assert "SortAggregate" not in plan  # it would sort all readings
    row = found.first()
    assert (row.n_feed, row.n_export, row.n_shared, row.diff_10, row.n_treatment_days) == (3, 4, 0, None, 1)
