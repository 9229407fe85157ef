"""Saved tables that are replaced as a whole, and the imports that build on them."""

import pytest
from pyspark.sql import functions as F

from groveprep.jobs import depth as dj
from groveprep.jobs import fusion as fj
from groveprep.operators import ml
from groveprep.plans import fusion
from groveprep.sources import dataset_paths, read_dataset, read_fitted, read_table, write_dataset
from groveprep.sources.tables import SCHEMAS


def _dataset(spark, value):
    splits = spark.range(300).selectExpr("CASE WHEN id % 3 = 0 THEN 'train' WHEN id % 3 = 1 THEN 'val' ELSE 'test' END split",
                                         "id % 7 AS series", "300 - id AS day", f"{value} + id AS x")
    return splits, ml.fit_minmax(splits.where("split = 'train'"), ["x"]), ml.fit_ordinal(splits, ["series"], ["series"])


def test_failed_run_leaves_the_earlier_dataset_whole(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="demo"):
        dataset_paths(spark, root, "demo")
    write_dataset(*_dataset(spark, 0), root, "demo")
    splits, scaler, dictionary = _dataset(spark, 1000)
    broken = splits.withColumn("x", F.when(F.col("split") == "test", F.raise_error(F.lit("disk full")).cast("long")).otherwise(F.col("x")))
    with pytest.raises(Exception, match="disk full"):
        write_dataset(broken, scaler, dictionary, root, "demo")
    assert {r.split: r["max(x)"] for r in read_dataset(spark, root, "demo").groupBy("split").agg(F.max("x")).collect()} == {"train": 297, "val": 298, "test": 299}
    assert read_fitted(spark, root, "demo")[0].first().max == 297

    held = read_dataset(spark, root, "demo")  # a reader that began before the next version keeps what it found
    write_dataset(splits, scaler, dictionary, root, "demo")
    assert held.agg(F.min("x")).first()[0] == 0
    assert read_dataset(spark, root, "demo").agg(F.min("x")).first()[0] == 1000 and read_fitted(spark, root, "demo")[0].first().min == 1000


def test_val_and_test_files_are_in_series_order(spark, tmp_path):
    splits, scaler, dictionary = _dataset(spark, 0)
    paths = write_dataset(splits.repartition(5), scaler, dictionary, str(tmp_path), "demo", sort_by=["series", "day"])
    for name in ("val", "test"):
        stored = spark.read.parquet(paths[name]).withColumn("file", F.input_file_name())
        rows = [(r.file.rsplit("part-", 1)[1], r.series, r.day) for r in stored.collect()]
        assert len(rows) == 100 and [r[1:] for r in sorted(rows, key=lambda r: r[0])] == sorted(r[1:] for r in rows)


def test_series_without_a_full_key_are_never_selected(spark, tmp_path):
    day = "sequence(DATE'2008-05-01', DATE'2008-06-20')"
    spark.sql(f"SELECT id AS sensor_id, explode({day}) AS measurement_date, 2008 AS measurement_year, 30 AS depth_cm, -20D AS soil_moisture, 12D AS soil_temp FROM range(2)"
              ).write.parquet(str(tmp_path / "soil_moisture.parquet"))
    spark.createDataFrame([(0, 5, 1, "bierbeek", "loam", None), (1, 6, None, None, None, None)], SCHEMAS["field_sensor"]).write.parquet(str(tmp_path / "field_sensor.parquet"))
    assert {r.plot_id for r in dj.depth_daily_means(spark, str(tmp_path)).collect()} == {5, 6}
    assert {r.plot_id for r in dj.select_series(spark, str(tmp_path)).collect()} == {5}


def test_masked_labels_are_reported(spark, sf001, tmp_path):
    labels = fj.mask_label_outliers(spark, sf001, out_root=str(tmp_path))
    below = read_table(spark, sf001, "tree_swp").where("avg_swp < -2").count()
    assert fj.masked_label_report(spark, str(tmp_path)) == {"labels_masked": below, "labels": labels.count()} and below


def test_exports_are_imported_once(spark, sf001, odd, tmp_path):
    plain = lambda df: sorted(map(str, df.select(*fusion.READING).collect()))
    for root in (sf001, odd):
        export, feed = read_table(spark, root, "probe_export"), fusion.database_readings(read_table(spark, root, "vol_water_content"))
        whole = fj.probe_exports_import(spark, root, f"{tmp_path}/a{root}")
        assert whole.where("id IS NULL").isEmpty() and whole.count() == whole.select("id").distinct().count()
        assert plain(whole) == sorted(plain(feed) + plain(export.select(*fusion.READING).distinct().subtract(feed.select(*fusion.READING))))
        assert whole.join(feed, ["id", "tree_id", "datetime", "treatment"]).count() == feed.count()
        for part in ("line % 3 = 2", "line % 3 < 2", "line > 10"):
            parts = fj.probe_exports_import(spark, root, f"{tmp_path}/b{root}", export.where(part))
        assert plain(parts) == plain(whole) and plain(fj.probe_exports_import(spark, root, f"{tmp_path}/a{root}")) == plain(whole)


def test_prediction_set_scales_like_the_training_set(spark, sf001, tmp_path):
    trained = fj.daily_training(spark, sf001)
    trained.save(str(tmp_path), "model")
    days = fj.fusion_daily_prediction_set(spark, sf001, str(tmp_path), "model")
    key, values = ["composite_group_id", "date"], ["vmc_10", "temp", "treatment"]
    both = trained.splits.select(*key, *[F.col(c).alias(f"trained_{c}") for c in values]).join(days, key)
    assert both.count() >= trained.splits.count() > 0 and days.count() > both.where("trained_temp IS NOT NULL").select(key).distinct().count()
    assert both.where(" OR ".join(f"NOT trained_{c} <=> {c}" for c in values)).isEmpty()
