"""Sources, sinks and streaming jobs on small frames built here (rows made up for the tests)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from groveprep.operators import ml
from groveprep.sources import read_csv, read_csv_layouts, read_dataset, read_fitted, sql_source, write_csv, write_dataset
from groveprep.sources.tables import SCHEMAS
from groveprep.streaming import read_bins, read_feed_stream, start_bins, start_curation

FEED = SCHEMAS["vol_water_content"]


def _tmp():
    return tempfile.mkdtemp(prefix="groveprep-test-")


def _feed_rows(ids, start, minutes_apart=30, tree="1_1_0"):
    return [(i, tree, start + dt.timedelta(minutes=minutes_apart * k, seconds=7, microseconds=123456),
             0.1 + k / 100, 0.2, 0.3, 0.4) for k, i in enumerate(ids)]


def test_csv_round_trip_keeps_spaces_nulls_and_microseconds(spark):
    rows = [(1, "4_1_0 ", dt.datetime(2010, 1, 1, 0, 0, 1, 654321), None, 0.2, float("nan"), -1.0)]
    df = spark.createDataFrame(rows, FEED)
    path = f"{_tmp()}/feed"
    write_csv(df, path)
    back = read_csv(spark, path, FEED).collect()[0]
    assert back.tree_id == "4_1_0 " and back.datetime == rows[0][2]
    assert back.vmc_10 is None and back.vmc_70 == -1.0 and back.vmc_50 != back.vmc_50


def test_csv_layouts_append_by_name(spark):
    base = _tmp()
    a = spark.createDataFrame([(1, "a_0", dt.datetime(2010, 1, 1), 0.1, 0.2, 0.3, 0.4)], FEED)
    b_schema = T.StructType([T.StructField("treatment", T.DoubleType()), T.StructField("vmc_70", T.DoubleType()),
                             T.StructField("vmc_50", T.DoubleType()), T.StructField("vmc_30", T.DoubleType()),
                             T.StructField("vmc_10", T.DoubleType()), T.StructField("datetime", T.TimestampNTZType()),
                             T.StructField("tree_id", T.StringType())])
    b = spark.createDataFrame([(1.0, 0.4, 0.3, 0.2, 0.1, dt.datetime(2010, 1, 2), "b_0")], b_schema)
    write_csv(a, f"{base}/a")
    write_csv(b, f"{base}/b")
    out = read_csv_layouts(spark, [(f"{base}/a", FEED), (f"{base}/b", b_schema)],
                           ["id", "tree_id", "datetime", "vmc_10", "vmc_30", "vmc_50", "vmc_70", "treatment"])
    got = {r.tree_id: r for r in out.collect()}
    assert got["a_0"].treatment is None and got["b_0"].id is None
    assert got["b_0"].vmc_10 == 0.1 and got["b_0"].vmc_70 == 0.4


def test_dataset_write_read_and_fitted_state(spark):
    splits = spark.createDataFrame([("train", "s1", 1.0), ("val", "s2", 2.0), ("test", "s1", None)],
                                   "split string, sid string, x double")
    scaler = ml.fit_minmax(splits.where("split = 'train'"), ["x"])
    dictionary = ml.fit_ordinal(splits, ["sid"], ["sid"])
    root = _tmp()
    write_dataset(splits, scaler, dictionary, root, "demo", sort_by=["sid"])
    write_dataset(splits, scaler, dictionary, root, "demo", sort_by=["sid"])  # a rerun replaces
    back = read_dataset(spark, root, "demo", ["sid", "x"])
    assert sorted((r.split, r.sid) for r in back.collect()) == [("test", "s1"), ("train", "s1"), ("val", "s2")]
    sc, dc = read_fitted(spark, root, "demo")
    assert [(r.column, r.min, r.max, r.has_nulls) for r in sc.collect()] == [("x", 1.0, 1.0, False)]
    assert sorted((r.value, r.code) for r in dc.collect()) == [("s1", 0), ("s2", 1)]


def test_sql_source_inline_and_file(spark):
    t = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 1.0)], "k long, v double")
    text = "WITH a AS (SELECT k, avg(v) AS m FROM t GROUP BY k) SELECT * FROM a"
    assert sorted(tuple(r) for r in sql_source(spark, {"t": t}, query=text).collect()) == [(1, 3.0), (2, 1.0)]
    path = f"{_tmp()}/q.sql"
    with open(path, "w") as f:
        f.write(text)
    assert sql_source(spark, {"t": t}, query_path=path).count() == 2


def test_stream_curation_restarts_without_loss_or_repeats(spark):
    base = _tmp()
    start = dt.datetime(2010, 5, 1)
    first = spark.createDataFrame(_feed_rows(range(0, 10), start), FEED)
    second = spark.createDataFrame(_feed_rows(range(10, 20), start + dt.timedelta(hours=5)), FEED)
    first.coalesce(1).write.parquet(f"{base}/landing/chunk_0")
    start_curation(read_feed_stream(spark, f"{base}/landing/chunk_*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    second.coalesce(1).write.parquet(f"{base}/landing/chunk_1")
    start_curation(read_feed_stream(spark, f"{base}/landing/chunk_*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == 20
    assert out.select("datetime", "tree_id").distinct().count() == 20


def test_stream_bins_count_late_readings(spark):
    base = _tmp()
    start = dt.datetime(2010, 6, 1)
    on_time = spark.createDataFrame(_feed_rows(range(0, 8), start), FEED)
    # a reading 30 days late for the first bin, arriving after later data
    later = spark.createDataFrame(_feed_rows(range(8, 10), start + dt.timedelta(days=30)), FEED)
    late = spark.createDataFrame(_feed_rows([10], start), FEED)
    for k, chunk in enumerate((on_time, later, late)):
        chunk.coalesce(1).write.parquet(f"{base}/landing/chunk_{k}")
        start_bins(read_feed_stream(spark, f"{base}/landing/chunk_*", 1), f"{base}/bins", f"{base}/ckpt").awaitTermination()
    bins = {r.datetime: r.n for r in read_bins(spark, f"{base}/bins").collect()}
    assert bins[dt.datetime(2010, 6, 1, 0, 0)] == 9  # 8 readings in the first 4 h bin, plus the late one
    assert sum(bins.values()) == 11
