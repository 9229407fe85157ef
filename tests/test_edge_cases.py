"""Thresholds and corner cases of the operators, on small frames built here (values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groveprep.functions.soil import water_retention
from groveprep.functions.timestamps import parse_mixed_timestamps, round_to_step
from groveprep.operators import clean, ml, quality, reshape, temporal
from groveprep.plans import fusion

TS = T.TimestampNTZType()


def ts(s):
    return dt.datetime.fromisoformat(s)


def frame(spark, rows, fields):
    return spark.createDataFrame(rows, T.StructType([T.StructField(n, t, True) for n, t in fields]))


def test_round_half_hour_ties_to_even(spark):
    df = frame(spark, [(ts("2010-01-01 00:15:00"),), (ts("2010-01-01 00:45:00"),), (ts("2010-01-01 23:45:00"),),
                       (ts("2010-01-01 00:14:59.999999"),)], [("t", TS)])
    got = [r[0] for r in df.select(round_to_step("t", 1800)).collect()]
    assert got == [ts("2010-01-01 00:00:00"), ts("2010-01-01 01:00:00"), ts("2010-01-02 00:00:00"),
                   ts("2010-01-01 00:00:00")]


def test_round_half_hour_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = frame(spark, [(ts("2010-03-28 02:20:00"),)], [("t", TS)])
        assert df.select(round_to_step("t", 1800)).first()[0] == ts("2010-03-28 02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _feed(spark, rows):
    return frame(spark, rows, [("id", T.LongType()), ("tree_id", T.StringType()), ("datetime", TS),
                               ("vmc_10", T.DoubleType()), ("vmc_30", T.DoubleType()),
                               ("vmc_50", T.DoubleType()), ("vmc_70", T.DoubleType())])


def test_curation_filters_sentinels_and_keeps_day_before_rounding(spark):
    feed = _feed(spark, [
        (1, "3_2_0", ts("2010-01-01 23:50:00"), 0.1, 0.2, 0.3, 0.4),
        (2, "4_1_0 ", ts("2010-01-01 10:00:00"), -1.0, 0.2, 0.3, 0.4),
        (3, "4_1_0", ts("2010-01-01 10:00:00"), None, 0.2, 0.3, 0.4),
        (4, "4_1_0 ", ts("2010-01-01 10:00:00"), float("nan"), 0.2, 0.3, 0.4),
    ])
    rows = fusion.curate_probe_feed(feed).orderBy("tree_id").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.tree_id, a.date, a.datetime, a.treatment, a.field_id) == (
        "3_2_0", dt.date(2010, 1, 1), ts("2010-01-02 00:00:00"), "1", "0")
    assert (b.tree_id, b.vmc_10, b.treatment, b.field_id) == ("4_1_0 ", None, "3", "0 ")


def test_resample_dense_bins_sum_zero_mean_null(spark):
    df = frame(spark, [("t", ts("2010-01-01 01:00:00"), 1.0, 2.0, "a"),
                       ("t", ts("2010-01-01 02:00:00"), 3.0, None, None),
                       ("t", ts("2010-01-01 13:00:00"), 5.0, 1.0, "b")],
               [("k", T.StringType()), ("ts", TS), ("v", T.DoubleType()), ("p", T.DoubleType()),
                ("s", T.StringType())])
    out = temporal.resample(df, "k", "ts", 4 * 3600, {"v": "mean", "p": "sum", "s": "last"},
                            order_by=["ts"], dense=True).orderBy("ts").collect()
    assert [r.ts.hour for r in out] == [0, 4, 8, 12]
    assert [r.v for r in out] == [2.0, None, None, 5.0]
    assert [r.p for r in out] == [2.0, 0.0, 0.0, 1.0]
    assert [r.s for r in out] == ["a", None, None, "b"]  # last non-null in order


def test_resample_rate_not_dividing_a_day_starts_at_midnight(spark):
    df = frame(spark, [("t", ts("2010-01-02 01:00:00"), 1.0), ("t", ts("2010-01-02 06:00:00"), 2.0)],
               [("k", T.StringType()), ("ts", TS), ("v", T.DoubleType())])
    out = temporal.resample(df, "k", "ts", 5 * 3600, {"v": "mean"}, order_by=["ts"]).orderBy("ts").collect()
    assert [r.ts for r in out] == [ts("2010-01-02 00:00:00"), ts("2010-01-02 05:00:00")]


def test_mask_below_keeps_rows(spark):
    df = frame(spark, [(-2.0,), (-2.01,), (None,)], [("x", T.DoubleType())])
    out = clean.mask_below(df, "x", -2.0, flag="m").collect()
    assert [(r.x, r.m) for r in out] == [(-2.0, 0), (None, 1), (None, 0)]


def _series(spark, rows):
    return frame(spark, rows, [("s", T.StringType()), ("d", T.DateType()), ("v", T.DoubleType())])


def _days(n, start=dt.date(2010, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def test_screening_thresholds(spark):
    rows = []
    rows += [("sat", d, -199.0 if i == 3 else -10.0) for i, d in enumerate(_days(25))]
    rows += [("edge", d, -198.9) for d in _days(25)]
    rows += [("short", d, -5.0) for d in _days(19)]
    rows += [("twenty", d, None if i % 2 else -5.0) for i, d in enumerate(_days(20))]
    rows += [("gap", d, -5.0) for i, d in enumerate(_days(25)) if i != 10]
    rows += [("dup", d, -5.0) for d in _days(24) + [_days(1)[0]]]
    rows += [("null", d, None) for d in _days(25)]
    rows += [("satshort", d, -300.0) for d in _days(5)]
    df = _series(spark, rows)
    kept = {r.s for r in quality.drop_failing_series(df, ["s"], "d", "v").select("s").distinct().collect()}
    assert kept == {"edge", "twenty"}
    report = {r.reason: r.n_series for r in quality.screening_report(df, ["s"], "d", "v").collect()}
    assert report == {"saturated": 2, "all_null": 1, "short": 1, "gapped": 2, "kept": 2, "total": 8}


def test_blank_row_drops_whole_series(spark):
    df = frame(spark, [("a", 1, None, None, None, 12.0), ("a", 2, 1.0, None, None, 11.0),
                       ("b", 1, 1.0, 2.0, None, None)],
               [("g", T.StringType()), ("day", T.IntegerType()), ("m30", T.DoubleType()),
                ("m60", T.DoubleType()), ("m90", T.DoubleType()), ("t30", T.DoubleType())])
    out = quality.drop_series_with_blank_row(df, "g", ["m30", "m60", "m90"]).collect()
    assert {r.g for r in out} == {"b"}


def test_pivot_drops_rows_without_any_value(spark):
    df = frame(spark, [(1, dt.date(2010, 1, 1), 30, None, None), (1, dt.date(2010, 1, 2), 30, -5.0, 10.0),
                       (1, dt.date(2010, 1, 2), 60, -7.0, 9.0)],
               [("p", T.LongType()), ("d", T.DateType()), ("depth", T.IntegerType()),
                ("m", T.DoubleType()), ("t", T.DoubleType())])
    out = reshape.pivot_wide(df, ["p", "d"], "depth", {"m": [30, 60, 90], "t": [30]}).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.m_30, r.m_60, r.m_90, r.t_30) == (-5.0, -7.0, None, 10.0)


def test_duplicate_keys_and_strict_mode(spark):
    df = frame(spark, [("t", 1, 2.0), ("t", 1, 3.0), ("u", 1, 1.0)],
               [("k", T.StringType()), ("d", T.IntegerType()), ("x", T.DoubleType())])
    rep = quality.duplicate_keys(df, ["k", "d"])
    assert [(r.k, r.n_rows) for r in rep.collect()] == [("t", 2)]
    with pytest.raises(quality.DataCheckError):
        quality.enforce_empty(rep, "keys")


def test_trim_without_labels_gives_no_rows(spark):
    df = frame(spark, [(dt.date(2010, 1, 1), None)], [("d", T.DateType()), ("y", T.DoubleType())])
    assert temporal.trim_to_label_span(df, "d", "y", 120 * 3600).count() == 0


def test_trim_keeps_lookback_window(spark):
    days = _days(20)
    df = frame(spark, [(d, -1.0 if d in (days[10], days[15]) else None) for d in days],
               [("d", T.DateType()), ("y", T.DoubleType())])
    kept = sorted(r.d for r in temporal.trim_to_label_span(df, "d", "y", 120 * 3600).collect())
    assert kept == days[5:16]


def test_first_appearance_codes(spark):
    df = frame(spark, [(0, "3"), (1, "1"), (2, None), (3, "3")], [("o", T.IntegerType()), ("c", T.StringType())])
    d = ml.fit_ordinal(df, ["c"], ["o"])
    coded = ml.apply_ordinal(df, d, ["c"]).orderBy("o").collect()
    assert [r.c for r in coded] == [0, 1, 2, 0]


def test_time_split_partial_cutoff_and_half_month_mask(spark):
    df = frame(spark, [(dt.date(2009, 1, 1), 1.0), (dt.date(2009, 1, 2), 2.0), (dt.date(2009, 1, 14), 3.0),
                       (dt.date(2009, 1, 15), 4.0), (None, 5.0)], [("d", T.DateType()), ("y", T.DoubleType())])
    split = ml.half_month_label_mask(ml.time_split(df, "d", "2009"), "d", "y")
    rows = {(r.d, r.split): r.y for r in split.collect()}
    assert rows[(dt.date(2009, 1, 1), "train")] == 1.0
    assert rows[(dt.date(2009, 1, 2), "val")] == 2.0 and rows[(dt.date(2009, 1, 2), "test")] is None
    assert rows[(dt.date(2009, 1, 14), "val")] == 3.0 and rows[(dt.date(2009, 1, 14), "test")] is None
    assert rows[(dt.date(2009, 1, 15), "val")] is None and rows[(dt.date(2009, 1, 15), "test")] == 4.0
    assert len(rows) == 7  # the null date falls in no split


def test_holdout_sizes_and_disjointness(spark):
    df = frame(spark, [(f"s{i}", "0") for i in range(5)] + [("x", "1"), ("y", None)],
               [("sid", T.StringType()), ("field", T.StringType())])
    out = {r.sid: r.split for r in ml.holdout_split(df, "sid", "field", "0").collect()}
    assert out["x"] == "train" and out["y"] == "train"
    held = [out[f"s{i}"] for i in range(5)]
    assert held.count("val") == 2 and held.count("test") == 3


def test_minmax_no_clipping_and_constant_column(spark):
    df = frame(spark, [("train", 0.0, 1.0), ("train", 10.0, 1.0), ("val", 5.0, 1.0), ("val", 20.0, 2.0),
                       ("val", None, 1.0)], [("split", T.StringType()), ("x", T.DoubleType()), ("c", T.DoubleType())])
    scaler = ml.fit_minmax(df.where("split = 'train'"), ["x", "c"])
    out = ml.apply_minmax(df, scaler, ["x", "c"]).collect()
    assert [r.x for r in out] == [-1.0, 1.0, 0.0, 3.0, None]
    assert all(r.c is None for r in out)


def test_merge_offsets_never_collide(spark):
    own = spark.range(1001).select(F.lit("train").alias("split"), F.col("id").alias("g"))
    other = spark.range(3).select(F.lit("train").alias("split"), F.col("id").alias("g"))
    merged = ml.merge_datasets(own, other, ["g"], "g")
    assert merged.select("g").distinct().count() == 1004
    assert merged.where("croptype = 0").agg(F.min("g")).first()[0] == 1001


def test_water_retention_curve_points_and_unknown_site(spark):
    df = frame(spark, [("bierbeek", 0.0), ("bierbeek", 1.0), ("meensel", -33.0), ("sint_truiden", 1.0)],
               [("site", T.StringType()), ("kpa", T.DoubleType())])
    got = [round(r[0], 6) for r in df.select(water_retention("kpa", "site")).collect()]
    assert got == [0.42, 0.419193, 0.305258, 0.491326]
    bad = frame(spark, [("elsewhere", -10.0)], [("site", T.StringType()), ("kpa", T.DoubleType())])
    with pytest.raises(Exception, match="no retention curve"):
        bad.select(water_retention("kpa", "site")).collect()


def test_parse_mixed_timestamps_floor_and_bad_text(spark):
    df = frame(spark, [("2010-06-01 00:30:00.900",), ("2010-06-01T00:29:59",), ("2010/06/01 01:00:00",),
                       ("2010-06-01 01:30:00",), ("01/06/2010 02:00",), ("2010-13-01 00:00:00",)],
               [("s", T.StringType())])
    got = [r[0] for r in df.select(parse_mixed_timestamps("s")).collect()]
    assert got == [ts("2010-06-01 00:30:00"), ts("2010-06-01 00:29:59"), ts("2010-06-01 01:00:00"),
                   ts("2010-06-01 01:30:00"), None, None]


@pytest.mark.parametrize("aqe", ["true", "false"])
def test_distributed_rank_matches_global_row_number(spark, aqe):
    from pyspark.sql import Window
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", aqe)
    try:
        df = spark.range(50_000).select((F.col("id") % 3).cast("string").alias("g"),
                                        F.xxhash64("id").alias("k"), "id")
        got = ml.rank_in_order(df, ["g"], ["k", "id"], "pos")
        want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")) - 1)
        bad = got.join(want, ["g", "k", "id"]).where(F.col("pos") != F.col("want"))
        assert bad.count() == 0 and got.count() == 50_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_bins_of_five_hours_read_the_joined_readings_once(spark):
    """Bins that don't divide a day start at each tree's first midnight, which is looked for before the weather is joined."""
    hours = [2, 5, 9, 30, 31, 54]
    feed = _feed(spark, [(i, "4_1_0", ts("2010-01-01 00:00:00") + dt.timedelta(hours=h), 0.1 * i, 0.2, 0.3, 0.4) for i, h in enumerate(hours)])
    weather = frame(spark, [(ts("2010-01-01 02:00:00"), 0, *[1.0] * 7)], [("datetime", TS), ("field_id", T.LongType()), *[(c, T.DoubleType()) for c in fusion.WEATHER_MEASURES]])
    trees = frame(spark, [("4_1_0", 7)], [("tree_id", T.StringType()), ("plot_id", T.LongType())])
    bins = fusion.subdaily_bins(fusion.curate_probe_feed(feed, keep_order_columns=True), trees, weather, "5h", dense=False)
    assert bins._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2  # weather and plots, once each
    got = {(r.datetime - ts("2010-01-01 00:00:00")).total_seconds() / 3600: r.plot_id for r in bins.collect()}
    assert got == {5.0 * (h // 5): 7 for h in hours}


def test_wide_columns_that_keep_nulls_are_reported(spark):
    wide = frame(spark, [(1, None, 2.0), (2, None, None), (3, 1.0, 3.0)], [("k", T.IntegerType()), ("a", T.DoubleType()), ("b", T.DoubleType())])
    left = quality.nulls_remaining(wide, ["a", "b"])
    assert {tuple(r) for r in left.collect()} == {("a", 2), ("b", 1)}
    with pytest.raises(Exception, match="still empty"):
        quality.enforce_empty(left, "still empty")


def test_splits_are_appended_by_name(spark):
    one = frame(spark, [("train", 1, "x"), ("val", 2, "y")], [("split", T.StringType()), ("a", T.IntegerType()), ("only_one", T.StringType())])
    two = frame(spark, [(3, "train"), (1, "test")], [("a", T.IntegerType()), ("split", T.StringType())])
    both = ml.union_splits(one, two)
    assert both.columns == ["split", "a", "only_one"]
    assert sorted(tuple(r) for r in both.collect() if r.only_one is None) == [("test", 1, None), ("train", 3, None)] and both.count() == 4
