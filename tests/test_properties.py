"""Properties of the pipelines that hold whatever the data: scaling range, label masks,
time index, independence from partitioning, and plans without Python evaluation."""

from pyspark.sql import functions as F

from groveprep.plans import fusion
from groveprep.sources.tables import read_tables
from groveprep.jobs import fusion as fj
from groveprep.jobs import depth as dj

NAMES = ["vol_water_content", "trees", "daily_meteo", "irrigation", "tree_swp"]


def _daily(spark, root):
    return fusion.daily_pipeline(read_tables(spark, root, NAMES))


def test_training_set_properties(spark, sf001):
    ts = _daily(spark, sf001)
    splits = ts.splits.cache()
    train = splits.where("split = 'train'")
    for c in fusion.DAILY_SCALED:
        lo, hi = train.agg(F.min(c), F.max(c)).first()
        if lo is not None and lo != hi:
            assert abs(lo + 1) < 1e-9 and abs(hi - 1) < 1e-9, c
    # time_idx is 0..n-1 within every series
    bad = (splits.where("split = 'train'").groupBy("composite_group_id")
           .agg(F.count("*").alias("n"), F.min("time_idx").alias("lo"), F.max("time_idx").alias("hi"),
                F.countDistinct("time_idx").alias("d"))
           .where("lo <> 0 OR hi <> n - 1 OR d <> n"))
    assert bad.count() == 0
    # each post-cutoff label is kept in exactly one of val and test
    pair = (splits.where("split in ('val', 'test')")
            .groupBy("tree_id", "date", "time_idx")
            .agg(F.count_if(F.col("avg_swp").isNotNull()).alias("kept"), F.count("*").alias("n")))
    assert pair.where("kept > 1").count() == 0
    splits.unpersist()


def test_scaler_ignores_post_cutoff_values(spark, sf001):
    from groveprep.operators import ml
    prepared = fusion.prepare(fj._daily_features(spark, sf001))
    split = ml.time_split(prepared, "date", "2010-07")
    base = ml.fit_minmax(split.where("split = 'train'"), fusion.DAILY_SCALED)
    shifted = split.withColumn("vmc_10", F.when(F.col("split") != "train", F.col("vmc_10") * 100).otherwise(F.col("vmc_10")))
    moved = ml.fit_minmax(shifted.where("split = 'train'"), fusion.DAILY_SCALED)
    assert sorted(base.collect()) == sorted(moved.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = sorted(dj.depth_series_screening_report(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = sorted(dj.depth_series_screening_report(spark, sf001).collect())
        assert a == b
        c = fj.ordinal_encode_categories(spark, sf001).orderBy("column", "code").collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        d = fj.ordinal_encode_categories(spark, sf001).orderBy("column", "code").collect()
        assert c == d
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_plans_have_no_python_evaluation(spark, sf001):
    for df in (fj.fusion_subdaily_bins(spark, sf001), dj.depth_feature_table(spark, sf001),
               fj.fusion_daily_features(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = fj.sentinel_filter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(vmc_10), Not(EqualTo(vmc_10,-1.0))" in plan


def test_odd_tables_run_through_the_pipelines(spark, odd):
    daily, pear = ({r.split: r["count"] for r in job(spark, odd).groupBy("split").count().collect()} for job in (fj.fusion_daily_training_set, dj.depth_training_set))
    assert sum(daily.values()) > 0 and daily.get("val") == daily.get("test") and pear.get("val") == pear.get("test")
    bins = fj.fusion_subdaily_bins(spark, odd)
    assert bins.count() == bins.select("tree_id", "datetime").distinct().count() > 0


def test_holdout_training_set(spark, sf001):
    from groveprep.operators import ml
    splits = fj.fusion_daily_holdout_training_set(spark, sf001).cache()
    per_series = splits.groupBy("composite_group_id").agg(F.countDistinct("split").alias("k"))
    assert per_series.where("k <> 1").count() == 0
    train = splits.where("split = 'train'")
    assert train.where("field_id = '0'").count() == 0
    held = splits.where("split <> 'train'").select("composite_group_id", "split").distinct()
    n_val = held.where("split = 'val'").count()
    assert n_val == held.count() // 2
    splits.unpersist()


def test_extra_feeds_fill_and_strict_mode(spark, sf001, odd):
    import datetime as dt

    import pytest
    from pyspark.sql import types as T

    from groveprep.operators.quality import DataCheckError

    tables = read_tables(spark, sf001, NAMES)
    # an extra probe export with its own treatment column (values made up for the test)
    schema = T.StructType([T.StructField("tree_id", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
                           T.StructField("treatment", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in ("vmc_10", "vmc_30", "vmc_50", "vmc_70")])
    extra = spark.createDataFrame([("99_1_0", dt.datetime(2009, 6, 20, 10, 0), 1.0, 0.2, 0.2, 0.2, 0.2)], schema)
    ts = fusion.daily_pipeline(tables, extra_feeds=[extra], fill_missing={"temp": 0.0})
    rows = ts.splits.where("tree_id = '99_1_0'").collect()
    assert len(rows) == 1 and rows[0].temp is not None
    with pytest.raises(DataCheckError):
        fusion.daily_pipeline(read_tables(spark, odd, NAMES), strict=True)


def test_fact_row_jobs_never_funnel_into_one_partition(spark, sf001):
    for df in (fj.fusion_subdaily_bins(spark, sf001), dj.depth_feature_table(spark, sf001),
               dj.drop_gapped_series(spark, sf001), fj.fusion_daily_rollup(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan


def test_subdaily_pipeline_at_a_rate_not_dividing_a_day(spark, sf001):
    from groveprep.functions.timestamps import epoch_micros

    tables = read_tables(spark, sf001, ["vol_water_content", "trees", "halfhourly_meteo", "irrigation", "tree_swp"])
    ts = fusion.subdaily_pipeline(tables, sample_rate="5h")
    rows = ts.splits.select("tree_id", "datetime").distinct()
    # bins start 5 h apart from midnight of each tree's first day
    first = (rows.groupBy("tree_id").agg(F.min("datetime").alias("t0"))
             .join(rows, "tree_id")
             .select(((epoch_micros("datetime") - epoch_micros("t0")) % (5 * 3600 * 1000000)).alias("r")))
    assert first.where("r <> 0").count() == 0


def test_depth_holdout_orchard(spark, sf001):
    from groveprep.plans import depth
    from groveprep.sources.tables import DEPTH_TABLES
    splits = depth.training_set(read_tables(spark, sf001, DEPTH_TABLES), held_out_orchard="1").splits.cache()
    assert splits.where("split = 'train' AND orchard_id = 1").count() == 0
    held = splits.where("split <> 'train'").select("composite_group_id", "split").distinct()
    assert held.where("split = 'val'").count() == held.count() // 2
    assert splits.where("split = 'train'").count() > 0
    splits.unpersist()


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for zone in ("UTC", "Europe/Madrid", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            bins = fj.fusion_subdaily_bins(spark, sf001).select("tree_id", "datetime", "date", "vmc_10")
            feats = fj.fusion_daily_features(spark, sf001).select("tree_id", "date", "avg_swp", "irr_mm")
            weather = fj.patch_known_timestamps(spark, sf001)
            out[zone] = (sorted(map(tuple, bins.collect())), sorted(map(tuple, feats.collect()), key=repr),
                         sorted(map(tuple, weather.collect()), key=repr))
        assert out["UTC"] == out["Europe/Madrid"] == out["America/Los_Angeles"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_depth_run_counts_agree_with_the_jobs(spark, sf001):
    rc = {r.metric: r.value for r in dj.depth_run_counts(spark, sf001).collect()}
    ts = {r.split: r["count"] for r in dj.depth_training_set(spark, sf001).groupBy("split").count().collect()}
    before = dj.depth_pivot_wide(spark, sf001).select("composite_group_id").distinct().count()
    after = dj.drop_blank_row_series(spark, sf001).select("composite_group_id").distinct().count()
    assert [rc[f"rows_{s}"] for s in ("train", "val", "test")] == [ts.get(s, 0) for s in ("train", "val", "test")]
    assert rc["rows_total"] == sum(ts.values())
    assert rc["series_dropped_blank_rows"] == before - after


def test_results_do_not_depend_on_input_order(spark, sf001):
    tables = read_tables(spark, sf001, NAMES)
    shuffled = dict(tables)
    shuffled["vol_water_content"] = tables["vol_water_content"].repartition(7).orderBy(F.rand(seed=3))
    shuffled["tree_swp"] = tables["tree_swp"].repartition(3).orderBy(F.rand(seed=5))

    def snapshot(t):
        ts = fusion.daily_pipeline(t)
        rows = ts.splits.select("split", "tree_id", "date", "composite_group_id", "treatment", "time_idx",
                                "vmc_10", "avg_swp", "irr_mm").collect()
        return (sorted(map(tuple, ts.dictionary.collect())), sorted(map(tuple, rows), key=repr),
                sorted(map(tuple, ts.scaler.collect()), key=repr))

    a, b = snapshot(tables), snapshot(shuffled)
    assert a[0] == b[0]
    for (c1, lo1, hi1, n1), (c2, lo2, hi2, n2) in zip(a[2], b[2]):  # means differ only in the last bits
        assert c1 == c2 and n1 == n2 and abs(lo1 - lo2) < 1e-9 and abs(hi1 - hi2) < 1e-9
    assert len(a[1]) == len(b[1])
    for x, y in zip(a[1], b[1]):
        assert x[:6] == y[:6]
        assert all((u is None and v is None) or abs(u - v) < 1e-9 for u, v in zip(x[6:], y[6:]))


def test_depth_results_do_not_depend_on_input_order(spark, sf001):
    from groveprep.plans import depth
    from groveprep.sources.tables import DEPTH_TABLES
    tables = read_tables(spark, sf001, DEPTH_TABLES)
    shuffled = dict(tables)
    shuffled["soil_moisture"] = tables["soil_moisture"].repartition(5).orderBy(F.rand(seed=7))
    shuffled["station_daily"] = tables["station_daily"].repartition(3).orderBy(F.rand(seed=11))

    def snapshot(t):
        ts = depth.training_set(t)
        keys = ts.splits.select("split", "orchard_id", "plot_id", "measurement_date", "composite_group_id",
                                "irrigation_treatment", "pruning_treatment", "time_idx", "swp_mpa")
        return sorted(map(tuple, ts.dictionary.collect())), sorted(map(tuple, keys.collect()), key=repr)

    a, b = snapshot(tables), snapshot(shuffled)
    assert a[0] == b[0]
    assert [r[:8] for r in a[1]] == [r[:8] for r in b[1]]
