"""How readings travel on their way into bins."""

import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from groveprep.plans import fusion
from groveprep.sources.tables import PROBE_CHANNELS, SCHEMAS


def test_readings_are_shuffled_once(spark, capsys):
    """Readings travel as sums of their bins; values are made up for the test."""
    start = datetime(2010, 1, 1)
    readings = spark.createDataFrame(
        [(i, f"{t}_1_{t % 2}", start + timedelta(minutes=30 * i), *[0.1 * t + i] * 4) for t in range(3) for i in range(20)],
        f"id long, tree_id string, datetime timestamp_ntz, {', '.join(f'{c} double' for c in PROBE_CHANNELS)}")
    # the half-hour at 00:30 was logged twice for field 0
    weather = spark.createDataFrame(
        [(start + timedelta(minutes=30 * i), f, *[float(i)] * 7) for f in (0, 1) for i in (*range(16), *([1] if f == 0 else []))],
        f"datetime timestamp_ntz, field_id int, {', '.join(f'{c} double' for c in fusion.WEATHER_MEASURES)}")
    trees = spark.createDataFrame([("0_1_0", 7), ("1_1_1", 8)], "tree_id string, plot_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bins = fusion.subdaily_bins(fusion.curate_probe_feed(readings, keep_order_columns=True), trees, weather, dense=False)
        bins.explain()
        found = {(r.tree_id, r.datetime.hour): r for r in bins.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3  # sums of readings, their bins and weather
    assert len(found) == 9
    first, plain, last = found["0_1_0", 0], found["1_1_1", 0], found["0_1_0", 8]
    assert (first.plot_id, first.precipitation, round(first.vmc_10, 9)) == (7, 29.0, round(29 / 9, 9))
    assert (plain.plot_id, plain.precipitation, round(plain.vmc_10, 9)) == (8, 28.0, 3.6)
    assert (last.precipitation, last.avg_temp, last.vmc_10) == (0.0, None, 17.5)


def _made_up(spark):
    """Readings, weather and trees with gaps, null, NaN and repeated values, all made up for the test."""
    rng, start = random.Random(5), datetime(2010, 1, 1)
    fields = {f"{t}_1_{f}": f for t in range(4) for f in ("0", "1", "x")}
    readings = spark.createDataFrame(
        [(i, rng.choice(list(fields)), start + timedelta(seconds=rng.randrange(4 * 86400)), *[rng.choice([None, math.nan, rng.random()]) if c else rng.random() for c in range(4)])
         for i in range(1500)], f"id long, tree_id string, datetime timestamp_ntz, {', '.join(f'{c} double' for c in PROBE_CHANNELS)}")
    weather = spark.createDataFrame(
        [(start + timedelta(seconds=1800 * i + late), f, *[rng.choice([None, 5.0 * rng.random()]) for _ in fusion.WEATHER_MEASURES])
         for f in (0, 1) for i in range(150) for late in rng.choice([(), (0,), (0,), (0, 0), (0, 60), (0, 0, 0)])],
        f"datetime timestamp_ntz, field_id int, {', '.join(f'{c} double' for c in fusion.WEATHER_MEASURES)}")
    trees = spark.createDataFrame([(t, i) for i, t in enumerate(fields) if i], "tree_id string, plot_id long")
    return fusion.curate_probe_feed(readings, keep_order_columns=True, drop_invalid=False), trees, weather


@pytest.mark.parametrize("rate, dense", [("4h", True), ("4h", False), ("1d", True), ("45min", False), ("15min", True)])
def test_sums_equal_the_join_of_all_readings(spark, rate, dense):
    curated, trees, weather = _made_up(spark)
    # a function as aggregation takes the readings through the join one by one
    joined = fusion.subdaily_bins(curated, trees, weather, rate, dense, {"avg_temp": F.avg})
    summed = fusion.subdaily_bins(curated, trees, weather, rate, dense)
    one, other = (sorted(map(tuple, x.collect()), key=lambda r: r[:2]) for x in (joined, summed))
    assert len(one) == len(other)
    for a, b in zip(one, other):
        assert a[:6] == b[:6]
        assert a[6:] == pytest.approx(b[6:], nan_ok=True)


def test_readings_are_summed_before_they_are_shuffled(spark, capsys):
    curated, trees, weather = _made_up(spark)
    fusion.subdaily_bins(curated, trees, weather).explain()
    plan = capsys.readouterr().out.splitlines()
    first = max(i for i, line in enumerate(plan) if re.search(r"Exchange hashpartitioning\(tree_id", line))
    assert "partial_sum" in plan[first + 1]


def test_bins_stay_where_they_are_for_irrigation_and_labels(spark, capsys):
    # one bin, gift and label made up for the test
    noon = datetime(2010, 1, 1, 12)
    kinds = {"tree_id": "string", "datetime": "timestamp_ntz", "treatment": "string", "field_id": "string", "date": "date", "plot_id": "long"}
    bins = spark.createDataFrame([("1_1_0", noon, "3", "0", noon.date(), 7, *[1.0] * 11)], ", ".join(f"{c} {kinds.get(c, 'double')}" for c in fusion.BIN_COLUMNS))
    irrigation = spark.createDataFrame([(noon.date(), 7, 0, 3, 2.5)], SCHEMAS["irrigation"])
    labels = spark.createDataFrame([(noon, "1_1_0", -1.5, 3)], SCHEMAS["tree_swp"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = fusion.subdaily_features(bins, irrigation, labels)
        features.explain()
        found = features.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert [(r.irr_mm, r.avg_swp) for r in found] == [(2.5, -1.5)]
