"""Operators against plain pandas on random small frames (values made up for the tests)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from groveprep.functions.timestamps import round_to_step
from groveprep.operators import ml, reshape, temporal


def _random_readings(seed: int, n: int = 400):
    rng = np.random.default_rng(seed)
    start = np.datetime64("2010-03-27T00:00:00")
    offsets = rng.integers(0, 3 * 86400 * 1_000_000, size=n)
    ts = start + offsets.astype("timedelta64[us]")
    keys = rng.choice(["a", "b", "c_hot"], size=n, p=[0.2, 0.2, 0.6])
    v = np.round(rng.normal(0.3, 0.05, size=n), 4)
    v[rng.random(n) < 0.1] = np.nan
    p = np.round(rng.random(n), 2)
    return pd.DataFrame({"k": keys, "ts": pd.to_datetime(ts), "v": v, "p": p, "i": np.arange(n)})


def _spark_frame(spark, pdf):
    rows = [(r.k, r.ts.to_pydatetime(), None if np.isnan(r.v) else float(r.v), float(r.p), int(r.i))
            for r in pdf.itertuples()]
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                           T.StructField("v", T.DoubleType()), T.StructField("p", T.DoubleType()),
                           T.StructField("i", T.LongType())])
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resample_matches_pandas(spark, seed):
    pdf = _random_readings(seed)
    expected = (pdf.sort_values(["ts", "i"]).groupby("k")
                .apply(lambda g: g.resample("4h", on="ts").agg({"v": "mean", "p": "sum", "i": "last"}),
                       include_groups=False)
                .reset_index())
    got = temporal.resample(_spark_frame(spark, pdf), "k", "ts", 4 * 3600,
                            {"v": "mean", "p": "sum", "i": "last"}, order_by=["ts", "i"]).toPandas()
    exp = expected.sort_values(["k", "ts"]).reset_index(drop=True)
    got = got.sort_values(["k", "ts"]).reset_index(drop=True)
    assert list(got["k"]) == list(exp["k"])
    assert list(pd.to_datetime(got["ts"])) == list(exp["ts"])
    np.testing.assert_allclose(got["v"].astype(float), exp["v"].astype(float), rtol=1e-9, equal_nan=True)
    np.testing.assert_allclose(got["p"].astype(float), exp["p"].astype(float), rtol=1e-9)
    np.testing.assert_allclose(got["i"].astype(float), exp["i"].astype(float), equal_nan=True)


@pytest.mark.parametrize("seed", [4, 5])
def test_half_hour_rounding_matches_pandas(spark, seed):
    pdf = _random_readings(seed, 300)
    # add exact quarter-hour ties, where rounding goes to the even half hour
    ties = pd.DataFrame({"k": "t", "ts": pd.date_range("2010-03-28 00:15", periods=8, freq="30min"),
                         "v": 0.0, "p": 0.0, "i": range(1000, 1008)})
    pdf = pd.concat([pdf, ties], ignore_index=True)
    got = _spark_frame(spark, pdf).select("i", round_to_step("ts", 1800).alias("r")).toPandas().sort_values("i")
    exp = pdf.sort_values("i")["ts"].dt.round("30min")
    assert list(pd.to_datetime(got["r"])) == list(exp)


def test_first_appearance_codes_match_pandas(spark):
    rng = np.random.default_rng(7)
    vals = rng.choice(["x", "y", "z", None], size=200)
    pdf = pd.DataFrame({"o": np.arange(200), "c": vals})
    mapping = {v: i for i, v in enumerate(pdf["c"].unique())}
    sdf = spark.createDataFrame([(int(o), c) for o, c in zip(pdf["o"], pdf["c"])],
                                T.StructType([T.StructField("o", T.LongType()), T.StructField("c", T.StringType())]))
    d = {(r.value): r.code for r in ml.fit_ordinal(sdf, ["c"], ["o"]).collect()}
    assert d == {(None if v is None else v): i for v, i in mapping.items()}


def test_pivot_matches_pandas(spark):
    rng = np.random.default_rng(11)
    n = 300
    pdf = pd.DataFrame({"p": rng.integers(1, 4, n), "d": rng.integers(1, 20, n),
                        "depth": rng.choice([30, 60, 90], n), "m": np.round(rng.normal(-20, 5, n), 3)})
    pdf.loc[rng.random(n) < 0.2, "m"] = np.nan
    exp = pdf.pivot_table(index=["p", "d"], columns="depth", values="m").reset_index()
    sdf = spark.createDataFrame([(int(a), int(b), int(c), None if np.isnan(m) else float(m))
                                 for a, b, c, m in pdf.itertuples(index=False)],
                                "p long, d long, depth int, m double")
    got = reshape.pivot_wide(sdf, ["p", "d"], "depth", {"m": [30, 60, 90]}).toPandas()
    got = got.sort_values(["p", "d"]).reset_index(drop=True)
    exp = exp.sort_values(["p", "d"]).reset_index(drop=True)
    assert list(zip(got.p, got.d)) == list(zip(exp.p, exp.d))
    for depth in (30, 60, 90):
        np.testing.assert_allclose(got[f"m_{depth}"].astype(float), exp[depth].astype(float), equal_nan=True)
