"""Randomized checks against brute-force Python versions (inputs generated here, made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groveprep.functions.timestamps import round_to_step
from groveprep.operators import quality

EPOCH = dt.datetime(1970, 1, 1)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _round_half_even(micros: int, step: int) -> int:
    q, r = divmod(micros, step)
    if 2 * r > step or (2 * r == step and q % 2 == 1):
        q += 1
    return q * step


@SLOW
@given(st.lists(st.integers(min_value=-10 * 365 * 86400 * 10**6, max_value=60 * 365 * 86400 * 10**6),
                min_size=1, max_size=200),
       st.sampled_from([900, 1800, 3600, 4 * 3600]))
def test_rounding_matches_integer_arithmetic(spark, micros, step_seconds):
    # quarter-step ties are added on purpose
    values = micros + [m - m % (step_seconds * 10**6) + step_seconds * 10**6 // 2 for m in micros[:20]]
    rows = [(i, EPOCH + dt.timedelta(microseconds=m)) for i, m in enumerate(values)]
    df = spark.createDataFrame(rows, "i long, t timestamp_ntz")
    got = {r.i: r.r for r in df.select("i", round_to_step("t", step_seconds).alias("r")).collect()}
    for i, m in enumerate(values):
        assert got[i] == EPOCH + dt.timedelta(microseconds=_round_half_even(m, step_seconds * 10**6))


series_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=30),
              st.one_of(st.none(), st.sampled_from([-250.0, -199.0, -198.9, -50.0, -5.0]))),
    min_size=1, max_size=120)


def _brute_force(rows, floor=-199.0, min_rows=20):
    out = {}
    for s in {r[0] for r in rows}:
        mine = sorted(((d, v) for k, d, v in rows if k == s), key=lambda dv: dv[0])
        days = [d for d, _ in mine]
        vals = [v for _, v in mine]
        out[s] = {
            "saturated": any(v is not None and v <= floor for v in vals),
            "all_null": all(v is None for v in vals),
            "short": len(mine) < min_rows,
            "gapped": any(b - a != 1 for a, b in zip(days, days[1:])),
        }
    return out


@SLOW
@given(series_rows)
def test_screening_flags_match_brute_force(spark, rows):
    start = dt.date(2010, 1, 1)
    df = spark.createDataFrame([(k, start + dt.timedelta(days=d), v) for k, d, v in rows],
                               T.StructType([T.StructField("s", T.StringType()), T.StructField("d", T.DateType()),
                                             T.StructField("v", T.DoubleType())]))
    flags = quality.series_flags(df, ["s"], "d", "v").groupBy("s").agg(
        *[F.max(c).alias(c)
          for c in ("saturated", "all_null", "short", "gapped")]).collect()
    got = {r.s: {c: r[c] for c in ("saturated", "all_null", "short", "gapped")} for r in flags}
    assert got == _brute_force(rows)
