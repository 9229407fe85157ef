"""Helpers to compare a Spark result with a DuckDB oracle as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

import groveprep

SQL_DIR = Path(groveprep.__file__).parent / "jobs" / "sql"

TABLES = ("vol_water_content", "trees", "halfhourly_meteo", "daily_meteo", "irrigation", "tree_swp",
          "soil_moisture", "field_sensor", "station_daily", "irrigation_intervention", "treatment", "swp", "probe_export")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        r = round(f, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(_key(v) if isinstance(v, tuple) else round(v, 3) if isinstance(v, float) else v for v in row))


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y):
                return False
        elif x != y:
            return False
    return True


def oracle_rows(root: str, name: str, changed: dict[str, str] | None = None):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    for old, new in (changed or {}).items():
        assert old in sql, old
        sql = sql.replace(old, new)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(spark_df, root: str, name: str, changed: dict[str, str] | None = None):
    """The rows of ``spark_df`` are those of the statement ``name``, in which ``changed`` replaces constants."""
    cols, expected = oracle_rows(root, name, changed)
    got = spark_df.collect()
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    g, e = normalize(got), normalize(expected)
    if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(f"{name}: {len(g)} rows vs oracle {len(e)}; only spark {only_g}; only oracle {only_e}")
