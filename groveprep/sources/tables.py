"""Declared schemas of the source tables and readers that apply them.

Reading with a declared schema (never inferred) keeps types stable across files and lets
the Parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _DT, _I = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROBE_CHANNELS = ("vmc_10", "vmc_30", "vmc_50", "vmc_70")

SCHEMAS: dict[str, T.StructType] = {
    # sub-daily dataset
    "vol_water_content": _schema(("id", _L), ("tree_id", _S), ("datetime", _TS),
                                 *[(c, _D) for c in PROBE_CHANNELS]),
    "probe_export": _schema(("line", _L), ("tree_id", _S), ("datetime", _TS), *[(c, _D) for c in PROBE_CHANNELS],
                            ("treatment", _I)),
    "trees": _schema(("tree_id", _S), ("plot_id", _L), ("variety", _S), ("planting_year", _I)),
    "halfhourly_meteo": _schema(("id", _L), ("date", _DT), ("datetime", _S), ("field_id", _L),
                                ("avg_temp", _D), ("avg_humidity", _D), ("wind_speed", _D),
                                ("wind_dir", _D), ("radiation", _D), ("dew_point_kpa", _D),
                                ("precipitation", _D)),
    "daily_meteo": _schema(("date", _DT), ("field_id", _L), ("temp", _D), ("precip_mm", _D),
                           ("eto_mm", _D)),
    "irrigation": _schema(("date", _DT), ("plot_id", _L), ("field_id", _L), ("treatment", _I),
                          ("irr_mm", _D)),
    "tree_swp": _schema(("date", _TS), ("tree_id", _S), ("avg_swp", _D), ("treatment", _I)),
    # depth dataset
    "soil_moisture": _schema(("sensor_id", _L), ("measurement_date", _DT), ("measurement_year", _I),
                             ("depth_cm", _I), ("soil_moisture", _D), ("soil_temp", _D)),
    "field_sensor": _schema(("sensor_id", _L), ("plot_id", _L), ("orchard_id", _L),
                            ("orchard_name", _S), ("soil_text_0to30cm", _S), ("installed_on", _DT)),
    "station_daily": _schema(("sensor_id", _L), ("orchard_id", _L), ("measurement_date", _TS),
                             ("eto", _D), ("precip_daily", _D)),
    "irrigation_intervention": _schema(("plot_id", _L), ("irrigation_date", _TS),
                                       ("irrigation_amount", _D)),
    "treatment": _schema(("plot_id", _L), ("treatment_year", _I), ("irrigation_treatment", _S),
                         ("pruning_treatment", _S)),
    "swp": _schema(("plot_id", _L), ("measurement_date", _TS), ("swp_mpa", _D)),
}

DEPTH_TABLES = ("soil_moisture", "field_sensor", "station_daily", "treatment",
                "irrigation_intervention", "swp")
FUSION_TABLES = ("vol_water_content", "trees", "halfhourly_meteo", "daily_meteo", "irrigation",
                 "tree_swp")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or SCHEMAS)}
