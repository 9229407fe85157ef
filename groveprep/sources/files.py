"""File sources and sinks: headed CSV exports and saved train / val / test datasets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groveprep.sources.published import publish, published

# Text forms used for zone-less timestamps and dates in CSV exports.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_DATE_FORMAT = "yyyy-MM-dd"

SPLITS = ("train", "val", "test")


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "dateFormat": CSV_DATE_FORMAT,
        "nullValue": "",
        "emptyValue": "",
        # ids may carry meaningful leading or trailing spaces: never trim
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV files of one column layout with a declared schema.

    Columns are taken by position, so the schema lists them in the files' order; an empty
    field is null. Malformed rows fail the read instead of silently turning into nulls.
    """
    reader = spark.read.options(**_csv_options()).option("enforceSchema", "false").schema(schema)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv_layouts(spark: SparkSession, layouts: Iterable[tuple[str | Sequence[str], T.StructType]],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Read several CSV exports whose column layouts differ and append them by column name.

    One read per layout (a single multi-path read would align columns by position); absent
    columns are null and repeats are kept. ``columns`` fixes the output column order.
    """
    frames = [read_csv(spark, paths, schema) for paths, schema in layouts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_csv_options()).csv(path)


def _log(name: str) -> str:
    return f"interim/{name}/versions"


def dataset_paths(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Where the last complete version of a saved dataset lies: its splits, ``scaler`` and ``dictionary``, as far as they were saved."""
    paths = published(spark, root, _log(name))
    if not paths:
        raise FileNotFoundError(f"no complete dataset {name!r} under {root}")
    return paths


def write_dataset(splits: DataFrame, scaler: DataFrame, dictionary: DataFrame | None, root: str,
                  name: str, split_col: str = "split", sort_by: Sequence[str] = ()) -> dict[str, str]:
    """Write train, val and test as Parquet under ``processed/<name>/``, the scaler and dictionary as JSON under ``interim/<name>/``.

    A rerun replaces the earlier dataset as a whole, once all of the new one is written. Val and test are range-partitioned and sorted by
    ``sort_by`` (series, time) so their files are in series order; train keeps its order.
    """
    tables = {}
    for s in SPLITS:
        part = splits.where(F.col(split_col) == s).drop(split_col)
        if sort_by and s != "train":
            part = part.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        tables[s] = part, f"processed/{name}/{{version}}/{s}.parquet"
    tables["scaler"] = scaler, f"interim/{name}/{{version}}/scaling_params.json"
    if dictionary is not None:
        tables["dictionary"] = dictionary, f"interim/{name}/{{version}}/dictionary.json"
    return publish(root, _log(name), tables)


def read_dataset(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None,
                 split_col: str = "split") -> DataFrame:
    """Read saved splits back as one table with a ``split`` column, keeping only ``columns``."""
    paths = dataset_paths(spark, root, name)
    out = None
    for s in SPLITS:
        df = spark.read.parquet(paths[s])
        if columns:
            df = df.select(*columns)
        df = df.withColumn(split_col, F.lit(s)).select(split_col, *[c for c in df.columns if c != split_col])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


SCALER_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()), T.StructField("has_nulls", T.BooleanType()),
])
DICTIONARY_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("code", T.LongType()),
])


FITTED = {"scaler": (SCALER_SCHEMA, "scaling_params"), "dictionary": (DICTIONARY_SCHEMA, "dictionary")}


def read_fitted(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a saved scaler and dictionary back with their declared schemas; those of a dataset belong to its splits."""
    paths = dataset_paths(spark, root, name)
    return tuple(spark.read.schema(schema).json(paths[kind]) for kind, (schema, _) in FITTED.items())


def write_fitted(table: DataFrame, root: str, name: str, kind: str) -> DataFrame:
    """Save a small fitted table (``scaler`` or ``dictionary``) by itself as JSON, replacing an earlier one of that name, and
    return it read back from storage with its declared schema."""
    schema, file = FITTED[kind]
    paths = publish(root, _log(name), {kind: (table, f"interim/{name}/{{version}}/{file}.json")})
    return table.sparkSession.read.schema(schema).json(paths[kind])
