"""Session-level helpers: where shared intermediate data lives and how lineage is cut."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Every executor must be able to read and write it, so it is the only place where jobs
    put intermediate files. When a local session names none, a ``_checkpoints`` folder under its
    warehouse directory (``spark.sql.warehouse.dir``) is set as the checkpoint directory; on a
    cluster that folder may be one machine's own, so the setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            base = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
        current = spark.sparkContext.getCheckpointDir()
    # Spark checkpoints into a fresh per-context folder under the configured one; jobs use
    # the configured folder itself so their tables keep one path across sessions
    return current.rstrip("/").rsplit("/", 1)[0]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/groveprep/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used before a table feeds several consumers (a global bound, a fitted dictionary, a
    fitted scaler and the split itself), so upstream joins and aggregations run once and a
    lost executor does not force a recomputation from the raw sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet in the shared checkpoint folder, and read it back.

    For tables with about as many rows as the data has bins or days: columns take a fraction of the space that :func:`materialize` needs for whole rows,
    and readers take only the columns they use. Partitions and their order aren't kept.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
