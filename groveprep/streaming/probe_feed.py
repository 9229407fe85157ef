"""Structured Streaming over the probe feed.

* :func:`start_curation` - the batch curation (sentinel filter, half-hour grid, treatment,
  field) applied to a stream and appended to a Parquet table. The file sink and the
  checkpoint make it exactly-once: a restart resumes after the last committed micro-batch.
* :func:`start_bins` - per-tree 4-hour bins (count and channel means) kept in streaming
  state with a watermark on the bin start, so readings up to the allowed lateness still
  update their bin and older state is evicted. Every micro-batch writes the bins it changed,
  and now and then all bins, to its own ``batch_id=N`` folder (overwritten if the batch is replayed), and
  :func:`read_bins` returns the latest version of each bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from groveprep.functions.timestamps import epoch_micros, floor_to_step, interval_seconds
from groveprep.plans.fusion import curate_probe_feed
from groveprep.sources.tables import PROBE_CHANNELS, SCHEMAS


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw probe feed as a stream of Parquet files under ``path`` (declared schema)."""
    reader = spark.readStream.schema(SCHEMAS["vol_water_content"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_curation(feed: DataFrame, sink_path: str, checkpoint_path: str,
                   available_now: bool = True) -> StreamingQuery:
    """Curate the feed continuously and append it to the Parquet table at ``sink_path``."""
    writer = (curate_probe_feed(feed).writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bins_of(feed: DataFrame, sample_rate: str = "4h", lateness: str = "40 days") -> DataFrame:
    """Streaming per-tree bins of the curated feed: reading count and channel means."""
    curated = curate_probe_feed(feed)
    bin_start = floor_to_step("datetime", interval_seconds(sample_rate))
    # watermarks need an instant: the bin start read as UTC, independent of the session zone
    binned = curated.withColumns({"bin": bin_start, "_event": F.timestamp_micros(epoch_micros(bin_start))})
    # a reading's event time is its bin's start, up to a bin length before it: the watermark waits as much longer
    delay = f"{lateness} {interval_seconds(sample_rate)} seconds"
    return (binned.withWatermark("_event", delay).groupBy("tree_id", "_event", "bin")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in PROBE_CHANNELS])
            .drop("_event"))


def start_bins(feed: DataFrame, table_path: str, checkpoint_path: str, sample_rate: str = "4h",
               lateness: str = "40 days", available_now: bool = True, whole_every: int = 50) -> StreamingQuery:
    """Maintain the bin table: each micro-batch writes the bins it updated to a folder of its own.

    Every ``whole_every``-th one writes all bins there are, so that readers need no older folder; those can be deleted.
    """
    if whole_every < 2:
        raise ValueError("whole_every must be at least 2")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        whole = batch_id % whole_every == whole_every - 1
        if whole:
            earlier = batch.sparkSession.read.parquet(table_path).where(F.col("batch_id") < batch_id)
            batch = _latest(_recent(earlier).drop("whole").unionByName(batch.withColumn("batch_id", F.lit(batch_id)))).drop("batch_id")
        batch.write.mode("overwrite").parquet(f"{table_path}/whole={str(whole).lower()}/batch_id={batch_id}")

    writer = (bins_of(feed, sample_rate, lateness).writeStream.outputMode("update")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bins(spark: SparkSession, table_path: str) -> DataFrame:
    """Current bin table: for each (tree, bin) the version written by the latest micro-batch."""
    return _latest(_recent(spark.read.parquet(table_path))).select("tree_id", F.col("bin").alias("datetime"), "n", *PROBE_CHANNELS)


def _latest(versions: DataFrame) -> DataFrame:
    """The latest version of each bin."""
    newest = Window.partitionBy("tree_id", "bin").orderBy(F.col("batch_id").desc())
    return versions.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r")


def _recent(versions: DataFrame) -> DataFrame:
    """The versions from the last folder with all bins onwards."""
    start = versions.where(F.col("whole") == "true").agg(F.max("batch_id")).first()[0]
    return versions if start is None else versions.where(F.col("batch_id") >= start)
