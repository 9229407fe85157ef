"""From raw documents to a training mix: five stages, each of which reads what the one before has written.

Every stage takes (spark, docs, folder that holds the tables) and returns the documents it keeps,
with the same columns; the last adds ``epoch`` and ``place`` in the mix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groveprep.llm import decontaminate, language, line_dedup, mixing, near_duplicates
from groveprep.runtime import scratch_path


def _in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage``, with texts handed to Python workers in batches of at most 8 MB.

    Both sides of the hand-over hold a batch, for every running task; all five stages share their executors' memory, which doesn't shrink between them.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
        return stage(spark, docs, root)
    return run


@_in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in any language, and name the language of those that came without one."""
    return language.with_language(docs, language.train(docs))


@_in_small_batches
def deduplicate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of each group of similar lines; a document that had only lines found elsewhere goes."""
    kept = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", _char_count(kept)).select(docs.columns) if "n_chars" in docs.columns else kept.select(docs.columns)


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_per_class(docs)


@_in_small_batches
def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


@_in_small_batches
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Flatten the sources' shares; every document stays, and those of small sources may appear twice."""
    return mixing.mix_sources(docs)


def _char_count(docs: DataFrame) -> Column:
    """The length of texts that lost lines; other rows keep the value they came with."""
    return F.when(docs["n_dropped"] > 0, F.length("text")).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("identify language", identify_language),
    ("deduplicate lines", deduplicate_lines),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written to the shared checkpoint folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
