"""Evaluate user SQL text, inline or from a file, over named source tables."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_source(spark: SparkSession, tables: Mapping[str, DataFrame], query: str | None = None,
               query_path: str | None = None) -> DataFrame:
    """Run Spark SQL text over ``tables``, each visible under its name; CTEs are allowed.

    Give the text inline (``query``) or as a file (``query_path``). The result is an ordinary
    lazy DataFrame, so Catalyst optimizes it together with whatever follows.
    """
    if (query is None) == (query_path is None):
        raise ValueError("give exactly one of query or query_path")
    if query_path is None:
        text = query
    elif os.path.exists(query_path):
        with open(query_path, encoding="utf-8") as f:
            text = f.read()
    else:
        # a file on shared storage (hdfs://, s3a://, ...): read it as one text value
        text = spark.read.text(query_path, wholetext=True).first()[0]
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
