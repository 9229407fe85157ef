"""Keys for documents, also for those that come without an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys made for documents without an id begin here, so that they come after all usual ids.
MADE = 1 << 62


def document_key() -> Column:
    """``doc_id`` or, where it is null, a number made from ``text``: documents without an id are the same if their texts are."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(MADE))
    return F.coalesce(F.col("doc_id").cast("long"), made)


def has_id() -> Column:
    """Whether the document's key is its id. Ids of any size keep this apart from the key."""
    return F.col("doc_id").isNotNull()


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to be none of the columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def match(docs: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """``docs`` joined on the documents' keys to ``keyed``, whose first column holds keys and is left out of the result."""
    key = free_name(docs, "_key")
    return docs.withColumn(key, document_key()).join(keyed.withColumnRenamed(keyed.columns[0], key), key, how).drop(key)
