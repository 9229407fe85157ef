"""A sieve of fixed size: tells which keys are surely absent from a set, however large the set is.

Every key sets one bit out of 2**24. A key whose bit is not set is absent; of the others, most are
present while the set is small against the number of bits. A sieve only spares work ahead of an
exact join: at worst, with all bits set, it lets everything through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**18 cells of 64 bits, 2 MB, whatever the number of keys.
CELLS = 1 << 18


def _cell(h: Column) -> Column:
    return h.bitwiseAND(CELLS - 1)


def _bit(h: Column) -> Column:
    return F.expr("shiftleft(1L, CAST(_h >> 18 & 63 AS INT))")


def build(keys: DataFrame) -> DataFrame:
    """The sieve of the single column of ``keys`` (64-bit hashes), as at most 2**18 rows (cell, bits)."""
    return (keys.toDF("_h").where("_h IS NOT NULL").select(_cell(F.col("_h")).alias("_cell"), _bit(F.col("_h")).alias("_bits"))
            .groupBy("_cell").agg(F.bit_or("_bits").alias("_bits")))


def keep_possible(df: DataFrame, key: Column, sieve: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key may be in the sieve; the sieve's bounded size makes it fit to broadcast."""
    found = df.withColumn("_h", key).withColumn("_cell", _cell(F.col("_h")))
    return (found.join(F.broadcast(sieve), "_cell").where(F.col("_bits").bitwiseAND(_bit(F.col("_h"))) != 0)
            .drop("_h", "_cell", "_bits"))


def as_array(sieve: DataFrame) -> np.ndarray:
    """The sieve as an array of 64-bit cells, for use inside tasks; 2 MB at most."""
    out = np.zeros(CELLS, np.uint64)
    table = sieve.toArrow()
    out[table["_cell"].to_numpy()] = table["_bits"].to_numpy().view(np.uint64)
    return out


def possible(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in the sieve."""
    return (cells[(hashes & np.uint64(CELLS - 1)).astype(np.int64)] >> (hashes >> np.uint64(18) & np.uint64(63)) & np.uint64(1)).astype(bool)
