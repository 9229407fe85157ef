"""What each quality filter removes, alone and in any order with the others."""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COUNTS = ["n", "good", "toxic"]
_SCHEMA = """part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
             good_lost long, toxic_lost long, shapley long"""


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


#: The usual filters by letter; each says of a text whether it fails.
FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda text: F.size(_words(text)) < 100,
    "B": lambda text: F.size(F.array_distinct(_words(text))) * 100 < F.size(_words(text)) * 80,
    "C": lambda text: (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) * 100 > F.length(text) * 10,
    "D": lambda text: text.rlike(r"[#$%&*|]"),
}


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]] = FILTERS, copies: str = "E") -> DataFrame:
    """The effect of every filter at every place of every order in which the filters can run.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Further columns
    are ignored. ``filters`` maps one letter each to a condition under which a text fails; the letter ``copies``
    stands for a filter besides these, which fails a document if one with a smaller id has the same text. Null texts
    are empty and a null language is an empty string. Rows that repeat an id are documents of their own, neither a copy of
    the other; documents without an id come after all others and are copies only of those with one. A label counts if any row of the id has it.

    Returns a row for each language (``part``), order and step: documents ``kept`` after the step and ``removed`` by it; ``redundant``, which
    fail its filter but were gone; ``unique_fails``, which fail no other filter; ``good_lost`` and ``toxic_lost``, removed here
    with quality 1 or toxic 1; and ``shapley``, the filter's removals summed over all orders.

    Documents are first counted by the set of filters that they fail, 32 cells a language with five filters. What
    passes each subset of filters then follows from those cells without another look at the documents.
    """
    cells = _count_cells(docs, labels, filters, copies)
    letters = [*filters, copies]
    return cells.groupBy("part").applyInPandas(lambda part: _steps(part, letters), _SCHEMA)


def _count_cells(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]], copies: str) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by language and by the filters that they fail, as bits in the order of the letters."""
    mask = sum((F.when(fails(F.col("text")), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    texts = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
             .select("doc_id", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask")))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    by_id = (texts.join(marks, "doc_id", "left").groupBy("digest", "mask", "part", "doc_id")
             .agg(F.count("*").alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in _COUNTS[1:]]))
    # one row per text and language, with the counts of its smallest id apart: however many copies a text has, they are summed where they lie
    by_text = by_id.groupBy("digest", "mask", "part").agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), *[F.col(c).alias(f"first_{c}") for c in _COUNTS])).alias("first"))
    place = F.struct("first.unknown", "first.id")
    leads = by_text.withColumn("leads", place == F.min(place).over(Window.partitionBy("digest")))
    firsts = {c: F.when(F.coalesce("leads", F.lit(True)), F.col(f"first.first_{c}")).otherwise(0) for c in _COUNTS}
    both = F.array(F.struct("mask", *[firsts[c].alias(c) for c in _COUNTS]),
                   F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), *[(F.col(c) - firsts[c]).alias(c) for c in _COUNTS]))
    return (leads.select("part", F.explode(both).alias("cell")).groupBy("part", F.col("cell.mask").alias("mask"))
            .agg(*[F.sum(f"cell.{c}").alias(c) for c in _COUNTS]))


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Per subset of filters, the summed ``counts`` of the cells that fail none of them.

    Subsets follow one another in Gray code, so each step turns one filter on or off. A cell counts how many of the running
    filters it fails; only cells whose number leaves or reaches zero change the sum.
    """
    states = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    active, running, state = np.zeros(len(masks), np.int64), counts.sum(0), 0
    states[0] = running
    for i in range(1, 1 << n_filters):
        toggled = i & -i
        state ^= toggled
        fails = (masks & toggled) != 0
        if state & toggled:
            running = running - counts[fails & (active == 0)].sum(0)
            active += fails
        else:
            active -= fails
            running = running + counts[fails & (active == 0)].sum(0)
        states[state] = running
    return states


def _steps(part: pd.DataFrame, letters: list[str]) -> pd.DataFrame:
    masks, counts, k = part["mask"].to_numpy(np.int64), part[_COUNTS].to_numpy(np.int64), len(letters)
    states = survivors(masks, counts, k)
    failing = [int(counts[(masks >> i & 1) == 1, 0].sum()) for i in range(k)]
    alone = [int(counts[masks == 1 << i, 0].sum()) for i in range(k)]
    # a subset precedes the filter in as many orders as its members and the rest can be arranged
    shapley = [sum(factorial(s.bit_count()) * factorial(k - 1 - s.bit_count()) * int(states[s, 0] - states[s | 1 << i, 0])
                   for s in range(1 << k) if not s >> i & 1) for i in range(k)]
    rows = []
    for order in permutations(range(k)):
        state, name = 0, "".join(letters[i] for i in order)
        for step, i in enumerate(order, 1):
            after = state | 1 << i
            removed, good, toxic = (int(x) for x in states[state] - states[after])
            rows.append((part["part"].iloc[0], name, step, int(states[after, 0]), removed, failing[i] - removed, alone[i], good, toxic, shapley[i]))
            state = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _SCHEMA.replace("\n", " ").split(",")])
