"""Benchmark passages in training documents, found by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveprep.llm import sieve
from groveprep.llm.identity import document_key, has_id, match
from groveprep.llm.wordhash import Words, gram_hashes, words_of
from groveprep.runtime import materialize

#: A fingerprint is the least hash of GRAM words among WINDOW consecutive ones, so that every SPAN = GRAM + WINDOW - 1
#: shared words hold a fingerprint which both texts keep.
GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1
_AROUND = WINDOW - 1
_PRINTS = "hash long, place int, size int, around binary"


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The words of each document that lie in a passage of 10 words shared with a benchmark item.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; ``items`` has ``item_id`` and ``text``;
    further columns are ignored. Words are runs of ASCII letters and digits and non-ASCII
    characters; ASCII case doesn't count. An item of fewer than 10 words is one passage as a whole.
    One without words matches nothing.

    Returns one row per document: ``doc_id``, ``n_words``, ``items`` (distinct ids, as strings, in
    order) and ``spans`` (word ranges ``start, end`` with ``end`` excluded, disjoint and in order).
    Null and empty texts have no words; documents without a passage have empty arrays. Documents without an id keep a null.
    An item without an id is found like others, but not listed. Rows that repeat an id share their spans and items.
    """
    return _passages(docs, items).withColumn("doc_id", F.when(F.col("given"), F.col("doc_id"))).drop("given")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a benchmark passage."""
    return match(docs, _passages(docs, items).where(F.size("spans") > 0).select("doc_id"), "left_anti").select(docs.columns)


def _passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The passages by document key."""
    item_prints = materialize(items.select(F.col("item_id").cast("string"), "text").mapInArrow(_item_prints, f"item_id string, {_PRINTS}"))
    lengths = sorted(r.size for r in item_prints.where(F.col("size") < SPAN).select("size").distinct().collect())
    cells = docs.sparkSession.sparkContext.broadcast(sieve.as_array(sieve.build(item_prints.select("hash"))))
    found = materialize(docs.select(document_key().alias("doc_id"), has_id().alias("given"), "text").mapInArrow(_doc_prints(cells, lengths), f"doc_id long, given boolean, n_words long, prints array<struct<{_PRINTS.replace(' ', ':').replace(',:', ',')}>>"))

    prints = found.select("doc_id", F.inline("prints"))
    # what many items share, such as a preamble, is met once, and stands for all of them until the end
    passages = materialize(item_prints.groupBy("hash", "size", "around").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
                           .select("hash", "size", F.col("around").alias("item_around"), "items", F.md5(F.to_json("items")).alias("shared_by")))
    met = prints.join(passages.drop("items"), ["hash", "size"])
    hits = materialize(met.select("doc_id", "place", "size", "around", "shared_by", "item_around")
                       .mapInArrow(_extend, "doc_id long, shared_by string, start int, end int").distinct())

    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    runs = (hits.select("doc_id", "start", "end").distinct()
            .withColumn("new", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
            .withColumn("run", F.sum("new").over(by_start))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    which = (hits.select("doc_id", "shared_by").distinct().join(passages.select("shared_by", "items").dropDuplicates(["shared_by"]), "shared_by")
             .groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    hit = runs.join(which, "doc_id")
    return found.select("doc_id", "given", "n_words").join(hit, "doc_id", "left").select(
        "doc_id", "given", "n_words", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position, within the slice, of all fingerprints."""
    h = gram_hashes(words.hashes, GRAM)
    n = len(h) - WINDOW + 1
    if n <= 0:
        return h[:0], np.empty(0, np.int64)
    least = h[:n].copy()
    for i in range(1, WINDOW):
        np.minimum(least, h[i:n + i], out=least)
    whole = words.text[:n] == words.text[SPAN - 1:]
    kept = np.zeros(len(h), bool)
    for i in range(WINDOW):
        kept[i:n + i] |= whole & (h[i:n + i] == least)
    at = np.flatnonzero(kept)
    return h[at], at


def _around(words: Words, at: np.ndarray, outside: int) -> np.ndarray:
    """The hashes of the words that any passage of 10 words with the fingerprint can have; ``outside`` beyond the text."""
    places = at[:, None] + np.arange(-_AROUND, GRAM + _AROUND)
    text = words.text[at]
    inside = (places >= words.bounds[text][:, None]) & (places < words.bounds[text + 1][:, None])
    return np.where(inside, words.hashes[np.clip(places, 0, len(words.hashes) - 1)], np.uint64(outside))


def _prints(words: Words, h: np.ndarray, at: np.ndarray, size: int, outside: int) -> dict[str, pa.Array]:
    around = [x.tobytes() for x in _around(words, at, outside)] if size == SPAN else [b""] * len(at)
    return {"hash": pa.array(h.view(np.int64)), "place": pa.array((at - words.bounds[words.text[at]]).astype(np.int32)),
            "size": pa.array(np.full(len(at), size, np.int32)), "around": pa.array(around, pa.binary())}


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            h, at = _fingerprints(words)
            yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(words.text[at] + words.first)), **_prints(words, h, at, SPAN, 1)})
            n = np.diff(words.bounds)
            for size in np.unique(n[(n > 0) & (n < SPAN)]).tolist():
                at = words.bounds[:-1][n == size]
                yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(words.text[at] + words.first)), **_prints(words, gram_hashes(words.hashes, size)[at], at, size, 1)})


def _doc_prints(cells, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch["text"]):
                parts, owners = [], []
                for size in [SPAN, *lengths]:
                    if size == SPAN:
                        h, at = _fingerprints(words)
                    else:
                        h = gram_hashes(words.hashes, size)
                        at = np.flatnonzero(words.text[:len(h)] == words.text[size - 1:]) if len(h) else np.empty(0, np.int64)
                        h = h[at]
                    known = sieve.possible(cells.value, h)
                    parts.append(pa.StructArray.from_arrays(*_columns(_prints(words, h[known], at[known], size, 0))))
                    owners.append(words.text[at[known]])
                owner = np.concatenate(owners)
                order = np.argsort(owner, kind="stable")
                offsets = np.searchsorted(owner[order], np.arange(len(words) + 1)).astype(np.int32)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(words.first, len(words)), "given": batch["given"].slice(words.first, len(words)), "n_words": pa.array(np.diff(words.bounds)),
                                       "prints": pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(parts).take(pa.array(order)))})
    return run


def _columns(arrays: dict[str, pa.Array]) -> tuple[list[pa.Array], list[str]]:
    return list(arrays.values()), list(arrays)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each shared fingerprint word by word; what reaches the length of a passage is a hit."""
    for batch in batches:
        place, size = batch["place"].to_numpy(), batch["size"].to_numpy()
        start, end = place.copy(), place + size
        long = np.flatnonzero(size == SPAN)
        hit = np.ones(len(batch), bool)
        if len(long):
            doc, item = (np.frombuffer(b"".join(batch[c].take(pa.array(long)).to_pylist()), np.uint64).reshape(len(long), -1) for c in ("around", "item_around"))
            same = doc == item
            left = np.cumprod(same[:, :_AROUND][:, ::-1], axis=1).sum(1)
            right = np.cumprod(same[:, _AROUND + GRAM:], axis=1).sum(1)
            start[long], end[long] = place[long] - left, place[long] + GRAM + right
            hit[long] = same[:, _AROUND:_AROUND + GRAM].all(1) & (left + right >= _AROUND)
        out = pa.record_batch({"doc_id": batch["doc_id"], "shared_by": batch["shared_by"], "start": pa.array(start.astype(np.int32)), "end": pa.array(end.astype(np.int32))})
        yield out.filter(pa.array(hit))
