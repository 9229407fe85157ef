"""Near-duplicate documents by consistent weighted sampling over TF-IDF weighted word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.llm import neighbours, sieve
from groveprep.llm.components import connected_components, merge_components
from groveprep.llm.identity import document_key, has_id, match
from groveprep.llm.wordhash import Words, gram_hashes, mix, slices, utf8, words_of
from groveprep.runtime import materialize

BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
#: Document frequencies are counted in a table of fixed size, by hash. An unrelated shingle in the same cell adds
#: about one part in 2,000 of the documents to a count, so frequencies below ``RARE`` all count as ``RARE``.
CELLS = 1 << 20
BLOCK = 1 << 12
RARE = 0.002
#: Weight of a shingle that every document has, against 1 for a rare one.
COMMON_WEIGHT = 0.85

_KEY_BITS = np.uint64(44)


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; further columns are ignored. Two documents are linked when the
    weighted Jaccard similarity of their shingles of ``shingle`` words reaches ``similarity``; a
    shingle weighs its count in the document times a factor that falls with its document frequency, from 1 to 0.85 for one that all documents have. Linked
    documents, directly or through others, form a class.

    Returns ``doc_id, class_id, class_size``: ``class_id`` is the smallest id in the class. A
    text with fewer words than a shingle is one shingle. A null text and a text without words are
    classes of their own. Texts that differ only in case, spacing and ASCII punctuation are the same.
    Rows that repeat an id each have their row in the result. Documents without an id keep a null; a class of nothing else
    goes by a number from 2**62 on.

    Candidates share at least one of 16 bands of 4 samples. A pair at similarity 0.8 does so with
    probability 0.9998. Each candidate pair is confirmed on the whole texts.
    """
    return _classes(docs, shingle, similarity).select(F.when(F.col("given"), F.col("doc_id")).alias("doc_id"), "class_id", "class_size")


def keep_one_per_class(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, without the documents that are near-duplicates of one with a smaller id.

    Of rows that repeat an id, or have none and the same text, one stays.
    """
    classes = _classes(docs, shingle, similarity)
    others = classes.where("doc_id != class_id").select("doc_id")
    repeated = materialize(classes.where("doc_id = class_id AND class_size > 1").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return match(docs, others, "left_anti").select(docs.columns)
    once = match(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), repeated.withColumn("key", F.col("doc_id")), "inner")
    once = once.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    return match(docs, others.union(repeated), "left_anti").select(docs.columns).union(once)


def _classes(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The classes by document key."""
    docs = docs.select(document_key().alias("doc_id"), has_id().alias("given"), "text")
    weights = docs.sparkSession.sparkContext.broadcast(_shingle_weights(docs, shingle))
    sketches = materialize(docs.mapInArrow(_sketcher(weights, shingle), "doc_id long, given boolean, exact binary, sketch binary"))

    # one document stands for all that have the same words
    same = materialize(sketches.where("exact IS NOT NULL").groupBy("exact").agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                       .select("exact", F.col("first.doc_id").alias("id"), F.col("first.sketch").alias("sketch")))
    likeness = neighbours.Likeness(keys=_band_keys, alike=lambda many, one: (many == one).sum(1), link=int(SAMPLES * similarity) - 13, same=SAMPLES - 3, full=SAMPLES, width=SAMPLES)
    pairs = materialize(neighbours.candidate_pairs(same, likeness).select("a", "b"))
    groups = connected_components(_confirm(pairs.where("a != b"), docs, weights, shingle, similarity))
    # what shares a band and is still apart
    met = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    apart = materialize(same.select("id", "sketch").join(met, "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                        .select("id", "sketch", F.coalesce("component", "id").alias("component")))
    more = materialize(neighbours.across_groups(apart, likeness, lines=docs.select(F.col("doc_id").alias("id"), F.col("text").alias("line")),
                                                prepare=_agreement(weights, shingle, similarity)))
    if not more.isEmpty():
        groups = materialize(merge_components(groups, more))

    joined = (same.select("exact", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("exact", F.coalesce("component", "id").alias("class_id")))
    classes = materialize(sketches.select("doc_id", "given", "exact").join(joined, "exact", "left")
                          .select("doc_id", "given", F.coalesce("class_id", "doc_id").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "given", "class_id", "class_size")


def _shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, hash of 44 bits, count; in the order of texts."""
    h, text = words.shingles(k)
    n = np.diff(words.bounds)
    short = np.flatnonzero((n > 0) & (n < k))
    if len(short):
        whole = [gram_hashes(words.hashes[words.bounds[i]:words.bounds[i + 1]], n[i])[0] for i in short]
        h, text = np.append(h, np.array(whole, np.uint64)), np.append(text, short)
    keys, counts = np.unique(text.astype(np.uint64) << _KEY_BITS | h >> (np.uint64(64) - _KEY_BITS), return_counts=True)
    return (keys >> _KEY_BITS).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def _shingle_weights(docs: DataFrame, shingle: int) -> np.ndarray:
    """Inverse document frequency weight per cell, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, texts = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for words in words_of(batch["text"]):
                np.add.at(cells, (_shingles(words, shingle)[1] & np.uint64(CELLS - 1)).astype(np.int64), 1)
        if texts:
            blocks = [cells[i:i + BLOCK].astype("<i8").tobytes() for i in range(0, CELLS, BLOCK)]
            yield pa.record_batch({"block": pa.array(range(-1, len(blocks)), pa.int32()), "counts": pa.array([np.int64(texts).tobytes(), *blocks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                part = np.frombuffer(counts.as_buffer(), np.int64)
                sums[block] = sums[block] + part if block in sums else part.copy()
        if sums:
            yield pa.record_batch({"block": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    found = {r.block: np.frombuffer(r.counts, np.int64) for r in rows}
    if not found:
        return np.ones(CELLS, np.float32)
    share = np.clip(np.concatenate([found[i] for i in range(CELLS // BLOCK)]) / found[-1][0], RARE, 1)
    return (COMMON_WEIGHT + (1 - COMMON_WEIGHT) * np.log(share) / np.log(RARE)).astype(np.float32)


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) variables r and ln c and uniform b of the sampling scheme, drawn once; a shingle picks a row of each by other bits of its hash."""
    rng = np.random.default_rng(71)
    size = (1 << 12, SAMPLES)
    return (rng.gamma(2, 1, size).astype(np.float32), np.log(rng.gamma(2, 1, size)).astype(np.float32), rng.random(size, np.float32))


def _sketcher(weights, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _random_tables()
        for batch in batches:
            exact, sketch = [], []
            for words in words_of(batch["text"]):
                text, h, counts = _shingles(words, shingle)
                n = np.diff(words.bounds)
                samples = np.zeros((len(words), SAMPLES), np.uint8)
                filled = np.flatnonzero(n > 0)
                if len(filled):
                    samples[filled] = _samples(text, h, counts * weights.value[(h & np.uint64(CELLS - 1)).astype(np.int64)], tables)
                whole = _text_hashes(words)
                exact += [whole[i].tobytes() if n[i] else None for i in range(len(words))]
                sketch += [s.tobytes() for s in samples]
            yield pa.record_batch({"doc_id": batch["doc_id"], "given": batch["given"], "exact": pa.array(exact, pa.binary()), "sketch": pa.array(sketch, pa.binary())})
    return run


def _text_hashes(words: Words) -> np.ndarray:
    """128 bits for each text, made from all its words in order."""
    place = np.arange(len(words.hashes)) - words.bounds[words.text]
    out = np.zeros((len(words), 2), np.uint64)
    full = np.flatnonzero(np.diff(words.bounds))
    if len(full):
        for i, salt in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
            each = mix(words.hashes ^ mix((place.astype(np.uint64) + np.uint64(1)) * np.uint64(salt)))
            out[full, i] = np.add.reduceat(each, words.bounds[full])
    return out


def _samples(text: np.ndarray, h: np.ndarray, weight: np.ndarray, tables: tuple[np.ndarray, ...]) -> np.ndarray:
    """One byte per text and sample; two texts agree in a sample with about the probability of their weighted Jaccard similarity.

    For each sample, a shingle of weight w gets t = floor(ln w / r + b) and ln a = ln c - r (t - b + 1);
    the shingle with the smallest a is drawn. Since a depends on the shingle and t alone, equal
    minima mean that the same shingle was drawn at the same weight level.
    """
    r_all, c_all, b_all = tables
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    best = np.full((len(starts), SAMPLES), np.inf, np.float32)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
    log_w, low = np.log(weight).astype(np.float32), np.uint64(0xFFF)
    for i in range(0, len(h), 4096):
        part = h[i:i + 4096]
        r = r_all[(part & low).astype(np.int64)]
        b = b_all[(part >> np.uint64(12) & low).astype(np.int64)]
        t = log_w[i:i + 4096, None] / r
        t += b
        np.floor(t, out=t)
        t -= b
        t += 1
        t *= r
        a = np.subtract(c_all[(part >> np.uint64(24) & low).astype(np.int64)], t, out=t)
        who = owner[i:i + 4096]
        cuts = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
        for text_at, x, y in zip(who[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(a)]):
            np.minimum(best[text_at], np.minimum.reduce(a[x:y], axis=0), out=best[text_at])
    return (mix(best.view(np.uint32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.uint8)


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    """A bucket key for each band, made from the band's samples and its number."""
    bands = np.ascontiguousarray(sketch).view(np.uint32).astype(np.uint64)
    return mix(bands << np.uint64(8) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _confirm(pairs: DataFrame, docs: DataFrame, weights, shingle: int, similarity: float) -> DataFrame:
    """The candidate pairs whose whole texts reach the similarity."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [np.empty(0, bool)]
            for i, j in slices(utf8(batch["text_a"])[1] + utf8(batch["text_b"])[1]):
                sides = [_weighted(batch[c].slice(i, j - i), weights.value, shingle) for c in ("text_a", "text_b")]
                passed.append(_weighted_jaccard(*sides, j - i) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(passed)))

    members = pairs.select(F.xxhash64("a")).union(pairs.select(F.xxhash64("b")))
    texts = sieve.keep_possible(docs, F.xxhash64("doc_id"), sieve.build(members))
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _agreement(weights, shingle: int, similarity: float) -> Callable[[pa.Array], neighbours.Agree]:
    """Tells, for given texts, which pairs of them reach the similarity."""
    def of(texts: pa.Array) -> neighbours.Agree:
        keys, weight = _weighted(texts, weights.value, shingle)
        row = (keys >> _KEY_BITS).astype(np.int64)
        bounds, total = np.searchsorted(row, np.arange(len(texts) + 1)), np.bincount(row, weight, len(texts))
        known, place = np.unique(keys & np.uint64((1 << 44) - 1), return_inverse=True)
        mine = np.zeros(len(known))

        def agree(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            passed = np.zeros(len(one), bool)
            cuts = np.append(np.flatnonzero(np.append(True, one[1:] != one[:-1])), len(one)).tolist() if len(one) else []
            for start, end in zip(cuts, cuts[1:]):  # a text against all it is paired with
                own = slice(bounds[one[start]], bounds[one[start] + 1])
                mine[place[own]] = weight[own]
                for i in range(start, end, 256):
                    them = other[i:min(i + 256, end)]
                    sizes = bounds[them + 1] - bounds[them]
                    at = np.arange(sizes.sum()) + np.repeat(bounds[them] - np.cumsum(sizes) + sizes, sizes)
                    shared = np.bincount(np.repeat(np.arange(len(them)), sizes), np.minimum(mine[place[at]], weight[at]), len(them))
                    passed[i:i + len(them)] = shared / np.maximum(total[one[start]] + total[them] - shared, 1e-9) >= similarity
                mine[place[own]] = 0
            return passed
        return agree
    return of


def _weighted(texts: pa.Array, weights: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and shingle as one sorted key, and the shingle's weight."""
    keys, values = [], []
    for words in words_of(texts):
        row, h, counts = _shingles(words, shingle)
        keys.append((row + words.first).astype(np.uint64) << _KEY_BITS | h)
        values.append(counts * weights[(h & np.uint64(CELLS - 1)).astype(np.int64)])
    return np.concatenate(keys), np.concatenate(values)


def _weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Sum of the smaller weights over sum of the larger ones, for each of ``n`` rows."""
    total = sum(np.bincount((k >> _KEY_BITS).astype(np.int64), w, n) for k, w in (left, right))
    keys, at_left, at_right = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.bincount((keys >> _KEY_BITS).astype(np.int64), np.minimum(left[1][at_left], right[1][at_right]), n)
    return shared / np.maximum(total - shared, 1e-9)
