"""Exact BM25 search with many queries at once over an inverted index in shards."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveprep.llm.identity import document_key, has_id
from groveprep.llm.wordhash import words_of
from groveprep.runtime import materialize

K1, B = 1.2, 0.75
#: A shard holds up to so many documents, and ends with the slice of text in which it passes so many words.
SHARD_DOCS, SHARD_WORDS = 4096, 3_000_000
#: Documents per block; each term's largest contribution in a block bounds what the block's documents can score.
BLOCK = 64
#: Terms that at least this part of a shard's documents have are kept as columns of a matrix, others as lists.
FREQUENT = 1 / 32
#: Queries are sent to the tasks in blocks of up to about so many terms (12 bytes each).
QUERY_TERMS = 2_000_000
#: Blocks whose documents are scored at once.
TOGETHER = 64
_CHUNK = 256

_SHARD = "docs binary, given binary, lengths binary, terms binary, starts binary, postings binary, counts binary"


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (``doc_id`` long, ``text``), a row per shard, kept in the shared checkpoint folder.

    A shard has its documents' ids and lengths in words, its terms as sorted 64-bit hashes, and for
    each term the places and counts of the documents that have it. Every row is one document in one shard, also if its id is null
    or repeated.
    """
    return materialize(docs.select(document_key().alias("doc_id"), has_id().alias("given"), "text").mapInArrow(_index, _SHARD))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id, doc_id, rank, score``.

    ``queries`` has ``query_id`` (long, unique) and ``text``, of which every distinct word counts once. Scores are BM25 with
    the number of documents, their mean length and the terms' document frequencies taken over
    the whole index. Equal scores (to 4 digits) rank by ``doc_id``. A query finds no document that shares no word with it; null and empty queries
    find nothing. Queries without an id are left out, and of those that repeat an id, one is asked.

    Each shard is searched by itself, block by block. The largest contributions of a query's terms in a block add up to a bound, and the block's
    documents are scored only while that bound can still lead into the query's best ``k``. The best of all shards are merged.
    """
    totals = index.mapInArrow(_totals, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
    spark = index.sparkSession
    terms = queries.where("query_id IS NOT NULL").select("query_id", "text").mapInArrow(_query_terms, "query_id long, terms binary")
    asked = materialize(terms.groupBy("query_id").agg(F.min("terms").alias("terms")))
    n_terms = asked.agg(F.sum(F.octet_length("terms"))).first()[0] or 0
    found = None
    blocks = ceil(n_terms / 8 / QUERY_TERMS)
    for block in range(blocks if totals[0] else 0):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().sort_by("query_id")
        terms = [np.frombuffer(x.as_buffer(), np.uint64) for x in part["terms"]]
        distinct = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]))
        shared = spark.sparkContext.broadcast(distinct)
        counted = index.select("terms", "starts").mapInArrow(_document_frequencies(shared), "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        frequency = np.zeros(len(distinct))
        frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
        idf = np.log1p((totals[0] - frequency + 0.5) / (frequency + 0.5)).astype(np.float64)
        bounds = np.cumsum([0, *map(len, terms)])
        batch = _Queries(part["query_id"].to_numpy(), bounds, np.searchsorted(distinct, np.concatenate([distinct[:0], *terms])).astype(np.int32), distinct, idf)
        sent = spark.sparkContext.broadcast(batch)
        best = materialize(index.mapInArrow(_search(sent, totals[1] / totals[0], k), "query_id long, doc_id long, given boolean, score double"))
        shared.destroy()
        sent.destroy()
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, doc_id long, rank int, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.when(F.col("given"), F.col("doc_id")).alias("doc_id"), "rank", "score")


@dataclass(frozen=True)
class _Queries:
    """Queries as ranges of ``term``, places in the sorted ``distinct`` terms with their weights ``idf``."""

    ids: np.ndarray
    bounds: np.ndarray
    term: np.ndarray
    distinct: np.ndarray
    idf: np.ndarray


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, given, lengths, terms, places = [], [], [], [], []

    def shard() -> pa.RecordBatch:
        every, doc = np.concatenate(terms), np.concatenate(places)
        order = np.argsort(every, kind="stable")  # documents stay in order within a term
        every, doc = every[order], doc[order]
        new = np.append(True, (every[1:] != every[:-1]) | (doc[1:] != doc[:-1]))[:len(every)]
        counts = np.diff(np.append(np.flatnonzero(new), len(every)))
        every, doc = every[new], doc[new]
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[:len(every)])
        columns = (np.concatenate(ids), np.concatenate(given), np.concatenate(lengths), every[first], np.append(first, len(every)).astype(np.int64), doc.astype(np.uint16), counts.astype(np.uint32))
        return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["docs", "given", "lengths", "terms", "starts", "postings", "counts"])

    n = size = 0
    for batch in batches:
        doc_ids, has_ids = batch["doc_id"].to_numpy(), batch["given"].to_numpy(zero_copy_only=False)
        for words in words_of(batch["text"]):
            for i in range(0, len(words), SHARD_DOCS):
                j = min(i + SHARD_DOCS, len(words))
                if n + j - i > SHARD_DOCS or size > SHARD_WORDS:
                    yield shard()
                    ids, given, lengths, terms, places, n, size = [], [], [], [], [], 0, 0
                a, b = words.bounds[i], words.bounds[j]
                ids.append(doc_ids[words.first + i:words.first + j].astype(np.int64))
                given.append(has_ids[words.first + i:words.first + j])
                lengths.append(np.diff(words.bounds[i:j + 1]).astype(np.int64))
                terms.append(words.hashes[a:b])
                places.append((words.text[a:b] - i + n).astype(np.int32))
                n, size = n + j - i, size + b - a
    if n:
        yield shard()


def _arrays(batch: pa.RecordBatch, **kinds: type) -> Iterator[list[np.ndarray]]:
    for i in range(len(batch)):
        yield [np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in kinds.items()]


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [(len(lengths), int(lengths.sum())) for lengths, in _arrays(batch, lengths=np.int64)]
        yield pa.record_batch({"docs": pa.array([s[0] for s in sums], pa.int64()), "words": pa.array([s[1] for s in sums], pa.int64())})


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch["text"]):
            terms = [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.record_batch({"query_id": batch["query_id"].slice(words.first, len(words)), "terms": pa.array(terms, pa.binary())})


def _places(sorted_terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted term is in the sorted ones, or -1."""
    if not len(sorted_terms):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(sorted_terms, wanted), len(sorted_terms) - 1)
    return np.where(sorted_terms[at] == wanted, at, -1)


def _document_frequencies(distinct):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in _arrays(batch, terms=np.uint64, starts=np.int64):
                at = _places(terms, distinct.value)
                here = np.flatnonzero(at >= 0)
                yield pa.record_batch({"term": pa.array(here.astype(np.int32)), "n": pa.array(starts[at[here] + 1] - starts[at[here]])})
    return run


def _search(queries, mean_length: float, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q: _Queries = queries.value
        scores, docs = np.zeros((len(q.ids), k)), np.full((len(q.ids), k), np.iinfo(np.int64).max)
        given = np.zeros((len(q.ids), k), bool)
        for batch in batches:
            for arrays in _arrays(batch, docs=np.int64, given=bool, lengths=np.int64, terms=np.uint64, starts=np.int64, postings=np.uint16, counts=np.uint32):
                _search_shard(q, _Shard(*arrays, mean_length), scores, docs, given)
        query, place = np.nonzero(scores > 0)
        if len(query):
            yield pa.record_batch({"query_id": pa.array(q.ids[query]), "doc_id": pa.array(docs[query, place]), "given": pa.array(given[query, place]), "score": pa.array(scores[query, place])})
    return run


class _Shard:
    """A shard with its contributions to BM25, and the largest one of every term in every block.

    Postings of a term in a block are a cell. Frequent terms also have a column in a matrix of documents by terms, which is
    kept in 64 bits and, for a first look, in 32.
    """

    def __init__(self, docs, given, lengths, terms, starts, postings, counts, mean_length: float):
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.docs, self.given, self.terms, self.postings = docs, given, terms, postings.astype(np.int64)
        self.gains = (counts * (K1 + 1) / (counts + norm[self.postings])).astype(np.float64)
        self.blocks = -(-len(docs) // BLOCK)
        sizes = np.diff(starts)

        block = postings // BLOCK
        new = np.append(True, block[1:] != block[:-1])[:len(block)]
        new[starts[:-1]] = True
        cells = np.flatnonzero(new)
        self.cell_starts, self.cell_block, self.cell_most = np.append(cells, len(block)), block[cells], np.maximum.reduceat(self.gains, cells) if len(cells) else self.gains
        self.term_cells = np.searchsorted(cells, starts)

        frequent = np.flatnonzero(sizes >= max(FREQUENT * len(docs), BLOCK))
        self.row = np.full(len(terms), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((self.blocks * BLOCK, len(frequent)), np.float64)
        posting, column = _ranges(starts[frequent], starts[frequent + 1])
        self.matrix[self.postings[posting], column] = self.gains[posting]
        self.rough = self.matrix.astype(np.float32)
        self.most = self.matrix.reshape(self.blocks, BLOCK, len(frequent)).max(1)


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of many ranges, one range after the other, and the place of the range that each is from."""
    size = end - start
    places = np.arange(size.sum())
    places -= np.repeat(np.cumsum(size) - size - start, size)
    return places, np.repeat(np.arange(len(size)), size)


def _search_shard(q: _Queries, shard: _Shard, scores: np.ndarray, docs: np.ndarray, given: np.ndarray) -> None:
    """Merge the shard's best documents into ``scores``, ``docs`` and ``given``, the best so far of each query."""
    k = scores.shape[1]
    where = _places(shard.terms, q.distinct)
    for first in range(0, len(q.ids), _CHUNK):
        last = min(first + _CHUNK, len(q.ids))
        term = q.term[q.bounds[first]:q.bounds[last]]
        query = np.repeat(np.arange(last - first), np.diff(q.bounds[first:last + 1]))
        here = where[term] >= 0
        term, query = term[here], query[here]
        at, idf = where[term], q.idf[term]

        rare = shard.row[at] < 0
        weights = np.zeros((last - first, shard.matrix.shape[1]), np.float64)
        weights[query[~rare], shard.row[at[~rare]]] = idf[~rare]
        rough = weights.astype(np.float32)
        cell, owner = _ranges(shard.term_cells[at[rare]], shard.term_cells[at[rare] + 1])
        asker, weight, block_of = query[rare][owner], idf[rare][owner], shard.cell_block[cell]
        bound = weights @ shard.most.T + np.bincount(asker * shard.blocks + block_of, shard.cell_most[cell] * weight, (last - first) * shard.blocks).reshape(-1, shard.blocks)

        best, found, flags = scores[first:last], docs[first:last], given[first:last]
        promising = np.argsort(-bound.sum(0))
        for blocks in np.split(promising, range(1, shard.blocks, TOGETHER)):  # the first one alone, as its scores spare others
            live = (bound[:, blocks] > 0) & (bound[:, blocks] >= best[:, -1:] - 1e-3)
            alive, blocks = np.flatnonzero(live.any(1)), blocks[live.any(0)]
            if not len(alive):
                continue
            width = len(blocks) * BLOCK
            row, column = np.full(last - first, -1), np.full(shard.blocks, -1)
            row[alive], column[blocks] = np.arange(len(alive)) * width, np.arange(len(blocks)) * BLOCK
            row, column = row[asker], column[block_of]
            cells = np.flatnonzero((row >= 0) & (column >= 0))
            start, end = shard.cell_starts[cell[cells]], shard.cell_starts[cell[cells] + 1]
            posting = _ranges(start, end)[0]
            spot = np.repeat(row[cells] + column[cells] - block_of[cells] * BLOCK, end - start)
            spot += shard.postings[posting]
            gain = np.repeat(weight[cells], end - start)
            gain *= shard.gains[posting]
            exact = np.bincount(spot, gain, len(alive) * width).astype(np.float64, copy=False).reshape(-1, width)
            columns = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            now = exact + rough[alive] @ shard.rough[columns].T

            # a sum of n products of positive 32-bit numbers is off by less than n + 4 roundings; what may be among the best is added up again in 64 bits
            off = (len(shard.most.T) + 4) * 2.0 ** -24
            least = best[alive, -1]
            if k < width:
                least = np.maximum(least, np.partition(now, width - k, axis=1)[:, width - k] * (1 - off))
            who, doc = np.nonzero((now > 0) & (now * (1 + off) >= least[:, None] - 1e-3))
            for i in range(0, len(who), _CHUNK * 8):
                some, there = who[i:i + _CHUNK * 8], doc[i:i + _CHUNK * 8]
                exact[some, there] += np.einsum("ij,ij->i", weights[alive[some]], shard.matrix[columns[there]])
            _merge(best, found, flags, alive[who], exact[who, doc].round(4), shard.docs[columns[doc]], shard.given[columns[doc]])


def _merge(best: np.ndarray, found: np.ndarray, flags: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, given: np.ndarray) -> None:
    """Let documents with their scores into the best of their rows; equal scores rank by id."""
    rows, k = np.unique(row), best.shape[1]
    row = np.concatenate([np.repeat(rows, k), row])
    score, ids, given = (np.concatenate([old[rows].ravel(), new]) for old, new in ((best, score), (found, ids), (flags, given)))
    order = np.lexsort((ids, -score, row))
    starts = np.searchsorted(row[order], rows)
    top = order[starts[:, None] + np.arange(k)]
    best[rows], found[rows], flags[rows] = score[top], ids[top], given[top]
