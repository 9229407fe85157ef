"""Passages that occur more than once in a corpus, found by suffix order and cut byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groveprep.llm import sieve
from groveprep.llm.wordhash import mix, slices
from groveprep.runtime import materialize, scratch_path

#: Every window of a text is filed under the smallest hash among its strings of this many bytes.
GRAM = 32
#: Texts are read in blocks of about this many bytes.
BLOCK = 1 << 18
#: The most text whose suffixes are sorted at once. Up to this size, two ranks and a position fit one 64-bit key.
MOST = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_STRETCHES = "gram long, whole long, doc long, tag long, start int, n int, tied boolean"


def cut_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, most: int = MOST) -> DataFrame:
    """``docs`` and what is left of each text without the passages that occur more than once.

    ``docs`` has ``doc_id`` and ``text``; all columns are returned. Texts count as UTF-8 bytes, a null text has none. A window is
    a string of ``length`` bytes (40 at least) within one text. With ``keep_first``, every byte covered by a window that occurs at an earlier place goes, so that
    the first copy of each passage stays, and of text that goes on repeating itself the beginning; places are in order of ``doc_id``, null last, then position. Without it, all copies go. Matches are looked for in the
    texts as they came. Rows that repeat an id and a text are at the same place: neither is earlier than the other, but all go without ``keep_first``.

    Returns besides: ``removed``, the byte ranges taken out (start, end; in order, never adjacent), and ``kept``, the bytes left. Their cuts
    can part a character; ``make_valid_utf8(CAST(kept AS STRING))`` reads them as text.

    Neighbouring windows with the same smallest hash form a stretch, and only stretches that share their hash can hold equal windows. A
    stretch that occurs whole more than once needs no closer look. All others that share a hash meet in one task, which sorts the suffixes of their
    distinct texts: a window has an earlier match if the position before it in suffix order, among those that agree in ``length`` bytes, is smaller. Where
    more than ``most`` bytes share a hash, their windows are compared one by one across the cluster.
    """
    spark = docs.sparkSession
    docs = docs.select([c for c in docs.columns if c.lower() not in ("removed", "kept")])
    place = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "tag": F.xxhash64("text")}
    texts = docs.select(*[c.alias(n) for n, c in place.items()], F.col("text").cast("binary").alias("text"))

    folder = scratch_path(spark, "stretches")
    texts.mapInArrow(_reader(length), _STRETCHES).write.parquet(folder)
    stretches = spark.read.schema(_STRETCHES).parquet(folder)
    shared = stretches.groupBy("gram").agg(F.count("*").alias("n"), F.max("tied").alias("tied")).where("n > 1 OR tied").select("gram")
    stretches = sieve.keep_possible(stretches, F.col("gram"), materialize(sieve.build(shared)))
    alike = Window.partitionBy("gram")
    kinds = materialize(
        stretches.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.max("tied").alias("tied"), F.min(F.struct("doc", "tag", "start", "n")).alias("first"))
        .withColumns({"kinds": F.count("*").over(alike), "bytes": F.sum(F.col("first.n") + (length - 1)).over(alike)}).where("copies > 1 OR kinds > 1 OR tied"))

    end = F.col("start") + F.col("n") + (length - 1)
    again = stretches.join(kinds.where("copies > 1").select("gram", "whole", "first"), ["gram", "whole"])
    if keep_first:
        again = again.where("struct(doc, tag, start) != struct(first.doc, first.tag, first.start)")
    pieces = materialize(_texts_of(kinds.where("kinds > 1 OR tied"), texts, length))
    near = pieces.where(F.col("bytes") <= most).drop("bytes").repartition("gram").sortWithinPartitions("gram", "doc", "tag", "start")
    found = [again.select("doc", "tag", "start", end.alias("end")), near.mapInArrow(_matcher(length, keep_first), "doc long, tag long, start int, end int"),
             _one_by_one(pieces.where(F.col("bytes") > most), length, keep_first)]
    ranges = found[0].union(found[1]).union(found[2]).groupBy("doc", "tag").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    return _without(docs, place, ranges)


def _texts_of(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The text of the first copy of each kind of stretch: ``gram, bytes, doc, tag, start, piece``."""
    wanted = materialize(kinds.groupBy("first.doc", "first.tag").agg(F.collect_list(F.struct("gram", "bytes", "first.start", "first.n")).alias("wanted")))
    holders = sieve.keep_possible(texts, F.col("tag"), materialize(sieve.build(wanted.select("tag"))))
    one = F.explode("wanted").alias("one")
    return (holders.join(wanted, ["doc", "tag"]).select("doc", "tag", "text", one)
            .select("one.gram", "one.bytes", "doc", "tag", "one.start", F.expr(f"substring(text, one.start + 1, one.n + {length - 1})").alias("piece")))


def _one_by_one(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Ranges of the repeated windows among ``pieces``, each window a row of its own."""
    windows = materialize(pieces.select("doc", "tag", "start", "piece").mapInArrow(_window_reader(length), "doc long, tag long, start int, hash binary"))
    place = F.struct("doc", "tag", "start")
    several = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    again = windows.join(several, "hash")
    return (again.where(place != F.col("first")) if keep_first else again).select("doc", "tag", "start", (F.col("start") + length).alias("end"))


def _without(docs: DataFrame, place: dict, ranges: DataFrame) -> DataFrame:
    """``docs`` with the merged ranges of each text and the bytes outside of them."""
    def cut(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        removed, kept = [], []
        for t, a, b in zip(text, starts, ends):
            data = t.as_buffer() if t.is_valid else b""
            spans, left, at = [], [], 0
            if a.is_valid:
                a, reach = a.values.to_numpy(), np.maximum.accumulate(b.values.to_numpy())
                begins = np.flatnonzero(np.append(True, a[1:] > reach[:-1]))
                for x, y in zip(a[begins].tolist(), reach[np.append(begins[1:] - 1, len(a) - 1)].tolist()):
                    spans.append({"start": x, "end": y})
                    left.append(memoryview(data)[at:x])
                    at = y
            kept.append(b"".join([*left, memoryview(data)[at:]]))
            removed.append(spans)
        spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([spans, pa.array(kept, pa.binary())], names=["removed", "kept"])

    udf = F.arrow_udf(cut, "removed array<struct<start: int, end: int>>, kept binary")
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[c.alias(n) for n, c in place.items()], F.col("text").cast("binary").alias("text"))
    return (rows.join(ranges, ["doc", "tag"], "left").select("row", udf("text", "ranges.start", "ranges.end").alias("cut"))
            .select("row.*", "cut.removed", "cut.kept"))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Hasher:
    """Hashes of all strings of a block, from running sums of its bytes times powers of a number."""

    def __init__(self, length: int):
        self.length, size = length, BLOCK + length
        self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        self.values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], dtype=np.uint64, out=out[1:])
        return out

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """The texts of a column in blocks: first text, its first byte, the bytes, and where each text begins among them."""
        data, offsets = _bytes(texts)
        for i, j in slices(offsets, BLOCK):
            if offsets[j] - offsets[i] <= BLOCK:
                yield i, 0, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                continue
            # one long text: blocks overlap so that each window lies in one of them
            for at in range(0, int(offsets[j] - offsets[i]) - self.length + 1, BLOCK):
                part = data[offsets[i] + at:min(offsets[i] + at + BLOCK + self.length - 1, offsets[j])]
                yield i, at, part, np.array([0, len(part)])


def _windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """The first bytes of all windows that lie within one text."""
    count = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.arange(count.sum()) + np.repeat(bounds[:-1] - (np.cumsum(count) - count), count)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def _reader(length: int):
    """Stretches of windows that share their smallest hash; ``tied`` if its string occurs again further on, as in periodic text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, width = _Hasher(length), length - GRAM + 1
        for batch in batches:
            doc, tag = batch["doc"].to_numpy(), batch["tag"].to_numpy()
            for first, at, data, bounds in hasher.blocks(batch["text"]):
                windows = _windows(bounds, length)
                if not len(windows):
                    continue
                sums = hasher.sums(data)
                grams = mix((sums[GRAM:] - sums[:-GRAM]) * hasher.down[:len(data) - GRAM + 1])
                least = _smallest(grams, width)[windows]
                begins = np.append(True, (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1))
                tied = np.append(0, np.cumsum(~begins & (grams[windows + width - 1] == least)))
                cuts = np.flatnonzero(begins)
                ends = np.append(cuts[1:], len(windows))
                start, n = windows[cuts], ends - cuts
                whole = mix((sums[start + n + length - 1] - sums[start]) * hasher.down[start] + n.astype(np.uint64))
                text = np.searchsorted(bounds, start, "right") - 1
                yield pa.record_batch([pa.array(least[cuts].view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc[first + text]), pa.array(tag[first + text]),
                                       pa.array((start - bounds[text] + at).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(tied[ends] > tied[cuts])],
                                      names=[c.split()[0] for c in _STRETCHES.split(", ")])
    return run


def _window_reader(length: int):
    """A row for each window of each piece, with 128 bits that stand for its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(length)
        for batch in batches:
            doc, tag, begin = (batch[c].to_numpy() for c in ("doc", "tag", "start"))
            for first, at, data, bounds in hasher.blocks(batch["piece"]):
                windows = _windows(bounds, length)
                half = length // 2
                sums, parts = hasher.sums(data), []
                for a, b in ((0, length), (0, half)):
                    parts.append(mix((sums[windows + b] - sums[windows + a]) * hasher.down[windows + a]))
                text = np.searchsorted(bounds, windows, "right") - 1
                hashes = np.ascontiguousarray(np.stack(parts, axis=1)).view("S16")
                both = pa.Array.from_buffers(pa.binary(), len(windows), [None, pa.py_buffer(np.arange(len(windows) + 1, dtype=np.int32) * 16), pa.py_buffer(hashes)])
                yield pa.record_batch([pa.array(doc[first + text]), pa.array(tag[first + text]),
                                       pa.array((begin[first + text] + windows - bounds[text] + at).astype(np.int32)), both], names=["doc", "tag", "start", "hash"])
    return run


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of keys of up to 43 bits (earlier ones first if equal), which of them equal the one before, and the place of each among the distinct ones."""
    packed = keys << np.uint64(21) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64(MOST - 1)).astype(np.int64)
    packed >>= np.uint64(21)
    same = np.append(False, packed[1:] == packed[:-1])
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(~same).astype(np.uint64) - np.uint64(1)
    return order, same, ranks


def has_match(data: np.ndarray, windows: np.ndarray, length: int, earlier: bool) -> np.ndarray:
    """Which of the ``windows`` (first bytes, ascending) agree in ``length`` bytes with another one, or with an earlier one.

    Suffixes are ranked by their first 5 bytes, then by 10, 20 and so on: the ranks of two halves make up the next key.
    """
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for i in range(5):
        keys = keys << np.uint64(8) | padded[i:i + len(data)]
    ranks, size = _rank(keys)[2], 5
    while size * 2 < length:
        ranks = _rank(ranks << np.uint64(21) | np.append(ranks[size:], np.zeros(min(size, len(ranks)), np.uint64)))[2]
        size *= 2
    # in suffix order, positions ascend where all bytes agree: the neighbour before is the previous smaller position
    order, same, _ = _rank(ranks[windows] << np.uint64(21) | ranks[windows + length - size])
    out = np.zeros(len(windows), bool)
    out[order] = same if earlier else same | np.append(same[1:], False)
    return out


def _matcher(length: int, keep_first: bool):
    """Ranges covered by repeated windows, hash by hash; rows come in order of hash and place."""
    def match(groups: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(groups)
        gram, doc, tag, start = (rows[c].to_numpy() for c in ("gram", "doc", "tag", "start"))
        new = np.append(True, (gram[1:] != gram[:-1]) | (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (start[1:] != start[:-1]))
        if not new.all():  # a row of the corpus came twice
            rows, doc, tag, start = rows.filter(pa.array(new)), doc[new], tag[new], start[new]
        data, bounds = _bytes(rows["piece"])
        windows = _windows(bounds, length)
        hit = windows[has_match(data, windows, length, keep_first)]
        if not len(hit):
            return
        text = np.searchsorted(bounds, hit, "right") - 1
        begins = np.flatnonzero(np.append(True, (hit[1:] != hit[:-1] + 1) | (text[1:] != text[:-1])))
        ends, row = np.append(begins[1:] - 1, len(hit) - 1), text[begins]
        moved = start[row] - bounds[row]
        yield pa.record_batch([pa.array(doc[row]), pa.array(tag[row]), pa.array((moved + hit[begins]).astype(np.int32)),
                               pa.array((moved + hit[ends] + length).astype(np.int32))], names=["doc", "tag", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, group = [], []  # complete groups, and the last one, which may go on
        size = more = 0
        for batch in batches:
            grams = batch["gram"].to_numpy()
            cuts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(batch) else []
            for a, b in zip(cuts, [*cuts[1:], len(batch)]):
                if group and group[-1]["gram"][0].as_py() != grams[a]:
                    if size + more > MOST:
                        yield from match(whole)
                        whole, size = [], 0
                    whole, size, group, more = whole + group, size + more, [], 0
                group.append(batch.slice(a, b - a))
                more += int(np.diff(_bytes(group[-1]["piece"])[1]).sum())
        if whole and size + more > MOST:
            yield from match(whole)
            whole = []
        if whole or group:
            yield from match(whole + group)
    return run


def _bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offset of each row; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8))[at[0]:at[-1]], at - at[0]
