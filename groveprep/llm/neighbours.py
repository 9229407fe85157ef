"""Candidate pairs among sketches that share a bucket, without checking all members of a bucket against each other.

Every sketch falls into several buckets. First, inside a bucket, members come one after the other, are
compared with the leaders found so far and link to the most similar ones; a member becomes a leader itself unless it is nearly the same as one.
This happens within each input partition and then, for the leaders that are left, across partitions, so a bucket that holds a large
part of all rows is reduced where its rows lie, before anything is shuffled.

These links join most of what belongs together. Once they are checked, :func:`across_groups` compares all that is left: members of a
bucket that are still in different groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.runtime import materialize

#: In buckets of up to so many members, all are compared with one another.
FEW = 4
#: Larger buckets are compared part by part, each pair of parts in a place of its own.
PART = 2000
#: So many pairs are looked at together.
TOGETHER = 1 << 15
#: Tells for two arrays of row numbers which pairs agree.
Agree = Callable[[np.ndarray, np.ndarray], np.ndarray]
_SCHEMA = "key long, id long, sketch binary, other long, led boolean"


@dataclass(frozen=True)
class Likeness:
    """How sketches are compared.

    ``keys`` maps sketches (one per row) to bucket keys (rows by buckets). Only the first ``width`` bytes of a sketch take part in comparisons; ``alike`` gives the
    likeness of sketches to one other, or row by row to as many, ``link`` is the least likeness worth an exact check,
    ``same`` that from which a member needs no leadership of its own, and ``full`` that of equal sketches.
    """

    keys: Callable[[np.ndarray], np.ndarray]
    alike: Callable[[np.ndarray, np.ndarray], np.ndarray]
    link: int
    same: int
    full: int
    width: int


def candidate_pairs(sketches: DataFrame, likeness: Likeness) -> DataFrame:
    """Distinct pairs ``a <= b`` of ids whose sketches share a bucket and look alike, and whether ``b`` was ``led`` by ``a``.

    A pair of an id with itself says that others in a bucket may be like it; whoever has no pair is like nobody.

    A led member was nearly the same as its leader and met no later members. If a closer look tells the two
    apart, it has to be compared with others again. The smallest id is never led.

    ``sketches`` has the columns ``id`` (long, unique) and ``sketch`` (binary, all of one length).
    Buckets of up to four members have all their like pairs returned; in larger ones each
    member gets its most similar leader in each of its buckets. The others are left to :func:`across_groups`.
    """
    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, sketch = batch["id"].to_numpy(), _matrix(batch["sketch"])
            keys, sketch = likeness.keys(sketch), np.ascontiguousarray(sketch[:, :likeness.width])
            rows = np.tile(np.arange(len(ids)), keys.shape[1])
            keys = keys.T.reshape(-1)
            order = np.lexsort((ids[rows], keys))
            yield from _emit(keys[order], ids[rows[order]], sketch, rows[order], likeness)

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def leaders() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = np.asarray(batch["other"].is_valid())
                if linked.any():
                    links.append(batch.filter(pa.array(linked)))
                yield batch.filter(pa.array(~linked))

        links: list[pa.RecordBatch] = []
        for bucket in _whole_buckets(leaders()):
            yield from links
            links.clear()
            yield from _emit(bucket["key"].to_numpy(), bucket["id"].to_numpy(), _matrix(bucket["sketch"]), np.arange(len(bucket)), likeness, leaders=False)
        yield from links

    local = sketches.select("id", "sketch").mapInArrow(within_partition, _SCHEMA)
    met = local.repartition("key").sortWithinPartitions("key", "id").mapInArrow(across_partitions, _SCHEMA)
    return met.selectExpr("least(id, other) a", "greatest(id, other) b", "led").distinct()


def across_groups(sketches: DataFrame, likeness: Likeness, agree: Callable[[pa.Array, pa.Array], np.ndarray] | None = None, *,
                  lines: DataFrame | None = None, prepare: Callable[[pa.Array], Agree] | None = None) -> DataFrame:
    """All pairs ``a < b`` that share a bucket, look alike and are in different groups; or, if texts have to agree too, the links between groups that follow.

    ``sketches`` has ``id``, ``sketch`` and ``component``, the smallest id of the group. ``agree`` tells for two arrays of texts which pairs agree; or ``prepare``
    takes the texts of some rows and returns a function that tells it for two arrays of row numbers. Texts are the column ``line`` of ``sketches`` or of ``lines``,
    by ``id``. Links are pairs of components. As soon as two groups are linked within a bucket, their members
    aren't compared there any more, and only what looks like a member of another group has its text sent to buckets.
    """
    if agree is not None:
        def prepare(texts: pa.Array) -> Agree:
            return lambda one, other: agree(texts.take(pa.array(one)), texts.take(pa.array(other)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = likeness.keys(_matrix(batch["sketch"]))
                row = pa.array(np.repeat(np.arange(len(batch)), keys.shape[1]))
                yield pa.record_batch({"bucket": pa.array(keys.reshape(-1)), "id": batch["id"].take(row), "component": batch["component"].take(row)})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            ids = rows["id"].to_numpy()
            for one, other in _alike_apart(rows, likeness, np.arange(len(rows))):
                yield pa.record_batch({"a": pa.array(np.minimum(ids[one], ids[other])), "b": pa.array(np.maximum(ids[one], ids[other]))})

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            found = np.zeros(len(rows), bool)
            for one, other in _alike_apart(rows, likeness, np.arange(len(rows))):
                found[one] = found[other] = True
            yield rows.select(_PLACE).filter(pa.array(found))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            yield _links_between(rows, likeness, prepare(rows["line"]))

    dealt = materialize(sketches.select("id", "component", "sketch").mapInArrow(deal, "bucket long, id long, component long"))
    mixed = (dealt.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")).where("x < y")
             .select("bucket", F.ceil(F.col("n") / PART).alias("parts")))
    places = (dealt.join(mixed, "bucket").withColumn("part", F.expr("pmod(xxhash64(id), parts)"))
              .select("bucket", "id", "part", F.explode(F.expr("sequence(0L, parts - 1)")).alias("with"))
              .select(F.xxhash64("bucket", F.least("part", "with"), F.greatest("part", "with")).alias("key"), "bucket", "id", "part", (F.col("part") == F.col("with")).alias("own")))
    near = places.join(sketches.select("id", "component", "sketch"), "id").repartition("key").sortWithinPartitions("key", "component", "id")
    if prepare is None:
        return near.mapInArrow(pairs, "a long, b long").distinct()
    near = materialize(near.mapInArrow(look, "key long, bucket long, id long, part long, own boolean"))
    rows = near.join(sketches.select("id", "component", "sketch"), "id").join((sketches if lines is None else lines).select("id", "line"), "id")
    return rows.repartition("key").sortWithinPartitions("key", "component", "id").mapInArrow(compare, "a long, b long").distinct()


_PLACE = ["key", "bucket", "id", "part", "own"]


def _alike_apart(rows: pa.RecordBatch, likeness: Likeness, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with one key that are of different components, in different groups when their turn comes, and look alike.

    Rows are sorted by key and component. Where a bucket is compared part by part, rows of one part only meet where both are in their ``own`` place.
    """
    keys, component, bucket = (rows[c].to_numpy() for c in ("key", "component", "bucket"))
    part, own, sketch = rows["part"].to_numpy(), rows["own"].to_numpy(zero_copy_only=False), _matrix(rows["sketch"])
    short, every = np.ascontiguousarray(sketch[:, :likeness.width]), likeness.keys(sketch)
    new_key = np.append(keys[1:] != keys[:-1], True)
    ends, kin = np.flatnonzero(new_key) + 1, np.flatnonzero(new_key | np.append(component[1:] != component[:-1], True)) + 1
    at = np.arange(len(rows))
    first, last = kin[np.searchsorted(kin, at, "right")], ends[np.searchsorted(ends, at, "right")]
    before = np.append(0, np.cumsum(last - first))  # pairs of earlier rows
    for start in range(0, int(before[-1]), TOGETHER):
        pair = np.arange(start, min(start + TOGETHER, before[-1]))
        one = np.searchsorted(before, pair, "right") - 1
        other = first[one] + pair - before[one]
        meet = (group[one] != group[other]) & (own[one] | (part[one] != part[other]))
        one, other = one[meet], other[meet]
        alike = likeness.alike(short[one], short[other]) >= likeness.link
        one, other = one[alike], other[alike]
        # a pair that shares several buckets is compared in the first of them
        same = every[one] == every[other]
        here = every[one, same.argmax(1)] == bucket[one]
        if here.any():
            yield one[here], other[here]


def _links_between(rows: pa.RecordBatch, likeness: Likeness, agree: Agree) -> pa.RecordBatch:
    """The links between components that join all groups of ``rows`` with agreeing members."""
    component = rows["component"].to_numpy()
    group = np.unique(component, return_inverse=True)[1]
    links, enough = [], 256
    for one, other in _alike_apart(rows, likeness, group):
        done = 0
        while done < len(one):  # the first links spare most comparisons
            x, y = one[done:done + enough], other[done:done + enough]
            done, enough = done + enough, 2 * enough
            still = group[x] != group[y]
            x, y = x[still], y[still]
            alike = agree(x, y)
            for i, j in zip(x[alike].tolist(), y[alike].tolist()):
                if group[i] != group[j]:
                    links.append((component[i], component[j]))
                    group[group == group[j]] = group[i]
    pairs = np.sort(np.array(links, np.int64).reshape(-1, 2), axis=1)
    return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by key, in batches that end where a key does."""
    held: list[pa.RecordBatch] = []  # the last key's rows may go on in the next batch
    for batch in batches:
        if not len(batch):
            continue
        last = batch["key"][-1].as_py()
        cut = int(np.searchsorted(batch["key"].to_numpy(), last))
        if held and (cut or held[-1]["key"][-1].as_py() != last):
            yield from pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]].reshape(len(column), -1)


def _emit(keys: np.ndarray, ids: np.ndarray, sketch: np.ndarray, rows: np.ndarray, likeness: Likeness,
          leaders: bool = True) -> Iterator[pa.RecordBatch]:
    """Links found within runs of equal keys and, if wanted, the leaders of every run."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    leads, met = np.ones(len(keys), bool), np.zeros(len(keys), bool)
    # who is like a led member may be a little less like its leader, which may be led in turn across partitions
    reach = likeness.link - 2 * (likeness.full - likeness.same)
    left, right, led_by = [], [], []
    few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    for apart in range(1, FEW):  # small runs all at once
        later = np.flatnonzero(few[apart:] & (keys[apart:] == keys[:-apart])) + apart
        alike = likeness.alike(sketch[rows[later]], sketch[rows[later - apart]])
        left.extend(later[alike >= likeness.link].tolist())
        right.extend((later - apart)[alike >= likeness.link].tolist())
        led_by.extend((alike[alike >= likeness.link] >= likeness.same).tolist())
        leads[later[alike >= likeness.same]] = False
        met[later[alike >= reach]] = met[later[alike >= reach] - apart] = True
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        members = sketch[rows[start:start + size]]
        led, places, n = np.empty_like(members), np.empty(size, np.int64), 1
        led[0], places[0] = members[0], start
        for i in range(1, size):
            alike = likeness.alike(led[:n], members[i])
            near = np.flatnonzero(alike >= reach)
            if len(near):
                met[start + i] = met[places[near]] = True
            best = near[alike[near] >= likeness.link]
            if len(best) > 1:
                best = best[[alike[best].argmax()]]
            left.extend([start + i] * len(best))
            right.extend(places[best].tolist())
            led_by.extend((alike[best] >= likeness.same).tolist())
            if len(best) and alike[best].max() >= likeness.same:
                leads[start + i] = False
            else:
                led[n], places[n] = members[i], start + i
                n += 1
    met[left] = met[right] = False  # a pair says as much
    alone = np.flatnonzero(met).tolist()
    left, right, led_by = left + alone, right + alone, led_by + [False] * len(alone)
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("sketch", pa.binary()), ("other", pa.int64()), ("led", pa.bool_())])
    if left:
        yield pa.record_batch([pa.array(keys[left]), pa.array(ids[left]), pa.nulls(len(left), pa.binary()), pa.array(ids[right]), pa.array(led_by, pa.bool_())], schema=schema)
    if leaders:
        at = np.flatnonzero(leads)
        for part in np.array_split(at, max(1, len(at) // 50_000)):
            flat = np.ascontiguousarray(sketch[rows[part]])
            offsets = np.arange(len(part) + 1, dtype=np.int32) * flat.shape[1]
            binary = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.record_batch([pa.array(keys[part]), pa.array(ids[part]), binary, pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.bool_())], schema=schema)
