"""A trie of conversations by their turns, built from neighbours in sorted order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.operators.enrich import broadcast_if_small
from groveprep.runtime import materialize

#: Bytes that stand for a turn: 16 of a digest of role and text, 4 for the text's length.
TURN = 20
#: Conversations of one sorted stretch that are linked in memory at once, and the most bytes of their paths.
STRETCH, STRETCH_BYTES = 10_000, 1 << 24
_NODES = """conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
            ends_sha256 string, node binary, parent binary"""
_NOTHING = hashlib.sha256(b"").hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """Every distinct beginning of a conversation, with the conversations that share it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Turns are in order of ``turn``, null first,
    and those that repeat a number in a fixed order of their content. A null role or text is empty. ``conversations`` may list (in ``conv_id``)
    conversations that have no turn at all. Rows without ``conv_id`` belong to no conversation and are left out.

    A node at depth d is a distinct sequence of d turns; the root has none. Returns, per node: ``conv_id``, the smallest conversation that
    starts with it; ``depth``; ``parent_conv_id``; ``n_convs``, the conversations that start with it; ``n_children``; ``n_leaves``, nodes without children
    in its subtree; ``saved_tokens``, the bytes spared in its subtree if every node's last text is kept once instead of once a
    conversation; ``ends_sha256``, a digest of the conversations that end here. Without conversations there are no nodes.

    Each conversation becomes a path of 20 bytes a turn, and equal paths one row. Paths are sorted across the cluster.
    In every stretch of sorted paths, neighbours are linked in descending depth of what they share. Nodes that the stretch has in
    common with the next one or the one before are summed over all stretches; all others are complete. ``stretch`` is how many paths are linked at once. A single
    conversation's path and texts of one turn have to fit a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.substring(told, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    paths = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn.alias("told")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.told", "")).alias("path")))
    if conversations is not None:
        everyone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = everyone.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.unhex(F.lit(""))).alias("path"))
    # ids of equal paths are gathered in ranges of 65,536, so that no row grows with the number of copies
    runs = (paths.groupBy("path", F.shiftright("conv_id", 16).alias("ids_from"))
            .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))
    ordered = materialize(runs.repartitionByRange("path").sortWithinPartitions("path", "ids_from"))
    ends = ordered.select("path").mapInArrow(_ends, "part int, first binary, last binary")
    shared = {r.part: (r.before, r.after) for r in ends.repartition(1).sortWithinPartitions("part").mapInArrow(_shared, "part int, before int, after int").collect()}
    nodes = materialize(ordered.mapInArrow(_linker(shared, stretch), _NODES))

    columns = [c.split()[0] for c in _NODES.split(",")][:-2]
    across = materialize(nodes.where("node IS NOT NULL").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in columns[3:7]],
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent")))
    below = nodes.where("node IS NULL AND parent IS NOT NULL").drop("node", "parent_conv_id").unionByName(across.drop("node"))
    parents = broadcast_if_small(across.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    found = below.join(parents, "parent", "left").select(columns).union(nodes.where("node IS NULL AND parent IS NULL").select(columns))
    return found.withColumn("depth", F.col("depth").cast("long")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))


def _common(a: bytes, b: bytes) -> int:
    """How many turns two paths share from their beginnings."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * TURN:middle * TURN] == b[low * TURN:middle * TURN] else (low, middle - 1)
    return low


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a partition."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch["path"][0].as_py() if first is None else first
            last = batch["path"][-1].as_py()
    if first is not None:
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "first": [first], "last": [last]})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each partition's ends share with the partition before and after; -1 where there is none."""
    parts, before, last = [], [], None
    for batch in batches:
        for part, first, end in zip(batch["part"].to_pylist(), batch["first"], batch["last"]):
            parts.append(part)
            before.append(-1 if last is None else _common(last, first.as_py()))
            last = end.as_py()
    if parts:
        yield pa.record_batch([pa.array(x, pa.int32()) for x in (parts, before, [*before[1:], -1])], names=["part", "before", "after"])


def _linker(shared: dict[int, tuple[int, int]], stretch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = shared.get(TaskContext.get().partitionId(), (-1, -1))
        held: list[list] = []  # path, conversations, smallest id, digest of ids
        size = 0
        for batch in batches:
            for path, n, least, ids in zip(batch["path"].to_pylist(), batch["n"].to_pylist(), batch["least"].to_pylist(), batch["ids"].to_pylist()):
                if held and held[-1][0] == path:
                    held[-1][1] += n
                    held[-1][2] = min(held[-1][2], least)
                    held[-1][3].update(b"," + ids.encode())
                    continue
                if len(held) == stretch or size > STRETCH_BYTES:
                    next_shares = _common(held[-1][0], path)
                    yield _link(held, before, next_shares)
                    held, size, before = [], 0, next_shares
                held.append([path, n, least, hashlib.sha256(ids.encode())])
                size += len(path)
        if held:
            yield _link(held, before, after)
    return run


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """What the beginnings of a path go by outside its stretch, from no turn to ``depth`` turns."""
    digest, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        if d:
            digest.update(path[(d - 1) * TURN:d * TURN])
        keys.append(digest.digest()[:16])
    return keys


class _Node:
    __slots__ = ("depth", "left", "n", "least", "children", "leaves", "saved", "ends", "parent", "same", "across")

    def __init__(self, depth, left, n, least, children, leaves, saved, ends=None):
        self.depth, self.left, self.n, self.least, self.children, self.leaves, self.saved, self.ends = depth, left, n, least, children, leaves, saved, ends
        self.parent = self.same = None
        self.across = False


def _link(paths: list[list], before: int, after: int) -> pa.RecordBatch:
    """The nodes of a stretch of sorted, distinct paths.

    ``before`` and ``after`` say how many turns the first and the last path share with their neighbours outside. A node that begins before the stretch
    is counted as a child, and once against its saved bytes, where it begins.
    """
    last = len(paths) - 1
    shares = [before, *(_common(a[0], b[0]) for a, b in zip(paths, paths[1:])), after]
    group = list(range(len(paths)))  # union-find: a group of neighbours goes by its first path
    right = list(range(len(paths)))
    nodes: list[_Node] = []
    top: list[_Node] = []

    def add(*values) -> _Node:
        nodes.append(_Node(*values))
        return nodes[-1]

    def finish(node: _Node) -> int:
        """Complete a node once all its conversations are in; 1 if it begins in this stretch."""
        begins = int(node.left > 0 or node.depth > before)
        node.across = not begins or (right[node.left] == last and node.depth <= after)
        if node.depth:
            size = int.from_bytes(paths[node.left][0][node.depth * TURN - 4:node.depth * TURN], "big")
            node.saved += (node.n - begins) * size
        return begins

    def climb(node: _Node, depth: int) -> _Node:
        while node.depth > depth:
            begins = finish(node)
            node.parent = add(node.depth - 1, node.left, node.n, node.least, begins, node.leaves, node.saved)
            node = node.parent
        return node

    for i, (path, n, least, ids) in enumerate(paths):
        depth = len(path) // TURN
        top.append(add(depth, i, n, least, 0, int(depth > shares[i + 1]), 0, ids.hexdigest()))
    for i in sorted(range(1, len(paths)), key=lambda i: -shares[i]):
        first = i - 1
        while group[first] != first:
            group[first] = first = group[group[first]]
        a, b = climb(top[first], shares[i]), climb(top[i], shares[i])
        a.n, a.least, a.children = a.n + b.n, min(a.least, b.least), a.children + b.children
        a.leaves, a.saved, a.ends = a.leaves + b.leaves, a.saved + b.saved, a.ends or b.ends
        b.same, top[first], group[i], right[first] = a, a, first, right[i]
    root = climb(top[0], 0)
    finish(root)

    at_start, at_end = _prefix_keys(paths[0][0], before), _prefix_keys(paths[-1][0], after)

    def key(node: _Node) -> bytes:
        return at_start[node.depth] if node.left == 0 and node.depth <= before else at_end[node.depth]

    rows = []
    for node in nodes:
        if node.same is not None:
            continue
        parent = node.parent
        while parent is not None and parent.same is not None:
            parent = parent.same
        outside = parent is not None and parent.across
        rows.append((node.least, node.depth, None if parent is None or outside else parent.least, node.n, node.children, node.leaves, node.saved, node.ends,
                     key(node) if node.across else None, key(parent) if outside else None))
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in _NODES.split(",")])
