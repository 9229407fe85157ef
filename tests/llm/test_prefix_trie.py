"""The trie of conversations against one built from all their beginnings; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from groveprep.llm.prefix_trie import prefix_trie


def by_beginnings(conversations):
    """Every node of the trie, from a table of all beginnings of all conversations."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += children[node] == 0
    ends = {n: ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(n)) for n, ids in members.items()}
    return sorted((min(ids), len(n), min(members[n[:-1]]) if n else -99, len(ids), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
                  for n, ids in members.items())


def rows_of(trie):
    return sorted(tuple(-99 if x is None else x for x in r) for r in trie.collect())


@pytest.mark.parametrize("stretch", [1, 3, 10_000])
def test_equals_table_of_beginnings(spark, stretch):
    rng = random.Random(3)
    turns = [("user", "a"), ("assistant", "b"), ("user", "ünï"), ("usera", ""), ("", ""), ("user", "x" * 5000)]
    made = {i * 30_000 - 90_000: rng.choices(turns[:rng.choice([2, 6])], k=rng.choice([1, 2, 3, 6])) for i in range(150)}
    made |= {i: [turns[0], turns[1]] for i in range(1, 80)}  # copies
    rows = [(c, i or None, r or None, t or None) for c, ts in made.items() for i, (r, t) in enumerate(ts)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "in no conversation")], "conv_id long, turn int, role string, text string")
    table = table.withColumns({"path": F.lit("own"), "n": F.lit(1), "depth": F.lit(2)}).repartition(5)
    silent = spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id long")
    assert rows_of(prefix_trie(table, stretch=stretch)) == by_beginnings(made)
    assert rows_of(prefix_trie(table, silent, stretch)) == by_beginnings(made | {500: [], 501: []})


def test_empty_and_long(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).isEmpty()
    long = {c: [("user", str(i)) for i in range(3000)] + [("user", str(c))] for c in (1, 2)}
    rows = [(c, i, r, t) for c, ts in long.items() for i, (r, t) in enumerate(ts)]
    deep = prefix_trie(spark.createDataFrame(rows, schema))
    assert deep.count() == 3003 and deep.where("depth = 3000").first()[3:6] == (2, 2, 2)
