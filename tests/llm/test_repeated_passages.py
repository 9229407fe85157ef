"""Repeated passages against a table of all strings of the length asked for; all texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from groveprep.llm.repeated_passages import cut_repeats, has_match


def by_table(rows, length, keep_first):
    """Removed ranges and bytes left of each row, from the places of every string."""
    places = defaultdict(list)
    data = [(t or "").encode() for _, t in rows]
    order = [((i is None, i or 0), t or "") for i, t in rows]
    for row, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((order[row][0], order[row][1], at))
    out = []
    for row, text in enumerate(data):
        covered = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            found = places[text[at:at + length]]
            if (order[row][0], order[row][1], at) != min(found, key=lambda p: (p[0], p[2])) if keep_first else len(found) > 1:
                covered[at:at + length] = True
        edges = np.flatnonzero(np.diff(np.append(False, covered).astype(int)))
        spans = tuple(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((str(rows[row][0]), spans, bytes(b for b, c in zip(text, covered) if not c)))
    return sorted(out)


def made_up_texts():
    rng = random.Random(9)

    def noise(n):
        return "".join(rng.choices("abcdefghijklmnop éß\n", k=n))

    shared = [noise(n) for n in (45, 60, 90, 150, 400)]
    texts = [None, "", "short", "x" * 700, "ab" * 300, "ab" * 20, noise(300) + "x" * 100]
    for _ in range(60):
        parts = [noise(rng.randint(0, 120)) for _ in range(3)]
        for _ in range(2):
            part = rng.choice(shared)
            begin = rng.randint(0, 20)
            parts.insert(rng.randint(0, 3), part[begin:len(part) - rng.randint(0, 20)])
        texts.append("".join(parts))
    return [(i * 7 - 50, t) for i, t in enumerate(texts)] + [(900 + i, texts[20]) for i in range(5)] + [(None, noise(80) + shared[3])]


def as_rows(cut):
    return sorted((str(r.doc_id), tuple((s.start, s.end) for s in r.removed), bytes(r.kept)) for r in cut.collect())


@pytest.mark.parametrize("most", [1 << 21, 1500, 0])
@pytest.mark.parametrize("keep_first", [True, False])
def test_equals_table_of_strings(spark, keep_first, most):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("doc", "tag", "start", "ranges", "removed", "row")}).repartition(6)
    cut = cut_repeats(docs, 50, keep_first, most)
    assert cut.columns == ["doc_id", "text", "doc", "tag", "start", "ranges", "row", "removed", "kept"]
    assert as_rows(cut) == by_table(rows, 50, keep_first)


def test_repeated_rows_and_long_texts(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh ", k=700_000))
    rows = [(1, long), (2, "ü" + long[300_000:300_400]), (3, long[:250] + "-"), (3, long[:250] + "-"), (4, "q" * 300), (4, "q" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = {(r.doc_id, len(r.kept)) for r in cut_repeats(docs).collect()}
    assert first == {(1, 700_000), (2, 2), (3, 1), (4, 1)}  # of a run of one letter, all later windows repeat the first
    every = {(r.doc_id, len(r.kept)) for r in cut_repeats(docs, keep_first=False).collect()}
    assert every == {(1, 700_000 - 650), (2, 2), (3, 0), (4, 0)}
    assert cut_repeats(docs.limit(0)).isEmpty()


def test_matches_in_suffix_order():
    data = np.frombuffer(b"banana bandana banana banal", np.uint8)
    windows = np.arange(len(data) - 5)
    strings = [data[i:i + 6].tobytes() for i in windows]
    assert has_match(data, windows, 6, earlier=True).tolist() == [s in strings[:i] for i, s in enumerate(strings)]
    assert has_match(data, windows, 6, earlier=False).tolist() == [strings.count(s) > 1 for s in strings]
