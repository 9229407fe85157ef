"""Large ids, chains of likeness, ties and very long texts; all texts are made up for the tests."""

import math
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from groveprep.llm import decontaminate, licenses, line_dedup, near_duplicates, neighbours, search, toxicity
from groveprep.llm.chat import ChatTemplate, digest_conversations
from groveprep.llm.license_texts import WORDINGS
from tests.llm.test_texts import prose


def test_ids_of_any_size_come_back(spark):
    text = prose(random.Random(1), 60)
    ids = [(1 << 62) + 5, (1 << 63) - 1, -7]
    docs = spark.createDataFrame([(i, text) for i in ids] + [(None, text)], "doc_id long, text string")
    items = spark.createDataFrame([("a", text)], "item_id string, text string")
    results = (near_duplicates.near_duplicates(docs), decontaminate.find_passages(docs, items),
               search.search(search.build_index(docs), spark.createDataFrame([(1, text)], "query_id long, text string")))
    for found in results:
        assert sorted(str(r.doc_id) for r in found.collect()) == sorted(map(str, [*ids, None]))


def test_chain_of_similar_lines_leaves_one(spark):
    """Each line is like the next one; all have the same long word, which outweighs the numbers in their sketches."""
    lines = ["Response 11 11 11 11 11"]
    for i in range(7):
        at = 9 + 3 * (i % 5)
        lines.append(lines[-1][:at] + str(20 + 9 * i) + lines[-1][at + 2:])
    assert all(line_dedup.edit_similarity(a.lower(), b.lower()) >= 0.9 for a, b in zip(lines, lines[1:]))
    assert line_dedup.edit_similarity(lines[0].lower(), lines[-1].lower()) < 0.8
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.dedup_lines(docs).where("n_dropped = 0").collect()] == [0]


def test_no_link_in_a_bucket_is_lost(spark):
    """Twenty sketches share a bucket and all look alike, but only the first and the last line are; others are more similar to either by their sketches."""
    likeness = neighbours.Likeness(keys=lambda sketch: sketch[:, :1].astype(np.int64), alike=lambda many, one: (many == one).sum(1), link=4, same=30, full=32, width=32)
    rows = [(i, bytearray([1] * 8 + [j if j < 3 * i else 99 for j in range(24)]), i, "twin" if i in (0, 19) else str(i)) for i in range(20)]
    sketches = spark.createDataFrame(rows, "id long, sketch binary, component long, line string").repartition(3)
    found = neighbours.across_groups(sketches, likeness, lambda a, b: np.array([x == y for x, y in zip(a.to_pylist(), b.to_pylist())], bool))
    assert [tuple(r) for r in found.collect()] == [(0, 19)]
    assert neighbours.across_groups(sketches, likeness).count() == 190


def test_similar_documents_among_many_that_are_nearly_so(spark):
    """Versions of one text: most pairs are a little less similar than it takes, so that few links join them."""
    rng = random.Random(5)
    base = prose(rng, 300).split()
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(300), 4):
            words[at] = f"word{i}x{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    weights = near_duplicates._shingle_weights(docs, 5)
    keys, weight = near_duplicates._weighted(pa.array(texts), weights, 5)
    shingles = [dict(zip((keys[keys >> np.uint64(44) == i] & np.uint64((1 << 44) - 1)).tolist(), weight[keys >> np.uint64(44) == i].tolist())) for i in range(len(texts))]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = sum(shingles[a][h] for h in shingles[a].keys() & shingles[b].keys())
        if shared / (sum(shingles[a].values()) + sum(shingles[b].values()) - shared) >= 0.8:
            classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    assert 20 < len(set(classes)) < len(texts) - 20
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes


def test_nine_of_ten_similar_lines_are_found(spark):
    """Pairs of lines just above the threshold, among many others."""
    rng = random.Random(2)
    pairs = []
    while len(pairs) < 400:
        words = prose(rng, rng.randint(15, 40)).split()
        changed = [prose(rng, 1) if rng.random() < 0.1 else w for w in words]
        line, other = " ".join(words), " ".join(changed)
        if 0.9 <= line_dedup.edit_similarity(line, other) < 0.95:
            pairs.append((line, other))
    texts = [line for pair in pairs for line in pair] + [prose(rng, 20) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {r.doc_id for r in line_dedup.dedup_lines(docs).where("n_dropped > 0").collect()}
    assert dropped <= set(range(1, 800, 2)) and len(dropped) >= 0.9 * 400


def test_search_ranks_copies_in_all_shards(spark):
    """Several hundred documents over four shards, with terms frequent enough to be scored by block, and more copies than places."""
    rng = random.Random(3)
    common, rare = [prose(rng, 1) + "q" for _ in range(30)], [prose(rng, 1) + "z" for _ in range(900)]
    texts = [" ".join(rng.choices(common, k=25) + rng.choices(rare, k=6)) for _ in range(700)]
    for i in range(24):
        texts[i * 29] = texts[0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    count = [Counter(t.split()) for t in texts]
    mean, df = sum(map(len, map(str.split, texts))) / len(texts), Counter(w for c in count for w in c)
    got = defaultdict(list)
    for r in search.search(search.build_index(docs), docs.where("doc_id % 50 = 0").selectExpr("doc_id query_id", "text")).orderBy("rank").collect():
        got[r.query_id].append(r.doc_id)
    for q in range(0, 700, 50):
        scores = [(-round(sum(math.log1p((700 - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in count[q] if w in c), 4), d)
                  for d, c in enumerate(count)]
        assert got[q] == [d for _, d in sorted(scores)[:10]]


def test_few_labels_are_enough_for_one_word(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rng, 20) + (" blockhead" if i % 2 else "")) for i in range(50)], "doc_id long, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    assert [r.doc_id for r in toxicity.score(docs, model).where("toxicity >= 0.5").orderBy("doc_id").collect()] == list(range(1, 50, 2))
    same = spark.createDataFrame([(i, "nothing tells these apart") for i in range(50)], "doc_id long, text string")
    model = toxicity.train(same, same.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    assert toxicity.score(same, model).where("toxicity >= 0.5").isEmpty()


def test_long_texts_take_time_in_proportion():
    scanner = licenses.Scanner(WORDINGS)
    found = scanner.scan("Released under the MIT License.\n" * 10_000)
    assert len(found) == 10_000 and {f.license for f in found} == {"MIT"} and all(a.end <= b.start for a, b in zip(found, found[1:]))

    matcher = toxicity.ahocorasick.Automaton()
    matcher.add_word(" trash", (6, 3.0))
    matcher.add_word(" trash can ", (11, -1.0))
    matcher.make_automaton()
    spent = []
    for n in (20_000, 80_000):
        begun = time.process_time()
        assert toxicity._weigh(" trash can" * n + " trash ", matcher) == pytest.approx(3.0 / math.log2(8 + (10 * n + 7) / 6))
        spent.append(time.process_time() - begun)
    assert spent[1] < 10 * spent[0] + 0.5


def test_wording_is_found_behind_many_that_compress_better():
    """Twelve made-up wordings share most of the text, but none is in it word for word; a short one is."""
    rng = random.Random(5)
    notice = prose(rng, 80).split()
    decoys = {f"other-{i}": ["License " + " ".join(prose(rng, 1) if k % 5 == 0 else w for k, w in enumerate(notice))] for i in range(12)}
    scanner = licenses.Scanner({**decoys, "short": ["Released under the Orchard License"]})
    assert [f.license for f in scanner.scan(f"License {' '.join(notice)} Released under the Orchard License")] == ["short"]


def test_items_with_a_common_preamble(spark):
    """Documents that hold a preamble get all of its items; one with a question besides, that item's words too."""
    rng = random.Random(6)
    preamble, questions = prose(rng, 30), [prose(rng, 15) for _ in range(40)]
    items = spark.createDataFrame([(f"i,{n}", f"{preamble} {q}") for n, q in enumerate(questions)] + [(None, preamble)], "item_id string, text string")
    texts = [preamble, f"{preamble} {questions[7]}", questions[7], f"{questions[7]} {questions[8]}", prose(rng, 50)]
    found = {r.doc_id: r for r in decontaminate.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()}
    every = sorted(f"i,{n}" for n in range(40))
    assert [found[i]["items"] for i in range(5)] == [every, every, ["i,7"], ["i,7", "i,8"], []]
    assert [sum(s.end - s.start for s in found[i].spans) for i in range(5)] == [30, 45, 15, 30, 0]


def test_search_scores_no_block_that_cannot_win():
    """One document in the first block holds the query's rare words, so that the other blocks' postings are never read."""
    n, none = 4 * search.BLOCK, np.iinfo(np.int64).max
    postings = np.concatenate([[0], np.arange(0, n, 16)]).astype(np.uint16)
    shard = search._Shard(np.arange(n), np.ones(n, bool), np.full(n, 10), np.array([5, 9], np.uint64), np.array([0, 1, len(postings)]), postings, np.ones(len(postings), np.uint32), 10.0)
    shard.gains[shard.postings >= search.BLOCK] = np.nan  # would spoil the result if read
    q = search._Queries(np.array([1]), np.array([0, 2]), np.array([0, 1], np.int32), np.array([5, 9], np.uint64), np.array([6.0, 1.0]))
    scores, docs, given = np.zeros((1, 1)), np.full((1, 1), none), np.zeros((1, 1), bool)
    search._search_shard(q, shard, scores, docs, given)
    assert docs.tolist() == [[0]] and scores[0, 0] == pytest.approx(7.0)


def test_search_tells_scores_apart_that_32_bits_cannot():
    """All documents have the same common terms but for one count; their scores differ by less than a 32-bit number of that size can tell."""
    n, terms = 2 * search.BLOCK, 900
    counts = np.full((terms, n), 1 << 22, np.uint32)
    counts[0] += np.random.default_rng(8).permutation(n).astype(np.uint32) * 4000
    shard = search._Shard(np.arange(n), np.ones(n, bool), np.full(n, 10), np.arange(terms, dtype=np.uint64), np.arange(terms + 1) * n,
                          np.tile(np.arange(n), terms).astype(np.uint16), counts.ravel(), 10.0)
    weights = np.full(terms, 1.0)
    weights[0] = 2e4
    q = search._Queries(np.array([1]), np.array([0, terms]), np.arange(terms, dtype=np.int32), np.arange(terms, dtype=np.uint64), weights)
    scores, docs, given = np.zeros((1, 5)), np.full((1, 5), np.iinfo(np.int64).max), np.zeros((1, 5), bool)
    search._search_shard(q, shard, scores, docs, given)
    exact = (weights @ (counts * 2.2 / (counts + 1.2))).round(4)
    assert docs[0].tolist() == np.lexsort((np.arange(n), -exact))[:5].tolist()
    assert scores[0] == pytest.approx(np.sort(exact)[::-1][:5], abs=1e-4) and given.all()


class Shortening(ChatTemplate):
    """Writes earlier turns in short once there are new ones."""

    def __call__(self, messages):
        return super().__call__([{**m, "text": m["text"] if m is messages[-1] else m["text"][:3]} for m in messages])


def test_digest_notices_rewritten_history(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a long question"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "a long answer")],
                                  "conv_id long, turn int, role string, text string")
    assert {r.conv_id: r.rewrites for r in digest_conversations(turns, Shortening()).collect()} == {1: True, 2: False}
    assert digest_conversations(turns).where("rewrites").isEmpty()
