"""Operators on documents against brute force, on rows built here; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from groveprep.llm import components, decontaminate, language, licenses, line_dedup, mixing, near_duplicates, search, toxicity, url_filter
from groveprep.llm.components import connected_components
from groveprep.llm.license_texts import WORDINGS
from groveprep.runtime import materialize

SCHEMA = "doc_id long, text string, lang string, source string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n))


def rows(spark, texts, extra=""):
    """Documents with ids from 1, among them a null, an empty one and one of punctuation, and a column whose name operators also use."""
    all_texts = [*texts, None, "", "?! ..."]
    return spark.createDataFrame([(i + 1, t, "xx", None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate(all_texts)], SCHEMA).withColumn("line", F.lit(extra))


@pytest.fixture(scope="module")
def corpus():
    """Base texts of 12 to 4,000 words, exact copies, copies with a changed word and a shared line."""
    rng = random.Random(3)
    base = [prose(rng, n) for n in (12, 40, 80, 200, 4000)]
    near = []
    for text in base[1:]:
        w = text.split()
        w[len(w) // 2] = "changed"
        near.append(" ".join(w))
    return base + near + [base[0].upper(), base[1] + "!"] + [prose(rng, 60) + "\n" + base[2] for _ in range(4)]


def test_near_duplicates_match_brute_force(spark, corpus):
    docs = rows(spark, corpus)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert set(got) == set(range(1, len(corpus) + 4))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(words, corpus)]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            similarity = len(a & b) / len(a | b)
            if similarity > 0.85:
                assert got[i + 1].class_id == got[j + 1].class_id, (i, j, similarity)
            if similarity < 0.3:
                assert got[i + 1].class_id != got[j + 1].class_id, (i, j, similarity)
    assert [got[len(corpus) + n].class_size for n in (1, 2, 3)] == [1, 1, 1]
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.class_id for r in got.values()}


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_rounds_over_a_small_graph_take_few_tasks(spark, monkeypatch):
    stored = []

    def recorded(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(components, "materialize", recorded)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    links = spark.createDataFrame([(i, i + 1) for i in range(30) if i % 10 != 9], "x long, y long")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        few = {tuple(r) for r in connected_components(links).collect()}
        assert len(stored) > 2 and all(df.rdd.getNumPartitions() == 2 for df in stored[1:])
        monkeypatch.setattr(components, "SMALL", 0)
        assert {tuple(r) for r in connected_components(links).collect()} == few == {(i, i // 10 * 10) for i in range(30)}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_line_dedup(spark):
    rng = random.Random(4)
    line, other, third = prose(rng, 300), prose(rng, 30), prose(rng, 25)
    typo = line[:60] + "x" + line[61:]
    docs = rows(spark, [f"{line}\n\n{other}", f"{typo}\n{third}", f"{other.upper()}.\n{third}", line])
    got = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [got[i].text for i in range(1, 8)] == [f"{line}\n\n{other}", third, "", "", None, "", "?! ..."]
    assert [got[i].n_dropped for i in range(1, 8)] == [0, 1, 2, 1, 0, 0, 0] and got[1].n_lines == 3


def test_lines_of_numbers_are_told_apart(spark):
    """One long word outweighs the numbers, so the sketches of their words are equal; each line has one near copy, far from the others."""
    rng = random.Random(12)
    lines = [f"Response {' '.join(str(rng.randint(10, 99)) for _ in range(5))}" for _ in range(60)]
    copies = [line[:-1] + str((int(line[-1]) + 1) % 10) for line in lines]
    texts = lines + copies
    kept = []
    for i, a in enumerate(texts):
        near = [j for j, b in enumerate(texts) if i != j and line_dedup.edit_similarity(a.lower(), b.lower()) >= 0.9]
        assert i % 60 + 60 * (i < 60) in near
        kept += [i] if min(near) > i else []
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in line_dedup.dedup_lines(docs).where("n_dropped = 0").collect()) == kept


def test_edit_similarity():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        return row[-1]

    rng = random.Random(5)
    for _ in range(500):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(2))
        expected = 1 - edits(a, b) / max(len(a), len(b), 1)
        assert line_dedup.edit_similarity(a, b) == pytest.approx(expected)
        assert (line_dedup.edit_similarity(a, b, 0.6) >= 0.6) == (expected >= 0.6)


@pytest.mark.parametrize("least", [0.0, 0.5, 0.8, 0.9, 1.0])
def test_many_pairs_of_lines_are_judged_like_single_ones(least):
    rng = random.Random(11)
    left = ["".join(rng.choices("abc \u00e9\U0001F600", k=rng.choice((0, 1, 9, 30, 200)))) for _ in range(1200)]
    right = ["".join(rng.choice((c, c, c, c, c, c, c, c, "", "a" + c)) for c in x) for x in left]
    left += ["a" * line_dedup.LONG + "b", "b" + "ac" * line_dedup.LONG, ""]
    right += ["b" + "a" * line_dedup.LONG, "c" + "ab" * line_dedup.LONG, "a"]
    assert line_dedup.similar(left, right, least).tolist() == [line_dedup.edit_similarity(a, b, least) >= least for a, b in zip(left, right)]
    assert line_dedup.similar([], [], least).tolist() == []


def test_passages_match_brute_force(spark, corpus):
    texts = [*corpus, "a b c d", "x y z"]
    items = [("long", " ".join(corpus[3].split()[20:45])), ("short", "B, c"), ("whole", "x y z"), ("none", None), ("empty", "!"), ("far", prose(random.Random(9), 30))]
    got = decontaminate.find_passages(rows(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        w = words(texts[r.doc_id - 1]) if r.doc_id <= len(texts) else []
        hit, found = set(), set()
        for name, text in items:
            item = words(text)
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if n else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == item[k:k + n]:
                        hit |= set(range(i, i + n))
                        found.add(name)
        assert r.n_words == len(w) and r["items"] == sorted(found)
        assert {i for s in r.spans for i in range(s.start, s.end)} == hit


def test_search_matches_brute_force(spark, corpus):
    docs = rows(spark, corpus)
    count = [Counter(words(t)) for t in [*corpus, "", "", ""]]
    mean = sum(sum(c.values()) for c in count) / len(count)
    df = Counter(w for c in count for w in c)
    got = defaultdict(list)
    for r in search.search(search.build_index(docs), docs.selectExpr("doc_id query_id", "text"), k=4).orderBy("rank").collect():
        got[r.query_id].append((r.doc_id, r.score))
    for q, terms in enumerate(count):
        scores = []
        for d, c in enumerate(count):
            s = sum(math.log1p((len(count) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in terms if w in c)
            scores += [(-s, d + 1)] if s else []
        expected = sorted(scores)[:4]
        assert [s for _, s in got[q + 1]] == pytest.approx([-s for s, _ in expected], rel=1e-4)


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    data = [(i, prose(rng, rng.randint(5, 80), "abcde" if i % 2 else "efghi"), "one" if i % 2 else "two", "s") for i in range(200)]
    docs = spark.createDataFrame(data, SCHEMA)
    model = language.train(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in language.identify(docs.union(spark.createDataFrame([(900, None, "one", "s"), (901, "12 !", None, "s")], SCHEMA)), model).collect()}
    assert all(got[i].lang_pred == data[i][2] for i in range(150, 200))
    assert all(got[i].lang_pred == "und" and got[i].lang_score == 0 for i in (900, 901))
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_toxicity_sees_through_disguises(spark):
    rng = random.Random(7)
    bad = [i % 4 == 0 for i in range(200)]
    docs = spark.createDataFrame([(i, prose(rng, 50) + (" you blockhead " if b else " ") + prose(rng, 20), "en", "s") for i, b in enumerate(bad)], SCHEMA)
    model = toxicity.train(docs, spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)], "doc_id long, toxic int"))
    texts = ["What a BL0CKHE4D.", "bl\u043eckh\u0435ads all", "a piece of wood", "", None]
    got = [r.toxicity for r in toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(got[:2]) > 0.5 > max(got[2:])


def test_licenses():
    mit, scanner = WORDINGS["MIT"][-1], licenses.Scanner(WORDINGS)
    cases = {f"Intro text.\n{mit.replace('sublicense, ', '')}\nMore.": [("MIT", ["sublicense"])], "Licensed under CC BY-NC 4.0. So there.": [("CC-BY-NC-4.0", [])],
             "All rights reserved. Released under the MIT License.": [("LicenseRef-all-rights-reserved", []), ("MIT", [])], "My driving licence has no warranty.": [], "": []}
    for text, expected in cases.items():
        assert [(f.license, f.missing) for f in scanner.scan(text)] == expected


@pytest.mark.parametrize("text, license", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.", "CC-BY-NC-ND-3.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 License.", "CC-BY-SA-2.5"),
    ("Released under MIT License", "MIT"), ("Released under the terms of the MIT License", "MIT"), ("Licensed under Apache License, Version 2.0.", "Apache-2.0"),
    ("Licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"), ("Released under the zlib license.", "Zlib"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("Licensed under the Eclipse Public License 2.0", "EPL-2.0"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy "
     "and distribute verbatim copies\nof this license document, but changing it is not allowed.", "GPL-3.0"),
    ("Licensed under the Eclipse Public License 7.0", None), ("You need a license to drive this.", None)])
def test_usual_license_statements(text, license):
    found = licenses.Scanner(WORDINGS).scan(f"Some words before.\n{text}\nSome words after.")
    assert [f.license for f in found] == ([license] if license else [])


def test_url_rules_match_brute_force():
    rng = random.Random(8)
    for _ in range(3000):
        rules = [(rng.choice(["allow", "block"]), ".".join(rng.choices("ab", k=rng.randint(1, 3))) + "/" + "/".join(rng.choices(["a", "ab", ""], k=rng.randint(0, 3)))) for _ in range(4)]
        host, path = ".".join(rng.choices("ab", k=rng.randint(1, 4))), rng.choice(["", "/"]) + "/".join(rng.choices(["a", "ab", "abc"], k=rng.randint(0, 3)))
        fits = [(r.split("/")[0].count("."), len(r.partition("/")[2]), v == "block", r, v) for v, r in rules
                if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        assert url_filter.UrlTrie(rules).find(host, path) == (max(fits)[3:] if fits else None)


def test_urls_are_cut_as_stated(spark):
    pages = spark.createDataFrame([(1, "HTTP://A.Example.NET/En/x?q#f"), (2, None), (3, "no scheme"), (4, "x://h?://y/z")], "page_id long, url string")
    got = url_filter.judge_urls(pages, [("block", "net/")]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [("a.example.net", "/En/x", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow")]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "x", "big" if i < 800 else f"s{i % 4}") for i in range(1000)], SCHEMA)
    mixed = mixing.mix_sources(docs, max_repeats=3)
    seen = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert seen["big"] == 800 and all(abs(seen[f"s{i}"] - 150) <= 1 for i in range(4))
    assert mixed.select("doc_id").distinct().count() == 1000
    budget = mixing.mix_sources(docs, entropy=1.0, max_repeats=None, budget=5000)
    assert all(abs(r["count"] - 100) <= 2 for r in budget.groupBy("source").count().collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    results = [near_duplicates.near_duplicates(none), line_dedup.dedup_lines(none), decontaminate.find_passages(none, items), mixing.mix_sources(none),
               licenses.find_licenses(none), search.search(search.build_index(none), none.selectExpr("doc_id query_id", "text"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_missing_and_repeated_ids(spark):
    """Rows without an id count like others, a repeated row is one document, and column names that operators use inside do no harm."""
    long, other = prose(random.Random(10), 120), prose(random.Random(11), 30)
    data = [(1, long), (1, long), (None, long), (2, long + " more"), (None, other), (None, None), (3, "")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    for name in ("source", "id", "key", "_key", "row", "rest", "kept", "first", "class_id", "spans", "_drop"):
        docs = docs.withColumn(name, F.lit("z"))

    def texts(df):
        assert df.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    classes = near_duplicates.near_duplicates(docs).collect()
    assert len(classes) == 7 and sorted(r.class_size for r in classes) == [1, 1, 1, 4, 4, 4, 4]
    assert texts(near_duplicates.keep_one_per_class(docs)) == sorted([(1, long), (None, other), (None, None), (3, "")], key=str)
    lines = line_dedup.dedup_lines(docs)
    assert texts(lines.drop("n_lines", "n_dropped")) == sorted([(1, long), (1, long), (None, ""), (2, ""), (None, other), (None, None), (3, "")], key=str)
    items = spark.createDataFrame([("a", long), (None, other), (None, None)], "item_id string, text string")
    assert texts(decontaminate.without_benchmark(docs, items)) == sorted([(None, None), (3, "")], key=str)
    queries = spark.createDataFrame([(7, other), (7, other), (None, other), (8, None)], "query_id long, text string")
    found = search.search(search.build_index(docs), queries, k=2).collect()
    assert [(r.query_id, r.doc_id, r["rank"]) for r in found] == [(7, None, 1)]
