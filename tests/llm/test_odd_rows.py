"""Nulls in any column, repeated rows, clashing column names and empty tables; all rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from groveprep.llm import language, licenses, mixing, toxicity, url_filter
from groveprep.llm.chat import digest_conversations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
INSIDE = ("_source", "_block", "_letters", "_found", "_key", "n", "total", "repeats", "before", "id", "first", "line", "key", "spans")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def clashing(df):
    """``df`` with further columns, named like those that the operators use inside."""
    return df.withColumns({name: F.lit(f"own {name}") for name in INSIDE})


def holds_own_columns(df):
    return df.where(" OR ".join(f"`{n}` IS NULL OR `{n}` != 'own {n}'" for n in INSIDE)).isEmpty()


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 20_000)
    rows = [(1, prose(2, 80), "en", "a"), (1, prose(2, 80), "en", "a"), (None, prose(3, 80), None, None), (2, None, "en", "a"), (3, "", "de", "b"),
            (4, "?!", None, "b"), (5, long, "de", None), (6, None, None, None), (None, None, None, None)]
    return clashing(spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], SCHEMA))


def test_mix_keeps_every_row(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "epoch", "place"] and holds_own_columns(mixed)
    assert mixed.where("epoch = 0").count() == docs.count() and mixed.where("place IS NULL OR place < 0 OR place > 1").isEmpty()


def test_language_of_odd_rows(docs):
    found = language.identify(docs, language.train(docs))
    assert found.columns == [*docs.columns, "lang_pred", "lang_score"] and holds_own_columns(found)
    assert found.count() == docs.count() and found.where("lang_pred = 'und'").count() == 5
    assert found.where("lang_score IS NULL OR lang_score < 0 OR lang_score > 1").isEmpty()


def test_toxicity_of_odd_rows(spark, docs):
    marks = [(1, 1), (1, 1), (1, None), (None, 1), (5, 0), (2, 0), (77, 1)]
    for labels in (marks, [], [(1, 1)], [(2, 1), (3, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scored = toxicity.score(docs, model)
        assert scored.columns == [*docs.columns, "toxicity"] and holds_own_columns(scored)
        assert scored.where("toxicity BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))).isEmpty()


def test_licenses_of_odd_rows(spark, docs):
    assert licenses.find_licenses(docs).isEmpty()
    stated = prose(4, 30) + ".\nReleased under the MIT License.\n" + prose(5, 20_000)
    rows = spark.createDataFrame([(None, stated), (1, stated), (1, stated)], "doc_id long, text string")
    assert sorted(str(r.doc_id) + r.license for r in licenses.find_licenses(clashing(rows)).collect()) == ["1MIT", "1MIT", "NoneMIT"]


def test_urls_of_odd_rows(spark):
    long = "http://a.net/" + "x/" * 50_000
    pages = clashing(spark.createDataFrame([(1, None), (None, ""), (2, "://"), (2, "://"), (3, long)], "page_id long, url string").withColumn("rule", F.lit("old")))
    judged = url_filter.judge_urls(pages, [("block", "net/"), ("allow", "net/"), ("allow", "a.net/" + "x/" * 9)])
    assert holds_own_columns(judged) and sorted((str(r.page_id), str(r.rule), r.verdict) for r in judged.collect()) == [
        ("1", "None", "allow"), ("2", "None", "allow"), ("2", "None", "allow"), ("3", "a.net/" + "x/" * 9, "allow"), ("None", "None", "allow")]
    assert url_filter.judge_urls(pages, []).where("verdict != 'allow'").isEmpty() and url_filter.judge_urls(pages.limit(0), []).isEmpty()


def test_conversations_of_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, None, "assistant", "c"), (1, None, "assistant", "c"), (2, 0, None, None), (3, 0, "assistant", "y" * 300_000)]
    turns = clashing(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in digest_conversations(turns).collect()}
    assert got == {None: (2, 1), 1: (2, 2), 2: (1, 0), 3: (1, 300_000)}
    assert digest_conversations(turns.limit(0)).isEmpty()


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """From raw to mixed: copies, leaks, repeated lines and texts without letters go, and everything else stays."""
    clean, shared = {i: prose(100 + i, 60 + i) for i in range(10, 40)}, prose(7, 60)
    near = clean[10].split()
    near[20] = "changed"
    passage = prose(8, 30)
    rows = [*((i, t, "en", f"s{i % 3}") for i, t in clean.items()), (50, " ".join(near), "en", "s1"), (51, clean[11], None, None), (52, None, "en", "s1"), (53, "12 ?", "en", "s1"),
            (54, prose(9, 40) + " " + passage + " " + prose(6, 40), "en", "s2"), (55, f"{prose(20, 50)}\n{shared}", "en", "s2"), (56, f"{prose(21, 50)}\n{shared}", "en", "s2"),
            (57, prose(22, 50), None, None), (57, prose(22, 50), None, None), (None, prose(23, 50), None, None)]
    table = clashing(spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in rows], SCHEMA))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage), ("q2", None), (None, "")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*table.columns, "epoch", "place"] and holds_own_columns(out)
    kept = {r.doc_id: r for r in out.where("epoch = 0").collect()}
    assert set(kept) == {*clean, 55, 56, 57, None} and out.where("epoch = 0").count() == len(kept)
    assert kept[55].text.endswith(shared) and kept[56].text == prose(21, 50) and kept[56].n_chars == len(kept[56].text)


def test_pipeline_keeps_unlabelled_documents(spark, tmp_path):
    rows = [*((i, prose(200 + i, 60), None, "s", 1) for i in range(12)), (50, None, None, "s", 1), (51, "12 ?", None, "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", prose(8, 30))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in out.where("epoch = 0").collect()) == list(range(12))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_and_odd_tables(spark, docs, tmp_path, stage):
    spark.createDataFrame([(None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    out = stage(spark, docs, str(tmp_path))
    assert out.columns[:len(docs.columns)] == docs.columns and holds_own_columns(out)
    assert {1, 5, None} <= {r.doc_id for r in out.select("doc_id").collect()}
