"""The audit of filters against running every order over the documents; all rows are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from groveprep.llm.filter_audit import audit_filters


def made_up_documents():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(400)]
    texts = [None, "", " \t\n", "ONE TWO", "a|b", "word " * 150, "é" * 300]
    for _ in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([20, 99, 100, 160])))
        if rng.random() < 0.3:
            text = text.upper()
        texts.append(text + rng.choice(["", " #", " 100 %"]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)]
    return rows + rows[:5] + [(None, texts[10], "en"), (None, "only here, without an id", "en"), (None, "only here, without an id", "de")]


def failures(rows):
    least = {}
    for i, text, _ in rows:
        place = (i is None, i or 0)
        least[text or ""] = min(least.get(text or "", place), place)
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {letter for letter, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), (i is None, i or 0) > least[text])) if fails}


def test_every_order_and_step(spark):
    rows = made_up_documents()
    rng = random.Random(6)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 320, 2)] + [(4, 1, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    want, shapley = {}, Counter()
    for part in ("en", "de", ""):
        docs = [(i, fails) for (i, _, lang), fails in zip(rows, failures(rows)) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                shapley[part, letter] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), sum(letter in f for _, f in docs) - len(gone), sum(f == {letter} for _, f in docs),
                                                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"part": F.lit("own"), "mask": F.lit(7), "quality": F.lit(1)})
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("text", F.lit("own"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, marks).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert audit_filters(docs.limit(0), marks).isEmpty() and audit_filters(docs, marks.limit(0)).where("good_lost + toxic_lost > 0").isEmpty()
