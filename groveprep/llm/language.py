"""Language of a text by a string kernel: which n-grams it shares with landmark texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.llm.identity import free_name
from groveprep.llm.wordhash import slices, utf8

LONGEST_GRAM = 3
UNKNOWN = "und"


def _symbols() -> tuple[np.ndarray, int]:
    """A number for each byte: 0 for what isn't a letter, one for each ASCII letter in either case, one for each byte of non-ASCII characters."""
    out = np.zeros(256, np.int32)
    out[ord("a"):ord("z") + 1] = out[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    out[0x80:] = np.arange(27, 27 + 128)
    return out, 27 + 128


_SYMBOL, _BASE = _symbols()
#: Codes of n-grams of 1, 2 and 3 bytes follow one another.
_FIRST = [0, _BASE, _BASE + _BASE**2, _BASE + _BASE**2 + _BASE**3]


@dataclass(frozen=True)
class LanguageModel:
    """``column`` maps n-gram codes to rows of ``weights`` (-1: no landmark has it); ``weights`` has a column per language."""

    languages: list[str]
    column: np.ndarray
    weights: np.ndarray


def train(labelled: DataFrame, per_language: int = 800, landmarks: int = 400, ridge: float = 1e-3) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on a bounded sample of labelled texts.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or language are ignored.
    About ``per_language`` texts of each language are drawn by a hash of their ids. The kernel of two texts is the
    number of n-grams of 1 to 3 bytes that both have, over the geometric mean of the numbers that either has. The
    regression is restricted to the span of ``landmarks`` sampled texts (Nyström's method).
    N-grams are found in tasks; only the sample's distinct n-gram codes reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("doc_id", "text", "lang")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageModel([], np.full(_FIRST[-1], -1, np.int16), np.zeros((0, 0), np.float32))
    chance = F.coalesce(*[F.when(F.col("lang") == x, F.lit(per_language / counts[x])) for x in languages])
    drawn = labelled.where((F.xxhash64("doc_id", F.lit("language")) / 2.0**64 + 0.5) < chance)
    sample = drawn.mapInArrow(_gram_sets, "doc_id long, lang string, grams binary").toPandas().sort_values("doc_id")
    if not len(sample):  # few rows, none of them drawn
        sample = labelled.limit(per_language).mapInArrow(_gram_sets, "doc_id long, lang string, grams binary").toPandas().sort_values("doc_id")

    sets = [np.frombuffer(x, np.int32) for x in sample["grams"]]
    order = np.random.default_rng(5).permutation(len(sets))[:landmarks]
    grams = np.unique(np.concatenate([sets[i] for i in order]))
    column = np.full(_FIRST[-1], -1, np.int32)
    column[grams] = np.arange(len(grams))
    present = np.zeros((len(sets), len(grams)), np.float32)
    for row, codes in zip(present, sets):
        row[column[codes][column[codes] >= 0]] = 1
    present /= np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    marks = present[order]
    to_marks, among = (present @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    left = to_marks.T @ to_marks + ridge * len(sets) * among + 1e-6 * np.eye(len(order))
    solved = np.linalg.solve(left, to_marks.T @ wanted)
    # the kernel is a product of presence vectors, so the landmarks' sum can be taken once instead of for each text
    return LanguageModel(languages, column, (marks.T @ solved).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with all its columns, and ``lang_pred`` and ``lang_score`` (0 to 1).

    The whole of each text counts. A null text, and one without any letter, is ``und`` with score 0; so is every text if the model
    has no languages. A text that shares no n-gram with a landmark gets the commonest language.
    """
    docs = docs.select([c for c in docs.columns if c not in ("lang_pred", "lang_score")])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letters = free_name(docs, "_letters")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _predict(batch["text"], shared.value)
            letters = batch[has_letters].to_numpy(zero_copy_only=False)
            names = [shared.value.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            rest = [c for c in batch.schema.names if c != has_letters]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in rest], pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], [*rest, "lang_pred", "lang_score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.withColumn(has_letters, letters).mapInArrow(predict, schema)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with all its columns, without the documents that have no text in any language; those that came without ``lang`` get the language found.

    A model without languages can't tell them apart, but what has a letter is text in some language and stays.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.select([F.coalesce(c, "lang_pred").alias(c) if c == "lang" else c for c in docs.columns])


def _codes(data: np.ndarray, n: int) -> np.ndarray:
    """The code of the n-gram at each place."""
    symbols = _SYMBOL[data]
    size = max(len(data) - n + 1, 0)
    out = symbols[:size].copy()
    for i in range(1, n):
        out *= _BASE
        out += symbols[i:size + i]
    return out + np.int32(_FIRST[n - 1])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = utf8(batch["text"])
        sets = [np.unique(np.concatenate([_codes(data[i:j], n) for n in range(1, LONGEST_GRAM + 1)])).tobytes() for i, j in zip(at[:-1], at[1:])]
        yield pa.record_batch({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": pa.array(sets, pa.binary())})


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language of each text and its share of the softmax of all scores."""
    best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    if not model.languages:
        return best, score
    data, at = utf8(texts)
    for first, last in slices(at, 1 << 18):
        for i in range(first, last, 128):
            j = min(i + 128, last)
            part = data[at[i]:at[j]]
            row = np.repeat(np.arange(j - i, dtype=np.int32), np.diff(at[i:j + 1]))
            present = np.zeros((j - i, len(model.weights) + 1), np.float32)  # the last column takes what no landmark has
            for n in range(1, LONGEST_GRAM + 1):
                codes = model.column[_codes(part, n)]
                whole = row[:len(codes)] == row[n - 1:] if len(codes) else codes.astype(bool)
                present[row[:len(codes)], np.where(whole, codes, -1)] = 1
            present = present[:, :-1]
            margins = present @ model.weights / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
            shares = np.exp(4 * (margins - margins.max(1, keepdims=True)))
            best[i:j], score[i:j] = margins.argmax(1), 1 / shares.sum(1)
    return best, score
