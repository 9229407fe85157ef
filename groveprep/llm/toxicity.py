"""Toxicity by a weighted lexicon, matched in one pass over folded text."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.runtime import materialize

#: Letters of other scripts, and digits and signs, that stand in for Latin letters.
LOOKALIKES = {
    "a": "аαɑ4@", "b": "вβь", "c": "сϲ", "d": "ԁ", "e": "еεє3", "g": "ɡ", "h": "нһ", "i": "іιı1!|", "j": "јϳ", "k": "кκ", "l": "ӏⅼ",
    "m": "мμ", "n": "ո", "o": "оοσ0", "p": "рρ", "q": "ԛ", "r": "г", "s": "ѕ5$", "t": "тτ7", "u": "υս", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
#: Phrases in which a word of the lexicon insults nobody.
HARMLESS = ("trash can", "trash bin", "trash collection", "clown fish", "pond scum", "stupid simple", "worthless check")
SHORTEST, LONGEST = 4, 9
#: Standard errors taken off a weight, so that a term seen in a few toxic texts by chance gets none.
SURE = 1.64
#: The most that a text without any evidence can have as its offset: it is never called toxic.
MUTE = -0.1
#: A term says something from this weight on: toxic texts hold it e**2 times as often.
LEAST = 2.0


def _folding() -> dict[int, str]:
    """Latin letters lose case and accents, lookalikes become letters, and other ASCII characters and white space become spaces."""
    fold = {i: " " for i in range(0x250) if not chr(i).isalpha()}
    for i in [*range(0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        if chr(i).isalpha():
            base = unicodedata.normalize("NFKD", chr(i).lower())
            fold[i] = "".join(c for c in base if not unicodedata.combining(c)).lower() or " "
    for letter, others in LOOKALIKES.items():
        fold |= {ord(x): letter for c in others for x in (c, c.upper()) if len(x) == 1}
    return fold | {i: " " for i in range(0x2000, 0x2070)} | {0x3000: " "}


_FOLD = _folding()


def fold(text: str) -> str:
    """The text as the lexicon sees it, with a space at either end."""
    return f" {text.translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon`` has words (with a space at either end) and beginnings of words (with a space in front) by weight.

    The score of a text is the logistic function of ``slope`` times its evidence plus ``offset``.
    """

    lexicon: dict[str, float]
    harmless: tuple[str, ...]
    slope: float
    offset: float


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000, lexicon_size: int = 3000, harmless: Sequence[str] = HARMLESS) -> ToxicityModel:
    """Learn the lexicon and the scale of the scores from a bounded sample of labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. About
    ``per_label`` documents of either label are drawn by a hash of their ids. Words and beginnings of words weigh the logarithm of how
    many times likelier they are in a toxic text, at the lower end of its confidence interval; the ``lexicon_size`` most telling ones are kept.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:  # nothing to tell apart
        return ToxicityModel({}, tuple(harmless), 1.0, 5.0 if counts.get(1) else -5.0)
    chance = F.when(F.col("toxic") == 1, per_label / counts[1]).otherwise(per_label / counts[0])
    # the drawn ids number about twice per_label whatever the input, so they can go to the texts instead of the texts to them
    drawn = labels.where((F.xxhash64("doc_id", F.lit("toxicity")) / 2.0**64 + 0.5) < chance)
    sample = materialize(docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}

    terms = sample.select("toxic", F.explode(F.pandas_udf(_terms, "array<string>")("text")).alias("term"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / (totals.get(1, 0) + 1)) - F.log(good / (totals.get(0, 0) + 1)) - SURE * F.sqrt(1 / bad + 1 / good)
    weighed = terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).withColumn("weight", weight)
    for least in (LEAST, 0.0):  # with few labels, no term may be sure enough; then any that leans to toxic texts has to do
        found = weighed.where(F.col("weight") > least).orderBy(F.desc(F.col("bad") * F.col("weight")), "term").limit(lexicon_size).collect()
        if found:
            break
    lexicon = {r.term: r.weight for r in found}

    model = ToxicityModel(lexicon, tuple(harmless), 1.0, 0.0)
    seen = sample.select("toxic", _evidence(model)("text").alias("evidence")).toPandas()
    slope, offset = _logistic(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    return ToxicityModel(lexicon, tuple(harmless), slope, min(offset, MUTE))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with all its columns, and ``toxicity`` (0 to 1, higher: toxic likelier).

    The whole of each text counts. Null and empty texts have no evidence and score like any other text without a match.
    """
    docs = docs.select([c for c in docs.columns if c != "toxicity"])
    evidence = _evidence(model)(F.coalesce("text", F.lit("")))
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-(evidence * model.slope + model.offset))))


def _terms(texts: pd.Series) -> pd.Series:
    """The distinct words of each text and their beginnings."""
    def of(text: str) -> list[str]:
        words = set(fold(text).split())
        return [*(f" {w} " for w in words), *{f" {w[:n]}" for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}]
    return texts.map(of)


def _evidence(model: ToxicityModel):
    """A column function: the weight of all matches in a text, against the logarithm of its length."""
    def automaton() -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for term, weight in model.lexicon.items():
            out.add_word(term, (len(term), weight))
        for phrase in model.harmless:
            phrase = fold(phrase)
            out.add_word(phrase, (len(phrase), -1.0))
        if len(out):
            out.make_automaton()
        return out

    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = automaton()
        for part in texts:
            yield pd.Series([_weigh(fold(t), matcher) if len(matcher) else 0.0 for t in part], dtype="float64")

    return F.pandas_udf(of, "double")


def _weigh(text: str, matcher: ahocorasick.Automaton) -> float:
    """Each word counts once, with the largest weight of what matches it, unless it lies in a harmless phrase."""
    words: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in matcher.iter(text):
        start = end - size + 1
        if weight < 0:
            spared.append((start, end))
        elif weight > words.get(start, 0.0):
            words[start] = weight
    if spared and words:
        starts = np.sort(np.fromiter(words, np.int64, len(words)))
        for i, j in np.searchsorted(starts, spared).tolist():
            for start in starts[i:j].tolist():
                words.pop(start, None)
    return sum(words.values()) / math.log2(8 + len(text) / 6) if words else 0.0


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 30) -> tuple[float, float]:
    """Slope and offset of a logistic regression with both labels weighing the same, by Newton's method."""
    rows = np.stack([x, np.ones_like(x)], axis=1)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (y - p)) - ridge * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])
