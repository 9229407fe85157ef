"""Mix sources by temperature: flatten their shares and deal them out as permuted blocks."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveprep.llm.identity import free_name
from groveprep.runtime import materialize

#: Blocks per source. A source's budget is met to half a block, so to one part in 2,048 of the source.
BLOCKS = 1024
#: Exponents tried at once; each round narrows the range by as much.
TRIED = 16


def words(text: str = "text") -> Column:
    """Number of words, taken as the size of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = 2.0, budget: int | None = None,
                size: Column | None = None, seed: int = 0) -> DataFrame:
    """The documents of a training mix: ``docs`` with all its columns, one row per appearance.

    ``docs`` has ``doc_id``, ``source`` and what ``size`` needs (by default ``text``, in words). A
    source with the share p of all tokens gets a weight in proportion to p**a, with 0 <= a <= 1: the
    exponent is bisected to the largest one whose weights have at least ``entropy`` (as a part of
    the largest possible), and raised as far as it takes to use no source more than ``max_repeats``
    times. With neither, sources keep their shares.

    ``budget`` is the number of tokens of the mix; by default, the largest source appears once and the others at least once.
    Each source is dealt out in passes, each a new permutation of its blocks, until its part of the budget is used up.

    Added columns: ``epoch`` (from 0: the pass) and ``place`` (0 to 1). Reading the mix in the order of ``place`` gives the
    target weights all along. A null source is a source of its own. Documents of size 0, and all documents if nothing has a size, appear in
    each full pass or at least once with the block they are in.
    """
    docs = docs.select([c for c in docs.columns if c not in ("epoch", "place")])
    size = words() if size is None else size
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = materialize(docs.select(source.alias("_source"), block.alias("_block"), size.alias("n")).groupBy("_source", "_block").agg(F.sum("n").alias("n")))
    totals = materialize(blocks.groupBy("_source").agg(F.sum("n").alias("total")))

    exponent = _exponent(totals, entropy, max_repeats, budget)
    sized = totals.where("total > 0")
    t, top = sized.agg(F.sum("total"), F.max("total")).first()
    norm = sized.agg(F.sum(F.pow(F.col("total") / F.lit(float(t or 1)), F.lit(exponent)))).first()[0]
    # how often a source is used: its weight times the budget, over its tokens
    if not norm:
        repeats = F.lit(1.0)
    elif budget is None:
        repeats = F.pow(F.col("total") / F.lit(float(top)), F.lit(exponent - 1))
    else:
        repeats = F.pow(F.col("total") / F.lit(float(t)), F.lit(exponent)) / norm * budget / F.col("total")
    plan = totals.select("_source", "total", F.when(F.col("total") > 0, repeats).otherwise(F.lit(1.0)).alias("repeats"))

    order = Window.partitionBy("_source", "epoch").orderBy(F.xxhash64("_block", "_source", "epoch", F.lit(seed)), "_block")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    dealt = (blocks.join(plan, "_source")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int") - 1, F.lit(0)))))
             .withColumn("before", before)
             .where("epoch + 1 <= repeats OR total = 0 OR before + n / 2 <= (repeats - epoch) * total")
             .select("_source", "_block", "epoch", F.when(F.col("total") > 0, F.least((F.col("epoch") + F.col("before") / F.col("total")) / F.col("repeats"), F.lit(1.0)))
                     .otherwise(0.0).alias("place")))
    keys = [free_name(docs, name) for name in ("_source", "_block")]
    return docs.withColumns(dict(zip(keys, (source, block)))).join(dealt.toDF(*keys, "epoch", "place"), keys).select(*docs.columns, "epoch", "place")


def _exponent(totals: DataFrame, entropy: float | None, max_repeats: float | None, budget: int | None) -> float:
    """The exponent that the targets ask for; only sums over sources reach the driver."""
    sized = totals.where("total > 0")
    every = sized.agg(F.sum("total").alias("t"), F.max("total").alias("top"), F.min("total").alias("least"), F.count("*").alias("k")).first()
    if not every.k or every.k == 1:
        return 1.0
    p = F.col("total") / F.lit(float(every.t))

    def measures(exponents: list[float]) -> list[tuple[float, float]]:
        """For each exponent, the entropy of the weights as a part of the largest, and the repeats of the smallest source."""
        sums = sized.agg(*[f(F.pow(p, F.lit(a))) for a in exponents for f in (F.sum, lambda w: F.sum(w * F.log(p)))]).first()
        out = []
        for i, a in enumerate(exponents):
            total, logs = sums[2 * i], sums[2 * i + 1]
            used = (every.least / every.top) ** (a - 1) if budget is None else (every.least / every.t) ** a / total * budget / every.least
            out.append(((log(total) - a * logs / total) / log(every.k), used))
        return out

    def bisect(holds) -> tuple[float, float]:
        """Neighbouring exponents between which the answer changes."""
        low, high = 0.0, 1.0
        while high - low > 1e-6:
            step = (high - low) / TRIED
            tried = [low + step * i for i in range(TRIED + 1)]
            answers = [holds(*m) for m in measures(tried)]
            if answers[0] == answers[-1]:
                return (high, high) if holds(*measures([high])[0]) else (low, low)
            i = next(i for i in range(TRIED) if answers[i] != answers[i + 1])
            low, high = tried[i], tried[i + 1]
        return low, high

    exponent = 0.0 if entropy is None and max_repeats is not None else 1.0
    if entropy is not None:
        exponent = bisect(lambda spread, _: spread >= entropy)[0]
    if max_repeats is not None and measures([exponent])[0][1] > max_repeats:
        exponent = max(exponent, bisect(lambda _, used: used > max_repeats)[1])
    return exponent
