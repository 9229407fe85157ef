"""Fuzzy line deduplication: SimHash, pigeonhole blocks, edit similarity, one occurrence per group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.llm import neighbours, sieve
from groveprep.llm.components import connected_components, merge_components
from groveprep.llm.identity import document_key, match
from groveprep.llm.wordhash import Words, mix, words_of
from groveprep.runtime import materialize

BITS, BLOCKS = 128, 4
#: Keys made from two samples each of a line's pairs of words. At a similarity of 0.9, lines agree in a key with a probability of about 0.4.
PAIR_KEYS = 5
#: Lines whose sketches differ in more bits than this are not compared: at a similarity of 0.9, 20 bits differ on
#: average, with a standard deviation of 4.
FAR = 32
#: Lines that the sketches of their words can't tell apart are sketched anew by groups of three bytes: bands of samples.
BANDS, ROWS = 16, 4
#: Lines are compared for so many pairs at once, up to a length of ``LONG`` characters; longer ones pair by pair.
TOGETHER, LONG = 512, 1000


def dedup_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``docs`` with each group of similar lines reduced to its first occurrence.

    ``docs`` has ``doc_id`` (long, unique) and ``text``; all columns are returned, and besides
    them ``n_lines`` and ``n_dropped``. Lines are compared after normalisation: words in lower
    case (ASCII), joined by one space, without ASCII punctuation. Lines with equal words are similar. Others are
    similar when their edit similarity, 1 - (edits / longer length), reaches ``similarity``.
    Similar lines, directly or through others, form a group; the line with the smallest
    ``doc_id`` and line number stays and the others are removed from their texts.

    Lines that are equal once normalised are always found. Others are compared if one of four blocks of their sketches agrees, which is certain
    up to three differing bits of 128. Lines at a similarity of 0.9 differ in about 20 bits, so they are also compared if they agree in one of five keys
    sampled from their pairs of neighbouring words. More than nine of ten such lines do, where whole words differ.

    Lines that look the same by their sketches and turn out to differ are compared again by sketches of their characters.
    At last, all lines that agree in a block or key, have like sketches and are still in different groups are compared.

    Lines without words always stay. A text that loses every line becomes empty. A null text stays null with 0 lines.
    Rows that repeat an id and text keep the same lines, and so do rows without an id that have the same text; documents without an
    id come last when the first occurrence is looked for.
    """
    clash = {"n_lines", "n_dropped"}
    docs = docs.select([c for c in docs.columns if c not in clash])
    texts = docs.select(document_key().alias("doc_id"), "text")
    lines = materialize(texts.mapInArrow(_sketch_lines, "doc_id long, line int, id long, sketch binary"))
    distinct = materialize(lines.groupBy("id").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"),
                                                   F.max("sketch").alias("sketch")))
    likeness = neighbours.Likeness(keys=_block_keys, alike=_equal_bits, link=BITS - FAR, same=BITS - 2, full=BITS, width=BITS // 8)
    pairs = materialize(neighbours.candidate_pairs(distinct, likeness))
    lines_met = _normalised(pairs, distinct, texts)
    links = _links(pairs.where("a != b"), lines_met, similarity)
    groups = connected_components(links)
    # what shares a block or key and is still apart
    apart = materialize(distinct.select("id", "sketch").join(lines_met.select("id"), "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                        .select("id", "sketch", F.coalesce("component", "id").alias("component")))
    more = materialize(neighbours.across_groups(apart, likeness, lines=lines_met, prepare=lambda lines: _agreement(lines, similarity)))
    if not more.isEmpty():
        groups = materialize(merge_components(groups, more))

    # the group's first occurrence stays; for a line in no group, its own first one
    repeated = (distinct.select("id", "first", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
                .where("n > 1 OR component IS NOT NULL").select("id", "first", F.coalesce("component", "id").alias("component")))
    repeated = materialize(repeated)
    kept = repeated.groupBy("component").agg(F.min("first").alias("kept"))
    drop = (lines.select("doc_id", "line", "id").join(repeated.select("id", "component").join(kept, "component"), "id")
            .where("NOT (doc_id = kept.doc_id AND line = kept.line)")
            .groupBy("doc_id").agg(F.collect_list("line").alias("_drop")))
    without = F.pandas_udf(_without_lines, "text string, n_lines int, n_dropped int")
    rest = [c for c in docs.columns if c != "text"]
    rows = match(docs.select("doc_id", "text", F.struct(*rest).alias("rest")), drop, "left").select("rest", without("text", "_drop").alias("kept"))
    return rows.select(*[F.col("kept.text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns], "kept.n_lines", "kept.n_dropped")


def _without_lines(text: pd.Series, drop: pd.Series) -> pd.DataFrame:
    """Each text without the lines of the given numbers, the number of lines it had and that of lines taken out."""
    texts, counts, dropped = [], [], []
    for t, gone in zip(text, drop):
        if t is None:
            texts.append(None)
            counts.append(0)
            dropped.append(0)
            continue
        lines = t.split("\n")
        counts.append(len(lines))
        gone = set() if gone is None else set(gone.tolist())
        dropped.append(len(gone))
        if gone:
            t = "\n".join(x for i, x in enumerate(lines) if i not in gone)
        texts.append(t)
    return pd.DataFrame({"text": texts, "n_lines": counts, "n_dropped": dropped})


def _sketch_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, hash and SimHash of every line that has words."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for i in range(0, len(batch), 256):
            texts = batch["text"].slice(i, 256).fill_null("")
            split = pc.split_pattern(texts, "\n")
            flat = split.flatten()
            per_text = np.diff(split.offsets.to_numpy())
            doc = np.repeat(ids[i:i + 256], per_text)
            number = np.arange(len(flat)) - np.repeat(split.offsets.to_numpy()[:-1] - split.offsets[0].as_py(), per_text)
            for words in words_of(flat):
                n = np.diff(words.bounds)
                full = np.flatnonzero(n)
                if not len(full):
                    continue
                place = (np.arange(len(words.hashes)) - words.bounds[words.text]).astype(np.uint64)
                whole = np.add.reduceat(mix(words.hashes ^ mix(place + np.uint64(1))), words.bounds[full])
                sketch = np.concatenate([_simhash(words.hashes, words.sizes, words.bounds[full]), _pair_keys(words, full)], axis=1)
                yield pa.record_batch({"doc_id": pa.array(doc[words.first + full], pa.int64()), "line": pa.array(number[words.first + full], pa.int32()),
                                       "id": pa.array(mix(whole).view(np.int64)), "sketch": pa.array([x.tobytes() for x in sketch], pa.binary())})


def _simhash(words: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128 bits per line: each is 1 where words with a 1 in their hashes outweigh the others.

    A word weighs its length less two, so that lines don't look alike for their articles and prepositions.
    """
    weight = np.clip(sizes - 2, 1, 30).astype(np.int8)
    hashes = np.stack([mix(words), mix(words * np.uint64(0xA0761D6478BD642F))], axis=1)
    votes = np.unpackbits(hashes.view(np.uint8), axis=1).view(np.int8) * weight[:, None]
    ends = np.append(starts[1:], len(words)).tolist()
    # the sums of up to 1,000 words fit 16 bits; a sum for each line is far faster than one call of reduceat
    sums = [np.add.reduce(votes[a:b], axis=0, dtype=np.int16 if b - a <= 1000 else np.int32) for a, b in zip(starts.tolist(), ends)]
    return np.packbits(2 * np.stack(sums).astype(np.int32) > np.add.reduceat(weight, starts, dtype=np.int32)[:, None], axis=1)


def _pair_keys(words: Words, lines: np.ndarray) -> np.ndarray:
    """Bytes of the keys that each of ``lines`` gets from its pairs of neighbouring words; the last word makes a pair with the line's end."""
    follows = np.append(words.hashes[1:], np.uint64(0))
    follows[words.bounds[lines + 1] - 1] = 1
    pairs = mix(words.hashes * np.uint64(0x2545F4914F6CDD1D) + follows)
    keys = np.empty((len(lines), PAIR_KEYS), np.uint32)
    for i in range(PAIR_KEYS):
        one, two = (np.minimum.reduceat(pairs * np.uint64(odd), words.bounds[lines]) for odd in _ODD[2 * i:2 * i + 2])
        keys[:, i] = (mix(one ^ mix(two)) >> np.uint64(32)).astype(np.uint32)
    return keys.view(np.uint8)


_ODD = [int(x) | 1 for x in np.random.default_rng(23).integers(1, 1 << 63, 2 * PAIR_KEYS)]


def _block_keys(sketch: np.ndarray) -> np.ndarray:
    """The values of four blocks of the bits, and the keys from pairs of words, each with its number."""
    values = np.ascontiguousarray(sketch).view(np.uint32).astype(np.int64)
    return values | np.arange(BLOCKS + PAIR_KEYS) << 32


def _equal_bits(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    return BITS - np.bitwise_count(many.view(np.uint64) ^ one.view(np.uint64)).sum(1).astype(np.int64)


def _links(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs of lines whose edit similarity is high enough, among the candidates and among lines that were led by an unlike one."""
    checked = materialize(_checked(pairs, lines, similarity))
    links = checked.where("alike").select("a", "b")
    # whoever had the same leader as a line that is unlike it; the leader itself has met them all, so they get fewer each time
    failed = checked.where("led AND NOT alike")
    again = _led_with(failed, checked)
    salt = 0
    while not failed.isEmpty():
        salt += 1
        sketches = materialize(lines.join(again, "id", "left_semi").mapInArrow(_character_sketcher(salt), "id long, sketch binary"))
        likeness = neighbours.Likeness(keys=_band_keys, alike=lambda many, one: (many == one).sum(1), link=BANDS * ROWS // 3, same=BANDS * ROWS, full=BANDS * ROWS, width=BANDS * ROWS)
        checked = materialize(_checked(neighbours.candidate_pairs(sketches, likeness).where("a != b"), lines, similarity))
        links = links.union(checked.where("alike").select("a", "b"))
        failed = checked.where("led AND NOT alike")
        again = _led_with(failed, checked)
    return links


def _led_with(failed: DataFrame, checked: DataFrame) -> DataFrame:
    """The lines led by any leader that turned out to be unlike one of them."""
    return checked.where("led").join(failed.select("a").distinct(), "a", "left_semi").select(F.col("b").alias("id")).distinct()


def _character_sketcher(salt: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sketches of lines whose bytes agree with the probability that a group of three bytes of either line is in both."""
    salts = mix(np.arange(BANDS * ROWS, dtype=np.uint64) + np.uint64(salt * BANDS * ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = []
            for line in batch["line"].to_pylist():
                data = np.frombuffer(f"  {line}  ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
                grams = np.unique(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:])
                least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(grams), 4096):
                    np.minimum(least, mix(grams[i:i + 4096, None] ^ salts).min(0), out=least)
                sketches.append((mix(least) >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.record_batch({"id": batch["id"], "sketch": pa.array(sketches, pa.binary())})
    return run


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    bands = np.ascontiguousarray(sketch).view(np.uint32).astype(np.uint64)
    return (bands << np.uint64(8) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _normalised(pairs: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, line`` of the lines in any pair: words in lower case, joined by one space."""
    members = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    wanted = (distinct.select("id", "first").join(members, "id")
              .groupBy("first.doc_id").agg(F.collect_list(F.struct("id", F.col("first.line").alias("line"))).alias("wanted")))
    wanted = materialize(wanted)
    holders = sieve.keep_possible(docs, F.xxhash64("doc_id"), sieve.build(wanted.select(F.xxhash64("doc_id"))))
    return materialize(holders.join(wanted, "doc_id").select("wanted", F.split("text", "\n").alias("lines"))
                        .select(F.explode(F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), F.get("lines", w["line"]).alias("line")))).alias("x"))
                        .select("x.id", F.trim(F.regexp_replace(F.lower("x.line"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")).alias("line")))


def _checked(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``pairs``, and whether the edit similarity of their lines is high enough."""
    both = (pairs.join(lines.toDF("b", "line_b"), "b").join(lines.toDF("a", "line_a"), "a"))

    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(similar(a, b, similarity))

    return both.select("a", "b", "led", F.pandas_udf(alike, "boolean")("line_a", "line_b").alias("alike"))


def _agreement(lines: pa.Array, similarity: float) -> neighbours.Agree:
    """Tells which pairs of ``lines`` are similar.

    An edit changes one character and at most two pairs of neighbouring characters, so lines whose counts of these differ too much need no closer look.
    """
    texts = lines.to_pylist()
    sizes = np.array([len(x) for x in texts])
    counts = np.zeros((2, len(texts), 128), np.uint8)
    for i, text in enumerate(texts):
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        counts[0, i] = np.minimum(np.bincount(chars & 127, minlength=128), 255)
        counts[1, i] = np.minimum(np.bincount((chars[:-1] * 37 + chars[1:]) & 127, minlength=128), 255)

    def agree(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        longest = np.maximum(sizes[one], sizes[other])
        alike = np.abs(sizes[one] - sizes[other]) <= (1 - similarity) * longest + 1e-9
        for per_edit, count in zip((1, 2), counts):
            left = np.flatnonzero(alike)
            for i in range(0, len(left), 4096):
                at = left[i:i + 4096]
                a, b = count[one[at]], count[other[at]]
                both = np.minimum(a, b)
                surplus = np.maximum((a - both).sum(1, np.int32), (b - both).sum(1, np.int32))
                alike[at] = surplus <= per_edit * ((1 - similarity) * longest[at] + 1e-9)
        left = np.flatnonzero(alike)
        alike[left] = similar([texts[i] for i in one[left].tolist()], [texts[i] for i in other[left].tolist()], similarity)
        return alike
    return agree


def similar(left: Iterable[str], right: Iterable[str], least: float) -> np.ndarray:
    """Whether the ``edit_similarity`` of each pair of strings reaches ``least``, for many pairs at once."""
    alike, unsure = [], []
    for i, (a, b) in enumerate(zip(left, right)):
        allowed = _allowed(a, b, least)
        x, y = _middle(a, b)
        longest = max(len(x), len(y))
        alike.append(longest <= allowed)
        if longest > LONG:
            alike[i] = edit_similarity(a, b, least) >= least
        elif longest > allowed >= abs(len(x) - len(y)):
            unsure.append((allowed, len(x) + len(y), i, x, y))
    unsure.sort(key=lambda pair: (pair[0] // 8, pair[1]))  # pairs that need about the same work go together
    for first in range(0, len(unsure), TOGETHER):
        allowed, _, places, a, b = zip(*unsure[first:first + TOGETHER])
        for i, enough in zip(places, _edits(a, b, max(allowed)) <= np.array(allowed)):
            alike[i] = bool(enough)
    return np.array(alike, bool)


def _edits(left: Sequence[str], right: Sequence[str], most: int) -> np.ndarray:
    """The edit distance of each pair where it is at most ``most``, and a larger number elsewhere.

    The table of distances (i characters of one string against j of the other) is filled in steps of equal i + j, for all pairs at once: a cell
    needs cells of the two steps before only. Cells with i and j further apart than ``most`` can't be part of a short enough way.
    Lengths must not differ by more than ``most``.
    """
    most += most % 2
    sizes = np.array([[len(x) for x in side] for side in (left, right)])
    steps, apart = sizes.sum(0), sizes[0] - sizes[1]
    width = most + int(steps.max()) // 2 + 1
    # one row per place, one column per pair; the strings are padded differently, so that padding equals nothing
    a, b = (np.frombuffer("".join((pad * (most // 2) + x).ljust(width, pad) for x in side).encode("utf-32-le"), np.uint32).reshape(-1, width).T
            for side, pad in ((left, "\0"), (right, "\1")))
    kind = np.min_scalar_type(max(a.max(), b.max()))
    a, b = a.astype(kind, order="C"), b.astype(kind, order="C")

    # a step's cells lie at every other distance i - j; odd steps have a row of unreachable cells on either side
    even, odd = (np.full((most + rows, len(left)), 3 * LONG, np.uint16) for rows in (1, 2))
    even[most // 2] = 0
    out = np.zeros(len(left), np.int64)
    order = np.argsort(steps, kind="stable")
    done = np.searchsorted(steps[order], np.arange(steps.max() + 2))
    for step in range(1, int(steps.max()) + 1):
        now, around = (odd[1:-1], even) if step % 2 else (even, odd)
        at = slice((step - 1) // 2, (step - 1) // 2 + len(now))
        now += a[at] != b[at][::-1]
        beside = np.minimum(around[:-1], around[1:])
        beside += 1
        np.minimum(now, beside, out=now)
        ended = order[done[step]:done[step + 1]]
        out[ended] = now[(apart[ended] + most) // 2, ended]
    return out


def _allowed(a: str, b: str, least: float) -> int:
    """The most edits that leave a similarity of ``least``."""
    return int((1 - least) * max(len(a), len(b)) + 1e-9)


def _middle(a: str, b: str) -> tuple[str, str]:
    """Both strings without their common beginning and end."""
    start = _agree(min(len(a), len(b)), lambda n: a[:n] == b[:n])
    a, b = a[start:], b[start:]
    end = _agree(min(len(a), len(b)), lambda n: a[len(a) - n:] == b[len(b) - n:])
    return a[:len(a) - end], b[:len(b) - end]


def edit_similarity(a: str, b: str, least: float = 0.0) -> float:
    """1 - (edits / longer length); 0 as soon as ``least`` is out of reach.

    Myers' bit-parallel edit distance: a column of the table is two integers with a bit per character.
    """
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    allowed = _allowed(a, b, least)
    if abs(len(a) - len(b)) > allowed:
        return 0.0
    a, b = _middle(a, b)
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return 1 - len(b) / longest
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    mask, last = (1 << len(a)) - 1, 1 << len(a) - 1
    more, less, edits = mask, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        eq = places.get(c, 0)
        down = eq | less
        across = ((eq & more) + more ^ more) | eq
        up, same = less | mask & ~(across | more), more & across
        edits += bool(up & last) - bool(same & last)
        if edits - left > allowed:
            return 0.0
        up, same = up << 1 | 1, same << 1
        more, less = (same | ~(down | up)) & mask, up & down & mask
    return 1 - edits / longest


def _agree(most: int, same: Callable[[int], bool]) -> int:
    """The largest number up to ``most`` for which ``same`` holds, given that it holds for all smaller ones."""
    least = 0
    while least < most:
        middle = (least + most + 1) // 2
        least, most = (middle, most) if same(middle) else (least, middle - 1)
    return least
