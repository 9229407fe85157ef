"""License statements in documents, recognised by how well a known wording predicts them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.llm.license_texts import WORDINGS

#: Every wording has one of these, so sentences without any need no comparison.
CUES = ("licen", "copyright", "rights reserved", "permission", "redistribut", "warrant", "public domain")
#: Sentences or lines without a cue that a license may have in a row.
AROUND = 3
#: Part of a wording's words that may be missing, and that may be added.
TOLERANCE = 0.1
#: Up to so many of these words may be missing besides, and as many added: "under MIT License" is "under the MIT License".
LIGHT, LIGHT_WORDS = 2, frozenset(("a", "an", "the", "of", "this", "is"))
#: In wordings of fewer words, numbers have to agree: they are the license's version.
SHORT = 20

_FOUND = "license string, start int, end int, reduction double, missing array<string>, added array<string>"
_WORD = re.compile(r"<\w+>|\w+(?:[.\-]\w+)*")
_UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)\s*", re.S)


@dataclass(frozen=True)
class Found:
    """A license, where its wording lies in the text (in characters), and how it differs from the known one."""

    license: str
    start: int
    end: int
    reduction: float
    missing: list[str]
    added: list[str]

    def moved(self, by: int) -> Found:
        return replace(self, start=self.start + by, end=self.end + by)


class Scanner:
    """Compares blocks of text with known wordings. ``<name>`` in a wording stands for up to eight words."""

    def __init__(self, wordings: Mapping[str, Sequence[str]]):
        self.wordings = [(name, text) for name, texts in wordings.items() for text in texts]
        self.words = [_WORD.findall(text.lower()) for _, text in self.wordings]
        self.counts = [Counter(w for w in words if w[0] != "<") for words in self.words]
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.plain = zstandard.ZstdCompressor(level=3, **options)
        self.given = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options)
                      for _, text in self.wordings]
        self.best = lru_cache(4096)(self._best)  # the same notices come again and again
        self.piece = max(4096, 4 * max(len(text) for _, text in self.wordings))

    def scan(self, text: str) -> list[Found]:
        """All license statements of a text, in order."""
        out = []
        for run, wider in _blocks(text):
            at, found = run.start, self._scan_run(text[run])
            if not found:
                at, found = wider.start, self._scan_run(text[wider])
            out += [f.moved(at) for f in found]
        return out

    def _scan_run(self, run: str) -> list[Found]:
        """The statements of a run of any length, piece by piece.

        A piece holds four times the longest wording. What begins in its first half ends in it too, so the next piece begins in the second half, or where the last statement ends.
        """
        out, at = [], 0
        while at < len(run):
            end = len(run) if len(run) - at <= self.piece else _cut(run, at + self.piece // 2, at + self.piece)
            found = self._scan_piece(run[at:end])
            out += [f.moved(at) for f in found]
            if end == len(run):
                break
            at = max(at + found[-1].end if found else 0, _cut(run, at + self.piece // 4, at + self.piece // 2))
        return out

    def _scan_piece(self, piece: str) -> list[Found]:
        out, todo = [], [(0, len(piece))]
        while todo:
            start, end = todo.pop()
            found = self.best(piece[start:end])
            if found:
                out.append(found.moved(start))
                todo += [(a, b) for a, b in ((start, start + found.start), (start + found.end, end)) if _has_cue(piece[a:b])]
        return sorted(out, key=lambda f: f.start)

    def _best(self, block: str) -> Found | None:
        """The statement in the block that differs least from its wording."""
        data = block.lower().encode("utf-8", "replace")
        alone = len(self.plain.compress(data))
        saved = [(alone - len(c.compress(data)), i) for i, c in enumerate(self.given)]
        there = Counter(m[0].lower() for m in _WORD.finditer(block))
        best = None
        for gain, i in sorted(saved, key=lambda x: (-x[0], x[1])):
            if gain > 0 and self._enough(i, list((self.counts[i] - there).elements())) and (found := self._compare(block, i, gain / alone)):
                rank = (len(found.missing) + len(found.added) - len(self.words[i]), i)
                best = min(best, (rank, found), key=lambda x: x[0]) if best else (rank, found)
        return best and best[1]

    def _enough(self, i: int, missing: Sequence[str]) -> bool:
        """Whether the wording can still be there without the ``missing`` words."""
        short = len(self.words[i]) < SHORT and any(w[0].isdigit() for w in missing)
        return not short and _weighty(missing) <= TOLERANCE * len(self.words[i])

    def _compare(self, block: str, i: int, reduction: float) -> Found | None:
        """The wording's place in the block, if both agree but for a few words."""
        wanted, places = self.words[i], list(_WORD.finditer(block))
        there = [m[0].lower() for m in places]
        runs = [r for r in SequenceMatcher(None, wanted, there, autojunk=False).get_matching_blocks() if r.size]
        while len(runs) > 1 and runs[0].size < 3 and runs[1].b - runs[0].b - runs[0].size > 8:
            runs.pop(0)
        while len(runs) > 1 and runs[-1].size < 3 and runs[-1].b - runs[-2].b - runs[-2].size > 8:
            runs.pop()
        if not runs:
            return None
        missing = [w for k, w in enumerate(wanted) if not any(r.a <= k < r.a + r.size for r in runs)]
        blanks = sum(w[0] == "<" for w in missing)
        missing = [w for w in missing if w[0] != "<"]
        first, last = runs[0].b, runs[-1].b + runs[-1].size
        added = [there[k] for k in range(first, last) if not any(r.b <= k < r.b + r.size for r in runs)]
        if not self._enough(i, missing) or _weighty(added) > TOLERANCE * len(wanted) + 8 * blanks:
            return None
        return Found(self.wordings[i][0], places[first].start(), places[last - 1].end(), reduction, missing, added)


def find_licenses(docs: DataFrame, wordings: Mapping[str, Sequence[str]] = WORDINGS) -> DataFrame:
    """The license statements of all documents, one row each.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Runs of sentences that speak of licenses are compressed with each known
    wording as the dictionary. Wordings that spare bytes, and whose words are nearly all there, are then compared word by word, and the one that differs
    least is reported, if at most a tenth of its words are missing or added, not counting two articles or the like. Of long licenses, the beginning
    of the text and the notices for source files are known, so ``start`` and ``end`` cover these and not the whole text.

    Returns ``doc_id, license, start, end`` (characters of the text), ``reduction`` (the part of the compressed size that the wording
    spares), ``missing`` and ``added`` (words). Texts without a statement, empty and null ones have no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wordings)
        for batch in batches:
            rows = [(doc, f) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for f in scanner.scan(text.as_py())]
            columns = {name: [getattr(f, name) for _, f in rows] for name in Found.__dataclass_fields__}
            types = (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()))
            yield pa.record_batch({"doc_id": pa.array([d for d, _ in rows], batch.schema.field("doc_id").type),
                                   **{name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types)}})

    text = F.lower("text")
    speaks = F.lit(False)
    for cue in CUES:
        speaks = speaks | text.contains(cue)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where(speaks).mapInArrow(scan, f"doc_id {kind}, {_FOUND}")


def _weighty(words: Sequence[str]) -> int:
    """How many words there are, without a few light ones."""
    return len(words) - min(LIGHT, sum(w in LIGHT_WORDS for w in words))


def _cut(text: str, first: int, last: int) -> int:
    """The last end of a line or sentence between two places, or the later place."""
    return 1 + max(text.rfind("\n", first, last), text.rfind(". ", first, last)) or last


def _has_cue(text: str) -> bool:
    text = text.lower()
    return any(cue in text for cue in CUES)


def _blocks(text: str) -> Iterator[tuple[slice, slice]]:
    """Runs of sentences or lines with cues, with up to ``AROUND`` others between them; and the same with as many around them."""
    units = [(m.start(), m.end(), _has_cue(m[0])) for m in _UNIT.finditer(text)]
    cues = [i for i, (_, _, cue) in enumerate(units) if cue]
    first = 0
    for k, i in enumerate(cues):
        if k + 1 == len(cues) or cues[k + 1] - i > AROUND + 1:
            a, b = cues[first], i
            yield (slice(units[a][0], units[b][1]), slice(units[max(0, a - AROUND)][0], units[min(len(units) - 1, b + AROUND)][1]))
            first = k + 1
