"""Format conversations with any chat template and find each turn in the result."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
#: Stands for a text while its place is looked up; a private-use character that templates don't write.
_MARK = "\ue000"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that heads each turn with its role and escapes control strings inside texts.

    Inside a text, a backslash is doubled, and each control string gets a backslash after its first
    character, so that no tokenizer takes it for a control string. ``unescape`` undoes both.

    ``turns_alone`` may be set where the output is surely that of each turn alone, one after the other: earlier turns are then left out when a turn
    is rendered, and rewritten history goes unnoticed.
    """

    turns_alone: ClassVar[bool] = False

    start: str = "<|turn|>"
    end: str = "<|end|>\n"
    controls: tuple[str, ...] = ("<|turn|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __call__(self, messages: Sequence[Message]) -> str:
        return "".join(f"{self.start}{self.escape(m['role'])}\n{self.escape(m['text'])}{self.end}" for m in messages)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def role(self, header: str) -> str:
        """The role that the part of a turn before its text names."""
        return self.unescape(header[len(self.start):-1])


@dataclass(frozen=True)
class Turn:
    """What a turn adds to the output. Its text, as rendered, is ``added[text_start:text_end]``; -1 where it can't be found.

    ``removed`` counts the characters of earlier output that this turn took back: above 0, the template rewrites history.
    """

    added: str
    text_start: int
    text_end: int
    removed: int


def locate_turns(messages: Iterator[Message], template: Callable[[Sequence[Message]], str]) -> Iterator[Turn]:
    """Render longer and longer beginnings of a conversation and compare each output with the one before.

    The template is only called, never inspected. Where its output goes on unchanged, the new part
    belongs to the new turn; a second rendering with a mark for the text shows where the text lies in it. The
    template always gets the whole conversation so far, since it may drop or shorten old turns at any length; the work
    then grows with the square of the conversation. Only a template that declares ``turns_alone`` gets each turn by itself.
    """
    alone = getattr(template, "turns_alone", False)
    seen: list[Message] = []
    before = ""
    for message in messages:
        if alone:
            seen, before = [], ""
        seen.append(message)
        now = template(seen)
        same = len(before) if now.startswith(before) else _common(before, now)
        yield Turn(now[same:], *_text_span(seen, now, same, template), len(before) - same)
        before = now


def _text_span(seen: list[Message], now: str, same: int, template: Callable[[Sequence[Message]], str]) -> tuple[int, int]:
    """Where the last message's text lies in the part of the output from ``same`` on."""
    head, mark, tail = template([*seen[:-1], {**seen[-1], "text": _MARK}]).partition(_MARK)
    if mark and len(head) >= same and len(head) + len(tail) <= len(now) and now.startswith(head) and now.endswith(tail):
        return len(head) - same, len(now) - len(tail) - same
    return -1, -1


def _common(a: str, b: str) -> int:
    """Length of the common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


_TURNS = "conv_id long, position long, role string, added string, text_start int, text_end int, removed long"


def format_conversations(turns: DataFrame, template: Callable[[Sequence[Message]], str] | None = None) -> DataFrame:
    """Every turn as the template renders it: ``conv_id, position, role, added, text_start, text_end, removed``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. The
    output of a conversation is what its turns add, one after the other by ``position`` (from 0), which follows ``turn``; repeated
    turn numbers follow role and text. Null roles and texts count as empty. For the other columns see ``Turn``.

    Rows are streamed in order. A task holds one turn at a time if the template declares ``turns_alone``, and otherwise
    the conversation up to the turn. The turns of a conversation stay together and in order in the result's partitions.
    """
    template = template or ChatTemplate()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows(batches, ("conv_id", "role", "text"))
        out: list[tuple] = []
        size = 0
        for conv in rows.groups():
            roles: list[str] = []

            def messages() -> Iterator[Message]:
                for _, role, text in conv.rows:
                    roles.append(role or "")
                    yield {"role": role or "", "text": text or ""}

            for position, turn in enumerate(locate_turns(messages(), template)):
                out.append((conv.key, position, roles[-1], turn.added, turn.text_start, turn.text_end, turn.removed))
                size += len(turn.added)
                if size > 4_000_000 or len(out) == 5000:
                    yield _batch(out, _TURN_TYPES)
                    out, size = [], 0
        if out:
            yield _batch(out, _TURN_TYPES)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, _TURNS)


def digest_conversations(turns: DataFrame, template: ChatTemplate | None = None, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation with fingerprints of its formatted output, all read back from that output.

    ``turns_sha256`` covers each turn's role and text, each followed by a line break; ``loss_sha256``
    and ``loss_chars`` cover the texts under the loss mask, those of the ``learned`` roles, without anything between them;
    ``formatted_chars`` is the length of the output. ``rewrites`` tells whether the template changed earlier output, in which case its
    spans don't hold.
    """
    template = template or ChatTemplate()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv in _Rows(batches, ("conv_id", "added", "text_start", "text_end", "removed")).groups():
            every, loss = hashlib.sha256(), hashlib.sha256()
            n = chars = loss_chars = removals = 0
            for _, added, start, end, removed in conv.rows:
                role, text = template.role(added[:start]), template.unescape(added[start:end])
                every.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if role in learned:
                    loss.update(text.encode("utf-8", "surrogatepass"))
                    loss_chars += len(text)
                n, chars, removals = n + 1, chars + len(added) - removed, removals + removed
            out.append((conv.key, n, every.hexdigest(), loss_chars, loss.hexdigest(), chars, removals > 0))
            if len(out) == 5000:
                yield _batch(out, _DIGEST_TYPES)
                out = []
        if out:
            yield _batch(out, _DIGEST_TYPES)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites boolean"
    return format_conversations(turns, template).mapInArrow(digest, schema)


_TURN_TYPES = pa.schema({"conv_id": pa.int64(), "position": pa.int64(), "role": pa.string(), "added": pa.string(), "text_start": pa.int32(),
                         "text_end": pa.int32(), "removed": pa.int64()})
_DIGEST_TYPES = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                           "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "rewrites": pa.bool_()})


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


@dataclass
class _Group:
    key: int
    rows: Iterator[tuple]


class _Rows:
    """Rows of sorted batches, grouped by their first column without holding a group."""

    def __init__(self, batches: Iterator[pa.RecordBatch], columns: Sequence[str]):
        self.rows = (row for batch in batches for i in range(0, len(batch), 1000)
                     for row in zip(*(batch[c].slice(i, 1000).to_pylist() for c in columns)))
        self.next = next(self.rows, None)

    def groups(self) -> Iterator[_Group]:
        while self.next is not None:
            group = _Group(self.next[0], self._while(self.next[0]))
            yield group
            for _ in group.rows:  # what the caller left
                pass

    def _while(self, key: int) -> Iterator[tuple]:
        while self.next is not None and self.next[0] == key:
            row, self.next = self.next, next(self.rows, None)
            yield row
