"""Allow and block lists for URLs, held in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groveprep.llm.identity import free_name

ALLOW, BLOCK = "allow", "block"


class UrlTrie:
    """Entries by reversed host labels, then by path segments.

    An entry reads ``host/path``. It fits its host and all hosts below it, where the URL's path
    starts with the entry's path. The entry with the longest host wins, and among those of one
    host the one with the longest path. If a list allows and blocks the same entry, it is blocked.
    """

    def __init__(self, entries: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, entry in entries:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"neither {ALLOW} nor {BLOCK}: {verdict!r}")
            host, slash, path = entry.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})  # no label holds a slash, so the paths of a host can lie beside its subdomains
            *whole, begun = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            begun_here = node.setdefault("/", {})  # beginnings of the next segment
            if begun_here.get(begun, ("", ALLOW))[1] != BLOCK:
                begun_here[begun] = (entry, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning entry and its verdict."""
        hosts, node = [], self.root
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                hosts.append(node["/"])
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                begun = node.get("/")
                if begun:
                    best = next((begun[segment[:n]] for n in range(min(len(segment), max(map(len, begun))), -1, -1) if segment[:n] in begun), best)
                node = node.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def judge_urls(pages: DataFrame, entries: Iterable[tuple[str, str]], default: str = ALLOW) -> DataFrame:
    """``pages`` with all its columns, and ``host``, ``path``, ``rule`` and ``verdict`` of its column ``url``.

    ``entries`` are pairs of ``allow`` or ``block`` and ``host/path``. The trie is built here from
    this list, which the caller already holds in memory, and sent to the tasks once. ``rule`` is
    the entry that decides, or null where none fits and ``default`` holds. The host is what follows the first ``://``, in lower
    case (ASCII), up to ``/``, ``?``, ``#`` or the end; the path goes from there to ``?``, ``#`` or
    the end. Both are empty for a null URL and for one without ``://``.
    """
    added = ("host", "path", "rule", "verdict")
    pages = pages.select([c for c in pages.columns if c not in added])
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(entries))

    def find(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame([trie.value.find(h, p) or (None, default) for h, p in zip(hosts, paths)], columns=["rule", "verdict"])

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", pattern, i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cut = pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})
    name = free_name(cut, "_found")
    found = cut.withColumn(name, F.pandas_udf(find, "rule string, verdict string")("host", "path"))
    return found.select(*cut.columns, f"{name}.rule", f"{name}.verdict")
