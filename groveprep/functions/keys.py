"""Key expressions: composite series ids, id parts and canonical key text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(cols: Sequence[str | Column], sep: str = "_", null_token: str = "None") -> Column:
    """Key parts written as text and joined by ``sep``; a null part is written as ``null_token``.

    Integers are written plainly (``1_800003_60_2008``), so the id always has one part per
    column and can be rebuilt from the parts.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols])


def last_token(c: str | Column, sep: str = "_") -> Column:
    """Text after the last ``sep``; the whole text when there is none. White space is kept."""
    return F.substring_index(_col(c), sep, -1)


def integer_text(c: str | Column) -> Column:
    """Canonical integer text of a numeric key: ``1.0`` and ``1`` both give ``"1"``."""
    return _col(c).cast("long").cast("string")


def integer_of_text(c: str | Column) -> Column:
    """The integer written in a text key (surrounding white space ignored), null if none."""
    return _col(c).try_cast("long")


def date_text(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text of a date or zone-less timestamp."""
    return F.date_format(_col(c).cast("timestamp_ntz").cast("date"), "yyyy-MM-dd")


def value_by_rule(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Category from exact matches of ``c`` against ``mapping`` keys, else ``default``."""
    expr = None
    for key, value in mapping.items():
        cond = _col(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
