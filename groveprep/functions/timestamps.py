"""Zone-free timestamp expressions.

All sensor times are wall-clock values without a zone (``timestamp_ntz``). Every function
here works on seconds since a zone-less epoch, so results never depend on the session time
zone, daylight-saving gaps included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Timestamp text layouts of the half-hourly weather export, as regular expressions whose
# first six groups are year, month, day, hour, minute and second:
# YYYY-MM-DD HH:MM:SS, YYYY-MM-DDTHH:MM:SS, YYYY-MM-DD HH:MM:SS.fff, YYYY/MM/DD HH:MM:SS
WEATHER_TIMESTAMP_LAYOUTS = (
    r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})",
    r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})",
    r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})",
    r"(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds (with microseconds) since 1970-01-01 00:00 of a zone-less timestamp or date."""
    t = _col(ts).cast("timestamp_ntz")
    return (t - epoch()).cast("decimal(18,6)")


def epoch_micros(ts: str | Column) -> Column:
    """Whole microseconds since 1970-01-01 00:00 of a zone-less timestamp or date.

    The interval difference is exact and zone-free (``timestampdiff`` on ``timestamp_ntz``
    is not: it moves times in a daylight-saving gap); all later arithmetic is on longs.
    """
    return (epoch_seconds(ts) * F.lit(1000000)).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros`; adding to a zone-less timestamp involves no zone."""
    return F.timestamp_add("MICROSECOND", micros, epoch())


def from_epoch_seconds(sec: Column) -> Column:
    """Inverse of :func:`epoch_seconds`, again without any zone conversion."""
    return epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec.cast("decimal(18,6)"))


def _floor_div(m: Column, step: int) -> Column:
    """Floor of ``m / step`` for longs (also below the epoch), exact."""
    return ((m - F.pmod(m, F.lit(step))) / F.lit(step)).cast("long")


def round_to_step(ts: str | Column, step_seconds: int) -> Column:
    """Nearest multiple of ``step_seconds`` since the epoch; exact ties go to the even multiple."""
    step = step_seconds * 1000000
    m = epoch_micros(ts)
    q = _floor_div(m, step)
    twice_r = (m - q * F.lit(step)) * F.lit(2)
    idx = (F.when(twice_r > F.lit(step), q + 1)
           .when((twice_r == F.lit(step)) & (F.pmod(q, F.lit(2)) == 1), q + 1)
           .otherwise(q))
    return from_epoch_micros(idx * F.lit(step))


def bin_index(ts: str | Column, step_seconds: int, origin_seconds: Column | None = None) -> Column:
    """Integer number of the left-closed bin of width ``step_seconds`` holding ``ts``.

    Bins start at ``origin_seconds`` (seconds since the epoch); by default at the epoch,
    which equals midnight alignment whenever the step divides a day.
    """
    m = epoch_micros(ts)
    if origin_seconds is not None:
        m = m - origin_seconds.cast("long") * F.lit(1000000)
    return _floor_div(m, step_seconds * 1000000)


def bin_start(index: Column, step_seconds: int, origin_seconds: Column | None = None) -> Column:
    m = index.cast("long") * F.lit(step_seconds * 1000000)
    if origin_seconds is not None:
        m = m + origin_seconds.cast("long") * F.lit(1000000)
    return from_epoch_micros(m)


def floor_to_step(ts: str | Column, step_seconds: int, origin_seconds: Column | None = None) -> Column:
    """Start of the left-closed bin of width ``step_seconds`` holding ``ts`` (see :func:`bin_index`)."""
    return bin_start(bin_index(ts, step_seconds, origin_seconds), step_seconds, origin_seconds)


def midnight_origin(ts: str | Column) -> Column:
    """Seconds since the epoch of midnight of the day of ``ts``."""
    return _floor_div(epoch_micros(ts), SECONDS_PER_DAY * 1000000) * F.lit(SECONDS_PER_DAY)


def to_calendar_date(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp (09:30 on a day gives that day)."""
    return _col(ts).cast("timestamp_ntz").cast("date")


def anchor_at(date_or_ts: str | Column, hours: int = 12) -> Column:
    """Midnight of the calendar day plus ``hours`` hours (labels are stamped at noon)."""
    midnight = to_calendar_date(date_or_ts).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(hours))


def shift_days(ts: str | Column, days: Column | int) -> Column:
    d = F.lit(days) if isinstance(days, int) else days
    return _col(ts) + F.make_dt_interval(d.cast("int"))


def parse_mixed_timestamps(text: str | Column, layouts: Sequence[str] = WEATHER_TIMESTAMP_LAYOUTS) -> Column:
    """Parse timestamp text written in any of ``layouts``, floored to the whole second.

    Each layout is a regular expression whose first six groups are year, month, day, hour,
    minute and second; any further group (a fraction) is ignored, which floors the value.
    Text matching no layout, or naming an impossible date, gives null.
    """
    t = _col(text)
    parsed = []
    for layout in layouts:
        rx = f"^{layout}$"
        parts = [F.regexp_extract(t, rx, i).cast("int") for i in range(1, 7)]
        stamp = F.try_make_timestamp_ntz(
            parts[0], parts[1], parts[2], parts[3], parts[4], parts[5].cast("decimal(18,6)")
        )
        parsed.append(F.when(t.rlike(rx), stamp))
    return F.coalesce(*parsed)


def calendar_parts(ts: str | Column, parts: Sequence[str] = ("month", "year", "hour", "day")) -> dict[str, Column]:
    """Month, year, hour and day-of-month of a zone-less timestamp, as named columns."""
    t = _col(ts).cast("timestamp_ntz")
    fns = {"month": F.month, "year": F.year, "hour": F.hour, "day": F.dayofmonth}
    return {p: fns[p](t) for p in parts}


def interval_seconds(text: str) -> int:
    """Seconds in a pandas-style duration such as ``30min``, ``4h``, ``120h`` or ``1d``."""
    units = {"s": 1, "sec": 1, "min": 60, "m": 60, "h": 3600, "d": 86400}
    t = text.strip().lower()
    num = "".join(ch for ch in t if ch.isdigit() or ch == ".")
    unit = t[len(num):].strip()
    if not num or unit not in units:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(float(num) * units[unit])


def cutoff_instant(cutoff: str) -> Column:
    """A possibly partial date string as its first instant: ``"2010-07"`` is 2010-07-01 00:00."""
    text = cutoff.strip()
    if len(text) == 4:
        text = f"{text}-01-01"
    elif len(text) == 7:
        text = f"{text}-01"
    return F.lit(text).cast("timestamp_ntz")
