"""Column expressions used across the operators; all run inside whole-stage codegen."""

from groveprep.functions.keys import (
    composite_key,
    date_text,
    integer_of_text,
    integer_text,
    last_token,
    value_by_rule,
)
from groveprep.functions.soil import ORCHARD_CURVES, RetentionCurve, pressure_to_head, water_retention
from groveprep.functions.timestamps import (
    WEATHER_TIMESTAMP_LAYOUTS,
    anchor_at,
    bin_index,
    bin_start,
    calendar_parts,
    cutoff_instant,
    epoch_micros,
    epoch_seconds,
    floor_to_step,
    from_epoch_micros,
    from_epoch_seconds,
    interval_seconds,
    parse_mixed_timestamps,
    round_to_step,
    shift_days,
    to_calendar_date,
)

__all__ = [
    "ORCHARD_CURVES", "RetentionCurve", "WEATHER_TIMESTAMP_LAYOUTS", "anchor_at", "bin_index",
    "bin_start", "calendar_parts", "composite_key", "cutoff_instant", "date_text",
    "epoch_micros", "epoch_seconds", "from_epoch_micros", "floor_to_step", "from_epoch_seconds", "integer_of_text", "integer_text",
    "interval_seconds", "last_token", "parse_mixed_timestamps", "pressure_to_head",
    "round_to_step", "shift_days", "to_calendar_date", "value_by_rule", "water_retention",
]
