"""Long-to-wide reshaping by a level column, and restoring level-independent columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


CARRIED = "_carried"


def pivot_wide(df: DataFrame, index: Sequence[str], by: str, values: Mapping[str, Sequence],
               naming: str = "{value}_{level}", carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``index`` with the mean of each value per level as ``<value>_<level>``.

    ``values`` maps a value column to the levels kept for it, e.g.
    ``{"avg_moist": [30, 60, 90], "avg_soil_temp": [30]}``. Levels are given, not
    discovered, so the schema is stable, an absent level is an all-null column, and no extra
    job scans for distinct levels. Nulls are skipped; rows whose outputs are all null are
    dropped, as are rows with a null index part.

    ``carry`` names level-independent columns whose distinct combinations per index are kept
    in a hidden column; :func:`explode_carried` turns them back into rows later. This gives the
    same rows as re-joining the distinct combinations, without a join.
    """
    aggs = []
    out_cols = []
    for value, levels in values.items():
        for level in levels:
            name = naming.format(value=value, level=level)
            aggs.append(F.avg(F.when(F.col(by) == F.lit(level), F.col(value))).alias(name))
            out_cols.append(name)
    if carry:
        aggs.append(F.collect_set(F.struct(*[F.col(c) for c in carry])).alias(CARRIED))
    wide = df.where(F.greatest(*[F.col(k).isNull() for k in index]) == F.lit(False)).groupBy(*index).agg(*aggs)
    any_value = None
    for c in out_cols:
        any_value = F.col(c).isNotNull() if any_value is None else any_value | F.col(c).isNotNull()
    return wide.where(any_value)


def explode_carried(df: DataFrame) -> DataFrame:
    """One row per carried combination (see :func:`pivot_wide`), its columns appended."""
    rest = [c for c in df.columns if c != CARRIED]
    return df.select(*rest, F.explode(CARRIED).alias(CARRIED)).select(*rest, f"{CARRIED}.*")
