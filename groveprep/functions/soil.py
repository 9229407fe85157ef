"""Soil physics as column expressions: pressure head and the water retention curve."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centimetres of water column per kilopascal.
KPA_TO_CM_H2O = 10.197


@dataclass(frozen=True)
class RetentionCurve:
    """Van Genuchten (1980) parameters of one site's soil."""

    alpha: float
    n: float
    theta_s: float
    theta_r: float


# Retention curve parameters (alpha, n, theta_s, theta_r) of the three pear orchards.
ORCHARD_CURVES: Mapping[str, RetentionCurve] = {
    "bierbeek": RetentionCurve(alpha=0.005, n=1.70, theta_s=0.42, theta_r=0.11),
    "meensel": RetentionCurve(alpha=0.011, n=1.47, theta_s=0.45, theta_r=0.15),
    "sint_truiden": RetentionCurve(alpha=0.015, n=1.40, theta_s=0.50, theta_r=0.06),
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pressure_to_head(kpa: str | Column) -> Column:
    """Soil water potential in kPa as centimetres of water; sign and nulls are kept."""
    return _col(kpa) * F.lit(KPA_TO_CM_H2O)


def _by_site(site: Column, curves: Mapping[str, RetentionCurve], field: str) -> Column:
    expr = None
    for name, curve in curves.items():
        cond = site == F.lit(name)
        val = F.lit(float(getattr(curve, field)))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def water_retention(kpa: str | Column, site: str | Column,
                    curves: Mapping[str, RetentionCurve] = ORCHARD_CURVES) -> Column:
    """Volumetric water content from soil water potential (kPa) with the site's curve.

    ``theta_r + (theta_s - theta_r) / (1 + (alpha * |h|)^n)^(1 - 1/n)`` with ``h`` the head
    in cm. A null potential gives null; a site without parameters fails the job.
    """
    s = _col(site)
    alpha, n = _by_site(s, curves, "alpha"), _by_site(s, curves, "n")
    theta_s, theta_r = _by_site(s, curves, "theta_s"), _by_site(s, curves, "theta_r")
    h = pressure_to_head(kpa)
    m = F.lit(1.0) - F.lit(1.0) / n
    vwc = theta_r + (theta_s - theta_r) / F.pow(F.lit(1.0) + F.pow(alpha * F.abs(h), n), m)
    unknown = F.raise_error(F.concat(F.lit("no retention curve for site: "),
                                     F.coalesce(s.cast("string"), F.lit("NULL"))))
    return F.when(alpha.isNull(), unknown.cast("double")).otherwise(vwc)
