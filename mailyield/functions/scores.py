"""Account health scoring bands.

A month's percent changes in revenue, eCPM and delivered volume each map to a
score; their sum is the severity total, which maps to a label. Bands are
closed below and open above. A NULL (or NaN) change falls through to the
lowest score, so a month without a usable comparison counts as a decline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue change bands: (lower bound in percent, score); below the last bound scores -0.75.
REVENUE_BANDS: tuple[tuple[float, float], ...] = ((10.0, 0.75), (0.0, 0.5), (-5.0, 0.0), (-10.0, -0.5))
REVENUE_FLOOR = -0.75

# eCPM and delivered-volume change bands; below -10 percent scores -0.25.
YIELD_BANDS: tuple[tuple[float, float], ...] = ((0.0, 0.25), (-10.0, 0.0))
YIELD_FLOOR = -0.25

# Health labels by lower bound of the severity total; below 0.25 is 'Low Performing'.
HEALTH_LABELS: tuple[tuple[float, str], ...] = (
    (0.75, "High Performing"),
    (0.5, "Average Performing"),
    (0.25, "Stable Performing"),
)
LOW_LABEL = "Low Performing"


def band_score(pct: Column, bands: Sequence[tuple[float, float]], floor: float) -> Column:
    """Score of the first band whose lower bound ``pct`` reaches, else ``floor``.

    NaN is cleared first: Spark orders NaN above every number, so it would
    otherwise land in the top band.
    """
    x = F.nanvl(pct.cast("double"), F.lit(None).cast("double"))
    expr = None
    for lower, score in bands:
        cond = x >= F.lit(lower)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(floor)).cast("double")


def revenue_score(pct: Column) -> Column:
    return band_score(pct, REVENUE_BANDS, REVENUE_FLOOR)


def ecpm_score(pct: Column) -> Column:
    return band_score(pct, YIELD_BANDS, YIELD_FLOOR)


def delivered_score(pct: Column) -> Column:
    return band_score(pct, YIELD_BANDS, YIELD_FLOOR)


def health_label(total: Column) -> Column:
    expr = None
    for lower, label in HEALTH_LABELS:
        cond = total >= F.lit(lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOW_LABEL))
