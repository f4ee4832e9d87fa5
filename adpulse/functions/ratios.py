"""Per-event efficiency ratios.

Each ratio divides only when its denominator is positive. A zero, negative or
null denominator gives 0.0, so such rows still count in averages; a null
numerator over a positive denominator stays null and is skipped by averages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0.0."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def ctr(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """Click-through rate: clicks per impression."""
    return guarded_ratio(clicks, impressions)


def cpc(cost: str | Column = "cost", clicks: str | Column = "clicks") -> Column:
    """Cost per click."""
    return guarded_ratio(cost, clicks)


def cpa(cost: str | Column = "cost", apply_count: str | Column = "apply_count") -> Column:
    """Cost per application."""
    return guarded_ratio(cost, apply_count)


def roi(apply_count: str | Column = "apply_count", cost: str | Column = "cost") -> Column:
    """Applications per unit of spend (there is no revenue in the data)."""
    return guarded_ratio(apply_count, cost)


def ratio_columns() -> dict[str, Column]:
    """The four ratios keyed by output name, in log column order."""
    return {"ctr": ctr(), "cpc": cpc(), "cpa": cpa(), "roi": roi()}
