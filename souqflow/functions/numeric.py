"""Numeric column helpers: rounding, safe ratios, clamps and money casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souqflow.schemas import MONEY


def round_even(col: Column, places: int = 2) -> Column:
    """Round a double to `places` decimals, ties to even, as NumPy does.

    `rint(x * 10^p) / 10^p` keeps the result identical across engines and
    independent of partitioning; Spark's `round` rounds ties away from zero.
    """
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def to_money(col: Column) -> Column:
    """Cast an amount to DECIMAL(18,2)."""
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round an amount to cents (ties to even) and store it as DECIMAL(18,2)."""
    return round_even(col, 2).cast(MONEY)


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """`scale * numerator / denominator`, or 0 when the denominator is not positive."""
    den = denominator.cast("double")
    return F.when(den > 0, F.lit(scale) * numerator.cast("double") / den).otherwise(F.lit(0.0))


def clamp(col: Column, low, high) -> Column:
    """Bound a value to [low, high]; null stays null (unlike least/greatest)."""
    out = col
    if low is not None:
        out = F.when(out < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(out > F.lit(high), F.lit(high)).otherwise(out)
    return F.when(col.isNull(), col).otherwise(out)


def sum0(col: Column) -> Column:
    """Sum that gives 0 instead of null over no values."""
    return F.coalesce(F.sum(col), F.lit(0))
