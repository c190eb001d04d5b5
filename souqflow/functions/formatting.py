"""Short display formats for money and percentages, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(col: Column, decimals: int) -> Column:
    """Format with a fixed number of decimals, rounding the exact binary value
    half to even (`format_number` does), without thousands separators."""
    return F.regexp_replace(F.format_number(col, decimals), ",", "")


def format_money_short(col: Column) -> Column:
    """`AED 1.2M` style label. Null, NaN or 0 gives `AED 0`; the unit (B, M, K) is
    chosen before rounding, so 999,950 gives `AED 1000.0K`; the sign precedes AED."""
    x = col.cast("double")
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e9, F.concat(_fixed(a / 1e9, 1), F.lit("B")))
        .when(a >= 1e6, F.concat(_fixed(a / 1e6, 1), F.lit("M")))
        .when(a >= 1e3, F.concat(_fixed(a / 1e3, 1), F.lit("K")))
        .otherwise(_fixed(a, 0))
    )
    return F.when(x.isNull() | F.isnan(x) | (x == 0), F.lit("AED 0")).otherwise(
        F.concat(sign, F.lit("AED "), body)
    )


def format_percent(col: Column, signed: bool = False) -> Column:
    """One decimal and a percent sign; null or NaN gives `0%`. With `signed`, a value
    above 0 gets a leading `+` (growth figures)."""
    x = col.cast("double")
    text = F.concat(_fixed(x, 1), F.lit("%"))
    if signed:
        text = F.when(x > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(x.isNull() | F.isnan(x), F.lit("0%")).otherwise(text)
