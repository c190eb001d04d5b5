"""Column-level helpers built from native Spark expressions."""

from souqflow.functions.formatting import format_money_short, format_percent
from souqflow.functions.numeric import clamp, round_even, round_money, safe_ratio, to_money
from souqflow.functions.text import strip
from souqflow.functions.timestamps import parse_issue, parse_timestamp, repair_year, year_issue

__all__ = [
    "clamp",
    "format_money_short",
    "format_percent",
    "parse_issue",
    "parse_timestamp",
    "repair_year",
    "round_even",
    "round_money",
    "safe_ratio",
    "strip",
    "to_money",
    "year_issue",
]
