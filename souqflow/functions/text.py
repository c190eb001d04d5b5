"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: ASCII spaces, tabs and line
# breaks, the information separators, and the Unicode space characters.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind, like Python's str.strip."""
    return F.btrim(col, F.lit(WHITESPACE))


def to_text(col: Column) -> Column:
    """Write a value as text for the audit log; null stays null."""
    return col.cast("string")


def num_text(col: Column) -> Column:
    """Write a number as plain text (no exponent), dropping a trailing '.0'."""
    d = col.cast("double")
    as_dec = F.regexp_replace(
        F.regexp_replace(d.cast("decimal(38,10)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(as_dec)
