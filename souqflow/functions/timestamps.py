"""Parsing of mixed-format date/time text and the data-timeframe year rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.config import SHIFTED_YEAR, TIMESTAMP_FORMATS, TIMESTAMP_SENTINELS, VALID_YEARS
from souqflow.functions.text import strip

# Every layout has the year first or third, and the month first or second.
_SHAPES = "|".join(pattern for _, pattern, _ in TIMESTAMP_FORMATS)
_MONTH_FIRST = "|".join(pattern for _, pattern, order in TIMESTAMP_FORMATS if order[0] == "m")

# The usual forms of the layouts that win when they fit: all fields padded, no outer white space.
_PADDED_DASHES = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?$"
_PADDED_SLASHES = r"^(?!0000)\d{4}/\d\d/\d\d( \d\d:\d\d:\d\d)?$"
_PADDED_DAY_FIRST = r"^\d\d/\d\d/(?!0000)\d{4}( \d\d:\d\d)?$"


def _made(year: Column, month: Column, day: Column, *time: Column) -> Column:
    """The timestamp of these numbers, or null if there is no such date and time."""
    hour, minute, second = time or [F.lit(0)] * 3
    # Seconds of 60 would roll over into the next minute; the layouts reject them.
    # There is no year 0 in the calendar.
    return F.when((second <= 59) & (year >= 1), F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_padded(raw: Column) -> Column:
    """The timestamp of a text in one of the usual padded forms, else null.

    It gives what `parse_timestamp` gives, at a fraction of its cost, but reads
    only part of the layouts: a null says nothing about the text.
    """
    part = lambda start, length: F.substring(raw, start, length)
    day_first = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 6))
    iso = (
        F.when(raw.rlike(_PADDED_DASHES), raw)
        .when(raw.rlike(_PADDED_DAY_FIRST), day_first)
        .when(raw.rlike(_PADDED_SLASHES), F.translate(raw, "/", "-"))
    )
    return iso.try_cast("timestamp_ntz")


def timestamp_parts(text: Column) -> Column:
    """The fields of a trimmed date/time text, split at '-', '/', ':' and spaces."""
    return F.split(text, r"[-/:\s]+")


def parse_trimmed(raw: Column, text: Column, parts: Column) -> Column:
    """`parse_timestamp` from precomputed `strip(raw)` and `timestamp_parts`
    columns, so a projection evaluates the split once per row."""
    # Layouts differ in where the year stands, so one expression reads them all:
    # code for each layout would be too long for the JVM to compile.
    first, second, third, *time = [F.get(parts, F.lit(i)).try_cast("int") for i in range(6)]
    year_first = F.length(F.get(parts, F.lit(0))) == 4
    year, day = F.when(year_first, first).otherwise(third), F.when(year_first, third).otherwise(first)
    day_first = F.when(text.rlike(_SHAPES), _made(year, second, day, *[F.coalesce(x, F.lit(0)) for x in time]))
    parsed = F.coalesce(day_first, F.when(text.rlike(_MONTH_FIRST), _made(third, first, second)))
    sentinel = raw.isNull() | raw.isin(*TIMESTAMP_SENTINELS)
    return F.when(sentinel, F.lit(None).cast("timestamp_ntz")).otherwise(parsed)


def parse_timestamp(raw: Column) -> Column:
    """Timestamp (TIMESTAMP_NTZ) of a date/time text in any of the known layouts.

    Sentinels and null give null; otherwise the outer white space is removed and
    the first layout that reads the whole text as a real date wins, so day-first
    wins over month-first when both fit. The numbers are split out once.
    """
    text = strip(raw)
    return parse_trimmed(raw, text, timestamp_parts(text))


def parse_issue(raw: Column, parsed: Column) -> Column:
    """Issue type of a parse: INVALID_TIMESTAMP for null or sentinel text,
    CORRUPTED_TIMESTAMP for text no layout reads, else null."""
    sentinel = raw.isNull() | raw.isin(*TIMESTAMP_SENTINELS)
    return (
        F.when(sentinel, F.lit("INVALID_TIMESTAMP"))
        .when(parsed.isNull(), F.lit("CORRUPTED_TIMESTAMP"))
        .otherwise(F.lit(None).cast("string"))
    )


def repair_year(parsed: Column, years: tuple[int, ...] = VALID_YEARS) -> Column:
    """Shift the wrong year back one year, keep the valid years, reject the rest."""
    year = F.year(parsed)
    return (
        F.when(year == SHIFTED_YEAR, F.timestamp_add("YEAR", F.lit(-1), parsed))
        .when(year.isin(*years), parsed)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def year_issue(parsed: Column, years: tuple[int, ...] = VALID_YEARS) -> Column:
    """WRONG_YEAR, INVALID_YEAR or null for a parsed (non-null) timestamp."""
    year = F.year(parsed)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(year == SHIFTED_YEAR, F.lit("WRONG_YEAR"))
        .when(year.isin(*years), F.lit(None).cast("string"))
        .otherwise(F.lit("INVALID_YEAR"))
    )


def ts_text(col: Column) -> Column:
    """Timestamp written as `yyyy-MM-dd HH:mm:ss`."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")


def with_parsed_timestamp(
    df: DataFrame, column: str, prefix: str, years: tuple[int, ...] = VALID_YEARS
) -> DataFrame:
    """Add `<prefix>_parsed`, `<prefix>_parse_issue`, `<prefix>_repaired` and
    `<prefix>_year_issue` for a date/time text column.

    Each step is its own projection, so the parse is evaluated once per row and
    later rules read its result; nesting `repair_year(parse_timestamp(c))`
    instead would repeat the parse inside every branch of the year rule. Only
    texts that are not in a usual padded form are trimmed and split.
    """
    raw = F.col(column)
    df = df.withColumn("_ts_padded", parse_padded(raw))
    df = df.withColumn("_ts_text", F.when(F.col("_ts_padded").isNull(), strip(raw)))
    df = df.withColumn("_ts_parts", timestamp_parts(F.col("_ts_text")))
    other = parse_trimmed(raw, F.col("_ts_text"), F.col("_ts_parts"))
    df = df.withColumn(f"{prefix}_parsed", F.coalesce(F.col("_ts_padded"), other)).drop(
        "_ts_padded", "_ts_text", "_ts_parts"
    )
    return with_date_rules(df, column, prefix, years)


def with_date_rules(
    df: DataFrame, column: str, prefix: str, years: tuple[int, ...] = VALID_YEARS
) -> DataFrame:
    """What follows from a text `column` and its parsed `<prefix>_parsed`: the
    other three columns of `with_parsed_timestamp`."""
    raw, parsed = F.col(column), F.col(f"{prefix}_parsed")
    return df.withColumns(
        {
            f"{prefix}_parse_issue": parse_issue(raw, parsed),
            f"{prefix}_repaired": repair_year(parsed, years),
            f"{prefix}_year_issue": year_issue(parsed, years),
        }
    )
