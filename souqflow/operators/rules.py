"""Row-level cleaning rules as Spark column expressions.

Each rule returns the repaired value and the issue type it raises (null when
the value passes). Table cleaners combine them and turn issue types into audit
rows with `issue`.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from souqflow.config import (
    CATEGORIES,
    CATEGORY_ALIASES,
    CITIES,
    CITY_ALIASES,
    DEFAULT_CATEGORY,
    DEFAULT_CITY,
    EMAIL_PATTERN,
    ISSUE_CATALOG,
)
from souqflow.functions.text import strip

# Type of the audit rows that one row raised.
ISSUE_ROWS = (
    "array<struct<table: string, record_id: string, issue_type: string, issue_detail: string, "
    "original_value: string, corrected_value: string, action_taken: string, department: string>>"
)


def null_str() -> Column:
    """A typed null string literal."""
    return F.lit(None).cast("string")


def literal_map(mapping: dict) -> Column:
    """A constant map column for dictionary lookups with try_element_at."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _lookup(mapping: dict, key: Column) -> Column:
    return F.try_element_at(literal_map(mapping), key)


def standardize_city(raw: Column) -> tuple[Column, Column]:
    """City repaired to one of the valid cities, and its issue type.

    First match wins: null -> default (MISSING_CITY); a valid name after
    trimming -> itself; a known lower-case alias -> its city; the first valid
    city whose lower-case name contains the value or is contained in it
    (INVALID_CITY_NAME); else the default (UNRECOGNIZED_CITY).
    """
    v = strip(raw)
    w = F.lower(v)
    alias = _lookup(CITY_ALIASES, w)
    city = F.when(raw.isNull(), F.lit(DEFAULT_CITY)).when(v.isin(*CITIES), v).when(
        alias.isNotNull(), alias
    )
    issue = F.when(raw.isNull(), F.lit("MISSING_CITY")).when(v.isin(*CITIES), null_str()).when(
        alias.isNotNull(), F.lit("INVALID_CITY_NAME")
    )
    for name in CITIES:
        low = F.lit(name.lower())
        hit = F.contains(low, w) | F.contains(w, low)
        city = city.when(hit, F.lit(name))
        issue = issue.when(hit, F.lit("INVALID_CITY_NAME"))
    return city.otherwise(F.lit(DEFAULT_CITY)), issue.otherwise(F.lit("UNRECOGNIZED_CITY"))


def standardize_category(raw: Column) -> tuple[Column, Column]:
    """Category repaired to one of the eight valid names, and its issue type.

    First match wins: null -> default (MISSING_CATEGORY); a valid name after
    trimming -> itself; a lower-case alias; the first valid name whose lower
    case starts with the value's first three characters, or whose first three
    lower-case characters start the value (INVALID_CATEGORY); else the default
    (UNRECOGNIZED_CATEGORY).
    """
    v = strip(raw)
    w = F.lower(v)
    head = F.substring(w, 1, 3)
    alias = _lookup(CATEGORY_ALIASES, w)
    cat = F.when(raw.isNull(), F.lit(DEFAULT_CATEGORY)).when(v.isin(*CATEGORIES), v).when(
        alias.isNotNull(), alias
    )
    issue = F.when(raw.isNull(), F.lit("MISSING_CATEGORY")).when(
        v.isin(*CATEGORIES), null_str()
    ).when(alias.isNotNull(), F.lit("INVALID_CATEGORY"))
    for name in CATEGORIES:
        low = name.lower()
        hit = F.startswith(F.lit(low), head) | F.startswith(w, F.lit(low[:3]))
        cat = cat.when(hit, F.lit(name))
        issue = issue.when(hit, F.lit("INVALID_CATEGORY"))
    return cat.otherwise(F.lit(DEFAULT_CATEGORY)), issue.otherwise(
        F.lit("UNRECOGNIZED_CATEGORY")
    )


def validate_email(raw: Column) -> tuple[Column, Column]:
    """Email trimmed and lower-cased ('' when missing), and its issue type."""
    missing = raw.isNull() | (raw == "")
    norm = F.lower(strip(raw))
    email = F.when(missing, F.lit("")).otherwise(norm)
    issue = (
        F.when(missing, F.lit("MISSING_EMAIL"))
        .when(~norm.rlike(EMAIL_PATTERN), F.lit("INVALID_EMAIL"))
        .otherwise(null_str())
    )
    return email, issue


def enforce_enum(raw: Column, valid: tuple, default: str) -> tuple[Column, Column]:
    """Value kept if exactly in `valid` (case and spaces matter), else the
    default; also returns whether it was replaced (null counts as invalid)."""
    ok = raw.isNotNull() & raw.isin(*valid)
    return F.when(ok, raw).otherwise(F.lit(default)), ~ok


def action_of(issue_type: Column) -> Column:
    return F.try_element_at(literal_map({k: v[0] for k, v in ISSUE_CATALOG.items()}), issue_type)


def department_of(issue_type: Column) -> Column:
    return F.try_element_at(literal_map({k: v[1] for k, v in ISSUE_CATALOG.items()}), issue_type)


def issue(
    table: str,
    record_id: Column,
    issue_type: Column,
    detail: Column,
    original: Column,
    corrected: Column,
    when: Column | None = None,
) -> tuple[Column, Column]:
    """Whether a rule fired, and its audit row as a struct.

    The action and department come from the issue catalogue.
    """
    row = F.struct(
        F.lit(table).alias("table"),
        record_id.cast("string").alias("record_id"),
        issue_type.cast("string").alias("issue_type"),
        detail.cast("string").alias("issue_detail"),
        original.cast("string").alias("original_value"),
        corrected.cast("string").alias("corrected_value"),
        action_of(issue_type).alias("action_taken"),
        department_of(issue_type).alias("department"),
    )
    fired = issue_type.isNotNull()
    if when is not None:
        fired = fired & F.coalesce(when, F.lit(False))
    return fired, row


def collect_issues(*issues: tuple[Column, Column]) -> Column:
    """Array of the issue structs that fired, in rule order.

    Most rows raise no issue. They only pass the conditions, which Spark
    compiles; it interprets whatever stands inside `filter`.
    """
    any_fired = reduce(or_, [fired for fired, _ in issues])
    rows = F.filter(F.array(*[F.when(fired, row) for fired, row in issues]), lambda x: x.isNotNull())
    return F.when(any_fired, rows).otherwise(F.array().cast(ISSUE_ROWS))


def quoted(col: Column) -> Column:
    """Value in single quotes for issue details; null is written as null."""
    return F.coalesce(F.concat(F.lit("'"), col.cast("string"), F.lit("'")), F.lit("null"))
