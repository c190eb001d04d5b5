"""Row-level rules on hand-written values.

Every value below (cities, categories, emails, dates) is made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from souqflow.functions.formatting import format_money_short, format_percent
from souqflow.functions.timestamps import parse_issue, parse_timestamp, repair_year, year_issue
from souqflow.operators.rules import enforce_enum, standardize_category, standardize_city, validate_email


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    out = fn(F.col("v"))
    cols = out if isinstance(out, tuple) else (out,)
    return [tuple(r) for r in df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).collect()]


def test_city_cases(spark):
    got = _apply(spark, [" Dubai ", "DXB", "Sharjah City", "abu", " ", None, "Ajman", "dubai"], standardize_city)
    assert got == [
        ("Dubai", None),
        ("Dubai", "INVALID_CITY_NAME"),
        ("Sharjah", "INVALID_CITY_NAME"),
        ("Abu Dhabi", "INVALID_CITY_NAME"),
        ("Dubai", "INVALID_CITY_NAME"),
        ("Dubai", "MISSING_CITY"),
        ("Dubai", "UNRECOGNIZED_CITY"),
        ("Dubai", "INVALID_CITY_NAME"),
    ]


def test_city_tabs_are_outer_space(spark):
    assert _apply(spark, ["\tSharjah\n"], standardize_city) == [("Sharjah", None)]


def test_category_cases(spark):
    got = _apply(
        spark, ["groceries", "Boots", "b", None, "Cars", "Toys", "electronics", " home&garden "], standardize_category
    )
    assert got == [
        ("Grocery", "INVALID_CATEGORY"),
        ("Books", "INVALID_CATEGORY"),
        ("Beauty", "INVALID_CATEGORY"),
        ("Electronics", "MISSING_CATEGORY"),
        ("Electronics", "UNRECOGNIZED_CATEGORY"),
        ("Toys", None),
        ("Electronics", "INVALID_CATEGORY"),
        ("Home & Garden", "INVALID_CATEGORY"),
    ]


def test_email_cases(spark):
    got = _apply(spark, [" A@B.COM ", "x@host", None, "", "   ", "ok.name+tag@mail.example.ae"], validate_email)
    assert got == [
        ("a@b.com", None),
        ("x@host", "INVALID_EMAIL"),
        ("", "MISSING_EMAIL"),
        ("", "MISSING_EMAIL"),
        ("", "INVALID_EMAIL"),
        ("ok.name+tag@mail.example.ae", None),
    ]


def test_timestamp_layouts(spark):
    values = [
        "05/03/2024",
        "03/25/2024",
        "2024-3-5",
        "2024/03/05 10:20:30",
        "5-3-2024",
        " 2024-03-05   10:20:30 ",
        "31/12/2024 23:59",
    ]
    got = [r[0] for r in _apply(spark, values, parse_timestamp)]
    assert got == [
        datetime(2024, 3, 5),
        datetime(2024, 3, 25),
        datetime(2024, 3, 5),
        datetime(2024, 3, 5, 10, 20, 30),
        datetime(2024, 3, 5),
        datetime(2024, 3, 5, 10, 20, 30),
        datetime(2024, 12, 31, 23, 59),
    ]


def test_timestamp_issues(spark):
    values = [None, "NaT", "not_a_time", "", "0000-00-00", "2025-02-29", "2024-03-05T10:20:30", "99/99/9999", "  "]
    got = _apply(spark, values, lambda c: (parse_timestamp(c), parse_issue(c, parse_timestamp(c))))
    assert [g[0] for g in got] == [None] * len(values)
    assert [g[1] for g in got] == ["INVALID_TIMESTAMP"] * 4 + ["CORRUPTED_TIMESTAMP"] * 5


def test_year_rule(spark):
    df = spark.createDataFrame(
        [("2025-03-01 08:00:00",), ("2023-06-01 00:00:00",), ("2022-06-01 00:00:00",), ("2024-02-29 00:00:00",)],
        "v string",
    ).select(F.col("v").cast("timestamp_ntz").alias("t"))
    got = df.select(repair_year(F.col("t")), year_issue(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [
        (datetime(2024, 3, 1, 8), "WRONG_YEAR"),
        (datetime(2023, 6, 1), None),
        (None, "INVALID_YEAR"),
        (datetime(2024, 2, 29), None),
    ]


def test_year_rule_is_idempotent(spark):
    df = spark.createDataFrame([("2025-07-04 12:00:00",)], "v string").select(
        F.col("v").cast("timestamp_ntz").alias("t")
    )
    once = df.select(repair_year(F.col("t")).alias("t"))
    assert once.select(repair_year(F.col("t"))).first()[0] == once.first()[0]


def test_enums(spark):
    got = _apply(spark, ["app", None, "App", "App "], lambda c: enforce_enum(c, ("App", "Web", "Marketplace"), "App"))
    assert got == [("App", True), ("App", True), ("App", False), ("App", True)]


@pytest.mark.parametrize(
    "value,label",
    [
        (None, "AED 0"),
        (0.0, "AED 0"),
        (999.0, "AED 999"),
        (-1500.0, "-AED 1.5K"),
        (999950.0, "AED 1000.0K"),
        (2.5e9, "AED 2.5B"),
        (1250.0, "AED 1.2K"),
        (1350.0, "AED 1.4K"),
        (12_345_678.0, "AED 12.3M"),
        (999.5, "AED 1000"),
    ],
)
def test_money_short(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_money_short(F.col("v"))).first()[0] == label


@pytest.mark.parametrize(
    "value,signed,label",
    [(25.0, False, "25.0%"), (-5.0, False, "-5.0%"), (12.25, False, "12.2%"), (None, False, "0%"),
     (0.35, False, "0.3%"), (3.0, True, "+3.0%"), (0.0, True, "0.0%"), (-2.0, True, "-2.0%")],
)
def test_percent(spark, value, signed, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(format_percent(F.col("v"), signed)).first()[0] == label
