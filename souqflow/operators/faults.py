"""Fault injection: corrupt a clean sales table with the raw faults the
cleaner repairs, to test cleaning at scale.

Each fault is chosen per row from a hash of the order id, the seed and the
fault's own salt, so the same input and seed always give the same rows and
faults are independent of each other and of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written for a broken or sentinel time.
BROKEN_TIMES = ("NaT", "NULL", "not_a_time", "", "99/99/9999")
# Payment statuses outside the vocabulary.
BAD_STATUSES = ("paid", "PAID ", "Pending")
# Price multipliers of a price outlier.
PRICE_FACTORS = (10.0, 15.0, 0.1, 0.05)
# Layouts the source systems write order times in.
TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy/MM/dd HH:mm:ss")


@dataclass(frozen=True)
class FaultRates:
    broken_time: float = 0.015
    wrong_year: float = 0.02
    null_product: float = 0.01
    qty_outlier: float = 0.004
    null_discount: float = 0.03
    price_outlier: float = 0.003
    invalid_status: float = 0.002
    duplicate: float = 0.008


SCALE = 1_000_000


def _draw(order_id: Column, seed: int, salt: str) -> Column:
    """A uniform integer in [0, SCALE) per (order id, seed, salt)."""
    return F.pmod(F.xxhash64(order_id, F.lit(seed), F.lit(salt)), F.lit(SCALE))


def _hit(order_id: Column, seed: int, salt: str, rate: float) -> Column:
    return _draw(order_id, seed, salt) < F.lit(int(round(rate * SCALE)))


def _pick(order_id: Column, seed: int, salt: str, options: tuple) -> Column:
    idx = F.pmod(F.xxhash64(order_id, F.lit(seed), F.lit(salt + ":pick")), F.lit(len(options)))
    return F.element_at(F.array(*[F.lit(o) for o in options]), (idx + 1).cast("int"))


def _time_text(ts: Column, order_id: Column, seed: int) -> Column:
    """Order time in one of the raw layouts; the minute-only layout is used only
    when the seconds are 0, so the text still reads back to the same time."""
    idx = F.pmod(F.xxhash64(order_id, F.lit(seed), F.lit("layout")), F.lit(3))
    idx = F.when((idx == 1) & (F.second(ts) != 0), F.lit(0)).otherwise(idx)
    return (
        F.when(idx == 0, F.date_format(ts, TIME_LAYOUTS[0]))
        .when(idx == 1, F.date_format(ts, TIME_LAYOUTS[1]))
        .otherwise(F.date_format(ts, TIME_LAYOUTS[2]))
    )


def inject_faults(clean_sales: DataFrame, seed: int = 42, rates: FaultRates = FaultRates()) -> DataFrame:
    """A table in the raw sales layout (order_time as text) carrying faults at
    the given rates; repeated orders are appended after all other rows.

    Output order is export order (originals by `_row`, then the repeats), so
    writing the result gives a file the cleaner reads in the intended order.
    """
    oid = F.col("order_id")
    ts = F.col("order_time")
    wrong_year = F.coalesce(
        F.try_make_timestamp_ntz(
            F.lit(2025), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
        ),
        F.try_make_timestamp_ntz(F.lit(2025), F.lit(2), F.lit(28), F.hour(ts), F.minute(ts), F.second(ts)),
    )
    time_text = (
        F.when(_hit(oid, seed, "time", rates.broken_time), _pick(oid, seed, "time", BROKEN_TIMES))
        .when(_hit(oid, seed, "year", rates.wrong_year), _time_text(wrong_year, oid, seed))
        .otherwise(_time_text(ts, oid, seed))
    )
    price = F.col("selling_price_aed").cast("double")
    factor = _pick(oid, seed, "price", PRICE_FACTORS)
    base = clean_sales.select(
        "_row",
        "order_id",
        time_text.alias("order_time"),
        F.when(_hit(oid, seed, "product", rates.null_product), F.lit(None).cast("string"))
        .otherwise(F.col("product_id"))
        .alias("product_id"),
        "store_id",
        "customer_id",
        F.when(
            _hit(oid, seed, "qty", rates.qty_outlier),
            (F.lit(50) + F.pmod(F.xxhash64(oid, F.lit(seed), F.lit("qty:value")), F.lit(451))).cast("int"),
        )
        .otherwise(F.col("qty"))
        .alias("qty"),
        F.when(_hit(oid, seed, "price", rates.price_outlier), F.round(price * factor, 2))
        .otherwise(price)
        .alias("selling_price_aed"),
        F.when(_hit(oid, seed, "discount", rates.null_discount), F.lit(None).cast("double"))
        .otherwise(F.col("discount_pct"))
        .alias("discount_pct"),
        F.when(_hit(oid, seed, "status", rates.invalid_status), _pick(oid, seed, "status", BAD_STATUSES))
        .otherwise(F.col("payment_status"))
        .alias("payment_status"),
        "return_flag",
    )
    shift = F.pmod(F.xxhash64(oid, F.lit(seed), F.lit("dup:qty")), F.lit(3)) - 1
    repeats = base.filter(_hit(oid, seed, "dup", rates.duplicate)).withColumns(
        {"qty": (F.col("qty") + shift).cast("int"), "_order": F.lit(1)}
    )
    rows = base.withColumn("_order", F.lit(0)).unionByName(repeats)
    return rows.orderBy("_order", "_row").drop("_order", "_row")
