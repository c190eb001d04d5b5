"""Report datasets behind the dashboard's charts and tables.

Chart reports measure revenue as the sum of `selling_price_aed` without the
quantity (`measure="price"`, the dashboard's chart measure); pass
`measure="price_times_qty"` for revenue as the enriched lines define it.
Windows here run over already-aggregated rows (one per channel, category,
day or issue type), never over order lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souqflow.config import (
    BCG_GROWTH_THRESHOLD,
    BCG_SHARE_THRESHOLD,
    BCG_SPLIT_DATE,
    DEFAULT_DATE_END,
    DEFAULT_DATE_START,
)
from souqflow.functions.formatting import format_money_short
from souqflow.functions.numeric import round_even
from souqflow.functions.timestamps import ts_text
from souqflow.operators.model import Filters, paid_orders


def _measure(measure: str) -> Column:
    if measure == "price_times_qty":
        return F.col("revenue").cast("double")
    return F.col("selling_price_aed").cast("double")


def _everything() -> Window:
    return Window.partitionBy(F.lit(1))


def channel_bcg_matrix(
    enriched: DataFrame, measure: str = "price", split_date: str = BCG_SPLIT_DATE
) -> DataFrame:
    """Growth-share quadrant of each channel from its paid revenue share and
    its growth between orders before and from `split_date`."""
    split = F.lit(f"{split_date} 00:00:00").cast("timestamp_ntz")
    value = _measure(measure)
    per = (
        paid_orders(enriched)
        .filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.coalesce(F.sum(value), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units_sold"),
            F.count_distinct("order_id").cast("long").alias("orders"),
            F.coalesce(F.sum(F.when(F.col("order_time") < split, value)), F.lit(0.0)).alias("_before"),
            F.coalesce(F.sum(F.when(F.col("order_time") >= split, value)), F.lit(0.0)).alias("_after"),
        )
    )
    total = F.sum("revenue").over(_everything())
    out = per.select(
        "channel",
        "revenue",
        "units_sold",
        "orders",
        F.when(total > 0, F.lit(100.0) * F.col("revenue") / total).otherwise(F.lit(0.0)).alias("market_share"),
        F.when(
            F.col("_before") > 0, F.lit(100.0) * (F.col("_after") - F.col("_before")) / F.col("_before")
        ).otherwise(F.lit(0.0)).alias("growth_rate"),
    )
    high_share = F.col("market_share") >= BCG_SHARE_THRESHOLD
    high_growth = F.col("growth_rate") >= BCG_GROWTH_THRESHOLD
    return out.withColumn(
        "quadrant",
        F.when(high_share & high_growth, F.lit("Stars"))
        .when(high_growth, F.lit("Question Marks"))
        .when(high_share, F.lit("Cash Cows"))
        .otherwise(F.lit("Dogs")),
    )


def revenue_hierarchy(enriched: DataFrame, measure: str = "price") -> DataFrame:
    """Paid revenue by city (level 1), city and channel (2), and city, channel
    and category (3): one rollup over rows having all three attributes."""
    dims = ["city", "channel", "category"]
    rows = paid_orders(enriched).filter(
        reduce(lambda a, b: a & b, [F.col(d).isNotNull() for d in dims])
    )
    agg = rows.rollup(*dims).agg(
        F.coalesce(F.sum(_measure(measure)), F.lit(0.0)).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1)
    return agg.filter(F.col("_gid") != 7).select(level.cast("int").alias("level"), *dims, "revenue")


def category_channel_pivot(enriched: DataFrame, measure: str = "price") -> DataFrame:
    """Category x channel matrix of paid revenue in long form, gaps filled with
    0, each with a short money label. Pivoted on channel, then unpivoted."""
    rows = paid_orders(enriched).filter(F.col("category").isNotNull() & F.col("channel").isNotNull())
    wide = rows.groupBy("category").pivot("channel").agg(F.sum(_measure(measure)))
    channels = [c for c in wide.columns if c != "category"]
    if not channels:
        return enriched.sparkSession.createDataFrame(
            [], "category string, channel string, revenue double, label string"
        )
    long = wide.unpivot("category", channels, "channel", "revenue")
    revenue = F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    return long.select(
        "category", "channel", revenue.alias("revenue"), format_money_short(revenue).alias("label")
    )


def daily_revenue(
    sales: DataFrame,
    date_start: str | None = DEFAULT_DATE_START,
    date_end: str | None = DEFAULT_DATE_END,
) -> DataFrame:
    """Paid price sum, units and distinct orders per calendar date, both
    bounds inclusive (the trend convention)."""
    rows = paid_orders(sales).filter(F.col("order_time").isNotNull())
    rows = Filters(date_start=date_start, date_end=date_end, end_inclusive=True).apply(rows)
    return (
        rows.groupBy(F.to_date("order_time").alias("date"))
        .agg(
            F.coalesce(F.sum(F.col("selling_price_aed").cast("double")), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
            F.count_distinct("order_id").cast("long").alias("orders"),
        )
    )


def revenue_moving_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Mean revenue of each day and the preceding days that had sales (a
    window of `rows` rows, not calendar days); null until the window is full."""
    w = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "date",
        "revenue",
        F.when(F.count(F.lit(1)).over(w) == rows, F.avg("revenue").over(w)).alias("revenue_ma7"),
    )


def _band_high(value: Column, good: float, warning: float) -> Column:
    return F.when(value >= good, "good").when(value >= warning, "warning").otherwise("danger")


def _band_low(value: Column, good: float, warning: float) -> Column:
    return F.when(value <= good, "good").when(value <= warning, "warning").otherwise("danger")


def category_margin(enriched: DataFrame) -> DataFrame:
    """Paid revenue (price x qty), gross margin and margin % per category,
    banded against the 30% / 20% targets and ranked by ascending margin %."""
    per = (
        paid_orders(enriched)
        .filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
            F.coalesce(F.sum("gross_margin"), F.lit(0)).cast("double").alias("margin"),
        )
    )
    pct = F.when(F.col("revenue") != 0, round_even(F.lit(100.0) * F.col("margin") / F.col("revenue"), 1))
    per = per.withColumn("margin_pct", pct)
    order = Window.orderBy(F.asc_nulls_last("margin_pct"), F.asc("category"))
    return per.select(
        "category",
        "revenue",
        "margin",
        "margin_pct",
        _band_high(F.col("margin_pct"), 30.0, 20.0).alias("band"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def stock_risk_distribution(latest: DataFrame, stores: DataFrame) -> DataFrame:
    """Share of (product, store) pairs at or below reorder point by city and by
    channel, banded against the 10% / 15% limits."""
    rows = latest.join(stores.select("store_id", "city", "channel"), "store_id")
    risk = F.coalesce(F.col("stock_on_hand") <= F.col("reorder_point"), F.lit(False))
    members = F.array(
        F.struct(F.lit("city").alias("dimension"), F.col("city").alias("member")),
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("member")),
    )
    per = (
        rows.select(risk.alias("_risk"), F.inline(members))
        .filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(F.count_if("_risk").alias("at_risk_count"), F.count(F.lit(1)).alias("total"))
    )
    pct = round_even(F.lit(100.0) * F.col("at_risk_count") / F.col("total"), 1)
    return per.select(
        "dimension",
        "member",
        F.col("at_risk_count").cast("long"),
        F.col("total").cast("long"),
        pct.alias("risk_pct"),
        _band_low(pct, 10.0, 15.0).alias("band"),
    )


def revenue_by_city(enriched: DataFrame, measure: str = "price") -> DataFrame:
    return (
        paid_orders(enriched)
        .filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.coalesce(F.sum(_measure(measure)), F.lit(0.0)).alias("revenue"))
    )


def revenue_share_by_channel(enriched: DataFrame, measure: str = "price") -> DataFrame:
    per = (
        paid_orders(enriched)
        .filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.coalesce(F.sum(_measure(measure)), F.lit(0.0)).alias("revenue"))
    )
    total = F.sum("revenue").over(_everything())
    return per.select(
        "channel",
        "revenue",
        F.when(total != 0, F.lit(100.0) * F.col("revenue") / total).otherwise(F.lit(0.0)).alias("share_pct"),
    )


def raw_clean_comparison(raw_sales: DataFrame, clean_sales: DataFrame, n: int = 100) -> DataFrame:
    """The first n raw and the first n clean order lines in export order, on
    six columns (a top-n per side, not a sort of the whole table)."""

    def side(df: DataFrame, name: str, time_text: Column) -> DataFrame:
        first = df.orderBy("_row").limit(n)
        w = Window.orderBy("_row")
        return first.select(
            F.lit(name).alias("side"),
            (F.row_number().over(w) - 1).cast("int").alias("position"),
            "order_id",
            time_text.alias("order_time"),
            "product_id",
            "qty",
            F.col("selling_price_aed").cast("double").alias("selling_price_aed"),
            "discount_pct",
        )

    return side(raw_sales, "raw", F.col("order_time")).unionByName(
        side(clean_sales, "clean", ts_text(F.col("order_time")))
    )


def lowest_stock_coverage(enriched_inventory: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs at or below reorder point with the least stock relative to
    their reorder point (a reorder point of 0 counts as 1)."""
    rp = F.col("reorder_point")
    rows = enriched_inventory.filter(
        F.col("stock_on_hand").isNotNull() & rp.isNotNull() & (F.col("stock_on_hand") <= rp)
    ).withColumn(
        "stock_coverage",
        F.col("stock_on_hand").cast("double") / F.when(rp == 0, F.lit(1)).otherwise(rp).cast("double"),
    )
    top = rows.orderBy("stock_coverage", "product_id", "store_id").limit(k)
    w = Window.orderBy("stock_coverage", "product_id", "store_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "store_id",
        "city",
        "channel",
        "category",
        "stock_on_hand",
        "reorder_point",
        "stock_coverage",
    )


def filter_options(stores: DataFrame, products: DataFrame, brands: int = 20) -> DataFrame:
    """Picker values: All, then the sorted distinct values of city, channel,
    category and (the first `brands`) brand."""

    def dim(df: DataFrame, col: str, limit: int | None) -> DataFrame:
        values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
        # Sorted by code point: compare the UTF-8 bytes.
        key = F.encode("value", "UTF-8")
        if limit is not None:
            values = values.orderBy(key).limit(limit)
        ranked = values.select("value", F.row_number().over(Window.orderBy(key)).alias("position"))
        head = df.sparkSession.createDataFrame([("All", 0)], "value string, position int")
        return head.unionByName(ranked.select("value", F.col("position").cast("int"))).select(
            F.lit(col).alias("dimension"), F.col("position").cast("int"), "value"
        )

    return reduce(
        DataFrame.unionByName,
        [
            dim(stores, "city", None),
            dim(stores, "channel", None),
            dim(products, "category", None),
            dim(products, "brand", brands),
        ],
    )
