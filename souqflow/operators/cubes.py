"""Exact KPIs published for every filter and date range at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.functions.numeric import round_even, safe_ratio
from souqflow.operators.campaigns import running_totals

DIMENSIONS = ["city", "channel", "category", "brand"]
#: Order lines whose customers one task of the customer cube holds, 16 times each.
LINES_PER_TASK = 100_000


def kpi_running_totals(enriched: DataFrame) -> DataFrame:
    """Finance figures of each city, channel, category and brand from the first
    order up to the end of every day. The figures of a date range are those of
    its last day minus those of the day before it, added up over the members
    that a filter selects."""
    paid, refunded = F.col("payment_status") == "Paid", F.col("payment_status") == "Refunded"
    sums = {
        "gross_revenue": F.sum(F.when(paid, F.col("revenue"))),
        "refund_amount": F.sum(F.when(refunded, F.col("revenue"))),
        "cogs": F.sum(F.when(paid, F.col("cogs"))),
        "total_orders": F.count_if(paid),
        "revenue_rows": F.count_if(paid & F.col("revenue").isNotNull()),
        "discount_sum": F.sum("discount_pct"),
        "discount_rows": F.count("discount_pct"),
    }
    rows = enriched.filter("order_time is not null")
    daily = rows.groupBy(F.to_date("order_time").alias("date"), *DIMENSIONS).agg(*[F.coalesce(x, F.lit(0)).alias(k) for k, x in sums.items()])
    totals, _ = running_totals(daily, DIMENSIONS, list(sums))
    whole = ("total_orders", "revenue_rows", "discount_rows")
    return totals.select("date", *DIMENSIONS, *[F.col(k).cast("bigint" if k in whole else "double").alias(k) for k in sums])


def customer_kpi_cube(enriched: DataFrame) -> DataFrame:
    """Customer KPIs and paid orders for every choice of city, channel,
    category (a member, or All) and brand (a member, or null for all).

    Order lines are first added up per customer and members, so that only
    these sums are offered to the 16 kinds of choice. A clean order has one
    line, so orders add up. A row without a member meets only choices that
    don't ask for it.
    """
    paid = F.col("payment_status") == "Paid"
    base = enriched.groupBy("customer_id", *DIMENSIONS).agg(
        F.count("order_id").alias("orders"), F.count_if(paid).alias("paid_rows"),
        F.count(F.when(paid, F.col("order_id"))).alias("paid_orders"), F.sum(F.when(paid, F.col("revenue"))).alias("paid_revenue"),
    )
    # With a customer's sums in one place, the choices need no further exchange.
    tasks = max(int(enriched.sparkSession.conf.get("spark.sql.shuffle.partitions")), enriched.count() // LINES_PER_TASK)
    choice = F.explode(F.array(*[F.lit(i) for i in range(1 << len(DIMENSIONS))])).alias("choice")
    offered = base.repartition(tasks, "customer_id").select("*", choice)
    asked = {d: F.col("choice").bitwiseAND(1 << i) != 0 for i, d in enumerate(DIMENSIONS)}
    for d, ask in asked.items():
        offered = offered.filter(~ask | F.col(d).isNotNull())
    members = {d: F.when(ask, F.col(d)).otherwise(F.lit(None if d == "brand" else "All").cast("string")) for d, ask in asked.items()}
    offered = offered.withColumns(members)
    sums = ["orders", "paid_rows", "paid_orders", "paid_revenue"]
    per = offered.groupBy(*DIMENSIONS, "customer_id").agg(*[F.sum(c).alias(c) for c in sums])
    buyer = F.col("customer_id").isNotNull()
    # An exact sum, so that no order of additions decides how an average is rounded.
    paying = buyer & (F.col("paid_rows") > 0)
    spent = F.coalesce(F.sum(F.when(paying, F.col("paid_revenue"))), F.lit(0)).cast("double")
    total = per.groupBy(*DIMENSIONS).agg(
        F.count("customer_id").alias("unique_customers"), F.avg(F.when(buyer, F.col("orders"))).alias("avg_orders"),
        F.try_divide(spent, F.count_if(paying)).alias("avg_revenue"),
        F.count_if(buyer & (F.col("orders") > 1)).alias("repeat_customers"), F.sum("paid_orders").alias("paid_orders"),
    )
    return total.select(
        *DIMENSIONS, "unique_customers", round_even(F.col("avg_orders")).alias("avg_orders_per_customer"),
        round_even(F.col("avg_revenue")).alias("avg_revenue_per_customer"), "repeat_customers",
        round_even(safe_ratio(F.col("repeat_customers"), F.col("unique_customers"), 100.0)).alias("repeat_rate_pct"), "paid_orders",
    )


def customer_retention(sales: DataFrame) -> DataFrame:
    """Of the customers won in each month, how many order again in every later
    one, and what they pay. Months without orders are listed too."""
    paid = F.when(F.col("payment_status") == "Paid", F.col("selling_price_aed") * F.col("qty"))
    monthly = sales.filter("customer_id is not null and order_time is not null").groupBy(
        "customer_id", F.trunc("order_time", "month").alias("month")
    ).agg(F.sum(paid).alias("paid"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    seen = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid_revenue")
    )
    last = sales.agg(F.trunc(F.max("order_time"), "month").alias("last"))
    months = F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month")
    won = seen.filter("month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    every = won.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_customers", months)
    out = every.join(seen, ["cohort_month", "month"], "left").fillna(0, ["active_customers"]).fillna(0.0, ["paid_revenue"])
    return out.select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_customers", "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"), "paid_revenue",
    )
