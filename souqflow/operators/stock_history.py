"""What daily stock snapshots tell over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souqflow.operators.model import paid_orders


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """When each product ran out in a store, for how many known days, and
    whether it still is out.

    A day's stock is its latest snapshot that has one; days without are
    unknown and neither end nor lengthen an episode. `inventory` has `_row`,
    the export position that decides between equal dates.
    """
    stock = F.max(F.struct("snapshot_date", "_row", "stock_on_hand"))["stock_on_hand"]
    known = inventory.filter("stock_on_hand is not null and snapshot_date is not null and product_id is not null and store_id is not null")
    daily = known.groupBy("product_id", "store_id", F.to_date("snapshot_date").alias("date")).agg(stock.alias("stock"))
    days = Window.partitionBy("product_id", "store_id").orderBy("date")
    # Days out that follow the same number of days in stock form one run.
    stocked = F.count_if(F.col("stock") != 0).over(days)
    last = F.lead("date").over(days).isNull()
    runs = daily.select("*", stocked.alias("run"), last.alias("last")).filter("stock = 0")
    return runs.groupBy("product_id", "store_id", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.bool_or("last").alias("ongoing"),
    ).drop("run")


def stock_at_order(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """The stock last reported before each paid order, the units sold since
    then, this order and others of the same moment included, and whether they
    exceed it. Nulls without an earlier report; every paid order has a row.

    Orders and reports of a product and store are merged in time. They are
    split by month, so that a best seller isn't one task: a month takes over
    the last report and the units sold since from the months before.
    """
    moment = F.col("order_time").cast("timestamp_ntz")
    orders = paid_orders(sales).select(
        "order_id", "product_id", "store_id", moment.alias("at"), F.lit(1).alias("kind"), F.coalesce("qty", F.lit(0)).cast("long").alias("qty"),
        F.lit(None).cast("int").alias("stock"), F.col("_row"),
    )
    reports = inventory.filter("stock_on_hand is not null and snapshot_date is not null").select(
        F.lit(None).cast("string").alias("order_id"), "product_id", "store_id", F.col("snapshot_date").cast("timestamp_ntz").alias("at"),
        F.lit(0).alias("kind"), F.lit(0).cast("long").alias("qty"), F.col("stock_on_hand").alias("stock"), "_row",
    )
    events = orders.union(reports).withColumn("month", F.trunc("at", "month"))
    # A pair without an id, or an order without a time, has no report; it needs no window.
    joined = F.col("product_id").isNotNull() & F.col("store_id").isNotNull() & F.col("at").isNotNull()
    report = F.struct("at", "_row", "stock")
    latest = F.max(F.when(F.col("kind") == 0, report))
    pair = ["product_id", "store_id"]

    # What each month hands on: its last report and the units sold from that moment.
    some = events.filter(joined)
    months = some.groupBy(*pair, "month").agg(latest.alias("report"), F.sum("qty").alias("units"))
    since = some.join(months.select(*pair, "month", F.col("report.at").alias("from")), [*pair, "month"]).filter("at >= from")
    since = since.groupBy(*pair, "month").agg(F.sum("qty").alias("after"))
    by_month = Window.partitionBy(*pair).orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    months = months.join(since, [*pair, "month"], "left").withColumn("reports", F.count("report").over(by_month))
    carried = months.withColumn("carried", F.last("report", True).over(earlier))
    in_run = Window.partitionBy(*pair, "reports").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    carried = carried.withColumn("held", F.sum(F.coalesce("after", "units")).over(in_run))
    carried = carried.select(*pair, "month", "carried", F.lag("held").over(by_month).alias("held"))

    in_month = Window.partitionBy(*pair, "month").orderBy("at")
    moment_units = F.sum("qty").over(Window.partitionBy(*pair, "month", "at"))
    rows = some.withColumn("own", latest.over(in_month)).withColumn("sold", F.sum("qty").over(in_month))
    # The month's units before the report's moment; orders at that moment count as after it.
    rows = rows.withColumn("before", F.col("sold") - moment_units)
    before = F.max(F.when(F.col("kind") == 0, F.struct("at", "before"))).over(in_month)["before"]
    rows = rows.withColumn("before", before).filter("kind = 1").join(carried, [*pair, "month"])
    snapshot = F.coalesce("own", "carried")
    units = F.when(F.col("own").isNotNull(), F.col("sold") - F.col("before")).otherwise(F.col("held") + F.col("sold"))
    found = rows.select("order_id", snapshot.alias("s"), units.alias("units"))
    alone = events.filter(~joined & (F.col("kind") == 1)).select("order_id", F.lit(None).cast(found.schema["s"].dataType).alias("s"), F.lit(None).cast("long").alias("units"))
    known = F.col("s").isNotNull()
    return found.union(alone).select(
        "order_id", F.col("s.at").alias("snapshot_date"), F.col("s.stock").cast("int").alias("stock_on_hand"),
        F.when(known, F.col("units")).alias("sold_since"), F.when(known, F.col("units") > F.col("s.stock")).alias("oversold"),
    )
