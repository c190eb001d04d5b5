"""The star model over clean tables: enrichment joins, filters and the latest
stock snapshot.

A dimension is broadcast to a fact-table join only after its row count has
been checked against `MAX_BROADCAST_ROWS`; a catalogue too large for that is
joined with a shuffle, with AQE splitting skewed keys (a best-selling product,
a very busy store).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.schemas import ENRICHED_COLUMNS


# Largest dimension (rows) broadcast to a fact-table join; beyond it the join
# shuffles both sides and AQE splits skewed keys.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows.

    The count is a small job over a dimension or an aggregate; it keeps a fact
    table from being shuffled for a join whose other side fits in memory, and
    never broadcasts a side whose size was not checked.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def line_metrics(df: DataFrame) -> DataFrame:
    """Add revenue = price x qty, cogs = unit cost x qty and gross margin
    (exact decimals; null when an input is null)."""
    revenue = F.col("selling_price_aed") * F.col("qty").cast("decimal(10,0)")
    cogs = F.col("unit_cost_aed") * F.col("qty").cast("decimal(10,0)")
    return df.withColumns(
        {"revenue": revenue, "cogs": cogs, "gross_margin": (revenue - cogs).cast("decimal(29,2)")}
    )


def enrich_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Clean order lines with product and store attributes and line metrics.

    Left equality joins: every order line stays exactly once (dimension keys
    are unique), unmatched attributes are null. Keeps `_row` when present.
    """
    prod = broadcast_if_small(
        products.select("product_id", "category", "brand", "base_price_aed", "unit_cost_aed")
    )
    store = broadcast_if_small(stores.select("store_id", "city", "channel", "fulfillment_type"))
    keep = [c for c in sales.columns if c not in ("category", "brand", "base_price_aed", "unit_cost_aed")]
    df = sales.select(*keep).join(prod, "product_id", "left").join(store, "store_id", "left")
    df = line_metrics(df)
    extra = ["_row"] if "_row" in sales.columns else []
    return df.select(*ENRICHED_COLUMNS, *extra)


def _as_list(value) -> list | None:
    if value is None:
        return None
    if isinstance(value, (list, tuple, set, frozenset)):
        return list(value)
    return [value]


def _timestamp(value) -> datetime | None:
    if value is None:
        return None
    if isinstance(value, datetime):
        return datetime(value.year, value.month, value.day)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.strptime(str(value)[:10], "%Y-%m-%d")


@dataclass(frozen=True)
class Filters:
    """A dashboard filter set.

    city, channel, category and brand are each absent, one value or a list;
    an empty list, or All for city, channel and category, means no condition
    (for brand, All is a literal name). Dates bound `order_time`: from
    date_start 00:00 to before date_end 00:00 (the KPI convention) or, with
    end_inclusive, to before the next day. store_ids and product_ids restrict
    only the inventory figures.
    """

    city: object = None
    channel: object = None
    category: object = None
    brand: object = None
    date_start: object = None
    date_end: object = None
    end_inclusive: bool = False
    store_ids: object = None
    product_ids: object = None

    def dimension_predicate(self) -> Column:
        cond = F.lit(True)
        for name in ("city", "channel", "category", "brand"):
            values = _as_list(getattr(self, name))
            if not values:
                continue
            if name != "brand" and "All" in values and len(values) == 1:
                continue
            cond = cond & F.coalesce(F.col(name).isin(*values), F.lit(False))
        return cond

    def date_predicate(self) -> Column:
        cond = F.lit(True)
        start = _timestamp(self.date_start)
        end = _timestamp(self.date_end)
        if start is not None:
            cond = cond & (F.col("order_time") >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        if end is not None:
            if self.end_inclusive:
                end = end + timedelta(days=1)
            cond = cond & (F.col("order_time") < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        return cond

    def apply(self, enriched: DataFrame) -> DataFrame:
        """Order lines passing the dimension and date conditions."""
        return enriched.filter(
            F.coalesce(self.dimension_predicate() & self.date_predicate(), F.lit(False))
        )

    def apply_inventory(self, inventory: DataFrame) -> DataFrame:
        """Stock rows restricted to the store and product lists."""
        cond = F.lit(True)
        stores = _as_list(self.store_ids)
        products = _as_list(self.product_ids)
        if stores:
            cond = cond & F.col("store_id").isin(*stores)
        if products:
            cond = cond & F.col("product_id").isin(*products)
        return inventory.filter(F.coalesce(cond, F.lit(False)))


NO_FILTERS = Filters()


def paid_orders(enriched: DataFrame) -> DataFrame:
    """Order lines whose status is exactly Paid (all rows without a status column)."""
    if "payment_status" not in enriched.columns:
        return enriched
    return enriched.filter(F.col("payment_status") == "Paid")


def attach_segment(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's segment; lines without a clean customer get null."""
    seg = customers.select("customer_id", "customer_segment")
    return enriched.join(seg, "customer_id", "left")


def latest_inventory(inventory: DataFrame) -> DataFrame:
    """Latest known stock, reorder point and lead time per (product, store).

    Each column separately takes its value from the latest snapshot date on
    which it is not null (later export position wins on equal dates). It is a
    single partial aggregation: a max over (date, position, value) structs.
    """
    order_cols = ["snapshot_date", "_row"] if "_row" in inventory.columns else ["snapshot_date"]
    latest = []
    for c in ("stock_on_hand", "reorder_point", "lead_time_days"):
        key = F.struct(*[F.col(o) for o in order_cols], F.col(c).alias("v"))
        latest.append(F.max(F.when(F.col(c).isNotNull(), key)).getField("v").alias(c))
    return (
        inventory.filter(F.col("product_id").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("product_id", "store_id")
        .agg(F.max("snapshot_date").alias("latest_date"), *latest)
    )


def enrich_inventory(latest: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Latest stock with store city and channel and product category, and
    whether the pair is at or below its reorder point."""
    return (
        latest.join(broadcast_if_small(stores.select("store_id", "city", "channel")), "store_id", "left")
        .join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
        .select(
            "product_id",
            "store_id",
            "stock_on_hand",
            "reorder_point",
            "city",
            "channel",
            "category",
            (F.col("stock_on_hand") <= F.col("reorder_point")).alias("below_reorder"),
        )
    )
