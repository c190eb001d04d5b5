"""Declared schemas of the raw exports and of the clean tables."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("DECIMAL"):
        precision, scale = name[name.index("(") + 1 : -1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Schema from a `name TYPE, name TYPE` list (usable without a session)."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name.strip())))
    return T.StructType(fields)


# Raw exports: dates and times stay text, exactly as the source systems wrote them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        "product_id STRING, category STRING, brand STRING, base_price_aed DOUBLE, "
        "unit_cost_aed DOUBLE, tax_rate DOUBLE, launch_flag STRING"
    ),
    "stores": _schema("store_id STRING, city STRING, channel STRING, fulfillment_type STRING"),
    "customers": _schema(
        "customer_id STRING, first_name STRING, last_name STRING, email STRING, city STRING, "
        "customer_segment STRING, join_date STRING"
    ),
    "sales": _schema(
        "order_id STRING, order_time STRING, product_id STRING, store_id STRING, "
        "customer_id STRING, qty INT, selling_price_aed DOUBLE, discount_pct DOUBLE, "
        "payment_status STRING, return_flag BOOLEAN"
    ),
    "inventory": _schema(
        "snapshot_date STRING, product_id STRING, store_id STRING, stock_on_hand INT, "
        "reorder_point INT, lead_time_days INT"
    ),
    "campaigns": _schema(
        "campaign_id STRING, campaign_name STRING, start_date STRING, end_date STRING, "
        "city STRING, channel STRING, category STRING, discount_pct DOUBLE, "
        "promo_budget_aed DOUBLE"
    ),
}

REFERENCE_SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema("dept_id STRING, dept_name STRING, manager STRING, region STRING"),
    "scenarios": _schema(
        "scenario_id STRING, discount_pct DOUBLE, promo_budget DOUBLE, margin_floor_pct DOUBLE, "
        "simulation_days INT, city STRING, channel STRING, category STRING"
    ),
}

# Key column of each raw table (the record id written into the issue log).
TABLE_KEYS = {
    "products": "product_id",
    "stores": "store_id",
    "customers": "customer_id",
    "sales": "order_id",
    "inventory": None,
    "campaigns": "campaign_id",
}

TABLE_ORDER = ("products", "stores", "customers", "sales", "inventory", "campaigns")

# Columns of the clean tables, in output order.
CLEAN_COLUMNS: dict[str, list[str]] = {
    "products": [
        "product_id",
        "category",
        "brand",
        "base_price_aed",
        "unit_cost_aed",
        "tax_rate",
        "launch_flag",
    ],
    "stores": ["store_id", "city", "channel", "fulfillment_type"],
    "customers": [
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "customer_segment",
        "join_date",
    ],
    "sales": [
        "order_id",
        "order_time",
        "product_id",
        "store_id",
        "customer_id",
        "qty",
        "selling_price_aed",
        "discount_pct",
        "payment_status",
        "return_flag",
    ],
    "inventory": [
        "snapshot_date",
        "product_id",
        "store_id",
        "stock_on_hand",
        "reorder_point",
        "lead_time_days",
    ],
    "campaigns": [
        "campaign_id",
        "campaign_name",
        "start_date",
        "end_date",
        "city",
        "channel",
        "category",
        "discount_pct",
        "promo_budget_aed",
    ],
}

ISSUE_COLUMNS = [
    "timestamp",
    "table",
    "record_id",
    "issue_type",
    "issue_detail",
    "original_value",
    "corrected_value",
    "action_taken",
    "department",
]

ISSUE_STRUCT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ISSUE_COLUMNS if name != "timestamp"]
)

MONEY = T.DecimalType(18, 2)

ENRICHED_COLUMNS = CLEAN_COLUMNS["sales"] + [
    "category",
    "brand",
    "base_price_aed",
    "unit_cost_aed",
    "city",
    "channel",
    "fulfillment_type",
    "revenue",
    "cogs",
    "gross_margin",
]
