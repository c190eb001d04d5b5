"""Table cleaners.

Each cleaner turns a raw table (with its `_row` export position) into an
*annotated* table: one row per raw row holding the cleaned values, the raw
values the rules looked at, `_drop` (why the row is removed, or null) and
`_issues` (the audit rows the row raised, as an array of structs). The clean
table, the issue log, the drop list and the statistics are all projections of
the annotated table, so they cannot disagree.

Rule order matters: a row dropped at a step keeps the issues it has already
raised, raises no more, and never feeds a later median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqflow.config import (
    CAMPAIGN_BUDGET_MAX,
    CAMPAIGN_BUDGET_MIN,
    CAMPAIGN_DISCOUNT_MAX,
    CAMPAIGN_DISCOUNT_MIN,
    CHANNELS,
    COST_RATIO_REPAIR,
    DEFAULT_CHANNEL,
    DEFAULT_FULFILLMENT,
    DEFAULT_LAUNCH_FLAG,
    DEFAULT_PAYMENT_STATUS,
    DEFAULT_RULES,
    DEFAULT_SEGMENT,
    FULFILLMENT_TYPES,
    LAUNCH_FLAGS,
    LEAD_TIME_DEFAULT,
    LEAD_TIME_MAX,
    LEAD_TIME_MIN,
    PAYMENT_STATUSES,
    PRICE_HIGH_RATIO,
    PRICE_LOW_RATIO,
    QTY_MIN,
    SEGMENTS,
    STOCK_MIN,
    CleaningRules,
)
from souqflow.functions.numeric import clamp, round_even, to_money
from souqflow.operators.model import broadcast_if_small
from souqflow.functions.text import num_text
from souqflow.functions.timestamps import ts_text, with_date_rules, with_parsed_timestamp
from souqflow.operators.rules import (
    collect_issues,
    enforce_enum,
    issue,
    null_str,
    quoted,
    standardize_category,
    standardize_city,
    validate_email,
)



def _date_issues(
    table: str, record_id: Column, raw_col: str, prefix: str, label: str, rules: CleaningRules
) -> list:
    parsed = F.col(f"{prefix}_parsed")
    repaired = F.col(f"{prefix}_repaired")
    p_issue = F.col(f"{prefix}_parse_issue")
    y_issue = F.col(f"{prefix}_year_issue")
    years = "-".join(map(str, rules.valid_years))
    parse_detail = F.when(
        p_issue == "INVALID_TIMESTAMP",
        F.concat(F.lit(f"Missing or sentinel {label}: "), quoted(F.col(raw_col))),
    ).otherwise(F.concat(F.lit(f"Unparseable {label}: "), quoted(F.col(raw_col))))
    year_detail = F.when(
        y_issue == "WRONG_YEAR",
        F.concat(F.lit(f"{label} year "), F.year(parsed).cast("string"), F.lit(" corrected to 2024")),
    ).otherwise(
        F.concat(F.lit(f"{label} year "), F.year(parsed).cast("string"), F.lit(f" outside {years}"))
    )
    return [
        issue(table, record_id, p_issue, parse_detail, F.col(raw_col), null_str()),
        issue(table, record_id, y_issue, year_detail, ts_text(parsed), ts_text(repaired)),
    ]


def _city_issue(table: str, record_id: Column, raw: Column, city: Column, kind: Column) -> tuple[Column, Column]:
    detail = (
        F.when(kind == "MISSING_CITY", F.lit("City missing, imputed default"))
        .when(kind == "UNRECOGNIZED_CITY", F.concat(F.lit("Unrecognized city "), quoted(raw)))
        .otherwise(F.concat(F.lit("City "), quoted(raw), F.lit(" corrected to "), quoted(city)))
    )
    return issue(table, record_id, kind, detail, raw, city)


def _enum_issue(
    table: str, record_id: Column, issue_type: str, field: str, raw: Column, value: Column, hit: Column
) -> tuple[Column, Column]:
    detail = F.concat(F.lit(f"Invalid {field} "), quoted(raw), F.lit(" replaced by "), quoted(value))
    return issue(table, record_id, F.when(hit, F.lit(issue_type)), detail, raw, value)


# --------------------------------------------------------------------------- products


def annotate_products(raw: DataFrame) -> DataFrame:
    """Standardise categories, impute missing costs from the category median
    (or half the base price of the category's first costless product), repair
    costs above the list price, normalise launch flags. Drops nothing."""
    category, cat_issue = standardize_category(F.col("category"))
    df = raw.withColumns(
        {
            "raw_category": F.col("category"),
            "category": category,
            "_cat_issue": cat_issue,
            "raw_unit_cost": F.col("unit_cost_aed"),
            "raw_launch_flag": F.col("launch_flag"),
        }
    )
    # One row per cleaned category: at most the eight valid names.
    stats = df.groupBy("category").agg(
        F.median("raw_unit_cost").alias("_median_cost"),
        F.min(
            F.when(F.col("raw_unit_cost").isNull(), F.struct("_row", "base_price_aed"))
        ).alias("_first_missing"),
    )
    df = df.join(F.broadcast(stats), "category", "left")
    base = F.col("base_price_aed")
    imputed = F.coalesce(
        round_even(F.col("_median_cost")),
        round_even(F.lit(0.5) * F.col("_first_missing.base_price_aed")),
    )
    df = df.withColumn(
        "imputed_cost", F.when(F.col("raw_unit_cost").isNull(), imputed)
    ).withColumn("cost_before_ratio", F.coalesce(F.col("raw_unit_cost"), F.col("imputed_cost")))
    ratio_bad = F.col("cost_before_ratio") > base
    launch, launch_bad = enforce_enum(F.col("raw_launch_flag"), LAUNCH_FLAGS, DEFAULT_LAUNCH_FLAG)
    df = df.withColumns(
        {
            "_ratio_bad": F.coalesce(ratio_bad, F.lit(False)),
            "unit_cost": F.when(ratio_bad, round_even(F.lit(COST_RATIO_REPAIR) * base)).otherwise(
                F.col("cost_before_ratio")
            ),
            "launch_flag": launch,
            "_launch_replaced": launch_bad,
        }
    )
    rid = F.col("product_id")
    cat_detail = (
        F.when(F.col("_cat_issue") == "MISSING_CATEGORY", F.lit("Category missing, imputed default"))
        .when(
            F.col("_cat_issue") == "UNRECOGNIZED_CATEGORY",
            F.concat(F.lit("Unrecognized category "), quoted(F.col("raw_category"))),
        )
        .otherwise(
            F.concat(
                F.lit("Category "), quoted(F.col("raw_category")), F.lit(" corrected to "),
                quoted(F.col("category")),
            )
        )
    )
    issues = collect_issues(
        issue("products", rid, F.col("_cat_issue"), cat_detail, F.col("raw_category"), F.col("category")),
        issue(
            "products",
            rid,
            F.when(F.col("raw_unit_cost").isNull(), F.lit("MISSING_UNIT_COST")),
            F.concat(F.lit("Missing unit cost imputed for category "), quoted(F.col("category"))),
            null_str(),
            num_text(F.col("imputed_cost")),
        ),
        issue(
            "products",
            rid,
            F.when(F.col("_ratio_bad"), F.lit("INVALID_COST_PRICE_RATIO")),
            F.concat(
                F.lit("Unit cost "), num_text(F.col("cost_before_ratio")),
                F.lit(" above base price "), num_text(base),
            ),
            num_text(F.col("cost_before_ratio")),
            num_text(F.col("unit_cost")),
        ),
    )
    return df.select(
        "_row",
        "product_id",
        "category",
        "brand",
        to_money(base).alias("base_price_aed"),
        to_money(F.col("unit_cost")).alias("unit_cost_aed"),
        "tax_rate",
        "launch_flag",
        "raw_category",
        F.col("_cat_issue").alias("category_issue"),
        to_money(F.col("raw_unit_cost")).alias("raw_unit_cost"),
        to_money(F.col("imputed_cost")).alias("imputed_cost"),
        to_money(F.col("cost_before_ratio")).alias("cost_before_ratio"),
        F.col("_ratio_bad").alias("cost_ratio_repaired"),
        "raw_launch_flag",
        F.col("_launch_replaced").alias("launch_flag_replaced"),
        null_str().alias("_drop"),
        issues.alias("_issues"),
    )


# --------------------------------------------------------------------------- stores


def annotate_stores(raw: DataFrame) -> DataFrame:
    """Standardise cities and replace invalid channels and fulfilment types."""
    city, city_issue = standardize_city(F.col("city"))
    channel, ch_bad = enforce_enum(F.col("channel"), CHANNELS, DEFAULT_CHANNEL)
    fulfil, ff_bad = enforce_enum(F.col("fulfillment_type"), FULFILLMENT_TYPES, DEFAULT_FULFILLMENT)
    df = raw.select(
        "_row",
        "store_id",
        F.col("city").alias("raw_city"),
        city.alias("city"),
        city_issue.alias("city_issue"),
        F.col("channel").alias("raw_channel"),
        channel.alias("channel"),
        ch_bad.alias("channel_replaced"),
        F.col("fulfillment_type").alias("raw_fulfillment_type"),
        fulfil.alias("fulfillment_type"),
        ff_bad.alias("fulfillment_replaced"),
    )
    rid = F.col("store_id")
    issues = collect_issues(
        _city_issue("stores", rid, F.col("raw_city"), F.col("city"), F.col("city_issue")),
        _enum_issue(
            "stores", rid, "INVALID_CHANNEL", "channel", F.col("raw_channel"), F.col("channel"),
            F.col("channel_replaced"),
        ),
        _enum_issue(
            "stores", rid, "INVALID_FULFILLMENT", "fulfillment type",
            F.col("raw_fulfillment_type"), F.col("fulfillment_type"), F.col("fulfillment_replaced"),
        ),
    )
    return df.withColumns({"_drop": null_str(), "_issues": issues})


# --------------------------------------------------------------------------- customers


def annotate_customers(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Standardise city, check email, parse and repair join dates, default
    invalid segments; drop rows without a usable join date (after logging)."""
    city, city_issue = standardize_city(F.col("city"))
    email, email_issue = validate_email(F.col("email"))
    segment, seg_bad = enforce_enum(F.col("customer_segment"), SEGMENTS, DEFAULT_SEGMENT)
    df = raw.select(
        "_row",
        "customer_id",
        "first_name",
        "last_name",
        F.col("email").alias("raw_email"),
        email.alias("email"),
        email_issue.alias("email_issue"),
        F.col("city").alias("raw_city"),
        city.alias("city"),
        city_issue.alias("city_issue"),
        F.col("customer_segment").alias("raw_segment"),
        segment.alias("customer_segment"),
        seg_bad.alias("segment_replaced"),
        F.col("join_date").alias("raw_join_date"),
    )
    df = with_parsed_timestamp(df, "raw_join_date", "jd", rules.valid_years)
    rid = F.col("customer_id")
    email_detail = F.when(
        F.col("email_issue") == "MISSING_EMAIL", F.lit("Email missing")
    ).otherwise(F.concat(F.lit("Invalid email format "), quoted(F.col("email"))))
    issues = collect_issues(
        _city_issue("customers", rid, F.col("raw_city"), F.col("city"), F.col("city_issue")),
        issue("customers", rid, F.col("email_issue"), email_detail, F.col("raw_email"), F.col("email")),
        *_date_issues("customers", rid, "raw_join_date", "jd", "join_date", rules),
        _enum_issue(
            "customers", rid, "INVALID_SEGMENT", "segment", F.col("raw_segment"),
            F.col("customer_segment"), F.col("segment_replaced"),
        ),
    )
    return df.withColumns(
        {
            "join_date": F.col("jd_repaired"),
            "_drop": F.when(F.col("jd_repaired").isNull(), F.lit("NO_VALID_DATE")),
            "_issues": issues,
        }
    )


# --------------------------------------------------------------------------- sales


def parse_sales(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Step 1 of sales cleaning: parse and repair order times."""
    return with_parsed_timestamp(raw, "order_time", "ot", rules.valid_years)


def with_order_keys(parsed: DataFrame) -> DataFrame:
    """Give every row of `parse_sales` its key for the first-copy choice
    (`_k1`, `_k2`): the order id for time-valid rows with an id, a key of its
    own for every other row, so they never collide or pile onto one null-key
    partition. Written rows need not hold the keys: they only repeat columns."""
    in_dedupe = F.col("ot_repaired").isNotNull() & F.col("order_id").isNotNull()
    # Non-nullable keys: the join infers no null filters, which would otherwise
    # copy the whole timestamp parse into pushed-down predicates.
    return parsed.withColumns(
        {
            "_k1": F.coalesce(F.when(in_dedupe, F.col("order_id")), F.lit("")),
            "_k2": F.coalesce(F.when(in_dedupe, F.lit(-1).cast("long")).otherwise(F.col("_row")), F.lit(-2).cast("long")),
        }
    )


def repeated_orders(parsed: DataFrame) -> DataFrame:
    """The order keys that several rows share, with their first row in export
    order and their count. Few orders repeat, so this is small next to the
    sales it comes from."""
    groups = parsed.groupBy("_k1", "_k2").agg(
        F.min("_row").alias("kept_row_number"), F.count(F.lit(1)).alias("group_size")
    )
    return groups.filter(F.col("group_size") > 1)


def dedupe_sales(parsed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Steps 2-3 of sales cleaning on the output of `with_order_keys`: keep the
    first row in export order per order id among time-valid rows, drop rows
    without a product. Sets `_drop` to NO_VALID_DATE, DUPLICATE_ORDER or
    MISSING_PRODUCT_ID, the first reason that applies.

    `repeated` is the output of `repeated_orders`. The first-copy choice is an
    aggregation joined back, not a window: a hugely repeated id never lands
    whole in one task, and a small `repeated` can be broadcast, which leaves
    the order lines where they are.
    """
    time_ok = F.col("ot_repaired").isNotNull()
    in_dedupe = time_ok & F.col("order_id").isNotNull()
    df = parsed.join(repeated, ["_k1", "_k2"], "left").drop("_k1", "_k2")
    dup = in_dedupe & (F.col("_row") != F.col("kept_row_number"))
    drop = (
        F.when(~time_ok, F.lit("NO_VALID_DATE"))
        .when(dup, F.lit("DUPLICATE_ORDER"))
        .when(F.col("product_id").isNull(), F.lit("MISSING_PRODUCT_ID"))
    )
    return _with_own_groups(df.withColumn("_drop", drop))


def _with_own_groups(rows: DataFrame) -> DataFrame:
    """Name an order that stands alone as the kept row of its group of one."""
    in_dedupe = F.col("ot_repaired").isNotNull() & F.col("order_id").isNotNull()
    return rows.withColumns(
        {
            "kept_row_number": F.when(in_dedupe, F.coalesce("kept_row_number", "_row")),
            "group_size": F.when(in_dedupe, F.coalesce("group_size", F.lit(1))),
        }
    )


def pack_sales(rows: DataFrame) -> DataFrame:
    """The output of `dedupe_sales` without what its other columns give, to be written."""
    groups = {c: F.when(F.col("group_size") > 1, F.col(c)) for c in ("kept_row_number", "group_size")}
    return rows.drop("ot_parse_issue", "ot_repaired", "ot_year_issue").withColumns(groups)


def unpack_sales(packed: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The output of `dedupe_sales` again, from that of `pack_sales`."""
    return _with_own_groups(with_date_rules(packed, "order_time", "ot", rules.valid_years))


def annotate_sales_rows(raw: DataFrame) -> DataFrame:
    """Steps 1-3 of sales cleaning in one lazy plan, which parses the times
    twice; a cleaning run writes the parsed rows in between instead."""
    parsed = with_order_keys(parse_sales(raw))
    return dedupe_sales(parsed, repeated_orders(parsed))


def store_discount_medians(rows: DataFrame) -> DataFrame:
    """Median discount per store over the rows that survive steps 1-3.

    `median` keeps a small buffer of distinct values per store and aggregates
    partially before the shuffle, so one very busy store stays cheap.
    """
    return (
        rows.filter(F.col("_drop").isNull() & F.col("discount_pct").isNotNull())
        .groupBy("store_id")
        .agg(F.median("discount_pct").alias("_store_median"))
    )


def annotate_sales(
    rows: DataFrame, products: DataFrame, medians: DataFrame | None = None, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Steps 4-7 of sales cleaning on the output of `dedupe_sales`: impute
    discounts, cap quantities, repair price outliers against the clean
    catalogue, default invalid statuses; then assemble the audit rows.
    Pass `medians` (the output of `store_discount_medians`) to reuse it."""
    medians = broadcast_if_small(store_discount_medians(rows) if medians is None else medians)
    alive = F.col("_drop").isNull()
    catalogue = broadcast_if_small(
        products.select("product_id", "base_price_aed", F.col("base_price_aed").cast("double").alias("_base"))
    )
    df = rows.join(medians, "store_id", "left").join(catalogue, "product_id", "left")
    discount = F.when(
        alive & F.col("discount_pct").isNull(), F.coalesce(F.col("_store_median"), F.lit(0.0))
    ).otherwise(F.col("discount_pct"))
    df = df.withColumns(
        {
            "raw_discount_pct": F.col("discount_pct"),
            "discount_pct": discount,
            "raw_qty": F.col("qty"),
            "raw_selling_price": F.col("selling_price_aed"),
            "raw_payment_status": F.col("payment_status"),
        }
    )
    qty = F.col("raw_qty")
    qty_issue = (
        F.when(qty < QTY_MIN, F.lit("OUTLIER_LOW"))
        .when(qty > rules.qty_max, F.lit("OUTLIER_HIGH"))
        .otherwise(null_str())
    )
    price = F.col("raw_selling_price")
    base = F.col("_base")
    price_bad = (
        price.isNotNull()
        & base.isNotNull()
        & ((price < F.lit(PRICE_LOW_RATIO) * base) | (price > F.lit(PRICE_HIGH_RATIO) * base))
    )
    new_price = round_even(base * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0)))
    status, status_bad = enforce_enum(F.col("raw_payment_status"), PAYMENT_STATUSES, DEFAULT_PAYMENT_STATUS)
    df = df.withColumns(
        {
            "qty": clamp(qty, QTY_MIN, rules.qty_max),
            "qty_issue": F.when(alive, qty_issue),
            "price_repaired": alive & F.coalesce(price_bad, F.lit(False)),
        }
    )
    df = df.withColumns(
        {
            "selling_price_aed": to_money(
                F.when(F.col("price_repaired"), new_price).otherwise(price)
            ),
            "payment_status": F.when(alive, status).otherwise(F.col("raw_payment_status")),
            "status_replaced": alive & status_bad,
            "discount_imputed": alive & F.col("raw_discount_pct").isNull(),
        }
    )
    rid = F.col("order_id")
    dup_detail = F.concat(
        F.lit("Duplicate order id, group of "), F.col("group_size").cast("string"),
        F.lit(" rows; kept row "), F.col("kept_row_number").cast("string"),
        F.lit(", dropped row "), F.col("_row").cast("string"),
    )
    issues = collect_issues(
        *_date_issues("sales", rid, "order_time", "ot", "order_time", rules),
        issue(
            "sales", rid, F.when(F.col("_drop") == "DUPLICATE_ORDER", F.lit("DUPLICATE_ORDER")),
            dup_detail, F.col("_row").cast("string"), F.col("kept_row_number").cast("string"),
        ),
        issue(
            "sales", rid, F.when(F.col("_drop") == "MISSING_PRODUCT_ID", F.lit("MISSING_PRODUCT_ID")),
            F.lit("Order line without product id dropped"), null_str(), null_str(),
        ),
        issue(
            "sales", rid, F.when(F.col("discount_imputed"), F.lit("MISSING_DISCOUNT")),
            F.concat(F.lit("Missing discount imputed with store median for "), quoted(F.col("store_id"))),
            null_str(), num_text(F.col("discount_pct")),
        ),
        issue(
            "sales", rid, F.col("qty_issue"),
            F.concat(
                F.lit("Quantity "), F.col("raw_qty").cast("string"),
                F.lit(f" outside [{QTY_MIN}, {rules.qty_max}]"),
            ),
            F.col("raw_qty").cast("string"), F.col("qty").cast("string"),
        ),
        issue(
            "sales", rid, F.when(F.col("price_repaired"), F.lit("OUTLIER_PRICE")),
            F.concat(
                F.lit("Selling price "), num_text(price), F.lit(" outside "),
                F.lit(f"[{PRICE_LOW_RATIO}, {PRICE_HIGH_RATIO}] x base price "), num_text(base),
            ),
            num_text(price), F.col("selling_price_aed").cast("string"),
        ),
        _enum_issue(
            "sales", rid, "INVALID_PAYMENT_STATUS", "payment status", F.col("raw_payment_status"),
            F.col("payment_status"), F.col("status_replaced"),
        ),
    )
    return df.select(
        "_row",
        "order_id",
        F.col("ot_repaired").alias("order_time"),
        "product_id",
        "store_id",
        "customer_id",
        "qty",
        "selling_price_aed",
        "discount_pct",
        "payment_status",
        "return_flag",
        F.col("order_time").alias("raw_order_time"),
        "ot_parsed",
        "ot_parse_issue",
        "ot_year_issue",
        "kept_row_number",
        "group_size",
        "raw_qty",
        "qty_issue",
        "raw_discount_pct",
        "discount_imputed",
        "raw_selling_price",
        "base_price_aed",
        "price_repaired",
        "raw_payment_status",
        "status_replaced",
        "_drop",
        issues.alias("_issues"),
    )


# --------------------------------------------------------------------------- inventory


def annotate_inventory(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse and repair snapshot dates (dropping undated rows), repair negative
    and extreme stock, default and bound lead times. No deduplication."""
    df = raw.withColumn("raw_snapshot_date", F.col("snapshot_date"))
    df = with_parsed_timestamp(df, "raw_snapshot_date", "sd", rules.valid_years)
    alive = F.col("sd_repaired").isNotNull()
    stock = F.col("stock_on_hand")
    stock_issue = (
        F.when(stock < STOCK_MIN, F.lit("NEGATIVE_STOCK"))
        .when(stock > rules.stock_max, F.lit("EXTREME_STOCK"))
        .otherwise(null_str())
    )
    lead = F.coalesce(F.col("lead_time_days"), F.lit(LEAD_TIME_DEFAULT))
    df = df.withColumns(
        {
            "raw_stock": stock,
            "stock_issue": F.when(alive, stock_issue),
            "stock_on_hand": clamp(stock, STOCK_MIN, rules.stock_max),
            "raw_lead_time_days": F.col("lead_time_days"),
            "lead_time_days": clamp(lead, LEAD_TIME_MIN, LEAD_TIME_MAX),
        }
    )
    date_id = F.concat_ws(
        "_", F.col("product_id"), F.col("store_id"), F.coalesce(F.col("raw_snapshot_date"), F.lit("None"))
    )
    pair_id = F.concat_ws("_", F.col("product_id"), F.col("store_id"))
    stock_detail = F.when(
        F.col("stock_issue") == "NEGATIVE_STOCK",
        F.concat(F.lit("Negative stock "), F.col("raw_stock").cast("string"), F.lit(" set to 0")),
    ).otherwise(
        F.concat(F.lit("Extreme stock "), F.col("raw_stock").cast("string"), F.lit(f" capped at {rules.stock_max}"))
    )
    issues = collect_issues(
        *_date_issues("inventory", date_id, "raw_snapshot_date", "sd", "snapshot_date", rules),
        issue(
            "inventory", pair_id, F.col("stock_issue"), stock_detail,
            F.col("raw_stock").cast("string"), F.col("stock_on_hand").cast("string"),
        ),
    )
    return df.select(
        "_row",
        F.col("sd_repaired").alias("snapshot_date"),
        "product_id",
        "store_id",
        "stock_on_hand",
        "reorder_point",
        "lead_time_days",
        "raw_snapshot_date",
        "sd_parsed",
        "sd_parse_issue",
        "sd_year_issue",
        "raw_stock",
        "stock_issue",
        "raw_lead_time_days",
        F.when(~alive, F.lit("NO_VALID_DATE")).alias("_drop"),
        issues.alias("_issues"),
    )


# --------------------------------------------------------------------------- campaigns


def annotate_campaigns(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse and repair start and end dates (a failed date becomes null, the
    row stays), silently bound discounts and budgets. Drops nothing."""
    df = raw.withColumns(
        {"raw_start_date": F.col("start_date"), "raw_end_date": F.col("end_date")}
    )
    df = with_parsed_timestamp(df, "raw_start_date", "st", rules.valid_years)
    df = with_parsed_timestamp(df, "raw_end_date", "en", rules.valid_years)
    rid = F.col("campaign_id")
    issues = collect_issues(
        *_date_issues("campaigns", rid, "raw_start_date", "st", "start_date", rules),
        *_date_issues("campaigns", rid, "raw_end_date", "en", "end_date", rules),
    )
    return df.select(
        "_row",
        "campaign_id",
        "campaign_name",
        F.col("st_repaired").alias("start_date"),
        F.col("en_repaired").alias("end_date"),
        "city",
        "channel",
        "category",
        clamp(F.col("discount_pct"), CAMPAIGN_DISCOUNT_MIN, CAMPAIGN_DISCOUNT_MAX).alias("discount_pct"),
        to_money(
            clamp(F.col("promo_budget_aed"), CAMPAIGN_BUDGET_MIN, CAMPAIGN_BUDGET_MAX)
        ).alias("promo_budget_aed"),
        "raw_start_date",
        "raw_end_date",
        "st_parsed",
        "st_parse_issue",
        "st_year_issue",
        "en_parsed",
        "en_parse_issue",
        "en_year_issue",
        F.col("discount_pct").alias("raw_discount_pct"),
        F.col("promo_budget_aed").alias("raw_promo_budget_aed"),
        null_str().alias("_drop"),
        issues.alias("_issues"),
    )


def clean_rows(annotated: DataFrame, columns: list[str]) -> DataFrame:
    """The clean table of an annotated table: surviving rows, clean columns
    plus `_row` (export order)."""
    return annotated.filter(F.col("_drop").isNull()).select(*columns, "_row")


def issue_rows(annotated: DataFrame, run_time: str) -> DataFrame:
    """The audit rows raised by an annotated table."""
    return annotated.select(F.inline("_issues")).select(
        F.lit(run_time).alias("timestamp"),
        "table",
        "record_id",
        "issue_type",
        "issue_detail",
        "original_value",
        "corrected_value",
        "action_taken",
        "department",
    )
