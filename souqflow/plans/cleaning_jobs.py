"""Cleaning jobs: each takes (spark, data_dir) and returns a DataFrame.

They all read one published cleaning run of `data_dir` (running it first if
there is none), so the raw tables are cleaned once and every rule view is a
projection of the same annotated tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souqflow.config import (
    CAMPAIGN_BUDGET_MAX,
    CAMPAIGN_BUDGET_MIN,
    CAMPAIGN_DISCOUNT_MAX,
    CAMPAIGN_DISCOUNT_MIN,
    LEAD_TIME_MAX,
    LEAD_TIME_MIN,
    QTY_MAX,
    QTY_MIN,
    CleaningRules,
)
from souqflow.functions.numeric import clamp
from souqflow.operators import audit
from souqflow.operators.faults import inject_faults
from souqflow.operators.profile import profile_tables
from souqflow.operators.rules import action_of, department_of
from souqflow.operators.run_changes import cell_changes, unequal_ranges
from souqflow.plans.dataset import clean_dataset, cleaning_report, run_cleaning
from souqflow.plans.workspace import new_run_id, stage, work_root
from souqflow.schemas import CLEAN_COLUMNS, ISSUE_COLUMNS, RAW_SCHEMAS, REFERENCE_SCHEMAS, TABLE_ORDER
from souqflow.sources.custom import ingest_custom_tables
from souqflow.sources.raw import read_raw, table_path
from souqflow.sources.sinks import write_csv


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return clean_dataset(spark, data_dir).clean[table].select(*CLEAN_COLUMNS[table])


# --------------------------------------------------------------------------- whole runs


def clean_retail_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all six raw tables in a fresh run, write the clean tables, the
    issue log and its summary, and report row and issue counts per table."""
    return cleaning_report(clean_dataset(spark, data_dir, reuse=False))


def resume_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_retail_dataset, but reuse a complete earlier run of the same raw files."""
    return cleaning_report(clean_dataset(spark, data_dir, reuse=True))


#: Stricter limits to try: smaller orders and stocks, and the last year only.
STRICTER_RULES = CleaningRules(qty_max=10, stock_max=1000, valid_years=(2024,))


def compare_cleaning_runs(spark: SparkSession, data_dir: str, rules: CleaningRules = STRICTER_RULES) -> DataFrame:
    """What changed cleaning rules do to the clean tables, cell by cell, before
    anything is published: the published run against a trial run with `rules`."""
    trial_dir = f"{work_root(spark)}/trials/{new_run_id()}"
    first, second = clean_dataset(spark, data_dir).clean, run_cleaning(spark, data_dir, trial_dir, rules=rules).clean
    changes = []
    for table in TABLE_ORDER:
        sides = first[table], second[table], CLEAN_COLUMNS[table]
        ranges = stage(unequal_ranges(*sides), f"{trial_dir}/unequal_ranges/{table}")
        changes.append(cell_changes(*sides, ranges).select(F.lit(table).alias("table_name"), "*"))
    return _union(changes)


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the six raw tables from their CSV exports `<table>_raw.csv` (files
    or folders of files), and report the counts of clean_retail_dataset and the
    number of missing values that the exports held."""
    ds = clean_dataset(spark, data_dir, reuse=False, fmt="csv")

    def missing(table: str) -> DataFrame:
        nulls = [F.count_if(F.col(c).isNull()) for c in RAW_SCHEMAS[table].names]
        raw = spark.read.parquet(f"{ds.run_dir}/raw/{table}")
        return raw.agg(reduce(lambda a, b: a + b, nulls).alias("missing_values")).withColumn("table_name", F.lit(table))

    return cleaning_report(ds).join(_union([missing(t) for t in RAW_SCHEMAS]), "table_name")


def ingest_custom_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six raw tables and the department list as user uploads."""
    paths = [table_path(data_dir, t) for t in RAW_SCHEMAS] + [
        table_path(data_dir, "departments", "")
    ]
    report, _ = ingest_custom_tables(spark, paths)
    return report


def clean_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "products")


def clean_stores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "stores")


def clean_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "customers")


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "sales")


def clean_inventory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "inventory")


def clean_campaigns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "campaigns")


def cleaning_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dataset(spark, data_dir).issues.select(*ISSUE_COLUMNS)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cleaning_stats(clean_dataset(spark, data_dir).annotated)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return audit.cleaning_summary(ds.issues, audit.cleaning_stats(ds.annotated))


# --------------------------------------------------------------------------- rule views


def _issue_cols(issue_type: F.Column) -> list:
    return [
        issue_type.alias("issue_type"),
        action_of(issue_type).alias("action_taken"),
        department_of(issue_type).alias("department"),
    ]


def standardize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated
    frames = [
        ann[t].select(
            F.lit(t).alias("source_table"),
            F.col(key).alias("record_id"),
            "raw_city",
            "city",
            *_issue_cols(F.col("city_issue")),
        )
        for t, key in (("stores", "store_id"), ("customers", "customer_id"))
    ]
    return _union(frames)


def standardize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir, tables=["products"]).annotated["products"]
    return ann.select("product_id", "raw_category", "category", *_issue_cols(F.col("category_issue")))


_DATE_COLUMNS = (
    ("sales", "sales_raw.order_time", "raw_order_time", "ot"),
    ("customers", "customers_raw.join_date", "raw_join_date", "jd"),
    ("inventory", "inventory_raw.snapshot_date", "raw_snapshot_date", "sd"),
    ("campaigns", "campaigns_raw.start_date", "raw_start_date", "st"),
    ("campaigns", "campaigns_raw.end_date", "raw_end_date", "en"),
)


def _date_views(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated
    frames = []
    for table, label, raw_col, prefix in _DATE_COLUMNS:
        frames.append(
            ann[table].select(
                F.lit(label).alias("source_column"),
                F.col("_row").alias("row_number"),
                F.col(raw_col).alias("raw_value"),
                F.col(f"{prefix}_parsed").alias("parsed"),
                F.col(f"{prefix}_parse_issue").alias("issue_type"),
                F.col(f"{prefix}_year_issue").alias("_year_issue"),
            )
        )
    return _union(frames)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _date_views(spark, data_dir).select(
        "source_column", "row_number", "raw_value", "parsed", "issue_type"
    )


def repair_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from souqflow.functions.timestamps import repair_year as repaired

    rows = _date_views(spark, data_dir).filter(F.col("parsed").isNotNull())
    return rows.select(
        "source_column",
        "row_number",
        "parsed",
        repaired(F.col("parsed")).alias("repaired"),
        F.col("_year_issue").alias("issue_type"),
        action_of(F.col("_year_issue")).alias("action_taken"),
    )


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["customers"]
    return ann.select("customer_id", "raw_email", "email", F.col("email_issue").alias("issue_type"))


def _sales_reaching_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dataset(spark, data_dir).annotated["sales"].filter(F.col("_drop").isNull())


def cap_qty_outliers(spark: SparkSession, data_dir: str, lowest: int = QTY_MIN, highest: int = QTY_MAX) -> DataFrame:
    """Clamp quantities to [lowest, highest] and name each outlier."""
    qty = F.col("raw_qty")
    issue = F.when(qty < lowest, "OUTLIER_LOW").when(qty > highest, "OUTLIER_HIGH")
    return _sales_reaching_qty(spark, data_dir).select(
        "order_id", "raw_qty", clamp(qty, lowest, highest).cast("int").alias("qty"), issue.alias("issue_type")
    )


def impute_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir, tables=["products"]).annotated["products"]
    return ann.filter(F.col("raw_unit_cost").isNull()).select("product_id", "category", "imputed_cost")


def repair_cost_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir, tables=["products"]).annotated["products"]
    return ann.filter(F.col("cost_ratio_repaired")).select(
        "product_id",
        "base_price_aed",
        F.col("cost_before_ratio").alias("old_cost"),
        F.col("unit_cost_aed").alias("new_cost"),
    )


def enforce_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated
    specs = (
        ("stores", "stores_raw.channel", "store_id", "raw_channel", "channel", "channel_replaced", "INVALID_CHANNEL"),
        (
            "stores",
            "stores_raw.fulfillment_type",
            "store_id",
            "raw_fulfillment_type",
            "fulfillment_type",
            "fulfillment_replaced",
            "INVALID_FULFILLMENT",
        ),
        (
            "customers",
            "customers_raw.customer_segment",
            "customer_id",
            "raw_segment",
            "customer_segment",
            "segment_replaced",
            "INVALID_SEGMENT",
        ),
        (
            "sales",
            "sales_raw.payment_status",
            "order_id",
            "raw_payment_status",
            "payment_status",
            "status_replaced",
            "INVALID_PAYMENT_STATUS",
        ),
        ("products", "products_raw.launch_flag", "product_id", "raw_launch_flag", "launch_flag", "launch_flag_replaced", None),
    )
    frames = []
    for table, label, key, raw_col, col, flag, issue_type in specs:
        kind = F.lit(issue_type) if issue_type else F.lit(None).cast("string")
        frames.append(
            ann[table]
            .filter(F.col(flag))
            .select(
                F.lit(label).alias("source_column"),
                F.col(key).alias("record_id"),
                F.col(raw_col).alias("raw_value"),
                F.col(col).alias("value"),
                kind.alias("issue_type"),
                department_of(kind).alias("department"),
            )
        )
    return _union(frames)


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated
    ids = {
        "customers": F.col("customer_id"),
        "sales": F.col("order_id"),
        "inventory": F.concat_ws("_", F.col("product_id"), F.col("store_id")),
    }
    return _union(
        [
            ann[t]
            .filter(F.col("_drop").isNotNull())
            .select(
                F.lit(t).alias("source_table"),
                F.col("_row").alias("row_number"),
                rid.alias("record_id"),
                F.col("_drop").alias("reason"),
            )
            for t, rid in ids.items()
        ]
    )


def impute_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["sales"]
    return ann.filter(F.col("discount_imputed")).select(
        "order_id", "store_id", F.col("discount_pct").alias("imputed_discount")
    )


def repair_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["sales"]
    return ann.filter(F.col("price_repaired")).select(
        "order_id",
        "product_id",
        "base_price_aed",
        "discount_pct",
        F.col("raw_selling_price").alias("old_price"),
        F.col("selling_price_aed").alias("new_price"),
    )


def repair_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["inventory"]
    return ann.filter(F.col("stock_issue").isNotNull()).select(
        F.col("_row").alias("row_number"),
        F.concat_ws("_", F.col("product_id"), F.col("store_id")).alias("record_id"),
        F.col("raw_stock").alias("old_stock"),
        F.col("stock_on_hand").alias("new_stock"),
        F.col("stock_issue").alias("issue_type"),
        action_of(F.col("stock_issue")).alias("action_taken"),
    )


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated["sales"]
    return ann.filter(F.col("_drop") == "DUPLICATE_ORDER").select(
        "order_id", F.col("_row").alias("row_number"), "kept_row_number", "group_size"
    )


def clip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    ann = clean_dataset(spark, data_dir).annotated
    inv = ann["inventory"].filter(F.col("_drop").isNull())
    raw_lead = F.col("raw_lead_time_days")
    lead = inv.filter(
        raw_lead.isNull() | (raw_lead < LEAD_TIME_MIN) | (raw_lead > LEAD_TIME_MAX)
    ).select(
        F.lit("inventory_raw.lead_time_days").alias("source_column"),
        F.col("_row").alias("row_number"),
        raw_lead.cast("double").alias("raw_value"),
        F.col("lead_time_days").cast("double").alias("value"),
    )
    camp = ann["campaigns"]
    frames = [lead]
    for label, raw_col, col, lo, hi in (
        ("campaigns_raw.discount_pct", "raw_discount_pct", "discount_pct", CAMPAIGN_DISCOUNT_MIN, CAMPAIGN_DISCOUNT_MAX),
        (
            "campaigns_raw.promo_budget_aed",
            "raw_promo_budget_aed",
            "promo_budget_aed",
            CAMPAIGN_BUDGET_MIN,
            CAMPAIGN_BUDGET_MAX,
        ),
    ):
        raw = F.col(raw_col)
        frames.append(
            camp.filter((raw < lo) | (raw > hi)).select(
                F.lit(label).alias("source_column"),
                F.col("_row").alias("row_number"),
                raw.cast("double").alias("raw_value"),
                F.col(col).cast("double").alias("value"),
            )
        )
    return _union(frames)


# --------------------------------------------------------------------------- raw scans, faults, exports


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every declared column of the six raw tables, with the
    missing-value tokens read as null."""
    tables = {
        t: (read_raw(spark, data_dir, t, with_row=False, na_tokens=True), RAW_SCHEMAS[t])
        for t in RAW_SCHEMAS
    }
    return profile_tables(tables)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "sales").select(F.col("_row").alias("row_number"), "order_id")


def inject_faults_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    ds = clean_dataset(spark, data_dir)
    return inject_faults(ds.clean["sales"], seed)


def issue_log_filter(
    spark: SparkSession,
    data_dir: str,
    tables: list[str] | None = None,
    issue_types: list[str] | None = None,
    departments: list[str] | None = None,
) -> DataFrame:
    issues = clean_dataset(spark, data_dir).issues
    return audit.issue_log_counts(issues, tables=tables, issue_types=issue_types, departments=departments)


def issue_log_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: list[str] | None = None,
    issue_types: list[str] | None = None,
    departments: list[str] | None = None,
) -> DataFrame:
    """Write the (filtered) issue log as CSV with a header, ordered by time
    then type, and return the exported rows. The record id breaks ties, so that
    several tasks share the rows of a frequent type."""
    issues = clean_dataset(spark, data_dir).issues
    rows = audit.filter_issues(issues, tables, issue_types, departments).select(*ISSUE_COLUMNS)
    rows = rows.orderBy("timestamp", "issue_type", "record_id")
    out_dir = out_dir or f"{work_root(spark)}/exports/issue_log/{new_run_id()}"
    write_csv(rows, out_dir)
    return rows


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    from souqflow.sources.raw import read_reference

    return read_reference(spark, data_dir, "departments").select(*REFERENCE_SCHEMAS["departments"].names)


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables (views named like the tables) stating what
# some of these jobs return; the tests compare each job with its SQL.


def _sql_strip(expr: str) -> str:
    from souqflow.functions.text import WHITESPACE

    return f"trim({expr}, '{WHITESPACE}')"


def _sql_case(mapping: dict, key: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {key} {whens} END"


def city_sql(raw: str) -> tuple[str, str]:
    """City standardisation as DuckDB SQL: (city, issue type) expressions."""
    from souqflow.config import CITIES, CITY_ALIASES

    v = _sql_strip(raw)
    w = f"lower({v})"
    valid = ", ".join(f"'{c}'" for c in CITIES)
    aliases = ", ".join(f"'{a}'" for a in CITY_ALIASES)
    fuzzy = [f"contains('{c.lower()}', {w}) OR contains({w}, '{c.lower()}')" for c in CITIES]
    city = (
        f"CASE WHEN {raw} IS NULL THEN 'Dubai' WHEN {v} IN ({valid}) THEN {v} "
        f"WHEN {w} IN ({aliases}) THEN {_sql_case(CITY_ALIASES, w)} "
        + " ".join(f"WHEN {cond} THEN '{c}'" for cond, c in zip(fuzzy, CITIES))
        + " ELSE 'Dubai' END"
    )
    issue = (
        f"CASE WHEN {raw} IS NULL THEN 'MISSING_CITY' WHEN {v} IN ({valid}) THEN NULL "
        f"WHEN {w} IN ({aliases}) THEN 'INVALID_CITY_NAME' "
        + " ".join(f"WHEN {cond} THEN 'INVALID_CITY_NAME'" for cond in fuzzy)
        + " ELSE 'UNRECOGNIZED_CITY' END"
    )
    return city, issue


def _standardizecity_sql() -> str:
    city, issue = city_sql("raw_city")
    return f"""
WITH src AS (
    SELECT 'stores' AS source_table, store_id AS record_id, city AS raw_city FROM stores_raw
    UNION ALL
    SELECT 'customers', customer_id, city FROM customers_raw
), m AS (
    SELECT source_table, record_id, raw_city, {city} AS city, {issue} AS issue_type FROM src
)
SELECT source_table, record_id, raw_city, city, issue_type,
    CASE issue_type WHEN 'MISSING_CITY' THEN 'Imputed' WHEN 'INVALID_CITY_NAME' THEN 'Corrected'
        WHEN 'UNRECOGNIZED_CITY' THEN 'Defaulted' END AS action_taken,
    CASE WHEN issue_type IS NOT NULL THEN 'Sales Operations' END AS department
FROM m
"""


def category_sql(raw: str) -> tuple[str, str]:
    """Category standardisation as DuckDB SQL: (category, issue type) expressions."""
    from souqflow.config import CATEGORIES, CATEGORY_ALIASES

    v = _sql_strip(raw)
    w = f"lower({v})"
    valid = ", ".join(f"'{c}'" for c in CATEGORIES)
    aliases = ", ".join(f"'{a}'" for a in CATEGORY_ALIASES)
    fuzzy = [
        f"starts_with('{c.lower()}', left({w}, 3)) OR starts_with({w}, '{c.lower()[:3]}')" for c in CATEGORIES
    ]
    cat = (
        f"CASE WHEN {raw} IS NULL THEN 'Electronics' WHEN {v} IN ({valid}) THEN {v} "
        f"WHEN {w} IN ({aliases}) THEN {_sql_case(CATEGORY_ALIASES, w)} "
        + " ".join(f"WHEN {cond} THEN '{c}'" for cond, c in zip(fuzzy, CATEGORIES))
        + " ELSE 'Electronics' END"
    )
    issue = (
        f"CASE WHEN {raw} IS NULL THEN 'MISSING_CATEGORY' WHEN {v} IN ({valid}) THEN NULL "
        f"WHEN {w} IN ({aliases}) THEN 'INVALID_CATEGORY' "
        + " ".join(f"WHEN {cond} THEN 'INVALID_CATEGORY'" for cond in fuzzy)
        + " ELSE 'UNRECOGNIZED_CATEGORY' END"
    )
    return cat, issue


def _standardizecategory_sql() -> str:
    cat, issue = category_sql("category")
    return f"""
WITH m AS (SELECT product_id, category AS raw_category, {cat} AS category, {issue} AS issue_type FROM products_raw)
SELECT product_id, raw_category, category, issue_type,
    CASE issue_type WHEN 'MISSING_CATEGORY' THEN 'Imputed' WHEN 'INVALID_CATEGORY' THEN 'Corrected'
        WHEN 'UNRECOGNIZED_CATEGORY' THEN 'Defaulted' END AS action_taken,
    CASE WHEN issue_type IS NOT NULL THEN 'Inventory Management' END AS department
FROM m
"""


def _validate_email_sql() -> str:
    from souqflow.config import EMAIL_PATTERN

    norm = f"lower({_sql_strip('email')})"
    return f"""
SELECT customer_id, email AS raw_email,
    CASE WHEN email IS NULL OR email = '' THEN '' ELSE {norm} END AS email,
    CASE WHEN email IS NULL OR email = '' THEN 'MISSING_EMAIL'
        WHEN NOT regexp_full_match({norm}, '{EMAIL_PATTERN}') THEN 'INVALID_EMAIL' END AS issue_type
FROM customers_raw
"""


def _clean_stores_sql() -> str:
    city, _ = city_sql("city")
    return f"""
SELECT store_id, {city} AS city,
    CASE WHEN channel IN ('App', 'Web', 'Marketplace') THEN channel ELSE 'App' END AS channel,
    CASE WHEN fulfillment_type IN ('Own', '3PL') THEN fulfillment_type ELSE 'Own' END AS fulfillment_type
FROM stores_raw
"""


def _raw_table_scan_sql() -> str:
    from souqflow.config import NA_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            kind = f.dataType.simpleString().upper()
            if kind == "STRING":
                val = f"CASE WHEN {f.name} IN ({tokens}) THEN NULL ELSE {f.name} END"
            elif kind == "DOUBLE":
                val = f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END"
            else:
                val = f.name
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{kind}' AS data_type, "
                f"count(*) AS row_count, count(*) - count({val}) AS null_count, "
                f"count(DISTINCT {val}) AS distinct_count FROM {table}_raw"
            )
    return "\nUNION ALL\n".join(parts)


# strptime formats of the timestamp layouts, in the layouts' order.
_STRPTIME = {
    "yyyy-M-d H:m:s": "%Y-%m-%d %H:%M:%S",
    "yyyy-M-d": "%Y-%m-%d",
    "d/M/yyyy H:m": "%d/%m/%Y %H:%M",
    "d/M/yyyy": "%d/%m/%Y",
    "yyyy/M/d H:m:s": "%Y/%m/%d %H:%M:%S",
    "yyyy/M/d": "%Y/%m/%d",
    "M/d/yyyy": "%m/%d/%Y",
    "d-M-yyyy": "%d-%m-%Y",
}


def _parse_sql(raw: str) -> str:
    """The layout cascade as DuckDB SQL: the same shape check (four-digit
    year, one or two digits elsewhere), then try_strptime for a real date."""
    from souqflow.config import TIMESTAMP_FORMATS, TIMESTAMP_SENTINELS

    text = _sql_strip(raw)
    spaced = f"regexp_replace({text}, '\\s+', ' ', 'g')"
    candidates = [
        f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_strptime({spaced}, '{_STRPTIME[name]}') END"
        for name, pattern, _ in TIMESTAMP_FORMATS
    ]
    sentinels = ", ".join(f"'{v}'" for v in TIMESTAMP_SENTINELS)
    return f"(CASE WHEN {raw} IS NULL OR {raw} IN ({sentinels}) THEN NULL ELSE coalesce({', '.join(candidates)}) END)"


def _year_sql(parsed: str) -> str:
    """The year rule over an already parsed column."""
    from souqflow.config import SHIFTED_YEAR, VALID_YEARS

    years = ", ".join(str(y) for y in VALID_YEARS)
    return (
        f"(CASE WHEN year({parsed}) = {SHIFTED_YEAR} THEN {parsed} - INTERVAL 1 YEAR "
        f"WHEN year({parsed}) IN ({years}) THEN {parsed} END)"
    )


def _clean_customers_sql() -> str:
    city, _ = city_sql("city")
    norm = f"lower({_sql_strip('email')})"
    return f"""
WITH p AS MATERIALIZED (SELECT *, {_parse_sql('join_date')} AS jd_parsed FROM customers_raw),
c AS MATERIALIZED (SELECT *, {_year_sql('jd_parsed')} AS jd FROM p)
SELECT customer_id, first_name, last_name,
    CASE WHEN email IS NULL OR email = '' THEN '' ELSE {norm} END AS email,
    {city} AS city,
    CASE WHEN customer_segment IN ('Premium', 'Regular', 'New') THEN customer_segment ELSE 'Regular' END
        AS customer_segment,
    jd AS join_date
FROM c WHERE jd IS NOT NULL
"""


def _clean_inventory_sql() -> str:
    return f"""
WITH p AS MATERIALIZED (SELECT *, {_parse_sql('snapshot_date')} AS sd_parsed FROM inventory_raw),
i AS MATERIALIZED (SELECT *, {_year_sql('sd_parsed')} AS sd FROM p)
SELECT sd AS snapshot_date, product_id, store_id,
    CASE WHEN stock_on_hand < 0 THEN 0 WHEN stock_on_hand > 5000 THEN 5000 ELSE stock_on_hand END AS stock_on_hand,
    reorder_point,
    least(greatest(coalesce(lead_time_days, 7), 1), 30) AS lead_time_days
FROM i WHERE sd IS NOT NULL
"""


def _clean_campaigns_sql() -> str:
    return f"""
WITH p AS (
    SELECT *, {_parse_sql('start_date')} AS st_parsed, {_parse_sql('end_date')} AS en_parsed FROM campaigns_raw
)
SELECT campaign_id, campaign_name, {_year_sql('st_parsed')} AS start_date,
    {_year_sql('en_parsed')} AS end_date, city, channel, category,
    CASE WHEN discount_pct < 0 THEN 0 WHEN discount_pct > 50 THEN 50 ELSE discount_pct END AS discount_pct,
    CAST(CASE WHEN promo_budget_aed < 1000 THEN 1000 WHEN promo_budget_aed > 10000000 THEN 10000000
        ELSE promo_budget_aed END AS DECIMAL(18, 2)) AS promo_budget_aed
FROM p
"""


STANDARDIZE_CITY_SQL = _standardizecity_sql()
CLEAN_CUSTOMERS_TABLE_SQL = _clean_customers_sql()
CLEAN_INVENTORY_TABLE_SQL = _clean_inventory_sql()
CLEAN_CAMPAIGNS_TABLE_SQL = _clean_campaigns_sql()
STANDARDIZE_CATEGORY_SQL = _standardizecategory_sql()
VALIDATE_EMAIL_SQL = _validate_email_sql()
CLEAN_STORES_TABLE_SQL = _clean_stores_sql()
RAW_TABLE_SCAN_SQL = _raw_table_scan_sql()
