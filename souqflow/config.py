"""Vocabularies, lookup tables and thresholds used by the cleaning rules and KPIs.

Every value here is business configuration: the valid names of the retailer's
dimensions, the spelling variants the cleaners repair, the timestamp formats
the source systems write, the issue catalogue and the KPI target bands.
"""

from __future__ import annotations

from dataclasses import dataclass

# Valid members of each dimension, in the order the fuzzy matchers try them.
CITIES = ("Dubai", "Abu Dhabi", "Sharjah")
CHANNELS = ("App", "Web", "Marketplace")
FULFILLMENT_TYPES = ("Own", "3PL")
PAYMENT_STATUSES = ("Paid", "Failed", "Refunded")
CATEGORIES = (
    "Electronics",
    "Fashion",
    "Grocery",
    "Home & Garden",
    "Beauty",
    "Sports",
    "Toys",
    "Books",
)
SEGMENTS = ("Premium", "Regular", "New")
LAUNCH_FLAGS = ("New", "Regular")

DEFAULT_CITY = "Dubai"
DEFAULT_CATEGORY = "Electronics"
DEFAULT_CHANNEL = "App"
DEFAULT_FULFILLMENT = "Own"
DEFAULT_SEGMENT = "Regular"
DEFAULT_PAYMENT_STATUS = "Paid"
DEFAULT_LAUNCH_FLAG = "Regular"

# Lower-case spellings of a city and the city they stand for.
CITY_ALIASES = {
    "dubai": "Dubai",
    "dubaai": "Dubai",
    "dubay": "Dubai",
    "dubaii": "Dubai",
    "dxb": "Dubai",
    "dubayy": "Dubai",
    "dibai": "Dubai",
    "abu dhabi": "Abu Dhabi",
    "abudhabi": "Abu Dhabi",
    "abu-dhabi": "Abu Dhabi",
    "abu dabi": "Abu Dhabi",
    "abudhaby": "Abu Dhabi",
    "sharjah": "Sharjah",
    "sharjha": "Sharjah",
    "sharja": "Sharjah",
    "sharjh": "Sharjah",
    "al sharjah": "Sharjah",
}

# Lower-case spellings of a category and the category they stand for.
# "electronics" itself is absent on purpose: it reaches Electronics through
# the prefix match instead.
CATEGORY_ALIASES = {
    "fashion": "Fashion",
    "grocery": "Grocery",
    "home & garden": "Home & Garden",
    "beauty": "Beauty",
    "sports": "Sports",
    "toys": "Toys",
    "books": "Books",
    "electronicss": "Electronics",
    "electronic": "Electronics",
    "fasion": "Fashion",
    "groceries": "Grocery",
    "home&garden": "Home & Garden",
    "beautty": "Beauty",
    "sport": "Sports",
    "toyz": "Toys",
    "toy": "Toys",
    "book": "Books",
}

# Date/time text that means "no value", compared before trimming.
TIMESTAMP_SENTINELS = ("", "NULL", "NaT", "not_a_time", "invalid_date")

# Date/time layouts the source systems write, in the order they are tried.
# Each entry: (name, regular expression over the trimmed text, order of the
# captured groups as year/month/day/hour/minute/second field names).
TIMESTAMP_FORMATS = (
    ("yyyy-M-d H:m:s", r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$", "ymdHMS"),
    ("yyyy-M-d", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "ymd"),
    ("d/M/yyyy H:m", r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2})$", "dmyHM"),
    ("d/M/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "dmy"),
    ("yyyy/M/d H:m:s", r"^(\d{4})/(\d{1,2})/(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$", "ymdHMS"),
    ("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "ymd"),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "mdy"),
    ("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "dmy"),
)

# Year rule of the data time frame: this year is shifted back one year,
# these years pass, every other year is rejected.
SHIFTED_YEAR = 2025
VALID_YEARS = (2023, 2024)

EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Missing-value tokens of the CSV exports (pandas' defaults, without NaT).
NA_TOKENS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
)

# Bounds of the repair rules.
QTY_MIN, QTY_MAX = 1, 20
PRICE_LOW_RATIO, PRICE_HIGH_RATIO = 0.2, 5.0
COST_RATIO_REPAIR = 0.6
STOCK_MIN, STOCK_MAX = 0, 5000
LEAD_TIME_DEFAULT, LEAD_TIME_MIN, LEAD_TIME_MAX = 7, 1, 30
CAMPAIGN_DISCOUNT_MIN, CAMPAIGN_DISCOUNT_MAX = 0.0, 50.0
CAMPAIGN_BUDGET_MIN, CAMPAIGN_BUDGET_MAX = 1000.0, 10_000_000.0


@dataclass(frozen=True)
class CleaningRules:
    """Limits that a cleaning run may set differently, to try a changed rule."""

    qty_max: int = QTY_MAX
    stock_max: int = STOCK_MAX
    valid_years: tuple[int, ...] = VALID_YEARS


DEFAULT_RULES = CleaningRules()

# Issue catalogue: issue type -> (action taken, owning department).
ISSUE_CATALOG = {
    "MISSING_CITY": ("Imputed", "Sales Operations"),
    "INVALID_CITY_NAME": ("Corrected", "Sales Operations"),
    "UNRECOGNIZED_CITY": ("Defaulted", "Sales Operations"),
    "MISSING_CATEGORY": ("Imputed", "Inventory Management"),
    "INVALID_CATEGORY": ("Corrected", "Inventory Management"),
    "UNRECOGNIZED_CATEGORY": ("Defaulted", "Inventory Management"),
    "INVALID_TIMESTAMP": ("Dropped", "Sales Operations"),
    "CORRUPTED_TIMESTAMP": ("Dropped", "Sales Operations"),
    "INVALID_YEAR": ("Dropped", "Sales Operations"),
    "WRONG_YEAR": ("Corrected", "Sales Operations"),
    "MISSING_EMAIL": ("Flagged", "Customer Service"),
    "INVALID_EMAIL": ("Flagged", "Customer Service"),
    "OUTLIER_LOW": ("Capped", "Finance"),
    "OUTLIER_HIGH": ("Capped", "Finance"),
    "MISSING_UNIT_COST": ("Imputed", "Finance"),
    "INVALID_COST_PRICE_RATIO": ("Corrected", "Finance"),
    "INVALID_CHANNEL": ("Corrected", "Sales Operations"),
    "INVALID_FULFILLMENT": ("Corrected", "Logistics"),
    "INVALID_SEGMENT": ("Corrected", "Customer Service"),
    "DUPLICATE_ORDER": ("Dropped", "Sales Operations"),
    "MISSING_PRODUCT_ID": ("Dropped", "Inventory Management"),
    "MISSING_DISCOUNT": ("Imputed", "Marketing"),
    "OUTLIER_PRICE": ("Corrected", "Finance"),
    "INVALID_PAYMENT_STATUS": ("Corrected", "Finance"),
    "NEGATIVE_STOCK": ("Corrected", "Inventory Management"),
    "EXTREME_STOCK": ("Capped", "Inventory Management"),
}

# Demand uplift factors of the promotion model; unknown members count as 1.
CHANNEL_UPLIFT = {"Marketplace": 1.5, "App": 1.3, "Web": 1.0}
CATEGORY_UPLIFT = {
    "Electronics": 1.4,
    "Fashion": 1.3,
    "Beauty": 1.2,
    "Sports": 1.2,
    "Home & Garden": 1.1,
    "Toys": 1.1,
    "Grocery": 0.8,
    "Books": 0.7,
}
CITY_UPLIFT = {"Dubai": 1.2, "Abu Dhabi": 1.1, "Sharjah": 1.0}
UPLIFT_CAP = 3.0
UPLIFT_DISCOUNT_SLOPE = 1.2

# KPI targets shown next to the figures.
MARGIN_TARGET_PCT = 25.0
STOCKOUT_TARGET_PCT = 5.0
RETURN_TARGET_PCT = 5.0
FAILURE_TARGET_PCT = 3.0
DEFAULT_PROMO_BUDGET = 1_000_000.0

# Default reporting period of the dashboard.
DEFAULT_DATE_START = "2024-01-01"
DEFAULT_DATE_END = "2024-12-31"
BCG_SPLIT_DATE = "2024-07-01"
BCG_SHARE_THRESHOLD = 50.0
BCG_GROWTH_THRESHOLD = 10.0
DEFAULT_MARGIN_FLOOR_PCT = 15.0
