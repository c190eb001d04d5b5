"""A row-by-row Python cleaner written directly from the cleaning rules.

It is slow and single-process on purpose: the tests compare the Spark
cleaners with it on small tables.
"""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from souqflow import config as C

FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%d/%m/%Y %H:%M",
    "%d/%m/%Y",
    "%Y/%m/%d %H:%M:%S",
    "%Y/%m/%d",
    "%m/%d/%Y",
    "%d-%m-%Y",
]


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def r2(x: float) -> float:
    return float(np.rint(x * 100.0) / 100.0)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(f"{x:.2f}")


def city(v):
    if v is None:
        return "Dubai", "MISSING_CITY"
    s = v.strip()
    if s in C.CITIES:
        return s, None
    w = s.lower()
    if w in C.CITY_ALIASES:
        return C.CITY_ALIASES[w], "INVALID_CITY_NAME"
    for c in C.CITIES:
        if w in c.lower() or c.lower() in w:
            return c, "INVALID_CITY_NAME"
    return "Dubai", "UNRECOGNIZED_CITY"


def category(v):
    if v is None:
        return "Electronics", "MISSING_CATEGORY"
    s = v.strip()
    if s in C.CATEGORIES:
        return s, None
    w = s.lower()
    if w in C.CATEGORY_ALIASES:
        return C.CATEGORY_ALIASES[w], "INVALID_CATEGORY"
    for c in C.CATEGORIES:
        if c.lower().startswith(w[:3]) or w.startswith(c.lower()[:3]):
            return c, "INVALID_CATEGORY"
    return "Electronics", "UNRECOGNIZED_CATEGORY"


def parse(v):
    if v is None or v in C.TIMESTAMP_SENTINELS:
        return None, "INVALID_TIMESTAMP"
    s = v.strip()
    for f in FORMATS:
        try:
            return datetime.strptime(s, f), None
        except ValueError:
            pass
    return None, "CORRUPTED_TIMESTAMP"


def year_fix(ts):
    if ts is None:
        return None, None
    if ts.year == 2025:
        return ts.replace(year=2024), "WRONG_YEAR"
    if ts.year in (2023, 2024):
        return ts, None
    return None, "INVALID_YEAR"


def date_rule(v, issues, table, rid):
    ts, p_issue = parse(v)
    if p_issue:
        issues.append((table, rid, p_issue))
    fixed, y_issue = year_fix(ts)
    if y_issue:
        issues.append((table, rid, y_issue))
    return fixed


def email(v):
    if v is None or v == "":
        return "", "MISSING_EMAIL"
    import re

    e = v.strip().lower()
    if not re.match(C.EMAIL_PATTERN, e):
        return e, "INVALID_EMAIL"
    return e, None


def clean_all(data_dir: str):
    """Clean tables (lists of dicts) and issues [(table, record_id, type)]."""
    issues: list[tuple] = []
    out = {}

    prods = rows(f"{data_dir}/products_raw.parquet")
    cats = []
    for p in prods:
        c, i = category(p["category"])
        if i:
            issues.append(("products", p["product_id"], i))
        cats.append(c)
    known = defaultdict(list)
    first_missing = {}
    for p, c in zip(prods, cats):
        if p["unit_cost_aed"] is not None:
            known[c].append(p["unit_cost_aed"])
        elif c not in first_missing:
            first_missing[c] = p["base_price_aed"]
    clean_p = []
    for p, c in zip(prods, cats):
        cost = p["unit_cost_aed"]
        if cost is None:
            if known[c]:
                cost = r2(statistics.median(known[c]))
            else:
                first = first_missing[c]
                cost = None if first is None else r2(0.5 * first)
            issues.append(("products", p["product_id"], "MISSING_UNIT_COST"))
        if cost is not None and p["base_price_aed"] is not None and cost > p["base_price_aed"]:
            cost = r2(0.6 * p["base_price_aed"])
            issues.append(("products", p["product_id"], "INVALID_COST_PRICE_RATIO"))
        flag = p["launch_flag"] if p["launch_flag"] in C.LAUNCH_FLAGS else "Regular"
        clean_p.append({**p, "category": c, "unit_cost_aed": money(cost),
                        "base_price_aed": money(p["base_price_aed"]), "launch_flag": flag})
    out["products"] = clean_p
    base_of = {
        p["product_id"]: None if p["base_price_aed"] is None else float(p["base_price_aed"]) for p in clean_p
    }

    clean_s = []
    for s in rows(f"{data_dir}/stores_raw.parquet"):
        c, i = city(s["city"])
        if i:
            issues.append(("stores", s["store_id"], i))
        ch = s["channel"] if s["channel"] in C.CHANNELS else "App"
        if ch != s["channel"]:
            issues.append(("stores", s["store_id"], "INVALID_CHANNEL"))
        ff = s["fulfillment_type"] if s["fulfillment_type"] in C.FULFILLMENT_TYPES else "Own"
        if ff != s["fulfillment_type"]:
            issues.append(("stores", s["store_id"], "INVALID_FULFILLMENT"))
        clean_s.append({**s, "city": c, "channel": ch, "fulfillment_type": ff})
    out["stores"] = clean_s

    clean_c = []
    for cu in rows(f"{data_dir}/customers_raw.parquet"):
        rid = cu["customer_id"]
        c, i = city(cu["city"])
        if i:
            issues.append(("customers", rid, i))
        e, ei = email(cu["email"])
        if ei:
            issues.append(("customers", rid, ei))
        jd = date_rule(cu["join_date"], issues, "customers", rid)
        seg = cu["customer_segment"] if cu["customer_segment"] in C.SEGMENTS else "Regular"
        if seg != cu["customer_segment"]:
            issues.append(("customers", rid, "INVALID_SEGMENT"))
        if jd is not None:
            clean_c.append({**cu, "city": c, "email": e, "join_date": jd, "customer_segment": seg})
    out["customers"] = clean_c

    sales = rows(f"{data_dir}/sales_raw.parquet")
    stage = []
    for pos, s in enumerate(sales):
        ts = date_rule(s["order_time"], issues, "sales", s["order_id"])
        if ts is not None:
            stage.append((pos, {**s, "order_time": ts}))
    seen = {}
    groups = Counter(s["order_id"] for _, s in stage if s["order_id"] is not None)
    deduped = []
    for pos, s in stage:
        oid = s["order_id"]
        if oid is not None and oid in seen:
            issues.append(("sales", oid, "DUPLICATE_ORDER"))
            continue
        if oid is not None:
            seen[oid] = pos
        deduped.append((pos, s))
    survivors = []
    for pos, s in deduped:
        if s["product_id"] is None:
            issues.append(("sales", s["order_id"], "MISSING_PRODUCT_ID"))
        else:
            survivors.append((pos, s))
    by_store = defaultdict(list)
    for _, s in survivors:
        if s["discount_pct"] is not None:
            by_store[s["store_id"]].append(s["discount_pct"])
    clean_sales = []
    for pos, s in survivors:
        rid = s["order_id"]
        d = s["discount_pct"]
        if d is None:
            d = statistics.median(by_store[s["store_id"]]) if by_store[s["store_id"]] else 0.0
            issues.append(("sales", rid, "MISSING_DISCOUNT"))
        q = s["qty"]
        if q is not None and q < 1:
            q = 1
            issues.append(("sales", rid, "OUTLIER_LOW"))
        elif q is not None and q > 20:
            q = 20
            issues.append(("sales", rid, "OUTLIER_HIGH"))
        price = s["selling_price_aed"]
        base = base_of.get(s["product_id"])
        if price is not None and base is not None and (price < 0.2 * base or price > 5 * base):
            price = r2(base * (1 - d / 100))
            issues.append(("sales", rid, "OUTLIER_PRICE"))
        st = s["payment_status"]
        if st not in C.PAYMENT_STATUSES:
            st = "Paid"
            issues.append(("sales", rid, "INVALID_PAYMENT_STATUS"))
        clean_sales.append({**s, "_row": pos, "discount_pct": d, "qty": q,
                            "selling_price_aed": money(price), "payment_status": st})
    out["sales"] = clean_sales
    out["sales_groups"] = groups

    clean_i = []
    for pos, r in enumerate(rows(f"{data_dir}/inventory_raw.parquet")):
        rid = f"{r['product_id']}_{r['store_id']}_{r['snapshot_date']}"
        d = date_rule(r["snapshot_date"], issues, "inventory", rid)
        if d is None:
            continue
        stock = r["stock_on_hand"]
        if stock is not None and stock < 0:
            stock = 0
            issues.append(("inventory", f"{r['product_id']}_{r['store_id']}", "NEGATIVE_STOCK"))
        elif stock is not None and stock > 5000:
            stock = 5000
            issues.append(("inventory", f"{r['product_id']}_{r['store_id']}", "EXTREME_STOCK"))
        lead = 7 if r["lead_time_days"] is None else r["lead_time_days"]
        lead = min(max(lead, 1), 30)
        clean_i.append({**r, "_row": pos, "snapshot_date": d, "stock_on_hand": stock, "lead_time_days": lead})
    out["inventory"] = clean_i

    clean_k = []
    for r in rows(f"{data_dir}/campaigns_raw.parquet"):
        rid = r["campaign_id"]
        sd = date_rule(r["start_date"], issues, "campaigns", rid)
        ed = date_rule(r["end_date"], issues, "campaigns", rid)
        disc = r["discount_pct"]
        if disc is not None:
            disc = min(max(disc, 0.0), 50.0)
        bud = r["promo_budget_aed"]
        if bud is not None:
            bud = min(max(bud, 1000.0), 10_000_000.0)
        clean_k.append({**r, "start_date": sd, "end_date": ed, "discount_pct": disc, "promo_budget_aed": money(bud)})
    out["campaigns"] = clean_k
    return out, issues
