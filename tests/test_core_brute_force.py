"""The main gold table against a plain-Python rebuild of decode, silver and gold over the topic tables."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shopsignal.plans import core
from shopsignal.plans.inputs import load_rules, table_path

SALES_TEXT = ["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
              "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
              "product_name", "ingestion_timestamp"]
TWEET_TEXT = ["tweet_id", "author_id", "text", "response_tweet_id", "in_response_to_tweet_id", "created_at",
              "ingestion_timestamp"]


def parse(value):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def integer(obj, key, bits):
    v = obj.get(key)
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def number(obj, key):
    v = obj.get(key)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


def text(obj, key):
    v = obj.get(key)
    return v if isinstance(v, str) else None


def iso_date(value):
    if value is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", value) or not (len(value) == 10 or value[10] in "T "):
        return None
    try:
        return dt.date.fromisoformat(value[:10])
    except ValueError:
        return None


def envelopes(path):
    table = pq.read_table(path).to_pylist()
    return [(r["timestamp"], r["partition"], r["offset"], r["value"]) for r in table]


def silver_sales_rows(path):
    best = {}
    for ts, part, off, value in envelopes(path):
        obj = parse(value) or {}
        row = {k: text(obj, k) for k in SALES_TEXT}
        row.update(row_id=integer(obj, "row_id", 64), quantity=integer(obj, "quantity", 32),
                   sales=number(obj, "sales"), discount=number(obj, "discount"), profit=number(obj, "profit"))
        if row["sales"] is None or row["sales"] <= 0:
            continue
        order = (row["row_id"] is None, row["row_id"] or 0, ts, part, off)
        key = (row["order_id"], row["product_id"])
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return [row for _, row in best.values()]


def silver_tweet_rows(path, rules):
    best = {}
    for ts, part, off, value in envelopes(path):
        obj = parse(value) or {}
        row = {k: text(obj, k) for k in TWEET_TEXT}
        if row["text"] is None or len(row["text"]) <= 10:
            continue
        if row["tweet_id"] not in best or (ts, part, off) < best[row["tweet_id"]][0]:
            best[row["tweet_id"]] = ((ts, part, off), row)
    rows = []
    for _, row in best.values():
        low = row["text"].lower()
        row["complaint"] = next((r.label for r in rules.complaint if any(k in low for k in r.keywords)), "General Inquiry")
        row["product"] = next((r.label for r in rules.product if any(k in low for k in r.keywords)), "Unknown")
        neg = sum(k in low for k in rules.negative)
        pos = sum(k in low for k in rules.positive)
        row["sentiment"] = "Negative" if neg > pos else "Positive" if pos > neg else "Neutral"
        rows.append(row)
    return rows


def test_sales_vs_complaints_matches_python(spark, sf001):
    sales = silver_sales_rows(table_path(sf001, "sales_topic"))
    tweets = silver_tweet_rows(table_path(sf001, "tweets_topic"), load_rules(spark, sf001))
    per_cat = defaultdict(list)
    for r in sales:
        per_cat[r["category"]].append(r)
    complaints = defaultdict(list)
    for t in tweets:
        if t["product"] != "Unknown":
            complaints[t["product"]].append(t)
    got = {r.category: r for r in core.sales_vs_complaints(spark, sf001).collect()}
    assert set(got) == set(per_cat)
    for cat, rows in per_cat.items():
        g = got[cat]
        c = complaints.get(cat, [])
        assert g.order_count == len(rows)
        assert g.total_sales == pytest.approx(sum(r["sales"] for r in rows), rel=1e-9)
        assert g.unique_customers == len({r["customer_id"] for r in rows if r["customer_id"] is not None})
        assert g.total_complaints == len(c)
        assert g.complaint_customers == len({t["author_id"] for t in c if t["author_id"] is not None})
        assert g.negative_complaints == sum(t["sentiment"] == "Negative" for t in c)
        assert g.defect_complaints == sum(t["complaint"] == "Product Defect" for t in c)
        assert g.complaint_rate == pytest.approx(len(c) / len(rows) * 100, rel=1e-9)
    silver = core.silver_sales(spark, sf001)
    assert silver.count() == len(sales)
    assert sorted((r.order_id, r.product_id, r.row_id) for r in silver.collect()) == sorted(
        (r["order_id"], r["product_id"], r["row_id"]) for r in sales
    )
    dates = {(r["order_id"], r["product_id"]): iso_date(r["order_date"]) for r in sales}
    assert all(dates[(r.order_id, r.product_id)] == r.order_date for r in silver.collect())
    labelled = {r.tweet_id: (r.complaint_category, r.product_category, r.sentiment) for r in core.silver_tweets(spark, sf001).collect()}
    assert labelled == {t["tweet_id"]: (t["complaint"], t["product"], t["sentiment"]) for t in tweets}


def test_regional_and_product_complaints_match_python(spark, sf001):
    sales = silver_sales_rows(table_path(sf001, "sales_topic"))
    tweets = silver_tweet_rows(table_path(sf001, "tweets_topic"), load_rules(spark, sf001))
    region_of = {"Furniture": "West", "Technology": "Central"}
    complaints = defaultdict(list)
    for t in tweets:
        complaints[(region_of.get(t["product"], "East"), t["product"])].append(t)
    groups = defaultdict(list)
    for r in sales:
        groups[(r["region"], r["category"])].append(r)
    expected = {}
    for (region, category), rows in groups.items():
        matched = complaints.get((region, category), []) if region is not None and category is not None else []
        by_label = defaultdict(list)
        for t in matched:
            by_label[t["complaint"]].append(t)
        if not by_label:
            expected[(region, category, "No Complaints")] = (len(rows), 0, 0)
        for label, ts in by_label.items():
            expected[(region, category, label)] = (len(rows), len(ts), len({t["author_id"] for t in ts if t["author_id"] is not None}))
    got = {(r.region, r.category, r.complaint_category): (r.total_orders, r.total_complaints, r.unique_complainers)
           for r in core.regional_analysis(spark, sf001).collect()}
    assert got == expected

    known = defaultdict(list)
    for t in tweets:
        if t["product"] != "Unknown":
            known[(t["product"], t["complaint"])].append(t)
    got = {(r.product_category, r.complaint_category): (r.total_complaints, r.unique_customers)
           for r in core.product_complaints(spark, sf001).collect()}
    assert got == {k: (len(v), len({t["author_id"] for t in v if t["author_id"] is not None})) for k, v in known.items()}
