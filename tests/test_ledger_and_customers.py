"""Message ledger, customer register and dashboard queries against plain Python."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from shopsignal.operators import customers, ledger, support as support_operators
from shopsignal.plans import core, customers as plans, jobs
from shopsignal.plans.inputs import load_rules, read_input, silver_sales_frame, silver_tweets_frame
from shopsignal.schemas import TOPIC_ENVELOPE_SCHEMA
from shopsignal.sources.tables import new_run_folder, read_table


def envelopes(spark, values):
    """Messages a quarter of a day apart, on one partition."""
    start = datetime(2024, 7, 1, 5, tzinfo=timezone.utc)
    rows = [(i, 0, start + timedelta(hours=6 * i), "t", v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame([dict(zip(("offset", "partition", "timestamp", "topic", "value"), r)) for r in rows], TOPIC_ENVELOPE_SCHEMA)


def expected_ledger(values, key, valid, rank, amount):
    start = datetime(2024, 7, 1, 5)
    rows = []
    for i, v in enumerate(values):
        try:
            m = json.loads(v)
        except ValueError:
            m = {}
        rows.append(((start + timedelta(hours=6 * i)).date(), v, m, i))
    kept = {}
    for day, v, m, i in rows:
        if m and valid(m):
            kept[key(m)] = min(kept.get(key(m), (rank(m), i, v)), (rank(m), i, v))
    out = defaultdict(lambda: [0, None])
    for day, v, m, i in rows:
        if not m:
            outcome = "undecodable"
        elif not valid(m):
            outcome = "invalid"
        elif kept[key(m)][1] == i:
            outcome = "kept"
        else:
            outcome = "republished" if kept[key(m)][2] == v else "superseded"
        cell = out[day, outcome]
        cell[0] += 1
        if amount(m) is not None:
            cell[1] = (cell[1] or 0) + amount(m)
    return {(*k, *v) for k, v in out.items()}


def test_every_sales_message_has_one_outcome(spark):
    # Made-up messages; order A holds more than a third of them.
    lines = [{"order_id": "A", "product_id": "p", "row_id": i % 7 or None, "sales": 1.5 * (i % 9)} for i in range(60)]
    lines += [{"order_id": o, "product_id": p, "row_id": r, "sales": s} for o in ("B", None) for p in ("p", None) for r in (3, 1) for s in (2.5, None, -4, 2.5, 0)]
    values = [json.dumps(x) for x in lines] + ["{", "not json", "{}"] + [json.dumps(lines[1])] * 20
    found = ledger.settle_sales(ledger.sales_entries(envelopes(spark, values))).collect()
    expected = expected_ledger(
        values, lambda m: (m["order_id"], m["product_id"]), lambda m: (m["sales"] or 0) > 0, lambda m: (m["row_id"] is None, m["row_id"] or 0), lambda m: m.get("sales")
    )
    assert {(r.broker_date, r.outcome, r.messages, r.sales) for r in found} == expected
    assert {r.outcome for r in found} == {"undecodable", "invalid", "kept", "republished", "superseded"}


def test_outcomes_add_up_to_topics_and_silver(spark, sf0001):
    rows = core.message_reconciliation(spark, sf0001).collect()
    total, kept = Counter(), Counter()
    for r in rows:
        total[r.source] += r.messages
        kept[r.source] += r.messages * (r.outcome == "kept")
        assert r.messages > 0 and (r.sales is None or r.source == "sales")
    for kind, silver in (("sales", silver_sales_frame(spark, sf0001)), ("tweets", silver_tweets_frame(spark, sf0001))):
        assert total[kind] == read_input(spark, sf0001, f"{kind}_topic").count()
        assert kept[kind] == silver.count()


def test_null_regions_meet_and_totals_are_whole(spark, sf0001):
    sales = spark.createDataFrame([("West",), ("West",), (None,), ("Moon",)], "region string")
    tweets = spark.createDataFrame([("1",), ("1",), ("2",), ("9",), (None,), ("3",)], "author_id string")
    register = spark.createDataFrame([("1", "c1", "West"), ("2", None, None), ("3", "c3", "South")], "author_id string, customer_id string, region string")
    found = {tuple(r) for r in customers.complaint_rate_by_region(sales, tweets, register).collect()}
    assert found == {("West", 2, 2, 1, 1000.0), (None, 1, 3, 2, 3000.0), ("Moon", 1, 0, 0, 0.0), ("South", 0, 1, 1, None)}
    rows = plans.complaint_rate_by_region(spark, sf0001).collect()
    assert sum(r.order_lines for r in rows) == silver_sales_frame(spark, sf0001).count()
    assert sum(r.complaints for r in rows) == silver_tweets_frame(spark, sf0001).count()


def test_purchases_are_counted_up_to_90_days_from_the_first_complaint(spark):
    day = date(2024, 5, 1)
    at = datetime(2024, 5, 1, 23, 30, tzinfo=timezone.utc)
    tweets = [("1", "Shipping Issue", at, 0, 5), ("1", "Product Defect", at, 0, 4), ("2", "Payment Issue", at, 0, 1), ("3", "Late", at + timedelta(days=40), 0, 1), ("4", "Unknown", at, 0, 1)]
    tweets = spark.createDataFrame(tweets, "author_id string, complaint_category string, kafka_timestamp timestamp, source_partition int, source_offset long")
    register = spark.createDataFrame([("1", "c1"), ("2", "c2"), ("3", "c3"), ("4", None)], "author_id string, customer_id string")
    spans = [-91, -90, -1, 0, 1, 90, 91]
    sales = [("c1", day + timedelta(days=d), 10.0**i) for i, d in enumerate(spans)] + [("c1", None, 5.0), (None, day, 5.0), ("c3", day, 1.0)]
    sales = spark.createDataFrame(sales, "customer_id string, order_date date, sales double")
    found = {tuple(r[c] for c in ("complaint_category", "customers", "lines_before", "lines_after", "sales_before", "sales_after")) for r in customers.sales_after_complaint(sales, tweets, register).collect()}
    assert found == {("Product Defect", 1, 2, 2, 110.0, 110000.0), ("Payment Issue", 1, 0, 0, 0.0, 0.0)}


def test_spikes_count_missing_days_and_wait_for_28_days(spark):
    first = date(2024, 3, 1)
    counts = {0: 1, 5: 27, 27: 500, 28: 4, 33: 60, 34: 62, 90: 5, 91: 4}
    trend = [(first + timedelta(days=d), "Furniture", "Late", n) for d, n in counts.items()] + [(first + timedelta(days=90), "Furniture", "Other", 50)]
    trend = spark.createDataFrame(trend, "day date, product_category string, complaint_category string, messages long")
    found = {((r.day - first).days, r.messages, r.usual) for r in support_operators.complaint_spikes(trend).collect()}
    expected = set()
    for d, n in counts.items():
        usual = sum(m for e, m in counts.items() if d - 28 <= e < d) / 28
        if d >= 28 and n >= 5 and n > 3 * usual:
            expected.add((d, n, usual))
    assert found == expected and expected


def test_the_dashboard_reads_stored_gold_only(spark, sf0001):
    layout = jobs.RefreshLayout(new_run_folder(spark, "lake"))
    jobs.load_both_bronze(spark, layout, core.topic_source(sf0001, "sales"), core.topic_source(sf0001, "tweets"))
    jobs.refresh_gold(spark, layout, load_rules(spark, sf0001))
    gold = [read_table(spark, f"{layout.gold}/{name}") for name in ("sales_vs_complaints", "product_complaints", "regional_analysis")]
    numbers = jobs.P.dashboard_numbers(*gold)
    assert all("/gold/" in f for f in numbers.inputFiles())
    stored = jobs.refresh_dashboard(spark, layout)
    rows = {(r.panel, r.item, r.subitem, r.series): r.value for r in stored.collect()}
    assert len(rows) == stored.count() and {k[0] for k in rows} == {"kpi", "sales_vs_complaints", "heatmap", "region", "region_category"}
    kpi = core.kpi_totals(spark, sf0001).first()
    assert rows["kpi", None, None, "Total Sales"] == pytest.approx(kpi.total_sales) and rows["kpi", None, None, "Total Complaints"] == kpi.total_complaints
    heatmap = core.complaint_heatmap(spark, sf0001).collect()
    assert all(rows["heatmap", r.product_category, None, "Shipping Issue"] == r.shipping_issue for r in heatmap)
