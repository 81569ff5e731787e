"""Hand-written sales lines and messages through decode, silver and gold."""

import datetime as dt
import json

import pytest

from shopsignal.operators import bronze as B
from shopsignal.operators import gold as G
from shopsignal.operators import reports as P
from shopsignal.operators import silver as S
from shopsignal.plans.inputs import load_rules
from shopsignal.schemas import TOPIC_ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 7, 1)


def envelopes(spark, payloads, topic):
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, str)) else json.dumps(p)
        value = value.encode() if isinstance(value, str) else value
        rows.append((i, 0, T0 + dt.timedelta(minutes=i), topic, bytearray(value)))
    return spark.createDataFrame(rows, TOPIC_ENVELOPE_SCHEMA)


def sale(row_id, order_id, product_id, customer_id, region, category, sales, discount, profit):
    return {
        "row_id": row_id, "order_id": order_id, "order_date": "2024-01-05T00:00:00",
        "ship_date": "2024-01-07T00:00:00", "ship_mode": "Ground", "customer_id": customer_id,
        "customer_name": "N", "segment": "S", "country": "C", "city": "c", "state": "s",
        "postal_code": "05408", "region": region, "product_id": product_id, "category": category,
        "sub_category": "x", "product_name": "p", "sales": sales, "quantity": 1,
        "discount": discount, "profit": profit, "ingestion_timestamp": "2024-07-01T00:00:00",
    }


SALES = [
    sale(1, "O1", "P1", "C1", "West", "Furniture", 200, 0, 50),
    sale(2, "O1", "P2", "C1", "West", "Furniture", 100, 0.5, -25),
    sale(3, "O1", "P1", "C1", "West", "Furniture", 999, 0, 1),
    sale(4, "O2", "P3", "C2", "Central", "Technology", 400, 0.25, 100),
    sale(5, "O3", "P4", "C3", "South", "Office Supplies", 50, 0, 0),
    sale(6, "O4", "P1", "C2", "East", "Furniture", 100, 0.25, 5),
    sale(7, "O5", "P5", "C4", "West", "Technology", 0, 0, 0),
    sale(8, "O6", "P5", "C4", "West", "Technology", None, 0, 3),
    sale(9, "O7", "P5", "C4", "West", "Technology", -10, 0, -1),
]


def tweet(tweet_id, author, text):
    return {"tweet_id": tweet_id, "author_id": author, "text": text, "response_tweet_id": None,
            "in_response_to_tweet_id": None, "created_at": "Tue Oct 31 22:10:47 +0000 2017",
            "ingestion_timestamp": "2024-07-01T00:00:00"}


TWEETS = [
    tweet("1", "A", "My chair came late and broken"),
    tweet("2", "A", "The desk is faulty, awful"),
    tweet("3", "B", "I love my new tablet"),
    tweet("4", "C", "Laptop refund please, thanks"),
    tweet("5", "C", "bad bad bad phone, good and great staff"),
    tweet("6", "D", "Chocolate is good"),
    tweet("7", "D", "desk broke"),
    tweet("8", "E", None),
    tweet("1", "A", "My printer is broken"),
    tweet("10", "B", "Table delivery was perfect"),
    tweet("11", "A", "Shelf package  is here "),
]


@pytest.fixture(scope="module")
def silver(spark, sf0001):
    rules = load_rules(spark, sf0001)
    sales = S.silver_sales(B.decode_sales(envelopes(spark, SALES, "superstore-sales"))).cache()
    tweets = S.silver_tweets(B.decode_tweets(envelopes(spark, TWEETS, "customer-tweets")), rules).cache()
    return sales, tweets


def test_silver_rows(silver):
    sales, tweets = silver
    assert sorted(r.row_id for r in sales.collect()) == [1, 2, 4, 5, 6]
    assert sorted(int(r.tweet_id) for r in tweets.collect()) == [1, 2, 3, 4, 5, 6, 10, 11]
    first = tweets.where("tweet_id = '1'").first()
    assert first.text == "My chair came late and broken"
    last = tweets.where("tweet_id = '11'").first()
    assert (last.text_length, last.word_count) == (23, 6)
    row5 = sales.where("row_id = 5").first()
    assert (row5.profit_margin, row5.is_profitable, row5.order_year, row5.order_quarter) == (0.0, False, 2024, 1)


def test_gold_tables(silver):
    sales, tweets = silver
    pc = {(r[0], r[1]): (r[2], r[3]) for r in G.product_complaints(tweets).collect()}
    assert pc == {
        ("Furniture", "Shipping Issue"): (3, 2),
        ("Furniture", "General Inquiry"): (1, 1),
        ("Furniture", "Product Defect"): (1, 1),
        ("Technology", "Customer Service"): (1, 1),
        ("Technology", "Payment Issue"): (1, 1),
    }
    ra = sorted(tuple(r) for r in G.regional_analysis(sales, tweets).collect())
    assert ra == sorted([
        ("Central", "Technology", 400.0, 100.0, 1, 25.0, "Customer Service", 1, 1),
        ("Central", "Technology", 400.0, 100.0, 1, 25.0, "Payment Issue", 1, 1),
        ("East", "Furniture", 100.0, 5.0, 1, 5.0, "No Complaints", 0, 0),
        ("South", "Office Supplies", 50.0, 0.0, 1, 0.0, "No Complaints", 0, 0),
        ("West", "Furniture", 300.0, 25.0, 2, 0.0, "General Inquiry", 1, 1),
        ("West", "Furniture", 300.0, 25.0, 2, 0.0, "Product Defect", 1, 1),
        ("West", "Furniture", 300.0, 25.0, 2, 0.0, "Shipping Issue", 3, 2),
    ])
    svc = {r.category: r for r in G.sales_vs_complaints(sales, tweets).collect()}
    f = svc["Furniture"]
    assert (f.total_sales, f.total_profit, f.order_count, f.unique_customers) == (400.0, 30.0, 3, 2)
    assert (f.total_complaints, f.complaint_customers, f.negative_complaints, f.defect_complaints) == (5, 2, 2, 1)
    assert f.complaint_rate == pytest.approx(166.6667, abs=1e-4) and f.profit_per_order == 10.0
    assert svc["Office Supplies"].total_complaints == 0 and svc["Office Supplies"].complaint_rate == 0.0
    assert svc["Technology"].complaint_rate == 200.0
    assert G.tweets_detail(tweets).count() == 8


def test_reports(silver):
    sales, tweets = silver
    svc = G.sales_vs_complaints(sales, tweets)
    kpi = P.kpi_totals(svc).first()
    assert (kpi.total_sales, kpi.total_complaints, kpi.sales_text, kpi.complaints_text) == (850.0, 7, "$850", "7")
    report = [r.category for r in P.category_sales_report(svc).collect()]
    assert report[-1] == "Office Supplies"
    nodes = {(r.level, r.region, r.category): r for r in P.region_rollup(G.regional_analysis(sales, tweets)).collect()}
    wf = nodes[("category", "West", "Furniture")]
    assert (wf.total_sales, wf.sales_once) == (900.0, 300.0) and wf.color == pytest.approx(5 / 3)
    assert ("region", "West", None) in nodes
    heat = {r.product_category: r for r in P.complaint_heatmap(G.product_complaints(tweets)).collect()}
    assert heat["Furniture"].shipping_issue == 3.0 and heat["Technology"].shipping_issue == 0.0
    series = {(r.category, r.series): r.value for r in P.category_series(svc).collect()}
    assert series[("Furniture", "Complaints")] == 5.0


def test_decode_edge_cases(spark):
    payloads = [
        "oops",
        '{"row_id": 5, "quantity": "2", "sales": NaN, "order_id": "X"}',
        '{"row_id": 5.0, "quantity": 99999999999, "sales": Infinity, "coupon_code": "A"}',
        '{"row_id": 6, "order_id": "Y"',
        '{"row_id": 7} trailing',
    ]
    rows = B.decode_sales(envelopes(spark, payloads, "superstore-sales")).orderBy("source_offset").collect()
    assert all(r.order_id is None and r.row_id is None for r in (rows[0], rows[3], rows[4]))
    assert (rows[1].row_id, rows[1].quantity, rows[1].sales, rows[1].order_id) == (5, None, None, "X")
    assert (rows[2].row_id, rows[2].quantity, rows[2].sales) == (None, None, None)
    assert rows[0].data_source == "kafka_superstore" and rows[0].source_offset == 0


def test_grain_paths_equal_direct_paths(silver):
    sales, tweets = silver
    grain, sales_side = G.complaint_grain(tweets), G.sales_grain(sales)
    direct = sorted(map(tuple, G.sales_vs_complaints(sales, tweets).collect()))
    shared = sorted(map(tuple, G.sales_vs_complaints(sales, tweets, grain, sales_side).collect()))
    assert direct == shared
    direct = sorted(map(tuple, G.regional_analysis(sales, tweets).collect()))
    shared = sorted(map(tuple, G.regional_analysis(sales, tweets, grain, sales_side).collect()))
    assert direct == shared
    assert sorted(map(tuple, G.product_complaints(tweets).collect())) == sorted(
        map(tuple, G.product_complaints_from_grain(grain).collect())
    )
