"""Gold does not change when every message is published twice, or when the refresh runs again."""

from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import gold as G
from shopsignal.operators import silver as S
from shopsignal.plans import core
from shopsignal.plans.inputs import load_rules, table_path
from shopsignal.sources.topics import read_topic


def gold_rows(spark, sf001, doubled):
    rules = load_rules(spark, sf001)
    frames = []
    for kind in ("sales", "tweets"):
        topic = read_topic(spark, path=table_path(sf001, f"{kind}_topic"))
        if doubled:
            copy = topic.withColumns(
                {"offset": F.col("offset") + 10**9, "timestamp": F.col("timestamp") + F.expr("INTERVAL 3 DAYS")}
            )
            topic = topic.unionByName(copy)
        frames.append(topic)
    sales = S.silver_sales(B.decode_sales(frames[0]))
    tweets = S.silver_tweets(B.decode_tweets(frames[1]), rules)
    gold = G.sales_vs_complaints(sales, tweets).collect()
    return sorted(((r.category, r.order_count, r.unique_customers, r.total_complaints, r.complaint_customers,
                    r.negative_complaints, r.defect_complaints, round(r.total_sales, 6)) for r in gold), key=repr)


def test_publishing_twice_leaves_gold_unchanged(spark, sf001):
    assert gold_rows(spark, sf001, doubled=True) == gold_rows(spark, sf001, doubled=False)


def test_second_refresh_gives_identical_gold(spark, sf001):
    first = sorted(map(tuple, core.refresh_gold(spark, sf001).collect()), key=repr)
    second = sorted(map(tuple, core.refresh_gold(spark, sf001).collect()), key=repr)
    assert [r[:1] + r[3:4] + r[5:10] for r in first] == [r[:1] + r[3:4] + r[5:10] for r in second]
