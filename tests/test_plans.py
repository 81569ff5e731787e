"""Physical plan checks: what Spark is asked to run, not just what it returns."""

import contextlib
import io

from pyspark.sql import functions as F

from shopsignal.operators import gold as G
from shopsignal.plans import jobs as J
from shopsignal.plans.inputs import load_rules, silver_sales_frame, silver_tweets_frame
from shopsignal.sources.tables import new_run_folder


def plan(df, mode="formatted"):
    # Cached results of equal plans would replace the operators under test.
    df.sparkSession.catalog.clearCache()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_silver_dedup_limits_before_the_shuffle(spark, sf001):
    text = plan(silver_sales_frame(spark, sf001), "simple")
    lines = text.splitlines()
    partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(order_id" in l)
    assert exchange < partial
    assert "EvalPython" not in text
    assert text.count("from_json") == 1


def test_gold_broadcasts_label_bounded_sides_and_stays_in_the_jvm(spark, sf001):
    text = plan(G.sales_vs_complaints(silver_sales_frame(spark, sf001), silver_tweets_frame(spark, sf001)), "simple")
    assert "BroadcastHashJoin" in text and "EvalPython" not in text
    text = plan(G.regional_analysis(silver_sales_frame(spark, sf001), silver_tweets_frame(spark, sf001)), "simple")
    assert "BroadcastHashJoin" in text


def test_stored_silver_prunes_partitions_and_columns(spark, sf001):
    layout = J.RefreshLayout(new_run_folder(spark, "plan-test"))
    J.load_bronze(spark, "sales", J.TopicSource(path=f"{sf001}/sales_topic.parquet"), layout.bronze("sales"))
    J.build_silver_sales(spark, layout.bronze("sales"), layout.silver("sales"))
    stored = J.read_silver_sales(spark, layout.silver("sales"))
    text = plan(stored.where(F.col("order_year") == 2024).groupBy("category").agg(F.sum("sales")))
    assert "PartitionFilters: [isnotnull(order_year" in text
    read_schema = next(l for l in text.splitlines() if "ReadSchema" in l)
    assert "category" in read_schema and "sales" in read_schema and "customer_name" not in read_schema


def test_labels_compile_to_native_expressions(spark, sf001):
    tweets = silver_tweets_frame(spark, sf001)
    text = plan(tweets, "simple")
    assert "EvalPython" not in text and "BatchEvalPython" not in text
    assert load_rules(spark, sf001).complaint
