"""Each step of the pipeline as a query of its own over a source folder.

The lakehouse jobs chain these steps; running one alone shows exactly what that
step produces from the given tables, which is how the steps are inspected and
tested. Steps that store data write under a fresh folder of the session's
checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import text as X
from shopsignal.operators import gold as G
from shopsignal.operators import ingest as I
from shopsignal.operators import silver as S
from shopsignal.plans import catalog as C
from shopsignal.plans import jobs as J
from shopsignal.plans.core import topic_source
from shopsignal.plans.ingest import IngestLayout
from shopsignal.plans.ingest import ingest_sales as run_sales_ingest
from shopsignal.plans.ingest import ingest_tweets as run_tweets_ingest
from shopsignal.plans.inputs import (
    load_rules,
    read_export,
    read_input,
    run_timestamp,
    sales_bronze_frame,
    silver_sales_frame,
    silver_tweets_frame,
    table_path,
    tweets_bronze_frame,
)
from shopsignal.schemas import SALES_TOPIC
from shopsignal.sources import tables as TB
from shopsignal.sources import topics as TP


# Sources and sinks


def read_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both topics read whole, earliest offset to end, as envelopes."""
    sales = TP.read_topic(spark, path=table_path(source_dir, "sales_topic"))
    tweets = TP.read_topic(spark, path=table_path(source_dir, "tweets_topic"))
    return sales.unionByName(tweets)


def publish_topic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales lines published as JSON messages to a topic folder, read back as envelopes."""
    folder = TB.new_run_folder(spark, "topic")
    typed = I.sales_messages(I.accepted_sales(read_input(spark, source_dir, "order_lines")))
    TP.publish(I.encode_json(I.stamp(typed, "ingestion_timestamp", run_timestamp())), topic=SALES_TOPIC, path=folder)
    return TP.read_topic(spark, path=folder)


def write_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sales messages written with a schema-merging overwrite, read back."""
    path = f"{TB.new_run_folder(spark, 'bronze')}/sales"
    TB.write_merged_schema(spark, sales_bronze_frame(spark, source_dir), path)
    return TB.read_table(spark, path)


def write_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales written in one folder per order year and month, read back."""
    path = f"{TB.new_run_folder(spark, 'silver')}/sales"
    TB.write_partitioned(silver_sales_frame(spark, source_dir), path, J.SALES_PARTITIONS)
    return J.read_silver_sales(spark, path)


def write_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tweets written as an unpartitioned table, read back."""
    path = f"{TB.new_run_folder(spark, 'silver')}/tweets"
    TB.write_table(silver_tweets_frame(spark, source_dir), path)
    return TB.read_table(spark, path)


def read_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main gold table stored by path and scanned back."""
    path = f"{TB.new_run_folder(spark, 'gold')}/sales_vs_complaints"
    TB.write_table(G.sales_vs_complaints(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir)), path)
    return TB.read_table(spark, path)


# Ingest projections and filters


def normalize_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted raw sales lines typed as sales messages (day-first dates to ISO text)."""
    return I.sales_messages(I.accepted_sales(read_input(spark, source_dir, "order_lines")))


def reject_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw sales line with the first failing field (NULL when accepted) and its cell."""
    return I.with_reject_reason(read_input(spark, source_dir, "order_lines")).select(
        "row_id", "order_id", "reject_reason", "reject_value"
    )


def filter_inbound(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support messages written by customers."""
    return I.customer_tweets(read_input(spark, source_dir, "support_tweets"))


def normalize_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer messages in message form: six text fields."""
    return I.tweet_messages(I.customer_tweets(read_input(spark, source_dir, "support_tweets")))


def encode_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales messages serialized as JSON objects with explicit nulls."""
    typed = I.sales_messages(I.accepted_sales(read_input(spark, source_dir, "order_lines")))
    return I.encode_json(I.stamp(typed, "ingestion_timestamp", run_timestamp()))


def decode_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales topic decoded against the sales message schema, with lineage."""
    return sales_bronze_frame(spark, source_dir)


def decode_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tweets topic decoded against the tweet message schema, with lineage."""
    return tweets_bronze_frame(spark, source_dir)


def stamp_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sales messages with one run-wide bronze load time."""
    return sales_bronze_frame(spark, source_dir).withColumn(
        "bronze_load_date", F.lit(run_timestamp()).cast("timestamp")
    )


# Cleaning, enrichment and deduplication


def filter_valid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sales lines with sales non-NULL and above 0."""
    return S.filter_valid_sales(sales_bronze_frame(spark, source_dir))


def sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales lines with DATE columns and order year, month and quarter."""
    return S.with_sales_calendar(S.filter_valid_sales(sales_bronze_frame(spark, source_dir)))


def sales_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid sales lines with profit margin and profitability."""
    return S.with_profitability(S.filter_valid_sales(sales_bronze_frame(spark, source_dir)))


def dedup_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid line per (order_id, product_id): silver sales."""
    return silver_sales_frame(spark, source_dir)


def filter_valid_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded messages with text longer than 10 characters."""
    return S.long_texts(tweets_bronze_frame(spark, source_dir))


def text_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid messages with text length and word count."""
    return S.with_text_stats(S.long_texts(tweets_bronze_frame(spark, source_dir)))


def tweet_created_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid messages with their created_at text parsed to a date where it is ISO."""
    return S.with_created_date(S.long_texts(tweets_bronze_frame(spark, source_dir)))


def dedup_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid message per tweet_id, the earliest broker copy."""
    return S.keep_first(S.long_texts(tweets_bronze_frame(spark, source_dir)), ["tweet_id"], S.broker_order())


# Text classification


def _labelled_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    kept = S.keep_first(S.long_texts(tweets_bronze_frame(spark, source_dir)), ["tweet_id"], S.broker_order())
    return S.label_tweets(kept, load_rules(spark, source_dir))


def complaint_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaint label of each silver message."""
    return _labelled_messages(spark, source_dir).select("tweet_id", "text", "complaint_category")


def product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product label of each silver message."""
    return _labelled_messages(spark, source_dir).select("tweet_id", "text", "product_category")


def sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment label of each silver message."""
    return _labelled_messages(spark, source_dir).select("tweet_id", "text", "sentiment")


def estimated_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder region of each silver message from its product label."""
    return _labelled_messages(spark, source_dir).select(
        "tweet_id", "product_category", X.estimated_region(F.col("product_category")).alias("estimated_region")
    )


# Aggregations, joins and sorts


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, lines and mean margin per (region, category)."""
    return G.sales_by_region(silver_sales_frame(spark, source_dir))


def complaints_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and distinct authors per (placeholder region, product, complaint)."""
    return G.complaints_by_region(silver_tweets_frame(spark, source_dir))


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, lines, mean discount and distinct customers per category."""
    return G.sales_summary(silver_sales_frame(spark, source_dir))


def complaints_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, distinct authors, negative and defect messages per known product."""
    return G.complaints_summary(silver_tweets_frame(spark, source_dir))


def category_complaint_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales summary joined with complaint counts per category, before the rates."""
    joined = G.sales_vs_complaints(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir))
    return joined.drop("complaint_rate", "profit_per_order")


def ranked_product_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product complaints, product ascending then most complaints first."""
    return G.ranked_product_complaints(G.product_complaints(silver_tweets_frame(spark, source_dir)))


# Catalog


def register_gold_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold tables stored, then declared as external tables; the database listing."""
    from shopsignal.plans.core import register_gold_catalog

    return register_gold_catalog(spark, source_dir)


def list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analytics database's tables after registering the gold tables."""
    register_gold_tables(spark, source_dir)
    return C.list_tables(spark)


def reset_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analytics database's tables after registering and then resetting it: none."""
    register_gold_tables(spark, source_dir)
    C.reset_database(spark)
    return C.list_tables(spark)


# Pipelines


def ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales ingest job: validated lines published to a topic folder, read back as envelopes."""
    layout = IngestLayout(TB.new_run_folder(spark, "ingest"))
    run_sales_ingest(spark, read_export(spark, source_dir, "order_lines"), layout)
    return TP.read_topic(spark, path=layout.topic("sales").path)


def ingest_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tweets ingest job: customer messages published to a topic folder, read back as envelopes."""
    layout = IngestLayout(TB.new_run_folder(spark, "ingest"))
    run_tweets_ingest(spark, read_export(spark, source_dir, "support_tweets"), layout)
    return TP.read_topic(spark, path=layout.topic("tweets").path)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze job over both topics; the records written per table."""
    layout = J.RefreshLayout(TB.new_run_folder(spark, "lake"))
    J.load_both_bronze(spark, layout, topic_source(source_dir, "sales"), topic_source(source_dir, "tweets"))
    parts = [
        TB.read_table(spark, layout.bronze(kind)).agg(F.lit(kind).alias("table_name"), F.count(F.lit(1)).alias("records"))
        for kind in ("sales", "tweets")
    ]
    return parts[0].unionByName(parts[1])


