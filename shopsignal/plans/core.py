"""Named queries of the lakehouse chain: bronze, silver, gold and the gold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import gold as G
from shopsignal.operators import ledger as L
from shopsignal.operators import reports as P
from shopsignal.plans import catalog as C
from shopsignal.plans import jobs as J
from shopsignal.plans.inputs import (
    load_rules,
    run_timestamp,
    silver_sales_frame,
    silver_tweets_frame,
    table_path,
)
from shopsignal.schemas import SALES_MESSAGE_SCHEMA, SILVER_SALES_COLUMNS, SILVER_TWEETS_COLUMNS, TWEET_MESSAGE_SCHEMA
from shopsignal.sources.tables import new_run_folder, read_table, write_table

BRONZE_SALES_COLUMNS = [f.name for f in SALES_MESSAGE_SCHEMA.fields] + [
    "kafka_timestamp",
    "source_partition",
    "source_offset",
    "data_source",
]
BRONZE_TWEETS_COLUMNS = [f.name for f in TWEET_MESSAGE_SCHEMA.fields] + [
    "kafka_timestamp",
    "source_partition",
    "source_offset",
    "data_source",
]


def topic_source(source_dir: str, kind: str) -> J.TopicSource:
    return J.TopicSource(path=table_path(source_dir, f"{kind}_topic"))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite a gold table of this run and return what is read back."""
    path = write_table(df, f"{new_run_folder(spark, 'gold')}/{name}")
    return read_table(spark, path)


def load_bronze_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole sales topic decoded into the bronze sales table, read back."""
    path = f"{new_run_folder(spark, 'bronze')}/sales"
    J.load_bronze(spark, "sales", topic_source(source_dir, "sales"), path)
    return read_table(spark, path).select(*BRONZE_SALES_COLUMNS)


def load_bronze_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole tweets topic decoded into the bronze tweets table, read back."""
    path = f"{new_run_folder(spark, 'bronze')}/tweets"
    J.load_bronze(spark, "tweets", topic_source(source_dir, "tweets"), path)
    return read_table(spark, path).select(*BRONZE_TWEETS_COLUMNS)


def bronze_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records and decodable payloads in each bronze table after loading both."""
    layout = J.RefreshLayout(new_run_folder(spark, "lake"))
    J.load_both_bronze(spark, layout, topic_source(source_dir, "sales"), topic_source(source_dir, "tweets"))
    parts = []
    for kind, schema in (("sales", SALES_MESSAGE_SCHEMA), ("tweets", TWEET_MESSAGE_SCHEMA)):
        parts.append(
            read_table(spark, layout.bronze(kind)).agg(
                F.lit(kind).alias("table_name"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(B.decoded_flag(schema)).alias("decoded"),
            )
        )
    return parts[0].unionByName(parts[1])


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze sales loaded and stored, cleaned into the partitioned silver table, read back."""
    layout = J.RefreshLayout(new_run_folder(spark, "lake"))
    J.load_bronze(spark, "sales", topic_source(source_dir, "sales"), layout.bronze("sales"))
    J.build_silver_sales(spark, layout.bronze("sales"), layout.silver("sales"))
    return J.read_silver_sales(spark, layout.silver("sales")).select(*SILVER_SALES_COLUMNS)


def silver_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tweets loaded and stored, cleaned and labelled into the silver table, read back."""
    layout = J.RefreshLayout(new_run_folder(spark, "lake"))
    J.load_bronze(spark, "tweets", topic_source(source_dir, "tweets"), layout.bronze("tweets"))
    J.build_silver_tweets(spark, layout.bronze("tweets"), layout.silver("tweets"), load_rules(spark, source_dir))
    return read_table(spark, layout.silver("tweets")).select(*SILVER_TWEETS_COLUMNS)


def sales_vs_complaints_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return G.sales_vs_complaints(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir))


def product_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    stored = _stored(spark, G.product_complaints(silver_tweets_frame(spark, source_dir)), "product_complaints")
    return G.ranked_product_complaints(stored)


def regional_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = G.regional_analysis(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir))
    return _stored(spark, gold, "regional_analysis")


def sales_vs_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, sales_vs_complaints_frame(spark, source_dir), "sales_vs_complaints")


def tweets_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, G.tweets_detail(silver_tweets_frame(spark, source_dir)), "tweets_detail")


def _refreshed_layout(spark: SparkSession, source_dir: str) -> tuple[J.RefreshLayout, DataFrame]:
    layout = J.RefreshLayout(new_run_folder(spark, "lake"))
    stamp = run_timestamp()
    J.load_both_bronze(
        spark, layout, topic_source(source_dir, "sales"), topic_source(source_dir, "tweets"), load_time=stamp
    )
    main = J.refresh_gold(spark, layout, load_rules(spark, source_dir), processed_at=stamp)
    return layout, main


def refresh_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole transform job over freshly loaded bronze; returns the main gold table."""
    return _refreshed_layout(spark, source_dir)[1]


def preview_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.preview(sales_vs_complaints_frame(spark, source_dir), "category", 10).select(
        "category", "total_sales", "order_count", "total_complaints", "complaint_rate"
    )


def category_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.category_sales_report(sales_vs_complaints_frame(spark, source_dir))


def kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.kpi_totals(sales_vs_complaints_frame(spark, source_dir))


def category_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.category_series(sales_vs_complaints_frame(spark, source_dir))


def complaint_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.complaint_heatmap(G.product_complaints(silver_tweets_frame(spark, source_dir)))


def region_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = G.regional_analysis(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir))
    return P.region_rollup(gold)


def register_gold_catalog(spark: SparkSession, source_dir: str, database: str = C.DEFAULT_DATABASE) -> DataFrame:
    """Refresh gold, then reset the analytics database and register the four gold tables."""
    layout, _ = _refreshed_layout(spark, source_dir)
    paths = {name: f"{layout.gold}/{name}" for name in J.GOLD_TABLES}
    C.register_gold_tables(spark, paths, database, location=f"{layout.root}/catalog/{database}.db")
    return C.list_tables(spark, database)


def bronze_decode_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and tweets topic messages whose payload did not decode, with position and raw text."""
    parts = []
    for kind, schema in (("sales", SALES_MESSAGE_SCHEMA), ("tweets", TWEET_MESSAGE_SCHEMA)):
        parts.append(B.decode_failures(topic_source(source_dir, kind).read(spark), schema).withColumn("table_name", F.lit(kind)))
    return parts[0].unionByName(parts[1]).select(
        "table_name", "source_partition", "source_offset", "kafka_timestamp", "raw_text"
    )


def message_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every topic message on its way to silver, per source and broker date, and the sales it carried."""
    folder = new_run_folder(spark, "ledger")
    parts = []
    for kind, entries, settle in (("sales", L.sales_entries, L.settle_sales), ("tweets", L.tweet_entries, L.settle_tweets)):
        write_table(entries(topic_source(source_dir, kind).read(spark)), f"{folder}/{kind}")
        parts.append(settle(read_table(spark, f"{folder}/{kind}")).withColumn("source", F.lit(kind)))
    return parts[0].unionByName(parts[1]).select("source", "broker_date", "outcome", "messages", "sales")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the lake from both topics, then compute and store every dashboard number from the stored gold tables."""
    layout, _ = _refreshed_layout(spark, source_dir)
    return J.refresh_dashboard(spark, layout)
