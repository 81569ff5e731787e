"""Locating and reading the input tables of a source folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators import bronze as B
from shopsignal.operators import silver as S
from shopsignal.rules import KeywordRules
from shopsignal.sources.csv_exports import scan_sales_csv, scan_tweets_csv
from shopsignal.sources.topics import read_topic


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows of ``<name>.csv`` in a source folder, a CSV file or a folder of them."""
    scan = {"order_lines": scan_sales_csv, "support_tweets": scan_tweets_csv}[name]
    return scan(spark, f"{source_dir.rstrip('/')}/{name}.csv")


def load_rules(spark: SparkSession, source_dir: str) -> KeywordRules:
    return KeywordRules.from_table(read_input(spark, source_dir, "keyword_rules"))


def sales_bronze_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded sales messages of the whole sales topic, without storing them."""
    return B.decode_sales(read_topic(spark, path=table_path(source_dir, "sales_topic")))


def tweets_bronze_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded support messages of the whole tweets topic, without storing them."""
    return B.decode_tweets(read_topic(spark, path=table_path(source_dir, "tweets_topic")))


def silver_sales_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales as a plan over the sales topic (no intermediate tables)."""
    return S.silver_sales(sales_bronze_frame(spark, source_dir))


def silver_tweets_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver tweets as a plan over the tweets topic (no intermediate tables)."""
    return S.silver_tweets(tweets_bronze_frame(spark, source_dir), load_rules(spark, source_dir))


def run_timestamp() -> str:
    """One ISO timestamp text (UTC) shared by every row a run writes."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
