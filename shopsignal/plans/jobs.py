"""The batch jobs: load bronze, build silver, refresh gold.

Each job reads its inputs by path, writes full overwrites, and reads stored
tables back rather than re-running upstream plans, so each silver plan runs
exactly once per refresh.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import gold as G
from shopsignal.operators import reports as P
from shopsignal.operators import silver as S
from shopsignal.plans.inputs import run_timestamp
from shopsignal.rules import KeywordRules
from shopsignal.schemas import (
    SALES_MESSAGE_SCHEMA,
    SILVER_SALES_COLUMNS,
    SILVER_TWEETS_COLUMNS,
    TWEET_MESSAGE_SCHEMA,
)
from shopsignal.sources.tables import DEFAULT_FORMAT, read_table, write_merged_schema, write_partitioned, write_table
from shopsignal.sources.topics import read_topic

log = logging.getLogger("shopsignal")

SALES_PARTITIONS = ["order_year", "order_month"]
GOLD_TABLES = ["product_complaints", "regional_analysis", "sales_vs_complaints", "tweets_detail"]
_LINEAGE_KEPT = ["kafka_timestamp", "source_partition", "source_offset"]


@dataclass(frozen=True)
class TopicSource:
    """Where a topic lives: a broker and topic name, or a folder of envelope files."""

    path: str | None = None
    servers: str | None = None
    topic: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, path=self.path, servers=self.servers, topic=self.topic)


def load_bronze(
    spark: SparkSession,
    kind: str,
    source: TopicSource,
    bronze_path: str,
    fmt: str = DEFAULT_FORMAT,
    load_time: str | None = None,
) -> dict:
    """Decode a whole topic into the bronze table at ``bronze_path``.

    Replaces all rows and keeps columns of the old schema as NULL. Returns the
    number of records written and of decodable payloads, counted during the write.
    """
    schema = SALES_MESSAGE_SCHEMA if kind == "sales" else TWEET_MESSAGE_SCHEMA
    decoded = B.decode_sales(source.read(spark)) if kind == "sales" else B.decode_tweets(source.read(spark))
    stamped = decoded.withColumn("bronze_load_date", F.lit(load_time or run_timestamp()).cast("timestamp"))
    observation = Observation(f"bronze_{kind}")
    observed = stamped.observe(
        observation,
        F.count(F.lit(1)).alias("records"),
        F.count_if(B.decoded_flag(schema)).alias("decoded"),
    )
    write_merged_schema(spark, observed, bronze_path, fmt)
    counts = dict(observation.get)
    log.info("bronze %s: %s records written to %s", kind, counts.get("records"), bronze_path)
    return counts


def read_bronze(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return read_table(spark, path, fmt)


def build_silver_sales(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    fmt: str = DEFAULT_FORMAT,
    processed_at: str | None = None,
    tie_break: str = "broker",
) -> str:
    """Clean stored bronze sales into the silver table, partitioned by order year and month."""
    silver = S.silver_sales(read_bronze(spark, bronze_path, fmt), tie_break)
    stored = silver.select(*SILVER_SALES_COLUMNS, *_LINEAGE_KEPT).withColumn(
        "silver_processed_date", F.lit(processed_at or run_timestamp()).cast("timestamp")
    )
    return write_partitioned(stored, silver_path, SALES_PARTITIONS, fmt)


def read_silver_sales(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    df = read_table(spark, path, fmt)
    return df.withColumns({c: F.col(c).cast("int") for c in SALES_PARTITIONS})


def build_silver_tweets(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    rules: KeywordRules,
    fmt: str = DEFAULT_FORMAT,
    processed_at: str | None = None,
    tie_break: str = "broker",
) -> str:
    """Clean and label stored bronze tweets into the silver table."""
    silver = S.silver_tweets(read_bronze(spark, bronze_path, fmt), rules, tie_break)
    stored = silver.select(*SILVER_TWEETS_COLUMNS, *_LINEAGE_KEPT).withColumn(
        "silver_processed_date", F.lit(processed_at or run_timestamp()).cast("timestamp")
    )
    return write_table(stored, silver_path, fmt)


def run_together(tasks: dict) -> dict:
    """Run independent Spark jobs from a few driver threads; results by name.

    Each job still plans and shuffles on its own; the threads only let the
    scheduler overlap jobs that do not depend on each other. The first failure
    is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def build_gold(
    spark: SparkSession, silver_sales_path: str, silver_tweets_path: str, gold_root: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, str]:
    """Write the four gold tables from the stored silver tables (independent jobs, run together)."""
    sales = read_silver_sales(spark, silver_sales_path, fmt)
    tweets = read_table(spark, silver_tweets_path, fmt)
    # The (product, complaint, author) grain feeds three gold tables; computing it
    # once and cutting its lineage saves two scans and shuffles of silver tweets.
    grain = G.complaint_grain(tweets).checkpoint(eager=True)
    # Likewise the (region, category, customer) grain feeds both sales aggregates,
    # so gold scans the largest table, silver sales, once.
    sales_side = G.sales_grain(sales).checkpoint(eager=True)
    tables = {
        "product_complaints": G.ranked_product_complaints(G.product_complaints_from_grain(grain)),
        "regional_analysis": G.regional_analysis(sales, tweets, grain, sales_side),
        "sales_vs_complaints": G.sales_vs_complaints(sales, tweets, grain, sales_side),
        "tweets_detail": G.tweets_detail(tweets),
    }
    return run_together(
        {name: (lambda df=df, name=name: write_table(df, f"{gold_root}/{name}", fmt)) for name, df in tables.items()}
    )


@dataclass(frozen=True)
class RefreshLayout:
    """Folder layout of one lakehouse: bronze, silver and gold under one root."""

    root: str

    def bronze(self, kind: str) -> str:
        return f"{self.root}/bronze/{kind}"

    def silver(self, kind: str) -> str:
        return f"{self.root}/silver/{kind}"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def dashboard(self) -> str:
        return f"{self.root}/dashboard"


def refresh_gold(
    spark: SparkSession,
    layout: RefreshLayout,
    rules: KeywordRules,
    fmt: str = DEFAULT_FORMAT,
    processed_at: str | None = None,
    preview_rows: int = 10,
    tie_break: str = "broker",
) -> DataFrame:
    """Rebuild both silver tables from bronze and all four gold tables; return the main one.

    Prints a preview of the main gold table. Any failure is logged and re-raised,
    so the run fails as a whole.
    """
    stamp = processed_at or run_timestamp()
    try:
        run_together(
            {
                "sales": lambda: build_silver_sales(
                    spark, layout.bronze("sales"), layout.silver("sales"), fmt, stamp, tie_break
                ),
                "tweets": lambda: build_silver_tweets(
                    spark, layout.bronze("tweets"), layout.silver("tweets"), rules, fmt, stamp, tie_break
                ),
            }
        )
        paths = build_gold(spark, layout.silver("sales"), layout.silver("tweets"), layout.gold, fmt)
        main = read_table(spark, paths["sales_vs_complaints"], fmt)
        P.preview(main, "category", preview_rows).show(preview_rows, truncate=False)
        return main
    except Exception:
        log.exception("gold refresh failed for %s", layout.root)
        raise


def refresh_dashboard(spark: SparkSession, layout: RefreshLayout, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Compute the dashboard numbers from the stored gold tables alone, and store them."""
    tables = [read_table(spark, f"{layout.gold}/{name}", fmt) for name in ("sales_vs_complaints", "product_complaints", "regional_analysis")]
    return read_table(spark, write_table(P.dashboard_numbers(*tables), layout.dashboard, fmt), fmt)


def load_both_bronze(
    spark: SparkSession,
    layout: RefreshLayout,
    sales: TopicSource,
    tweets: TopicSource,
    fmt: str = DEFAULT_FORMAT,
    load_time: str | None = None,
) -> dict[str, dict]:
    stamp = load_time or run_timestamp()
    return run_together(
        {
            "sales": lambda: load_bronze(spark, "sales", sales, layout.bronze("sales"), fmt, stamp),
            "tweets": lambda: load_bronze(spark, "tweets", tweets, layout.bronze("tweets"), fmt, stamp),
        }
    )
