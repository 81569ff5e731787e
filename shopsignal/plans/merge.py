"""Merging a later batch of messages into existing silver tables instead of rebuilding them.

With Delta Lake this is a ``MERGE INTO``; on plain Parquet the merge rewrites
only what it must. For silver sales that is the order-month partitions holding
either a new line or an old line of a key the batch touches: those partitions
are merged into a staging folder, then swapped in with a dynamic partition
overwrite, leaving every other partition untouched. Silver tweets is not
partitioned, so its merge rewrites the table through a staging folder. Because
the winner per key is chosen by the same order as the batch job, merging a
batch twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import silver as S
from shopsignal.plans.inputs import run_timestamp
from shopsignal.plans.jobs import SALES_PARTITIONS, read_silver_sales
from shopsignal.rules import KeywordRules
from shopsignal.schemas import SILVER_SALES_COLUMNS, SILVER_TWEETS_COLUMNS
from shopsignal.sources.tables import DEFAULT_FORMAT, read_table, write_partitioned, write_table

_LINEAGE = ["kafka_timestamp", "source_partition", "source_offset"]


def _null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def merge_silver_sales(
    spark: SparkSession,
    silver_path: str,
    batch_envelopes: DataFrame,
    staging_path: str,
    fmt: str = DEFAULT_FORMAT,
    processed_at: str | None = None,
) -> str:
    """Merge a batch of sales messages into the partitioned silver sales table at ``silver_path``."""
    stamp = F.lit(processed_at or run_timestamp()).cast("timestamp")
    fresh = S.silver_sales(B.decode_sales(batch_envelopes)).select(*SILVER_SALES_COLUMNS, *_LINEAGE)
    fresh = fresh.withColumn("silver_processed_date", stamp)
    existing = read_silver_sales(spark, silver_path, fmt)
    keys = fresh.select(*S.SALES_KEYS).distinct()
    touched_old = existing.join(keys, _null_safe_match(existing, keys, S.SALES_KEYS), "left_semi")
    affected = touched_old.select(*SALES_PARTITIONS).unionByName(fresh.select(*SALES_PARTITIONS)).distinct()
    rewrite = existing.join(affected, _null_safe_match(existing, affected, SALES_PARTITIONS), "left_semi")
    merged = S.keep_first(
        rewrite.unionByName(fresh.select(*rewrite.columns)), S.SALES_KEYS, S.sales_order()
    )
    write_partitioned(merged, staging_path, SALES_PARTITIONS, fmt)
    staged = read_silver_sales(spark, staging_path, fmt).select(*existing.columns)
    left = staged.select(*SALES_PARTITIONS).distinct()
    if not affected.join(left, _null_safe_match(affected, left, SALES_PARTITIONS), "left_anti").isEmpty():
        # A month lost its last row to another one. Writing month by month would leave
        # its old rows in place, so the whole table is written anew.
        others = existing.join(affected, _null_safe_match(existing, affected, SALES_PARTITIONS), "left_anti")
        write_partitioned(others.unionByName(staged), f"{staging_path}-whole", SALES_PARTITIONS, fmt)
        whole = read_silver_sales(spark, f"{staging_path}-whole", fmt).select(*existing.columns)
        return write_partitioned(whole, silver_path, SALES_PARTITIONS, fmt)
    (
        staged.hint("rebalance", *SALES_PARTITIONS)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*SALES_PARTITIONS)
        .save(silver_path)
    )
    return silver_path


def merge_silver_tweets(
    spark: SparkSession,
    silver_path: str,
    batch_envelopes: DataFrame,
    rules: KeywordRules,
    staging_path: str,
    fmt: str = DEFAULT_FORMAT,
    processed_at: str | None = None,
) -> str:
    """Merge a batch of support messages into the silver tweets table at ``silver_path``."""
    stamp = F.lit(processed_at or run_timestamp()).cast("timestamp")
    fresh = S.silver_tweets(B.decode_tweets(batch_envelopes), rules).select(*SILVER_TWEETS_COLUMNS, *_LINEAGE)
    fresh = fresh.withColumn("silver_processed_date", stamp)
    existing = read_table(spark, silver_path, fmt)
    merged = S.keep_first(existing.unionByName(fresh.select(*existing.columns)), ["tweet_id"], S.broker_order())
    write_table(merged, staging_path, fmt)
    write_table(read_table(spark, staging_path, fmt), silver_path, fmt)
    return silver_path
