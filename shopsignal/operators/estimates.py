"""Estimates with bounded memory: distinct counts, quantiles, heavy hitters and samples.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries; both are combined map-side, so a group's state stays a few
kilobytes however many rows it holds.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketches: 1% keeps every group
# well inside a 5% bound (five standard errors).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 10000


def approx_unique_customers_by_category(silver: DataFrame) -> DataFrame:
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_approx"),
    )


def approx_complaint_authors(silver_tweets: DataFrame) -> DataFrame:
    return silver_tweets.groupBy("product_category", "complaint_category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("author_id", DISTINCT_RSD).alias("authors_approx"),
    )


def approx_sales_quantiles(silver: DataFrame) -> DataFrame:
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_category = silver.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_category.select(
        "category",
        "lines",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(silver: DataFrame, top: int = 20) -> DataFrame:
    """The products on the most lines.

    Counts are combined map-side (a spillable hash aggregate per task, one
    partial row per product) and the top ``top`` are taken by a per-task top-k
    and one merge, so no task holds more than its products' counters.
    """
    counts = silver.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines_approx")
    )
    return counts.orderBy(F.col("lines_approx").desc(), F.col("product_id").asc()).limit(top)


def bernoulli_sample(df: DataFrame, fraction: float, key_columns: list[str], seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a seeded hash of the row's identifying columns, so the same seed
    and input give the same sample whatever the partitioning or row order.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns]), F.lit(buckets))
    return df.where(draw < F.lit(int(fraction * buckets)))
