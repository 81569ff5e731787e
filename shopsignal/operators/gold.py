"""Silver to gold: complaint and sales aggregates and the two comparison joins.

Aggregation happens before joining (joining raw rows would multiply them). The
complaint side of each join is keyed by rule labels, so its size is bounded by
the rule set rather than by the data and it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions.numbers import safe_ratio
from shopsignal.functions.text import estimated_region

NO_COMPLAINTS = "No Complaints"


def known_products(silver_tweets: DataFrame) -> DataFrame:
    return silver_tweets.where(F.col("product_category") != R.NO_PRODUCT_MATCH)


def complaint_grain(silver_tweets: DataFrame) -> DataFrame:
    """Messages per (product, complaint, author), with their negative count.

    All complaint aggregates of gold derive from this grain: its rows are distinct
    per author, so distinct authors become plain counts, and it is far smaller
    than the messages, so a refresh computes it once and reuses it.
    """
    return silver_tweets.groupBy("product_category", "complaint_category", "author_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("sentiment") == R.NEGATIVE).alias("negative"),
    )


def product_complaints_from_grain(grain: DataFrame) -> DataFrame:
    return (
        known_products(grain)
        .groupBy("product_category", "complaint_category")
        .agg(
            F.sum("messages").cast("bigint").alias("total_complaints"),
            F.count("author_id").alias("unique_customers"),
        )
    )


def product_complaints(silver_tweets: DataFrame) -> DataFrame:
    """Per (product, complaint) of known products: messages and distinct authors."""
    return (
        known_products(silver_tweets)
        .groupBy("product_category", "complaint_category")
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_distinct("author_id").alias("unique_customers"),
        )
    )


def ranked_product_complaints(product_complaints_df: DataFrame) -> DataFrame:
    """Product ascending, then most complaints first; complaint label breaks ties."""
    return product_complaints_df.orderBy(
        F.col("product_category").asc(), F.col("total_complaints").desc(), F.col("complaint_category").asc()
    )


def sales_grain(silver_sales: DataFrame) -> DataFrame:
    """Sums and counts per (region, category, customer), from which both sales aggregates derive.

    Means are carried as sum and count of non-NULL values so they recombine
    exactly; rows are distinct per customer, so distinct customers stay exact.
    """
    return silver_sales.groupBy("region", "category", "customer_id").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
        F.sum("discount").alias("discount_sum"),
        F.count("discount").alias("discount_n"),
    )


def _mean(total: str, count: str):
    return F.when(F.sum(count) > 0, F.sum(total) / F.sum(count))


def sales_by_region_from_grain(grain: DataFrame) -> DataFrame:
    return grain.groupBy("region", "category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("lines").cast("bigint").alias("total_orders"),
        _mean("margin_sum", "margin_n").alias("avg_profit_margin"),
    )


def sales_by_region(silver_sales: DataFrame) -> DataFrame:
    return silver_sales.groupBy("region", "category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    )


def complaints_by_region_from_grain(grain: DataFrame) -> DataFrame:
    return (
        grain.withColumn("estimated_region", estimated_region(F.col("product_category")))
        .groupBy("estimated_region", "product_category", "complaint_category")
        .agg(
            F.sum("messages").cast("bigint").alias("total_complaints"),
            F.count("author_id").alias("unique_complainers"),
        )
    )


def complaints_by_region(silver_tweets: DataFrame) -> DataFrame:
    """All messages, Unknown products included, placed in a region by their product label."""
    return (
        silver_tweets.withColumn("estimated_region", estimated_region(F.col("product_category")))
        .groupBy("estimated_region", "product_category", "complaint_category")
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_distinct("author_id").alias("unique_complainers"),
        )
    )


def regional_analysis(
    silver_sales: DataFrame,
    silver_tweets: DataFrame,
    grain: DataFrame | None = None,
    sales_side: DataFrame | None = None,
) -> DataFrame:
    """Sales per (region, category) next to each matching complaint category.

    A sales group with several complaint categories repeats its measures once per
    category; one without any appears once as No Complaints with zero counts.
    ``grain`` and ``sales_side`` pass precomputed grains shared with other tables.
    """
    sales = (sales_by_region(silver_sales) if sales_side is None else sales_by_region_from_grain(sales_side)).alias("s")
    complaints = (
        complaints_by_region(silver_tweets) if grain is None else complaints_by_region_from_grain(grain)
    ).alias("c")
    joined = sales.join(
        F.broadcast(complaints),
        (F.col("s.region") == F.col("c.estimated_region")) & (F.col("s.category") == F.col("c.product_category")),
        "left",
    )
    return joined.select(
        F.col("s.region").alias("region"),
        F.col("s.category").alias("category"),
        "total_sales",
        "total_profit",
        "total_orders",
        "avg_profit_margin",
        F.coalesce(F.col("c.complaint_category"), F.lit(NO_COMPLAINTS)).alias("complaint_category"),
        F.coalesce(F.col("c.total_complaints"), F.lit(0)).cast("bigint").alias("total_complaints"),
        F.coalesce(F.col("c.unique_complainers"), F.lit(0)).cast("bigint").alias("unique_complainers"),
    )


def sales_summary_from_grain(grain: DataFrame) -> DataFrame:
    return grain.groupBy("category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("lines").cast("bigint").alias("order_count"),
        _mean("discount_sum", "discount_n").alias("avg_discount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def sales_summary(silver_sales: DataFrame) -> DataFrame:
    return silver_sales.groupBy("category").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("discount").alias("avg_discount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def complaints_summary_from_grain(grain: DataFrame) -> DataFrame:
    return (
        known_products(grain)
        .groupBy("product_category")
        .agg(
            F.sum("messages").cast("bigint").alias("total_complaints"),
            F.count_distinct("author_id").alias("complaint_customers"),
            F.sum("negative").cast("bigint").alias("negative_complaints"),
            F.sum(F.when(F.col("complaint_category") == "Product Defect", F.col("messages")).otherwise(0))
            .cast("bigint")
            .alias("defect_complaints"),
        )
    )


def complaints_summary(silver_tweets: DataFrame) -> DataFrame:
    return (
        known_products(silver_tweets)
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_distinct("author_id").alias("complaint_customers"),
            F.count_if(F.col("sentiment") == R.NEGATIVE).alias("negative_complaints"),
            F.count_if(F.col("complaint_category") == "Product Defect").alias("defect_complaints"),
        )
    )


def sales_vs_complaints(
    silver_sales: DataFrame,
    silver_tweets: DataFrame,
    grain: DataFrame | None = None,
    sales_side: DataFrame | None = None,
) -> DataFrame:
    """The main gold table: one row per sales category with its complaint counts and rates.

    ``grain`` and ``sales_side`` pass precomputed grains shared with other tables.
    """
    sales = (sales_summary(silver_sales) if sales_side is None else sales_summary_from_grain(sales_side)).alias("s")
    complaints = (
        complaints_summary(silver_tweets) if grain is None else complaints_summary_from_grain(grain)
    ).alias("c")
    joined = sales.join(F.broadcast(complaints), F.col("s.category") == F.col("c.product_category"), "left")
    counts = ["total_complaints", "complaint_customers", "negative_complaints", "defect_complaints"]
    out = joined.select(
        F.col("s.category").alias("category"),
        "total_sales",
        "total_profit",
        "order_count",
        "avg_discount",
        "unique_customers",
        *[F.coalesce(F.col(f"c.{c}"), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumns(
        {
            "complaint_rate": F.coalesce(safe_ratio(F.col("total_complaints"), F.col("order_count")) * 100, F.lit(0.0)),
            "profit_per_order": safe_ratio(F.col("total_profit"), F.col("order_count")),
        }
    )


def tweets_detail(silver_tweets: DataFrame) -> DataFrame:
    return silver_tweets.select(
        "tweet_id", "text", "complaint_category", "product_category", "sentiment", "created_at"
    )
