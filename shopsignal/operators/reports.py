"""Serving reports over the gold tables: the catalog report, previews and dashboard data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions.numbers import safe_ratio


def category_sales_report(sales_vs_complaints: DataFrame) -> DataFrame:
    """Sales, complaints and complaint percentage per category, largest unrounded sales first."""
    return sales_vs_complaints.select(
        "category",
        F.round("total_sales", 2).alias("sales"),
        "total_complaints",
        F.round("complaint_rate", 2).alias("complaint_pct"),
        F.col("total_sales").alias("_order"),
    ).orderBy(F.col("_order").desc_nulls_last(), F.col("category").asc_nulls_first()).drop("_order")


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by ``key`` ascending, NULL first."""
    return df.orderBy(F.col(key).asc_nulls_first()).limit(n)


def kpi_totals(sales_vs_complaints: DataFrame) -> DataFrame:
    """Grand totals of sales and complaints, as numbers and as display text."""
    totals = sales_vs_complaints.agg(
        F.coalesce(F.sum("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("total_complaints"), F.lit(0)).cast("bigint").alias("total_complaints"),
    )
    return totals.withColumns(
        {
            "sales_text": F.concat(F.lit("$"), F.format_number(F.col("total_sales"), 0)),
            "complaints_text": F.format_number(F.col("total_complaints"), 0),
        }
    )


def category_series(sales_vs_complaints: DataFrame) -> DataFrame:
    """Long-form chart data: a Sales and a Complaints value per category."""
    wide = sales_vs_complaints.select(
        "category",
        F.col("total_sales").cast("double").alias("Sales"),
        F.col("total_complaints").cast("double").alias("Complaints"),
    )
    return wide.unpivot("category", ["Sales", "Complaints"], "series", "value")


def _snake(label: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")


def complaint_heatmap(product_complaints: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Product by complaint matrix of the mean complaint count per cell, gaps 0.

    The complaint labels are pinned, so the columns exist even when a label never occurs.
    """
    labels = labels or R.COMPLAINT_LABELS
    wide = (
        product_complaints.groupBy("product_category")
        .pivot("complaint_category", labels)
        .agg(F.avg("total_complaints"))
    )
    return wide.select(
        "product_category",
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0.0)).alias(_snake(label)) for label in labels],
    )


def region_rollup(regional_analysis: DataFrame) -> DataFrame:
    """Region and region-by-category nodes for the hierarchy chart; no grand total.

    ``total_sales`` sums the joined rows, so a sales group repeated once per
    complaint category counts repeatedly, as the chart does; ``sales_once``
    counts each (region, category) once; ``color`` is the sales-weighted mean of
    complaint counts.
    """
    pairs = regional_analysis.groupBy("region", "category").agg(
        F.sum("total_sales").alias("total_sales"),
        F.max("total_sales").alias("sales_once"),
        F.sum(F.col("total_complaints") * F.col("total_sales")).alias("weighted"),
    )
    rolled = pairs.rollup("region", "category").agg(
        F.grouping_id().alias("_gid"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("sales_once").alias("sales_once"),
        F.sum("weighted").alias("weighted"),
    )
    return rolled.where(F.col("_gid") < 3).select(
        F.when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("category")).alias("level"),
        "region",
        "category",
        "total_sales",
        "sales_once",
        F.when(F.col("total_sales") != 0, safe_ratio(F.col("weighted"), F.col("total_sales"))).alias("color"),
    )


def dashboard_numbers(sales_vs_complaints: DataFrame, product_complaints: DataFrame, regional_analysis: DataFrame) -> DataFrame:
    """Every number of the dashboard as a row: ``panel``, ``item``, ``subitem``, ``series``, ``value``."""
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, panel: str, item, subitem, values: dict) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(name).alias("series"), F.col(c).cast("double").alias("value")) for name, c in values.items()])
        return df.select(F.lit(panel).alias("panel"), item.alias("item"), subitem.alias("subitem"), F.inline(pairs))

    kpi = rows(kpi_totals(sales_vs_complaints), "kpi", none, none, {"Total Sales": "total_sales", "Total Complaints": "total_complaints"})
    series = rows(sales_vs_complaints, "sales_vs_complaints", F.col("category"), none, {"Sales": "total_sales", "Complaints": "total_complaints"})
    heatmap = rows(complaint_heatmap(product_complaints), "heatmap", F.col("product_category"), none, {label: _snake(label) for label in R.COMPLAINT_LABELS})
    nodes = region_rollup(regional_analysis)
    values = {"Sales": "total_sales", "Complaints": "color"}
    regions = rows(nodes.where("level = 'region'"), "region", F.col("region"), none, values)
    pairs = rows(nodes.where("level = 'category'"), "region_category", F.col("region"), F.col("category"), values)
    return kpi.union(series).union(heatmap).union(regions).union(pairs)
