"""Named sales queries: each reads the sales topic (or the raw export) of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators import sales_analytics as A
from shopsignal.plans.inputs import read_input, silver_sales_frame
from shopsignal.schemas import SALES_EXPORT_COLUMNS


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling products of each category."""
    return A.top_products_per_category(silver_sales_frame(spark, source_dir))


def top_customers_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most profitable customers, with sales and distinct orders."""
    return A.top_customers_by_profit(silver_sales_frame(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return A.customer_rfm(silver_sales_frame(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-order-month cohorts and how many of each order again in later months."""
    return A.cohort_retention(silver_sales_frame(spark, source_dir))


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product whose total profit is negative."""
    return A.loss_making_products(silver_sales_frame(spark, source_dir))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-category pairs bought in the same order, with counts and support."""
    return A.basket_pairs(silver_sales_frame(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per order."""
    return A.order_totals(silver_sales_frame(spark, source_dir))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer dimension from the raw sales export."""
    return A.customer_profile(read_input(spark, source_dir, "order_lines"))


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and customers per region, state and city."""
    return A.sales_by_state(silver_sales_frame(spark, source_dir))


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, profit, lines, orders and customers per category."""
    return A.monthly_category_sales(silver_sales_frame(spark, source_dir))


def sales_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest year's monthly sales per category against the year before."""
    return A.sales_yoy_growth(silver_sales_frame(spark, source_dir))


def daily_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily category sales with year-to-date totals and a seven-day trailing mean."""
    return A.daily_category_sales(silver_sales_frame(spark, source_dir))


def sales_pivot_region_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by region with one column per product category."""
    return A.sales_pivot_region_category(silver_sales_frame(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at every combination of region, category and segment."""
    return A.sales_cube(silver_sales_frame(spark, source_dir))


def discount_profit_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and loss-making share per category and discount level."""
    return A.discount_profit_bands(silver_sales_frame(spark, source_dir))


def shipping_lag_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode."""
    return A.shipping_lag_by_mode(silver_sales_frame(spark, source_dir))


def order_line_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines sharing an order and product: exact copies versus distinct lines."""
    return A.order_line_duplicates(read_input(spark, source_dir, "order_lines"), SALES_EXPORT_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw sales export, used to test the queries above.

REPEATED_ORDER_PRODUCT_LINES_SQL = r"""
WITH pairs AS (
    SELECT order_id, product_id, count(*) AS "rows", count(DISTINCT row_id) AS distinct_row_ids
    FROM order_lines GROUP BY order_id, product_id HAVING count(*) > 1
), whole AS (
    SELECT order_id, product_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id, product_id
)
SELECT p.order_id, p.product_id, p."rows", w.distinct_rows, p.distinct_row_ids, p."rows" - w.distinct_rows AS exact_copies
FROM pairs p JOIN whole w
  ON p.order_id IS NOT DISTINCT FROM w.order_id AND p.product_id IS NOT DISTINCT FROM w.product_id
"""

CUSTOMER_DIMENSION_SQL = r"""
WITH stacked AS (
    SELECT customer_id, 'name' AS attr, trim(customer_name, ' ') AS value FROM order_lines WHERE customer_name IS NOT NULL
    UNION ALL SELECT customer_id, 'segment', segment FROM order_lines WHERE segment IS NOT NULL
    UNION ALL SELECT customer_id, 'region', region FROM order_lines WHERE region IS NOT NULL
), counted AS (
    SELECT customer_id, attr, value, count(*) AS n FROM stacked GROUP BY ALL
), best AS (
    SELECT customer_id, attr, value,
           row_number() OVER (PARTITION BY customer_id, attr ORDER BY n DESC, value ASC) AS rk
    FROM counted
), lines AS (
    SELECT customer_id, count(*) AS "lines", count(DISTINCT customer_name) AS name_variants
    FROM order_lines GROUP BY customer_id
)
SELECT l.customer_id,
       max(CASE WHEN b.attr = 'name' THEN b.value END) AS display_name,
       l.name_variants,
       max(CASE WHEN b.attr = 'segment' THEN b.value END) AS segment,
       max(CASE WHEN b.attr = 'region' THEN b.value END) AS region,
       l."lines"
FROM lines l LEFT JOIN best b ON b.customer_id = l.customer_id AND b.rk = 1
GROUP BY l.customer_id, l.name_variants, l."lines"
"""
