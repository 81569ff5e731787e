"""Sales analytics over silver sales lines: rankings, customers, trends, cubes and baskets.

All of these are aggregations that Spark combines map-side before shuffling, so a
customer or product holding a large share of the lines costs one partial row per
task. Rankings use ``row_number`` filters, which Spark turns into per-task group
limits before the shuffle, or a global top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.numbers import safe_ratio

CATEGORY_COLUMNS = {"Furniture": "furniture", "Office Supplies": "office_supplies", "Technology": "technology"}


def ranked_within(df: DataFrame, partition: list[str], order: list[Column], top: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..top within each partition (ties broken by ``order``)."""
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= top)


def ranked_global(df: DataFrame, order: list[Column], top: int, rank_col: str = "rank") -> DataFrame:
    """The first ``top`` rows overall, numbered from 1.

    The limit runs as a per-task top-k followed by one merge of at most
    ``top`` rows per task, so only ``top`` rows are ever numbered together.
    """
    head = df.orderBy(*order).limit(top)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_products_per_category(silver: DataFrame, top: int = 10) -> DataFrame:
    per_product = (
        silver.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
    )
    ranked = ranked_within(per_product, ["category"], [F.col("total_sales").desc(), F.col("product_id").asc()], top)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "total_sales", "lines")


def top_customers_by_profit(silver: DataFrame, top: int = 20) -> DataFrame:
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("profit").alias("total_profit"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("order_id").alias("orders"),
        )
        .where(F.col("total_profit").isNotNull())
    )
    ranked = ranked_global(per_customer, [F.col("total_profit").desc(), F.col("customer_id").asc()], top)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "total_profit", "total_sales", "orders")


def customer_rfm(silver: DataFrame) -> DataFrame:
    """Recency (days before the latest order date of all lines), frequency and monetary value."""
    latest = silver.agg(F.max("order_date")).scalar()
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("sales").alias("monetary"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return per_customer.select(
        "customer_id",
        "last_order_date",
        F.datediff(latest, F.col("last_order_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        "lines",
    )


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort ordering again N months later.

    Each customer's set of order months is bounded by the calendar span, so it
    is gathered per customer (combined map-side) and expanded once.
    """
    months = (
        silver.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
        .select("customer_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    active = months.select(
        "customer_id",
        "cohort_month",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since"),
    )
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "left").select(
        "cohort_month", "months_since", "customers", "cohort_size"
    )


def loss_making_products(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
        .where(F.col("total_profit") < 0)
    )


def basket_pairs(silver: DataFrame) -> DataFrame:
    """Orders holding each unordered pair of sub-categories, with support.

    Baskets are sets over the sub-category vocabulary, so each is bounded by the
    vocabulary whatever the order's size. Identical baskets are counted first
    and pairs are generated once per distinct basket, weighted by its count.
    """
    lines = silver.where(F.col("order_id").isNotNull() & F.col("sub_category").isNotNull())
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("sub_category")).alias("basket"))
    weighted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("weight"))
    pair_arrays = F.expr(
        "flatten(transform(sequence(0, size(basket) - 1), i -> "
        "transform(slice(basket, i + 2, size(basket)), y -> named_struct('item_a', basket[i], 'item_b', y))))"
    )
    pairs = (
        weighted.where(F.size("basket") >= 2)
        .select(F.explode(pair_arrays).alias("p"), "weight")
        .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
        .agg(F.sum("weight").alias("orders"))
    )
    items = weighted.select(F.explode("basket").alias("item"), "weight").groupBy("item").agg(
        F.sum("weight").alias("orders_item")
    )
    total_orders = lines.agg(F.count_distinct("order_id")).scalar()
    a = items.select(F.col("item").alias("item_a"), F.col("orders_item").alias("orders_a"))
    b = items.select(F.col("item").alias("item_b"), F.col("orders_item").alias("orders_b"))
    return (
        pairs.join(a, "item_a", "left")
        .join(b, "item_b", "left")
        .select(
            "item_a",
            "item_b",
            F.col("orders").cast("bigint").alias("orders"),
            safe_ratio(F.col("orders"), total_orders).alias("support"),
            F.col("orders_a").cast("bigint").alias("orders_a"),
            F.col("orders_b").cast("bigint").alias("orders_b"),
        )
    )


def order_totals(silver: DataFrame) -> DataFrame:
    per_order = (
        silver.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("ship_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
            F.max("discount").alias("max_discount"),
        )
    )
    return per_order.withColumn("ship_lag_days", F.datediff("ship_date", "order_date").cast("int"))


def _most_frequent(attr: str) -> Column:
    """The most frequent value of ``attr`` in (attr, value, cnt) rows; ties to the smallest value."""
    best = F.min(F.when(F.col("attr") == attr, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))))
    return best.getField("value")


def customer_profile(raw_lines: DataFrame) -> DataFrame:
    """One display name, segment and region per customer from the raw export.

    Values are counted per (customer, attribute, value) first, so the per-customer
    step sees one row per distinct value, never the customer's raw lines.
    """
    stacked = raw_lines.select(
        "customer_id",
        F.inline(
            F.array(
                F.struct(F.lit("name").alias("attr"), F.trim("customer_name").alias("value")),
                F.struct(F.lit("raw_name").alias("attr"), F.col("customer_name").alias("value")),
                F.struct(F.lit("segment").alias("attr"), F.col("segment").alias("value")),
                F.struct(F.lit("region").alias("attr"), F.col("region").alias("value")),
                F.struct(F.lit("line").alias("attr"), F.lit("").alias("value")),
            )
        ),
    ).where(F.col("value").isNotNull())
    counted = stacked.groupBy("customer_id", "attr", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.groupBy("customer_id").agg(
        _most_frequent("name").alias("display_name"),
        F.count_if(F.col("attr") == "raw_name").alias("name_variants"),
        _most_frequent("segment").alias("segment"),
        _most_frequent("region").alias("region"),
        F.coalesce(F.sum(F.when(F.col("attr") == "line", F.col("cnt"))), F.lit(0)).cast("bigint").alias("lines"),
    )


def sales_by_state(silver: DataFrame) -> DataFrame:
    return silver.groupBy("region", "state", "city").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(F.col("is_profitable").cast("double")).alias("profitable_share"),
    )


def monthly_category_sales(silver: DataFrame) -> DataFrame:
    return silver.groupBy("order_year", "order_month", "category").agg(
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_yoy_growth(silver: DataFrame) -> DataFrame:
    """Sales per (category, month) of the latest year against the year before."""
    dated = silver.where(F.col("order_year").isNotNull())
    latest = dated.agg(F.max("order_year")).scalar()
    window = dated.where(F.col("order_year") >= latest - 1)
    per_month = window.groupBy("category", "order_month").agg(
        F.coalesce(F.sum(F.when(F.col("order_year") == latest - 1, F.col("sales"))), F.lit(0.0)).alias("prev_sales"),
        F.coalesce(F.sum(F.when(F.col("order_year") == latest, F.col("sales"))), F.lit(0.0)).alias("curr_sales"),
    )
    return per_month.select(
        "category",
        F.col("order_month").cast("int").alias("order_month"),
        latest.cast("int").alias("year"),
        "prev_sales",
        "curr_sales",
        F.when(F.col("prev_sales") != 0, (F.col("curr_sales") - F.col("prev_sales")) / F.col("prev_sales") * 100).alias(
            "growth_pct"
        ),
    )


def daily_category_sales(silver: DataFrame) -> DataFrame:
    """Daily sales with a year-to-date running total and a seven-calendar-day trailing mean.

    Windows run over the daily totals (one row per category and day), never over lines.
    """
    daily = (
        silver.where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", "order_date")
        .agg(F.sum("sales").alias("day_sales"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    ytd = Window.partitionBy("category", F.year("order_date")).orderBy("_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last7 = Window.partitionBy("category").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "category",
        "order_date",
        "day_sales",
        F.sum("day_sales").over(ytd).alias("ytd_sales"),
        (F.sum("day_sales").over(last7) / 7).alias("avg_7d"),
    )


def sales_pivot_region_category(silver: DataFrame) -> DataFrame:
    known = list(CATEGORY_COLUMNS)
    sums = [
        F.coalesce(F.sum(F.when(F.col("category") == label, F.col("sales"))), F.lit(0.0)).alias(name)
        for label, name in CATEGORY_COLUMNS.items()
    ]
    other = F.coalesce(
        F.sum(F.when(F.col("category").isNull() | ~F.col("category").isin(*known), F.col("sales"))), F.lit(0.0)
    ).alias("other")
    wide = silver.groupBy("region").agg(*sums, other)
    return wide.withColumn("total", F.col("furniture") + F.col("office_supplies") + F.col("technology") + F.col("other"))


def sales_cube(silver: DataFrame) -> DataFrame:
    cube = silver.cube("region", "category", "segment").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("lines"),
    )
    return cube.select("grouping_id", "region", "category", "segment", "total_sales", "total_profit", "lines")


def discount_profit_bands(silver: DataFrame) -> DataFrame:
    bands = silver.groupBy("category", "discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    return bands.withColumn("loss_share", safe_ratio(F.col("loss_lines"), F.col("lines")))


def shipping_lag_by_mode(silver: DataFrame) -> DataFrame:
    lag = F.datediff("ship_date", "order_date")
    return silver.withColumn("_lag", lag).groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_lag").alias("dated_lines"),
        F.avg("_lag").alias("avg_lag"),
        F.min("_lag").cast("int").alias("min_lag"),
        F.max("_lag").cast("int").alias("max_lag"),
        F.count_if(F.col("_lag") < 0).alias("negative_lag_lines"),
    )


def order_line_duplicates(raw_lines: DataFrame, columns: list[str]) -> DataFrame:
    """(order_id, product_id) pairs on several raw lines: exact copies versus distinct lines."""
    # Whole lines are told apart by a SHA-256 digest, so tasks hold a few short values a line.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("digest")
    lines = raw_lines.select("order_id", "product_id", "row_id", digest)
    distinct = lines.groupBy("order_id", "product_id", "row_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_row_id = distinct.groupBy("order_id", "product_id", "row_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("lines"))
    per_pair = per_row_id.groupBy("order_id", "product_id").agg(
        F.sum("n").alias("rows"), F.sum("lines").alias("distinct_rows"), F.count("row_id").alias("distinct_row_ids")
    )
    return per_pair.where(F.col("rows") > 1).withColumn("exact_copies", F.col("rows") - F.col("distinct_rows"))
