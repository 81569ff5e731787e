"""Sales and complaints of the same customers, told by the register of message authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.dates import utc_date

#: Days before and after a first complaint that are compared.
DAYS = 90


def complaint_rate_by_region(sales: DataFrame, tweets: DataFrame, register: DataFrame) -> DataFrame:
    """Order lines and complaints per region, messages placed where their author lives; NULL is a region.

    Messages are counted per author before they meet the register, so a busy author is one row.
    """
    none = F.lit(0).cast("bigint")
    lines = sales.groupBy("region").agg(F.count(F.lit(1)).alias("order_lines")).select("region", "order_lines", none.alias("complaints"), none.alias("complainers"))
    authors = tweets.groupBy("author_id").agg(F.count(F.lit(1)).alias("messages"))
    placed = authors.join(register.select("author_id", "region"), "author_id", "left").groupBy("region")
    complaints = placed.agg(F.sum("messages").alias("complaints"), F.count("author_id").alias("complainers"))
    both = lines.union(complaints.select("region", none, "complaints", "complainers"))
    totals = both.groupBy("region").agg(*[F.sum(c).alias(c) for c in ("order_lines", "complaints", "complainers")])
    return totals.withColumn("complaints_per_1000_lines", F.when(F.col("order_lines") > 0, F.col("complaints") / F.col("order_lines") * 1000))


def first_complaints(tweets: DataFrame, register: DataFrame) -> DataFrame:
    """Each registered customer's first message in broker order: ``customer_id``, ``complaint_category``, ``day``."""
    first = F.min(F.struct("kafka_timestamp", "source_partition", "source_offset", "complaint_category"))
    authors = tweets.groupBy("author_id").agg(first.alias("first"))
    known = authors.join(register.where("customer_id is not null").select("author_id", "customer_id"), "author_id")
    customers = known.groupBy("customer_id").agg(F.min("first").alias("first"))
    return customers.select("customer_id", "first.complaint_category", utc_date(F.col("first.kafka_timestamp")).alias("day"))


def sales_after_complaint(sales: DataFrame, tweets: DataFrame, register: DataFrame) -> DataFrame:
    """Purchases in the DAYS before and after customers' first complaints, per complaint category.

    Customers whose DAYS after the complaint aren't over by the latest order are left
    out. Sales are added up per customer and day first: a key account joins with one
    row a day, however many lines it has.
    """
    daily = sales.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales")).checkpoint()
    latest = daily.agg(F.max("order_date").alias("latest"))
    # One row, so this is no product of tables.
    seen = first_complaints(tweets, register).join(F.broadcast(latest), F.date_add("day", DAYS) <= F.col("latest"))
    bought = seen.join(daily.where("order_date is not null"), "customer_id", "left").withColumn("after", F.date_diff("order_date", "day"))
    before, after = F.col("after").between(-DAYS, -1), F.col("after").between(1, DAYS)
    per_customer = bought.groupBy("customer_id", "complaint_category").agg(
        *[F.coalesce(F.sum(F.when(span, F.col(c))), F.lit(0)).alias(f"{c}_{name}") for c in ("lines", "sales") for name, span in (("before", before), ("after", after))]
    )
    sums = [F.sum(c).alias(c) for c in ("lines_before", "lines_after", "sales_before", "sales_after")]
    return per_customer.groupBy("complaint_category").agg(F.count(F.lit(1)).alias("customers"), *sums)
