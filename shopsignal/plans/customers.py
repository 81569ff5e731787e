"""Named queries that join sales and complaints through the customer register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators import customers as C
from shopsignal.plans.inputs import read_input, silver_sales_frame, silver_tweets_frame, tweets_bronze_frame
from shopsignal.operators import silver as S


def complaint_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complaints per thousand order lines in each region, messages placed where their writer lives."""
    messages = S.keep_first(S.long_texts(tweets_bronze_frame(spark, source_dir)), ["tweet_id"], S.tweet_order())
    return C.complaint_rate_by_region(silver_sales_frame(spark, source_dir), messages, read_input(spark, source_dir, "support_customers"))


def sales_after_complaint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether customers buy less after they first complain, by what they complained about."""
    register = read_input(spark, source_dir, "support_customers")
    return C.sales_after_complaint(silver_sales_frame(spark, source_dir), silver_tweets_frame(spark, source_dir), register)
