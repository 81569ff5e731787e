"""Bronze to silver: validity filters, calendar and profitability columns, labels, deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions import text as X
from shopsignal.functions.dates import iso_date_prefix

SALES_KEYS = ["order_id", "product_id"]


def broker_order() -> list[Column]:
    """Earliest broker timestamp, then partition, then offset: breaks the remaining ties."""
    return [
        F.col("kafka_timestamp").asc_nulls_last(),
        F.col("source_partition").asc_nulls_last(),
        F.col("source_offset").asc_nulls_last(),
    ]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (NULL keys compare equal): the first in ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key: a key holding a
    third of all rows costs one row per task, not a third of the data in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_keep_rank", rank).where(F.col("_keep_rank") == 1).drop("_keep_rank")


def is_valid_line() -> Column:
    """Sales is above 0; NULL when it is NULL."""
    return F.col("sales") > 0


def filter_valid_sales(bronze: DataFrame) -> DataFrame:
    """Lines whose sales is non-NULL and above 0."""
    return bronze.where(is_valid_line())


def with_sales_calendar(lines: DataFrame) -> DataFrame:
    """Order and ship dates as DATE (from ISO text), plus order year, month and quarter."""
    return lines.withColumns(
        {"order_date": iso_date_prefix(F.col("order_date")), "ship_date": iso_date_prefix(F.col("ship_date"))}
    ).withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
        }
    )


def with_profitability(lines: DataFrame) -> DataFrame:
    """profit_margin = profit / sales x 100 (sales above 0); is_profitable = profit > 0, false on NULL."""
    return lines.withColumns(
        {
            "profit_margin": F.col("profit") / F.col("sales") * 100,
            "is_profitable": F.coalesce(F.col("profit") > 0, F.lit(False)),
        }
    )


def valid_sales(bronze: DataFrame) -> DataFrame:
    """Lines with sales above 0, dates as DATE, calendar parts and profitability."""
    return with_profitability(with_sales_calendar(filter_valid_sales(bronze)))


def sales_order(tie_break: str = "broker") -> list[Column]:
    """Which line of an (order_id, product_id) wins: the lowest row_id, NULL last, then a tie-break.

    ``broker`` uses broker order (earliest copy). ``content`` uses the line's own
    values, for messages whose broker order carries no meaning, such as a one-shot
    export published in bulk.
    """
    if tie_break == "content":
        rest = [F.col(c).asc_nulls_last() for c in ("sales", "profit", "discount", "customer_id", "category")]
    else:
        rest = broker_order()
    return [F.col("row_id").asc_nulls_last(), *rest]


def tweet_order(tie_break: str = "broker") -> list[Column]:
    """Which copy of a message wins: the earliest in broker order, or the smallest text."""
    if tie_break == "content":
        return [F.col("text").asc_nulls_last()]
    return broker_order()


def silver_sales(bronze: DataFrame, tie_break: str = "broker") -> DataFrame:
    """One valid line per (order_id, product_id): lowest row_id, then the tie-break."""
    return keep_first(valid_sales(bronze), SALES_KEYS, sales_order(tie_break))


def is_long_text(min_chars: int = 10) -> Column:
    return F.length("text") > min_chars


def long_texts(bronze: DataFrame, min_chars: int = 10) -> DataFrame:
    """Messages whose text is non-NULL and longer than ``min_chars`` characters, untrimmed."""
    return bronze.where(is_long_text(min_chars))


def label_tweets(df: DataFrame, rules: R.KeywordRules, text_col: str = "text") -> DataFrame:
    """Adds complaint, product and sentiment labels computed from the keyword rules."""
    return X.with_labels(df, rules, text_col)


def with_text_stats(df: DataFrame) -> DataFrame:
    """text_length in characters; word_count = single spaces + 1 (newlines do not split)."""
    return df.withColumns({"text_length": F.length("text").cast("int"), "word_count": X.word_count(F.col("text"))})


def with_created_date(df: DataFrame) -> DataFrame:
    """created_date from created_at when it starts with a valid ISO date, else NULL."""
    return df.withColumn("created_date", iso_date_prefix(F.col("created_at")))


def tweet_stats(df: DataFrame) -> DataFrame:
    return with_created_date(with_text_stats(df))


def silver_tweets(bronze: DataFrame, rules: R.KeywordRules, tie_break: str = "broker") -> DataFrame:
    """One labelled row per tweet_id, the earliest copy in broker order.

    Filtering comes before deduplication (the order changes which copy survives);
    labelling comes after it, so each message is classified once.
    """
    kept = keep_first(long_texts(bronze), ["tweet_id"], tweet_order(tie_break))
    return tweet_stats(label_tweets(kept, rules))
