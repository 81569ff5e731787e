"""From raw CSV rows to typed messages: validation, quarantine and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.dates import day_first_date, iso_midnight_text
from shopsignal.functions.numbers import is_plain_decimal, is_plain_integer
from shopsignal.schemas import SALES_EXPORT_COLUMNS

# Fields checked by the sales validation, in the order their failures are reported.
CHECKED_FIELDS = ["row_id", "quantity", "sales", "discount", "profit"]
_INTEGER_FIELDS = {"row_id": "bigint", "quantity": "int"}
_MEASURES = ["sales", "discount", "profit"]


def _blank(c: Column) -> Column:
    return c.isNull() | ~c.rlike(r"\S")


def _field_fails(name: str) -> Column:
    c = F.col(name)
    if name in _INTEGER_FIELDS:
        return c.isNull() | ~is_plain_integer(c) | c.try_cast(_INTEGER_FIELDS[name]).isNull()
    return ~_blank(c) & ~is_plain_decimal(c)


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (first failing field, NULL when accepted) and ``reject_value``."""
    reason = None
    value = None
    for name in CHECKED_FIELDS:
        fails = _field_fails(name)
        reason = F.when(fails, F.lit(name)) if reason is None else reason.when(fails, F.lit(name))
        value = F.when(fails, F.col(name)) if value is None else value.when(fails, F.col(name))
    return raw.withColumns({"reject_reason": reason, "reject_value": value})


def accepted_sales(raw: DataFrame) -> DataFrame:
    return with_reject_reason(raw).where(F.col("reject_reason").isNull()).drop("reject_reason", "reject_value")


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Rejected rows with their raw ids, the first failing field and its cell text."""
    return (
        with_reject_reason(raw)
        .where(F.col("reject_reason").isNotNull())
        .select("row_id", "order_id", F.col("reject_reason").alias("reason"), F.col("reject_value").alias("raw_value"))
    )


# What a measure reads where a spreadsheet had no value.
MISSING_VALUE_TEXTS = ["n/a", "N/A", "#N/A", "NA", "NULL"]
_GROUPED_DIGITS = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
_PERCENT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)%$"


def repair_measures(raw: DataFrame) -> DataFrame:
    """Measures that are only written differently, as plain decimals.

    ``1,204.50`` loses its commas where they part all whole digits into groups of
    three, a discount of ``10%`` becomes 0.1, and texts for a missing value become NULL.
    All other cells stay as they are.
    """
    repaired = {}
    for name in _MEASURES:
        c = F.col(name)
        fixed = F.when(c.isin(*MISSING_VALUE_TEXTS), F.lit(None)).when(c.rlike(_GROUPED_DIGITS), F.replace(c, F.lit(",")))
        if name == "discount":
            hundredth = F.rtrim(c, F.lit("%")).try_cast("decimal(30,12)") / 100
            fixed = fixed.when(c.rlike(_PERCENT), F.coalesce(hundredth.cast("string"), c))
        repaired[name] = fixed.otherwise(c)
    return raw.withColumns(repaired)


def sales_messages(accepted: DataFrame) -> DataFrame:
    """Typed sales message rows: integers, doubles, ISO midnight dates, other text unchanged."""
    cols = []
    for name in SALES_EXPORT_COLUMNS:
        c = F.col(name)
        if name in _INTEGER_FIELDS:
            cols.append(c.try_cast(_INTEGER_FIELDS[name]).alias(name))
        elif name in _MEASURES:
            cols.append(F.when(~_blank(c), c.try_cast("double")).alias(name))
        elif name in ("order_date", "ship_date"):
            cols.append(iso_midnight_text(day_first_date(c)).alias(name))
        else:
            cols.append(c.alias(name))
    return accepted.select(*cols)


def stamp(df: DataFrame, column: str, when: str) -> DataFrame:
    """Adds one run-wide timestamp text (ISO form) to every row."""
    return df.withColumn(column, F.lit(when))


def written_by_customer() -> Column:
    """``inbound`` is true, trimmed, in any case."""
    return F.lower(F.trim(F.col("inbound"))) == "true"


def customer_tweets(raw: DataFrame) -> DataFrame:
    """Rows written by customers."""
    return raw.where(written_by_customer())


def tweet_messages(customer_rows: DataFrame) -> DataFrame:
    """The six text fields of a support message; ids as decimal text."""
    return customer_rows.select(
        F.col("tweet_id").cast("string").alias("tweet_id"),
        F.col("author_id").cast("string").alias("author_id"),
        F.col("text").cast("string").alias("text"),
        F.col("response_tweet_id").cast("string").alias("response_tweet_id"),
        F.col("in_response_to_tweet_id").cast("bigint").cast("string").alias("in_response_to_tweet_id"),
        F.col("created_at").cast("string").alias("created_at"),
    )


def encode_json(df: DataFrame) -> DataFrame:
    """One UTF-8 JSON object per row in ``value``, NULL fields written as explicit nulls."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


# Expected values of the two constrained text columns of the sales export.
EXPECTED_REGIONS = ["West", "East", "Central", "South"]
EXPECTED_CATEGORIES = ["Furniture", "Office Supplies", "Technology"]


def _invalid_cell(name: str) -> Column:
    """True for a non-NULL cell that fails its column's expected form."""
    c = F.col(name)
    if name in _INTEGER_FIELDS:
        check = ~is_plain_integer(c)
    elif name in _MEASURES:
        check = ~is_plain_decimal(c)
    elif name in ("order_date", "ship_date"):
        check = day_first_date(c).isNull()
    elif name == "region":
        check = ~c.isin(*EXPECTED_REGIONS)
    elif name == "category":
        check = ~c.isin(*EXPECTED_CATEGORIES)
    else:
        return F.lit(False)
    return c.isNotNull() & check


def profile_export(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULL cells, distinct non-NULL texts and cells failing their form.

    The columns are unpivoted into (column, value) rows so one aggregation covers
    all of them; distinct counting groups by (column, value) with map-side combining.
    """
    columns = columns or SALES_EXPORT_COLUMNS
    long = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(name).cast("string").alias("value"),
                        _invalid_cell(name).alias("invalid"),
                    )
                    for name in columns
                ]
            )
        )
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("invalid")).alias("invalid"),
    )


def distinct_raw_dates(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL order or ship date text, with its day-first date and ISO text."""
    texts = raw.select(F.explode(F.array("order_date", "ship_date")).alias("raw")).where(F.col("raw").isNotNull())
    distinct = texts.distinct()
    parsed = day_first_date(F.col("raw"))
    return distinct.select("raw", parsed.alias("parsed"), iso_midnight_text(parsed).alias("iso"))
