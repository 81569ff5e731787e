"""What became of every topic message: undecodable, invalid, kept in silver, republished or superseded.

Messages are grouped by the digest of their payload, which combines on the map side. A
payload belongs to one silver key, so looking up the kept payloads by digest tells
copies from other versions, and a key with any number of messages never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.dates import utc_date
from shopsignal.operators import bronze as B
from shopsignal.operators import silver as S
from shopsignal.schemas import SALES_MESSAGE_SCHEMA, TWEET_MESSAGE_SCHEMA

_BROKER = ["kafka_timestamp", "source_partition", "source_offset"]


def _entries(decoded: DataFrame, schema, valid: Column, columns: list[str]) -> DataFrame:
    state = F.when(~B.decoded_flag(schema), "undecodable").when(~F.coalesce(valid, F.lit(False)), "invalid")
    return decoded.select(utc_date(F.col("kafka_timestamp")).alias("broker_date"), state.alias("state"), "digest", *columns, *_BROKER)


def sales_entries(envelopes: DataFrame) -> DataFrame:
    """The ledger's columns of every sales message; ``state`` is NULL for those that silver considers."""
    decoded = B.decode_sales(envelopes, digest=F.sha2("value", 256))
    return _entries(decoded, SALES_MESSAGE_SCHEMA, S.is_valid_line(), [*S.SALES_KEYS, "row_id", "sales"])


def tweet_entries(envelopes: DataFrame) -> DataFrame:
    """The ledger's columns of every support message."""
    decoded = B.decode_tweets(envelopes, digest=F.sha2("value", 256))
    return _entries(decoded, TWEET_MESSAGE_SCHEMA, S.is_long_text(), ["tweet_id"]).withColumn("sales", F.lit(None).cast("double"))


def _settle(entries: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    kept = S.keep_first(entries.where("state is null"), keys, order).select("digest", F.col("broker_date").alias("kept_on"))
    payloads = entries.groupBy("broker_date", "state", F.when(F.col("state").isNull(), F.col("digest")).alias("digest")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("total"), F.max("sales").alias("each")
    )
    found = payloads.join(kept, "digest", "left").withColumn("one", F.when(F.col("kept_on") == F.col("broker_date"), 1).otherwise(0))
    copies = F.expr(
        """case when kept_on is null then array(named_struct('outcome', coalesce(state, 'superseded'), 'messages', n, 'sales', total))
        else array(named_struct('outcome', 'kept', 'messages', cast(one as bigint), 'sales', one * each),
                   named_struct('outcome', 'republished', 'messages', n - one, 'sales', (n - one) * each)) end"""
    )
    rows = found.select("broker_date", F.inline(copies)).where("messages > 0")
    return rows.groupBy("broker_date", "outcome").agg(F.sum("messages").alias("messages"), F.sum("sales").alias("sales"))


def settle_sales(entries: DataFrame) -> DataFrame:
    """``messages`` and their ``sales`` per ``broker_date`` and ``outcome``."""
    return _settle(entries, S.SALES_KEYS, S.sales_order())


def settle_tweets(entries: DataFrame) -> DataFrame:
    """``messages`` per ``broker_date`` and ``outcome``; ``sales`` is NULL."""
    return _settle(entries, ["tweet_id"], S.tweet_order())
