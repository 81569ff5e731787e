"""The main gold table maintained incrementally from both topics.

1. Every message becomes a candidate keyed by its silver key: (order_id,
   product_id) for sales lines, tweet_id for support messages.
2. Each micro-batch is compared with the copies logged before
   (``winners.winner_changes``) under the silver rules: the lowest row_id then the
   earliest broker copy for a line, the earliest broker copy for a message. Where
   a candidate beats the copy that counted, this gives a signed pair of changes: -1
   for the old copy, +1 for the new one.
3. The changes are folded into one small table of totals per label and person:
   (category, customer) for sales, (product, author) for messages. Distinct
   customers and authors are its rows, so they stay exact. It is written as a
   new version per batch id (a replayed batch rewrites its own version), and the gold
   table is rebuilt from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignal import rules as R
from shopsignal.functions.numbers import safe_ratio
from shopsignal.operators import bronze as B
from shopsignal.operators import silver as S
from shopsignal.rules import KeywordRules
from shopsignal.schemas import SALES_TOPIC, TWEETS_TOPIC
from shopsignal.sources.tables import write_table
from shopsignal.streaming import versioned as V
from shopsignal.streaming.winners import winner_changes

KEYS = ["kind", "k1", "k2"]
ORDER = ["o1", "o2", "ts", "part", "off"]
GRAIN = ["kind", "group_label", "member"]
SUMS = ["records", "sales", "profit", "profit_n", "discount", "discount_n", "negative", "defect"]


def candidates(envelopes: DataFrame, rules: KeywordRules) -> DataFrame:
    """Silver candidates of both topics in one keyed shape: kind, key, order and gold fields."""
    sales = S.valid_sales(B.decode_sales(envelopes.where(F.col("topic") == SALES_TOPIC)))
    sales_rows = sales.select(
        F.lit("sales").alias("kind"),
        F.col("order_id").alias("k1"),
        F.col("product_id").alias("k2"),
        F.col("row_id").isNull().cast("int").alias("o1"),
        F.coalesce(F.col("row_id"), F.lit(0)).alias("o2"),
        F.unix_micros("kafka_timestamp").alias("ts"),
        F.col("source_partition").alias("part"),
        F.col("source_offset").alias("off"),
        F.col("category").alias("group_label"),
        F.col("customer_id").alias("member"),
        "sales",
        "profit",
        "discount",
        F.lit(None).cast("boolean").alias("negative"),
        F.lit(None).cast("boolean").alias("defect"),
    )
    tweets = S.label_tweets(S.long_texts(B.decode_tweets(envelopes.where(F.col("topic") == TWEETS_TOPIC))), rules)
    tweet_rows = tweets.select(
        F.lit("tweets").alias("kind"),
        F.col("tweet_id").alias("k1"),
        F.lit(None).cast("string").alias("k2"),
        F.lit(0).alias("o1"),
        F.lit(0).cast("bigint").alias("o2"),
        F.unix_micros("kafka_timestamp").alias("ts"),
        F.col("source_partition").alias("part"),
        F.col("source_offset").alias("off"),
        F.col("product_category").alias("group_label"),
        F.col("author_id").alias("member"),
        F.lit(None).cast("double").alias("sales"),
        F.lit(None).cast("double").alias("profit"),
        F.lit(None).cast("double").alias("discount"),
        (F.col("sentiment") == R.NEGATIVE).alias("negative"),
        (F.col("complaint_category") == "Product Defect").alias("defect"),
    )
    return sales_rows.unionByName(tweet_rows)


def totals_delta(changes: DataFrame) -> DataFrame:
    """What a batch of signed changes adds to the totals per label and person."""
    sign = F.col("sign")

    def added(value):
        return F.sum(sign * F.coalesce(value, F.lit(0.0)))

    def counted(condition):
        return F.sum(sign * F.coalesce(condition, F.lit(False)).cast("int")).cast("bigint")

    return changes.groupBy(*GRAIN).agg(
        F.sum(sign).cast("bigint").alias("records"),
        added(F.col("sales")).alias("sales"),
        added(F.col("profit")).alias("profit"),
        counted(F.col("profit").isNotNull()).alias("profit_n"),
        added(F.col("discount")).alias("discount"),
        counted(F.col("discount").isNotNull()).alias("discount_n"),
        counted(F.col("negative")).alias("negative"),
        counted(F.col("defect")).alias("defect"),
    )


def gold_from_totals(totals: DataFrame) -> DataFrame:
    """sales_vs_complaints from the totals per label and person."""
    by_label = totals.groupBy("kind", "group_label").agg(
        *[F.sum(c).alias(c) for c in SUMS], F.count("member").alias("members")
    )
    sales_side = by_label.where(F.col("kind") == "sales").select(
        F.col("group_label").alias("category"),
        "sales",
        "profit",
        "profit_n",
        F.col("records").alias("lines"),
        "discount",
        "discount_n",
        F.col("members").alias("unique_customers"),
    )
    tweet_side = by_label.where((F.col("kind") == "tweets") & (F.col("group_label") != R.NO_PRODUCT_MATCH)).select(
        F.col("group_label").alias("product_category"),
        F.col("records").alias("total_complaints"),
        F.col("members").alias("complaint_customers"),
        F.col("negative").alias("negative_complaints"),
        F.col("defect").alias("defect_complaints"),
    )
    joined = sales_side.join(F.broadcast(tweet_side), F.col("category") == F.col("product_category"), "left")
    counts = ["total_complaints", "complaint_customers", "negative_complaints", "defect_complaints"]
    out = joined.select(
        "category",
        F.col("sales").alias("total_sales"),
        F.when(F.col("profit_n") > 0, F.col("profit")).alias("total_profit"),
        F.col("lines").alias("order_count"),
        safe_ratio(F.col("discount"), F.col("discount_n")).alias("avg_discount"),
        "unique_customers",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumns(
        {
            "complaint_rate": F.coalesce(safe_ratio(F.col("total_complaints"), F.col("order_count")) * 100, F.lit(0.0)),
            "profit_per_order": safe_ratio(F.col("total_profit"), F.col("order_count")),
        }
    )


def start_incremental_gold_stream(
    spark: SparkSession,
    envelopes: DataFrame,
    rules: KeywordRules,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain ``{root}/gold/sales_vs_complaints`` from a stream of both topics' envelopes."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = winner_changes(spark, batch, f"{root}/copies", batch_id, KEYS, ORDER)
        path = V.fold(spark, f"{root}/totals", batch_id, totals_delta(changes), GRAIN, SUMS)
        write_table(gold_from_totals(spark.read.parquet(path)), f"{root}/gold/sales_vs_complaints")

    writer = candidates(envelopes, rules).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
