"""Support-message analytics over the raw export: threads, sides, response times and trends.

A message may appear on several export rows (re-exports, edits). Everything here
starts from one summary row per ``tweet_id`` (its side, time, parent, author and
text), built by a single aggregation that Spark combines map-side.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions import text as X
from shopsignal.functions.dates import tweet_time, utc_date
from shopsignal.operators.sales_analytics import ranked_global, ranked_within


def monday_on_or_before(day: Column) -> Column:
    return F.next_day(F.date_sub(day, 7), "Mon")


def _is_true(c: Column) -> Column:
    return F.lower(F.trim(c)) == "true"


def _is_false(c: Column) -> Column:
    return F.lower(F.trim(c)) == "false"


def message_summary(raw: DataFrame) -> DataFrame:
    """One row per tweet_id: side, time, parent, author and the smallest text.

    A message is a customer's if any row says inbound true, the company's if any
    says false and none true. Its time comes from the smallest ``created_at``
    text; its parent is the smallest reply link; its author the smallest id.
    """
    per_id = raw.groupBy("tweet_id").agg(
        F.max(_is_true(F.col("inbound")).cast("int")).alias("_any_true"),
        F.max(_is_false(F.col("inbound")).cast("int")).alias("_any_false"),
        F.min("created_at").alias("created_at"),
        F.min("in_response_to_tweet_id").alias("parent_id"),
        F.min("author_id").alias("author_id"),
        F.min("text").alias("text"),
    )
    return per_id.select(
        "tweet_id",
        (F.col("_any_true") == 1).alias("is_customer"),
        ((F.col("_any_false") == 1) & (F.coalesce(F.col("_any_true"), F.lit(0)) == 0)).alias("is_company"),
        tweet_time(F.col("created_at")).alias("time"),
        "parent_id",
        "author_id",
        "text",
    )


def resolve_threads(summary: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Root and depth of every message, following reply links of any length.

    Pointer doubling: each round a pending message jumps to its pointer's
    pointer, so a chain of length L resolves in about log2(L) rounds, each one
    join over the still-pending messages. A parent missing from the table ends
    the chain. A round that resolves nothing leaves only messages caught in
    reply loops; they get NULL root and depth. Each round's state is
    checkpointed to the shared checkpoint folder to keep lineage short.
    """
    ids = summary.select("tweet_id")
    parents = summary.select("tweet_id", "parent_id")
    known_parent = parents.join(
        ids.select(F.col("tweet_id").alias("parent_id"), F.lit(True).alias("_parent_known")), "parent_id", "left"
    )
    state = known_parent.select(
        "tweet_id",
        F.when(F.col("_parent_known"), F.col("parent_id")).alias("ptr"),
        F.when(F.col("_parent_known"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.coalesce(F.col("_parent_known"), F.lit(False)).alias("pending"),
    ).withColumn("root", F.when(~F.col("pending"), F.col("tweet_id")))
    state = state.checkpoint(eager=True)
    rounds = 0
    while True:
        pending = state.where(F.col("pending")).alias("p")
        lookup = state.alias("s")
        stepped = pending.join(lookup, F.col("p.ptr") == F.col("s.tweet_id"), "left").select(
            F.col("p.tweet_id").alias("tweet_id"),
            F.when(F.col("s.pending"), F.col("s.ptr")).alias("ptr"),
            (F.col("p.dist") + F.col("s.dist")).alias("dist"),
            F.coalesce(F.col("s.pending"), F.lit(False)).alias("pending"),
            F.when(~F.col("s.pending"), F.col("s.root")).alias("root"),
        )
        state = state.where(~F.col("pending")).unionByName(stepped)
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint(eager=True)
        before = pending.count()
        after = state.where(F.col("pending")).count()
        if after == 0 or after == before:
            break
    resolved = state.select(
        "tweet_id",
        F.when(~F.col("pending"), F.col("root")).alias("root_id"),
        F.when(~F.col("pending"), F.col("dist")).cast("int").alias("depth"),
    )
    sizes = resolved.where(F.col("root_id").isNotNull()).groupBy("root_id").agg(
        F.count(F.lit(1)).alias("thread_size")
    )
    return resolved.join(sizes, "root_id", "left").select("tweet_id", "root_id", "depth", "thread_size")


def thread_summary(summary: DataFrame, threads: DataFrame) -> DataFrame:
    """Per thread: message counts by side, the root's time and minutes to the first company reply."""
    joined = threads.where(F.col("root_id").isNotNull()).join(summary, "tweet_id")
    per_root = joined.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("is_customer")).alias("customer_messages"),
        F.count_if(F.col("is_company")).alias("company_messages"),
        F.max(F.when(F.col("tweet_id") == F.col("root_id"), F.col("time"))).alias("started_at"),
        F.min(F.when(F.col("is_company"), F.col("time"))).alias("first_company_at"),
    )
    minutes = (F.unix_micros("first_company_at") - F.unix_micros("started_at")) / 60e6
    return per_root.select(
        "root_id", "messages", "customer_messages", "company_messages", "started_at",
        minutes.alias("first_reply_minutes"),
    )


def exact_lower_quantiles(
    values: DataFrame, key: str, value: str, quantiles: dict[str, float], fanout: int = 256
) -> DataFrame:
    """Per key and quantile q: the smallest value m with at least a q share of the key's values at most m.

    Exact and bounded, by radix selection: each round splits every unresolved
    (key, q) value range into ``fanout`` sub-ranges, counts values per sub-range
    (aggregated map-side, so a hot key costs one partial row per task and
    sub-range), keeps the sub-range holding the target rank, and narrows the
    range to that sub-range's smallest and largest values. A range shrinks at
    least ``fanout``-fold per round and is resolved once it holds one value.
    """
    vals = values.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    parts = []
    for name, q in quantiles.items():
        f = Fraction(q).limit_denominator(1_000_000)
        rank = F.expr(f"(_n * {f.numerator} + {f.denominator - 1}) div {f.denominator}")
        parts.append(stats.select("_key", F.lit(name).alias("_q"), "_lo", "_hi", F.greatest(rank, F.lit(1)).alias("_k")))
    targets = reduce(lambda a, b: a.unionByName(b), parts).checkpoint(eager=True)
    while True:
        open_ = targets.where(F.col("_lo") < F.col("_hi"))
        if open_.isEmpty():
            break
        span = F.col("_hi") - F.col("_lo")
        bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / span * fanout), F.lit(fanout - 1))
        counted = (
            vals.join(open_, "_key")
            .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .groupBy("_key", "_q", "_k", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"))
        )
        upto = Window.partitionBy("_key", "_q").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reaching = counted.withColumn("_cum", F.sum("_c").over(upto)).where(F.col("_cum") >= F.col("_k"))
        first = Window.partitionBy("_key", "_q").orderBy("_b")
        chosen = reaching.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).select(
            "_key",
            "_q",
            F.col("_blo").alias("_lo"),
            F.col("_bhi").alias("_hi"),
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
        )
        targets = targets.where(F.col("_lo") >= F.col("_hi")).unionByName(chosen).checkpoint(eager=True)
    return targets.groupBy(F.col("_key").alias(key)).agg(
        *[F.max(F.when(F.col("_q") == name, F.col("_lo"))).alias(name) for name in quantiles]
    )


def company_response_times(summary: DataFrame) -> DataFrame:
    """Per company account: customer messages answered, median and p90 minutes, share within an hour."""
    child = summary.where(F.col("is_company") & F.col("time").isNotNull()).alias("c")
    parent = summary.where(F.col("is_customer") & F.col("time").isNotNull()).alias("p")
    responses = child.join(parent, F.col("c.parent_id") == F.col("p.tweet_id")).select(
        F.col("c.author_id").alias("author_id"),
        ((F.unix_micros("c.time") - F.unix_micros("p.time")) / 60e6).alias("minutes"),
    )
    counts = responses.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg((F.col("minutes") <= 60).cast("double")).alias("within_hour_share"),
    )
    quantiles = exact_lower_quantiles(
        responses, "author_id", "minutes", {"median_minutes": 0.5, "p90_minutes": 0.9}
    )
    return counts.join(quantiles, "author_id").select(
        "author_id", "responses", "median_minutes", "p90_minutes", "within_hour_share"
    )


def unanswered_complaints(summary: DataFrame, threads: DataFrame) -> DataFrame:
    """Customer messages that opened a thread in which the company never wrote."""
    joined = threads.join(summary, "tweet_id")
    company_threads = (
        joined.where(F.col("is_company") & F.col("root_id").isNotNull())
        .select(F.col("root_id").alias("answered_root"))
        .distinct()
    )
    roots = joined.where(F.col("is_customer") & (F.col("depth") == 0))
    return roots.join(company_threads, F.col("tweet_id") == F.col("answered_root"), "left_anti").select(
        "tweet_id", "author_id", F.col("time").alias("created"), "thread_size"
    )


def top_complainers(raw: DataFrame, summary: DataFrame, threads: DataFrame, top: int = 20) -> DataFrame:
    customers = summary.where(F.col("is_customer")).join(threads.select("tweet_id", "depth"), "tweet_id")
    authored = raw.select("tweet_id", "author_id").distinct().join(
        customers.select("tweet_id", (F.col("depth") == 0).alias("starts")), "tweet_id"
    )
    per_author = authored.groupBy("author_id").agg(
        F.count_distinct("tweet_id").alias("messages"),
        F.count_distinct(F.when(F.col("starts"), F.col("tweet_id"))).alias("threads_started"),
    )
    ranked = ranked_global(per_author, [F.col("messages").desc(), F.col("author_id").asc()], top)
    return ranked.select(F.col("rank").cast("int"), "author_id", "messages", "threads_started")


def labelled_customer_messages(summary: DataFrame, rules: R.KeywordRules) -> DataFrame:
    """Customer messages with a time, labelled from their smallest text, with their UTC day."""
    timed = summary.where(F.col("is_customer") & F.col("time").isNotNull())
    labelled = X.with_labels(timed.select("tweet_id", utc_date(F.col("time")).alias("day"), "text"), rules)
    return labelled.select("tweet_id", "day", "complaint_category", "product_category", "sentiment")


def complaint_trend_daily(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("day", "product_category", "complaint_category").agg(F.count(F.lit(1)).alias("messages"))


def complaint_spikes(trend: DataFrame, days: int = 28, least: int = 5, times: int = 3) -> DataFrame:
    """Days with at least ``least`` messages of a kind and more than ``times`` its ``usual`` number.

    ``usual`` is the mean of the ``days`` calendar days before, days without messages
    counting as 0; a kind's first ``days`` days have none and are left out.
    """
    kind = Window.partitionBy("product_category", "complaint_category")
    number = F.unix_date("day")
    before = kind.orderBy(number).rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("messages").over(before), F.lit(0)) / days
    judged = trend.withColumns({"usual": usual, "_seen": number - F.min(number).over(kind)})
    spikes = judged.where((F.col("_seen") >= days) & (F.col("messages") >= least) & (F.col("messages") > times * F.col("usual")))
    return spikes.select("day", "product_category", "complaint_category", "messages", "usual")


def sentiment_by_product_week(labelled: DataFrame) -> DataFrame:
    weekly = labelled.groupBy(monday_on_or_before(F.col("day")).alias("week"), "product_category").agg(
        F.count_if(F.col("sentiment") == R.NEGATIVE).alias("negative"),
        F.count_if(F.col("sentiment") == R.POSITIVE).alias("positive"),
        F.count_if(F.col("sentiment") == R.NEUTRAL).alias("neutral"),
    )
    messages = F.col("negative") + F.col("positive") + F.col("neutral")
    return weekly.withColumn("messages", messages).withColumn(
        "net_score", (F.col("positive") - F.col("negative")) / F.col("messages")
    )


def duplicate_texts(raw: DataFrame, min_chars: int = 10) -> DataFrame:
    """Normalized customer texts used by at least two authors."""
    customer_rows = raw.where(_is_true(F.col("inbound")) & F.col("text").isNotNull())
    normalized = customer_rows.select(X.normalized_text(F.col("text")).alias("norm_text"), "author_id", "tweet_id")
    per_text = normalized.where(F.length("norm_text") > min_chars).groupBy("norm_text").agg(
        F.count_distinct("author_id").alias("authors"), F.count_distinct("tweet_id").alias("messages")
    )
    return per_text.where(F.col("authors") >= 2)


def late_messages_report(bronze: DataFrame) -> DataFrame:
    """Per UTC broker date: messages, those with a created time, and how late they arrived."""
    created = tweet_time(F.col("created_at"))
    delay_hours = (F.unix_micros("kafka_timestamp") - F.unix_micros("_created")) / 3.6e9
    return (
        bronze.withColumn("_created", created)
        .groupBy(utc_date(F.col("kafka_timestamp")).alias("broker_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("_created").alias("timed"),
            F.count_if(delay_hours > 24).alias("late_1d"),
            F.count_if(delay_hours > 24 * 7).alias("late_7d"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def word_frequencies(silver_tweets: DataFrame, top: int = 20) -> DataFrame:
    """The most common letter words per complaint category, each counted once per message."""
    words = silver_tweets.select("complaint_category", F.explode(F.array_distinct(X.letter_words(F.col("text")))).alias("word"))
    counts = words.groupBy("complaint_category", "word").agg(F.count(F.lit(1)).alias("tweets"))
    ranked = ranked_within(counts, ["complaint_category"], [F.col("tweets").desc(), F.col("word").asc()], top)
    return ranked.select("complaint_category", F.col("rank").cast("int"), "word", "tweets")
