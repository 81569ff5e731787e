"""Named support-message queries: threads, service levels, trends and rule quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions import text as X
from shopsignal.operators import rule_quality as Q
from shopsignal.operators import support as U
from shopsignal.operators.learning import customer_texts
from shopsignal.operators.themes import message_themes
from shopsignal.plans.inputs import load_rules, read_input, silver_tweets_frame, tweets_bronze_frame


def _export(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "support_tweets")


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return U.message_summary(_export(spark, source_dir))


def tweet_threads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root message, depth and thread size of every message, following reply links."""
    return U.resolve_threads(_summary(spark, source_dir))


def thread_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per thread: counts by side and minutes until the company first answered."""
    summary = _summary(spark, source_dir)
    return U.thread_summary(summary, U.resolve_threads(summary))


def company_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company account: answers, median and p90 minutes, share within an hour."""
    return U.company_response_times(_summary(spark, source_dir))


def unanswered_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer messages that opened a thread and never got a company reply."""
    summary = _summary(spark, source_dir)
    return U.unanswered_complaints(summary, U.resolve_threads(summary))


def top_complainers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers who write the most support messages."""
    raw = _export(spark, source_dir)
    summary = U.message_summary(raw)
    return U.top_complainers(raw, summary, U.resolve_threads(summary))


def complaint_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily customer messages per product and complaint category."""
    labelled = U.labelled_customer_messages(_summary(spark, source_dir), load_rules(spark, source_dir))
    return U.complaint_trend_daily(labelled)


def complaint_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a kind of complaint came in far more often than usual."""
    return U.complaint_spikes(complaint_trend_daily(spark, source_dir))


def complaint_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recurring themes of the customer messages that no complaint rule labels, to find the rules that are missing."""
    texts = customer_texts(_export(spark, source_dir))
    rules = load_rules(spark, source_dir)
    # What other rules tell already: the product and the mood.
    known = [*(keyword for rule in rules.product for keyword in rule.keywords), *rules.negative, *rules.positive]
    unmatched = texts.where(X.complaint_category(F.col("text"), rules) == R.NO_COMPLAINT_MATCH)
    return message_themes(unmatched, ignored={word for keyword in known for word in keyword.split()})


def sentiment_by_product_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly sentiment mix per product category with a net score."""
    labelled = U.labelled_customer_messages(_summary(spark, source_dir), load_rules(spark, source_dir))
    return U.sentiment_by_product_week(labelled)


def duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identical customer complaints posted by several authors."""
    return U.duplicate_texts(_export(spark, source_dir))


def late_tweets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late messages reach the topic after they were written, per broker date."""
    return U.late_messages_report(tweets_bronze_frame(spark, source_dir))


def word_frequencies_by_complaint(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most common words per complaint category."""
    return U.word_frequencies(silver_tweets_frame(spark, source_dir))


def classify_support_tweets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword-rule labels for every distinct (tweet_id, text) of the export."""
    return Q.classify_export(_export(spark, source_dir), load_rules(spark, source_dir))


def keyword_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each keyword occurs in silver messages, and how often it decided the label."""
    return Q.keyword_hit_counts(silver_tweets_frame(spark, source_dir), load_rules(spark, source_dir))


def rule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages matching keywords of more than one label, where priority decided."""
    return Q.rule_conflicts(silver_tweets_frame(spark, source_dir), load_rules(spark, source_dir))


def rules_vs_annotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts between rule labels and human annotations."""
    return Q.rules_vs_annotations(
        _export(spark, source_dir), read_input(spark, source_dir, "tweet_annotations"), load_rules(spark, source_dir)
    )


def annotator_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often annotators agree on the same message, per label kind."""
    return Q.annotator_agreement(read_input(spark, source_dir, "tweet_annotations"))


# Reference SQL (DuckDB dialect) over the raw support tables, used to test the queries above.

REPEATED_CUSTOMER_TEXTS_SQL = r"""
WITH customer_rows AS (
    SELECT trim(regexp_replace(lower(text), '\s+', ' ', 'g'), ' ') AS norm_text, author_id, tweet_id
    FROM support_tweets
    WHERE lower(trim(inbound)) = 'true' AND text IS NOT NULL
)
SELECT norm_text, count(DISTINCT author_id) AS authors, count(DISTINCT tweet_id) AS messages
FROM customer_rows
WHERE length(norm_text) > 10
GROUP BY norm_text
HAVING count(DISTINCT author_id) >= 2
"""

ANNOTATOR_AGREEMENT_SQL = r"""
WITH long AS (
    SELECT tweet_id, 'complaint' AS kind, complaint_label AS label FROM tweet_annotations
    UNION ALL SELECT tweet_id, 'product', product_label FROM tweet_annotations
    UNION ALL SELECT tweet_id, 'sentiment', sentiment_label FROM tweet_annotations
), per_tweet AS (
    SELECT kind, tweet_id, count(label) AS n, count(DISTINCT label) AS k FROM long GROUP BY kind, tweet_id
)
SELECT kind,
       count(*) FILTER (WHERE n >= 2) AS tweets,
       count(*) FILTER (WHERE n >= 2 AND k = 1) AS agreeing,
       CAST(count(*) FILTER (WHERE n >= 2 AND k = 1) AS DOUBLE) / nullif(count(*) FILTER (WHERE n >= 2), 0) AS agreement
FROM per_tweet
GROUP BY kind
"""

KEYWORD_RULE_LABELS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT tweet_id, text FROM support_tweets
), rules AS (
    SELECT DISTINCT classifier, label, priority, keyword FROM keyword_rules
), hits AS (
    SELECT t.tweet_id, t.text, r.classifier, r.label, r.priority, r.keyword
    FROM texts t JOIN rules r ON contains(lower(t.text), r.keyword)
), ranked AS (
    SELECT tweet_id, text, classifier, label,
           row_number() OVER (PARTITION BY tweet_id, text, classifier ORDER BY priority, label) AS rk
    FROM hits WHERE classifier IN ('complaint', 'product')
), sentiment_hits AS (
    SELECT tweet_id, text,
           count(DISTINCT keyword) FILTER (WHERE label = 'Negative') AS neg,
           count(DISTINCT keyword) FILTER (WHERE label = 'Positive') AS pos
    FROM hits WHERE classifier = 'sentiment' GROUP BY tweet_id, text
)
SELECT t.tweet_id, t.text,
       CASE WHEN t.text IS NULL OR t.text = '' THEN 'Unknown' ELSE coalesce(c.label, 'General Inquiry') END AS complaint_category,
       CASE WHEN t.text IS NULL OR t.text = '' THEN 'Unknown' ELSE coalesce(p.label, 'Unknown') END AS product_category,
       CASE WHEN coalesce(s.neg, 0) > coalesce(s.pos, 0) THEN 'Negative'
            WHEN coalesce(s.pos, 0) > coalesce(s.neg, 0) THEN 'Positive' ELSE 'Neutral' END AS sentiment
FROM texts t
LEFT JOIN ranked c ON c.tweet_id = t.tweet_id AND c.text IS NOT DISTINCT FROM t.text AND c.classifier = 'complaint' AND c.rk = 1
LEFT JOIN ranked p ON p.tweet_id = t.tweet_id AND p.text IS NOT DISTINCT FROM t.text AND p.classifier = 'product' AND p.rk = 1
LEFT JOIN sentiment_hits s ON s.tweet_id = t.tweet_id AND s.text IS NOT DISTINCT FROM t.text
"""
