"""The ingest jobs: CSV exports validated, converted to messages and published; and the whole chain.

The source folder holds ``order_lines.csv`` and ``support_tweets.csv``, each a file or a
folder of files. Each is parsed once, into a staged table.

Publishing goes to a broker when one is configured, otherwise to a topic folder
with the same envelope, so the bronze loader reads both the same way.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import ingest as I
from shopsignal.plans import catalog as C
from shopsignal.plans import jobs as J
from shopsignal.plans.inputs import load_rules, read_export, read_input, run_timestamp
from shopsignal.schemas import SALES_EXPORT_COLUMNS, SALES_TOPIC, TWEETS_TOPIC
from shopsignal.sources.tables import new_run_folder, read_table, write_table
from shopsignal.sources.topics import publish, read_topic

log = logging.getLogger("shopsignal")

TWEET_MESSAGE_COLUMNS = ["tweet_id", "author_id", "text", "response_tweet_id", "in_response_to_tweet_id", "created_at"]


@dataclass(frozen=True)
class IngestLayout:
    """Folder layout of one ingest run: staged rows, topics and the quarantine under one root."""

    root: str

    def staged(self, kind: str) -> str:
        return f"{self.root}/staged/{kind}"

    def topic(self, kind: str) -> J.TopicSource:
        return J.TopicSource(path=f"{self.root}/topics/{kind}", topic={"sales": SALES_TOPIC, "tweets": TWEETS_TOPIC}[kind])

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _counts(spark: SparkSession, staged_path: str, total, sent) -> dict:
    """Row counts of a staged table; counted after the write, so a repeated task counts once."""
    n = F.count_if
    row = read_table(spark, staged_path).agg(F.count(F.lit(1)).alias("read"), n(total).alias("total"), n(sent).alias("sent")).first()
    return {**row.asDict(), "rejected": row["total"] - row["sent"]}


def quarantine_sales(spark: SparkSession, raw: DataFrame, staged_path: str, quarantine_path: str) -> dict:
    """Validate raw sales lines once into a staged table, and set the rejected ones aside.

    The quarantine keeps the whole row as it was, with ``reason``, the first failing
    field, and ``raw_value``, its cell. Returns the rows read, accepted (sent) and rejected.
    """
    write_table(I.with_reject_reason(raw), staged_path)
    rejected = read_table(spark, staged_path).where(F.col("reject_reason").isNotNull())
    write_table(rejected.withColumnsRenamed({"reject_reason": "reason", "reject_value": "raw_value"}), quarantine_path)
    return _counts(spark, staged_path, F.lit(True), F.col("reject_reason").isNull())


def _publish_sales(lines: DataFrame, topic: J.TopicSource, stamp: str) -> None:
    messages = I.encode_json(I.stamp(I.sales_messages(lines), "ingestion_timestamp", stamp))
    publish(messages, topic=topic.topic or SALES_TOPIC, path=topic.path, servers=topic.servers)


def ingest_sales(
    spark: SparkSession, raw: DataFrame, layout: IngestLayout, topic: J.TopicSource | None = None, ingestion_time: str | None = None
) -> dict:
    """Validate raw sales lines, quarantine rejects, publish accepted lines as JSON messages.

    ``raw`` is read once: the topic and the quarantine are both written from the staged
    table. Returns the rows read, meant for publication (total), sent and rejected.
    """
    counts = quarantine_sales(spark, raw, layout.staged("sales"), layout.quarantine)
    accepted = read_table(spark, layout.staged("sales")).where(F.col("reject_reason").isNull())
    _publish_sales(accepted, topic or layout.topic("sales"), ingestion_time or run_timestamp())
    log.info("sales ingest: sent %(sent)s of %(total)s rows, %(rejected)s quarantined", counts)
    return counts


def ingest_tweets(
    spark: SparkSession, raw: DataFrame, layout: IngestLayout, topic: J.TopicSource | None = None, ingestion_time: str | None = None
) -> dict:
    """Publish customer-written messages; returns the rows read, customer-written (total), sent and rejected (none)."""
    write_table(raw.withColumn("from_customer", F.coalesce(I.written_by_customer(), F.lit(False))), layout.staged("tweets"))
    customer = read_table(spark, layout.staged("tweets")).where("from_customer")
    messages = I.encode_json(I.stamp(I.tweet_messages(customer), "ingestion_timestamp", ingestion_time or run_timestamp()))
    topic = topic or layout.topic("tweets")
    publish(messages, topic=topic.topic or TWEETS_TOPIC, path=topic.path, servers=topic.servers)
    counts = _counts(spark, layout.staged("tweets"), F.col("from_customer"), F.col("from_customer"))
    log.info("tweets ingest: sent %(sent)s customer messages of %(read)s rows", counts)
    return counts


def replay_quarantine(
    spark: SparkSession, quarantine_path: str, topic: J.TopicSource, remaining_path: str, ingestion_time: str | None = None
) -> None:
    """Repair quarantined sales lines, publish those that now pass, keep the others.

    What can't be repaired is written to ``remaining_path``, the next quarantine, as it
    was and with its reason. The old table stays, so a run that failed can start again.
    """
    rows = read_table(spark, quarantine_path)
    numbered = rows.withColumn("original", F.struct("*")).drop("reason", "raw_value")
    checked = write_table(I.with_reject_reason(I.repair_measures(numbered)), f"{remaining_path}-checked")
    checked = read_table(spark, checked)
    write_table(checked.where(F.col("reject_reason").isNotNull()).select("original.*"), remaining_path)
    _publish_sales(checked.where(F.col("reject_reason").isNull()), topic, ingestion_time or run_timestamp())


def quarantine_counts(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected rows per reason in a quarantine table."""
    return read_table(spark, quarantine_path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def _new_run(spark: SparkSession) -> IngestLayout:
    return IngestLayout(new_run_folder(spark, "ingest"))


def _published_sales(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return B.decode_sales(read_topic(spark, path=layout.topic("sales").path))


def ingest_sales_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted lines of the sales CSV export as typed messages, read back from the published topic."""
    layout = _new_run(spark)
    ingest_sales(spark, read_export(spark, source_dir, "order_lines"), layout)
    return _published_sales(spark, layout).select(*SALES_EXPORT_COLUMNS)


def sales_csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the sales CSV export that fail validation, with the first failing field, read back from the quarantine."""
    layout = _new_run(spark)
    quarantine_sales(spark, read_export(spark, source_dir, "order_lines"), layout.staged("sales"), layout.quarantine)
    for row in quarantine_counts(spark, layout.quarantine).collect():
        log.info("quarantined %s rows for %s", row["rows"], row["reason"])
    return read_table(spark, layout.quarantine).select("row_id", "order_id", "reason", "raw_value")


def replay_sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines of the sales CSV export that pass once their numbers are written plainly, as published after all."""
    layout, stamp = _new_run(spark), run_timestamp()
    ingest_sales(spark, read_export(spark, source_dir, "order_lines"), layout, ingestion_time=f"{stamp}-first")
    replay_quarantine(spark, layout.quarantine, layout.topic("sales"), f"{layout.quarantine}-remaining", stamp)
    return _published_sales(spark, layout).where(F.col("ingestion_timestamp") == stamp).select(*SALES_EXPORT_COLUMNS)


def ingest_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """What one ingest run of both CSV exports did: rows read, meant for publication, sent and rejected."""
    layout, stamp = _new_run(spark), run_timestamp()
    runs = J.run_together(
        {
            "sales": lambda: ingest_sales(spark, read_export(spark, source_dir, "order_lines"), layout, ingestion_time=stamp),
            "tweets": lambda: ingest_tweets(spark, read_export(spark, source_dir, "support_tweets"), layout, ingestion_time=stamp),
        }
    )
    rows = [(source, n["read"], n["total"], n["sent"], n["rejected"]) for source, n in runs.items()]
    return spark.createDataFrame(rows, "source string, rows_read bigint, total bigint, sent bigint, rejected bigint")


def parse_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw order or ship date text with its day-first date."""
    return I.distinct_raw_dates(read_input(spark, source_dir, "order_lines"))


def publish_sales_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales lines serialized as JSON message values, read back from the topic folder."""
    layout = _new_run(spark)
    ingest_sales(spark, read_export(spark, source_dir, "order_lines"), layout)
    return read_topic(spark, path=layout.topic("sales").path).select(F.col("value").cast("string").alias("value"))


def ingest_tweets_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-written messages in message form, read back from the published topic."""
    layout = _new_run(spark)
    ingest_tweets(spark, read_export(spark, source_dir, "support_tweets"), layout)
    decoded = B.decode_tweets(read_topic(spark, path=layout.topic("tweets").path))
    return decoded.select(*TWEET_MESSAGE_COLUMNS)


def order_lines_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, distinct and malformed cells per column of the raw sales export."""
    return I.profile_export(read_input(spark, source_dir, "order_lines"))


def run_end_to_end(
    spark: SparkSession,
    sales_raw: DataFrame,
    tweets_raw: DataFrame,
    rules,
    root: str,
    database: str = C.DEFAULT_DATABASE,
) -> DataFrame:
    """CSV exports to messages, bronze, silver, gold and the catalog, in one job.

    The messages are published in bulk, so copies carry no meaningful broker
    order and silver breaks ties by content.
    """
    stamp = run_timestamp()
    layout = J.RefreshLayout(f"{root}/lake")
    ingest = IngestLayout(root)
    J.run_together(
        {
            "sales": lambda: ingest_sales(spark, sales_raw, ingest, ingestion_time=stamp),
            "tweets": lambda: ingest_tweets(spark, tweets_raw, ingest, ingestion_time=stamp),
        }
    )
    J.load_both_bronze(spark, layout, ingest.topic("sales"), ingest.topic("tweets"), load_time=stamp)
    main = J.refresh_gold(spark, layout, rules, processed_at=stamp, tie_break="content")
    C.register_gold_tables(spark, {name: f"{layout.gold}/{name}" for name in J.GOLD_TABLES}, database)
    return main


def end_to_end_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main gold table built from the two CSV exports in one run."""
    return run_end_to_end(
        spark,
        read_export(spark, source_dir, "order_lines"),
        read_export(spark, source_dir, "support_tweets"),
        load_rules(spark, source_dir),
        new_run_folder(spark, "end-to-end"),
    )


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of the sales export per validation reason, as the ingest job reports them."""
    rejected = I.quarantined_sales(read_input(spark, source_dir, "order_lines"))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB dialect) over the raw export tables, used to test the queries above.

DISTINCT_RAW_DATES_SQL = r"""
WITH texts AS (
    SELECT order_date AS raw FROM order_lines WHERE order_date IS NOT NULL
    UNION
    SELECT ship_date AS raw FROM order_lines WHERE ship_date IS NOT NULL
)
SELECT raw,
       CASE WHEN regexp_matches(raw, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN CAST(try_strptime(raw, '%d/%m/%Y') AS DATE) END AS parsed,
       strftime(parsed, '%Y-%m-%dT00:00:00') AS iso
FROM texts
"""

REJECTED_ROWS_PER_REASON_SQL = r"""
WITH checked AS (
    SELECT CASE
        WHEN row_id IS NULL OR NOT regexp_matches(row_id, '^[+-]?[0-9]+$') OR try_cast(row_id AS BIGINT) IS NULL THEN 'row_id'
        WHEN quantity IS NULL OR NOT regexp_matches(quantity, '^[+-]?[0-9]+$') OR try_cast(quantity AS INTEGER) IS NULL THEN 'quantity'
        WHEN sales IS NOT NULL AND trim(sales) <> '' AND NOT regexp_matches(sales, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 'sales'
        WHEN discount IS NOT NULL AND trim(discount) <> '' AND NOT regexp_matches(discount, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 'discount'
        WHEN profit IS NOT NULL AND trim(profit) <> '' AND NOT regexp_matches(profit, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN 'profit'
    END AS reason
    FROM order_lines
)
SELECT reason, count(*) AS "rows" FROM checked WHERE reason IS NOT NULL GROUP BY reason
"""

REPAIRED_REJECTED_LINES_SQL = r"""
WITH repaired AS (
    SELECT *, COLUMNS(['sales', 'discount', 'profit']) AS "old_\0"
    FROM order_lines
), plain AS (
    SELECT * REPLACE (
        CASE WHEN sales IN ('n/a', 'N/A', '#N/A', 'NA', 'NULL') THEN NULL
             WHEN regexp_matches(sales, '^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$') THEN replace(sales, ',', '') ELSE sales END AS sales,
        CASE WHEN discount IN ('n/a', 'N/A', '#N/A', 'NA', 'NULL') THEN NULL
             WHEN regexp_matches(discount, '^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$') THEN replace(discount, ',', '')
             WHEN regexp_matches(discount, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)%$')
             THEN CAST(CAST(rtrim(discount, '%') AS DECIMAL(30, 12)) * 0.01 AS VARCHAR) ELSE discount END AS discount,
        CASE WHEN profit IN ('n/a', 'N/A', '#N/A', 'NA', 'NULL') THEN NULL
             WHEN regexp_matches(profit, '^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$') THEN replace(profit, ',', '') ELSE profit END AS profit)
    FROM repaired
)
SELECT * EXCLUDE (old_sales, old_discount, old_profit) REPLACE (
    CAST(row_id AS BIGINT) AS row_id, CAST(quantity AS INTEGER) AS quantity,
    CAST(nullif(trim(sales), '') AS DOUBLE) AS sales, CAST(nullif(trim(discount), '') AS DOUBLE) AS discount, CAST(nullif(trim(profit), '') AS DOUBLE) AS profit,
    CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN strftime(try_strptime(order_date, '%d/%m/%Y'), '%Y-%m-%dT00:00:00') END AS order_date,
    CASE WHEN regexp_matches(ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN strftime(try_strptime(ship_date, '%d/%m/%Y'), '%Y-%m-%dT00:00:00') END AS ship_date)
FROM plain
WHERE regexp_matches(row_id, '^[+-]?[0-9]+$') AND try_cast(row_id AS BIGINT) IS NOT NULL
  AND regexp_matches(quantity, '^[+-]?[0-9]+$') AND try_cast(quantity AS INTEGER) IS NOT NULL
  AND list_bool_and([coalesce(trim(c) = '' OR regexp_matches(c, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'), true) FOR c IN [sales, discount, profit]])
  AND NOT list_bool_and([coalesce(trim(c) = '' OR regexp_matches(c, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'), true) FOR c IN [old_sales, old_discount, old_profit]])
"""

EXPORT_COLUMN_PROFILE_SQL = (
    "WITH cells AS (\n    "
    + "\n    UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM order_lines" for c in SALES_EXPORT_COLUMNS)
    + "\n)"
    + r"""
SELECT column_name,
       count(*) AS rows_total,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values,
       count(*) FILTER (WHERE value IS NOT NULL AND CASE
           WHEN column_name IN ('row_id', 'quantity') THEN NOT regexp_matches(value, '^[+-]?[0-9]+$')
           WHEN column_name IN ('sales', 'discount', 'profit') THEN NOT regexp_matches(value, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
           WHEN column_name IN ('order_date', 'ship_date') THEN NOT regexp_matches(value, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                OR try_strptime(value, '%d/%m/%Y') IS NULL
           WHEN column_name = 'region' THEN value NOT IN ('West', 'East', 'Central', 'South')
           WHEN column_name = 'category' THEN value NOT IN ('Furniture', 'Office Supplies', 'Technology')
           ELSE false END) AS invalid
FROM cells
GROUP BY column_name
"""
)
