"""Streams over a backlog: many files that each span the whole period, taken in several micro-batches."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import silver
from shopsignal.plans import core
from shopsignal.plans.inputs import load_rules, read_input
from shopsignal.sources.tables import new_run_folder
from shopsignal.sources.topics import read_topic_stream
from shopsignal.streaming import incremental_gold

FILES = 12


def drain(spark, topic, folder, start):
    """Run the job until it has read ``FILES`` files that hold the topic in mixed order."""
    topic.repartition(FILES, F.xxhash64("partition", "offset")).write.parquet(f"{folder}/input")
    spark.conf.set("spark.sql.files.openCostInBytes", str(128 << 20))
    try:
        query = start(read_topic_stream(spark, path=f"{folder}/input", max_files_per_trigger=4))
        query.awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) >= 3
    return query


def republished(topic):
    """The topic with a second copy of every message, three hours later."""
    later = F.timestamp_micros(F.unix_micros("timestamp") + F.lit(10_800_000_000))
    return topic.unionByName(topic.withColumns({"timestamp": later, "offset": F.col("offset") + 10_000_000}))


def by_key(df):
    """Rows in a fixed order, sums rounded to a millionth."""
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def test_gold_from_a_backlog_equals_the_batch_table_without_state_per_record(spark, sf0001):
    folder, rules = new_run_folder(spark, "backlog"), load_rules(spark, sf0001)
    both = read_input(spark, sf0001, "sales_topic").unionByName(read_input(spark, sf0001, "tweets_topic"))
    query = drain(
        spark, republished(both), folder,
        lambda s: incremental_gold.start_incremental_gold_stream(spark, s, rules, folder, f"{folder}/checkpoint"),
    )
    assert not query.lastProgress["stateOperators"]
    expected = core.sales_vs_complaints(spark, sf0001)
    assert by_key(spark.read.parquet(f"{folder}/gold/sales_vs_complaints").select(*expected.columns)) == by_key(expected)
