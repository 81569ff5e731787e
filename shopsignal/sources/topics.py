"""Message topics: batch and streaming reads, and publishing.

With a broker (``servers`` given) the Kafka connector is used; without one a
topic is a folder of Parquet files holding the same envelope columns
(``offset``, ``partition``, ``timestamp``, ``topic``, ``value``), so every job
runs offline with identical semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.schemas import TOPIC_ENVELOPE_SCHEMA
from shopsignal.sources.tables import path_exists

ENVELOPE = ["offset", "partition", "timestamp", "topic", "value"]


def read_topic(
    spark: SparkSession,
    *,
    path: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """The whole topic from its earliest offset to its current end, as envelopes."""
    if servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE)
    if path is None:
        raise ValueError("read_topic needs a broker or a folder path")
    return spark.read.schema(TOPIC_ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE)


def read_topic_stream(
    spark: SparkSession,
    *,
    path: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream of envelopes, from the earliest offset."""
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*ENVELOPE)
    reader = spark.readStream.schema(TOPIC_ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*ENVELOPE)


def publish(
    messages: DataFrame,
    *,
    topic: str,
    path: str | None = None,
    servers: str | None = None,
    compression: str = "gzip",
    options: dict | None = None,
) -> None:
    """Append keyless messages (a ``value`` column) to a topic.

    To a broker, through the Kafka sink with the producer settings in
    ``options``; to a folder, as envelope rows whose partition is the Spark
    partition and whose offsets continue after those already in the folder.
    """
    if servers:
        writer = (
            messages.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("kafka.compression.type", compression)
        )
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    if path is None:
        raise ValueError("publish needs a broker or a folder path")
    spark = messages.sparkSession
    ends = None
    if path_exists(spark, path):
        ends = (
            spark.read.schema(TOPIC_ENVELOPE_SCHEMA)
            .parquet(path)
            .groupBy("partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
        )
    position = F.monotonically_increasing_id()
    batch = messages.select(
        F.col("value").cast("binary").alias("value"),
        F.shiftright(position, 33).cast("int").alias("partition"),
        position.bitwiseAND(F.lit((1 << 33) - 1)).alias("local_offset"),
    )
    if ends is not None:
        # One row per topic partition: a bounded side, broadcast on purpose.
        batch = batch.join(F.broadcast(ends), "partition", "left")
        offset = F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("local_offset")
    else:
        offset = F.col("local_offset")
    (
        batch.select(
            offset.alias("offset"),
            "partition",
            F.current_timestamp().alias("timestamp"),
            F.lit(topic).alias("topic"),
            "value",
        )
        .write.mode("append")
        .parquet(path)
    )
