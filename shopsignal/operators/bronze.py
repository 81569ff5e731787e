"""Topic envelopes to bronze rows: JSON decoding plus lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.functions.numbers import finite_or_null
from shopsignal.schemas import SALES_MESSAGE_SCHEMA, TWEET_MESSAGE_SCHEMA

SALES_SOURCE = "kafka_superstore"
TWEETS_SOURCE = "kafka_tweets"
LINEAGE = ["kafka_timestamp", "source_partition", "source_offset", "data_source"]


def decode(envelopes: DataFrame, schema: T.StructType, data_source: str, **carried: Column) -> DataFrame:
    """Parse each UTF-8 JSON payload against ``schema`` and flatten it.

    Keys match by exact name and unknown keys are ignored. A payload that is not
    one complete JSON object gives NULL in every field; a mistyped or overflowing
    field gives NULL in that field only, also a number, list or object in a text field.
    NaN and infinities become NULL. ``carried`` columns of the envelopes come along.
    """
    text = F.col("value").cast("string")
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    whole_object = trimmed.startswith("{") & trimmed.endswith("}")
    # The guard sits on the parser's input so that the one parse is shared by every
    # field: guarding the parsed value would make Spark parse once per field.
    # Read as a list, so that text behind a first object shows as an error or a second item.
    listed = F.when(whole_object, F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(listed, T.ArrayType(schema), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    # Spark reads any value as text. Quotes inside a string are escaped, so this only finds keys.
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    not_text = F.regexp_extract_all(text, F.lit(f'"({"|".join(texts)})"\\s*:\\s*[^"n\\s]'), F.lit(1))
    fields = []
    for f in schema.fields:
        c = F.col(f"_msg.{f.name}")
        if isinstance(f.dataType, T.DoubleType):
            c = finite_or_null(c)
        elif f.name in texts:
            c = F.when(~F.coalesce(F.array_contains("_not_text", f.name), F.lit(False)), c)
        fields.append(c.alias(f.name))
    envelope = F.struct(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").cast("int").alias("source_partition"),
        F.col("offset").cast("bigint").alias("source_offset"),
        *[c.alias(name) for name, c in carried.items()],
    )
    # Expanding the parsed message through a one-row generator keeps later
    # filters on message fields above the parse, so each payload is parsed once.
    expanded = envelopes.select(F.inline(F.array(F.struct(parsed.alias("_all"), not_text.alias("_not_text"), envelope.alias("_env")))))
    return expanded.withColumn("_msg", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).select(
        *fields,
        "_env.kafka_timestamp",
        "_env.source_partition",
        "_env.source_offset",
        F.lit(data_source).alias("data_source"),
        *[f"_env.{name}" for name in carried],
    )


def decode_sales(envelopes: DataFrame, **carried: Column) -> DataFrame:
    return decode(envelopes, SALES_MESSAGE_SCHEMA, SALES_SOURCE, **carried)


def decode_tweets(envelopes: DataFrame, **carried: Column) -> DataFrame:
    return decode(envelopes, TWEET_MESSAGE_SCHEMA, TWEETS_SOURCE, **carried)


def decoded_flag(schema: T.StructType) -> F.Column:
    """True when the payload decoded to an object with at least one non-NULL field."""
    return F.greatest(*[F.col(f.name).isNotNull().cast("int") for f in schema.fields]) == 1


def bronze_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields] + LINEAGE


def decode_failures(envelopes: DataFrame, schema: T.StructType) -> DataFrame:
    """Messages whose payload did not decode to an object with any known field, with their raw text.

    The text travels through the decode, so it can be inspected and replayed without a second read.
    """
    decoded = decode(envelopes, schema, "", raw_text=F.col("value").cast("string"))
    return decoded.where(~decoded_flag(schema)).select("source_partition", "source_offset", "kafka_timestamp", "raw_text")
