"""From raw documents to training shards: good ones, one of each kind, no benchmark items, an even mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.llm import queries
from shopsignal.llm.tables import stored

STAGES = [
    ("quality classifier", queries.keep_good),
    ("near duplicates", queries.keep_one_of_each_group),
    ("benchmark decontamination", queries.keep_unleaked),
    ("source mixture", queries.keep_mixture),
    ("shards", queries.place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
