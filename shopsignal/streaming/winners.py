"""Which copy of a record counts, decided across micro-batches.

Silver rules keep one record per key (the lowest row_id, the earliest broker
copy, ...). On a stream a better copy can arrive in a later micro-batch. So each
micro-batch logs its first copy of every key, and looks up what was logged of
these keys before. Where its copy comes first, that one counts from now on, and
the copy that counted until then is taken back. All of it is joins over stored
tables: no key's state has to stay in memory.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.operators.silver import keep_first
from shopsignal.sources.tables import write_table


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _same_key(keys: list[str]) -> Column:
    return reduce(and_, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])


def winner_changes(
    spark: SparkSession, batch: DataFrame, log_path: str, batch_id: int, keys: list[str], order: list[str]
) -> DataFrame:
    """Signed changes of each key's winning copy: the columns of ``batch`` and ``sign``.

    ``order`` names non-NULL columns compared in sequence (smallest wins); NULL keys
    compare equal. A copy that starts to count has sign 1, the one it replaces -1.
    The log keeps the copies of every batch; a batch that runs again after a failure
    replaces its own folder and sees only earlier ones, so it gives the same changes.
    """
    ranked = [F.col(c) for c in order]
    write_table(keep_first(batch, keys, ranked), batch_folder(log_path, batch_id))
    log = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(log_path)
    new = log.where(F.col("batch_id") == batch_id)
    met = log.where(F.col("batch_id") < batch_id).alias("a").join(new.select(*keys).alias("b"), _same_key(keys), "left_semi")
    old = keep_first(met, keys, ranked)

    both = new.alias("a").join(old.alias("b"), _same_key(keys), "left")
    replaces = F.struct(*[F.col(f"a.{c}") for c in order]) < F.struct(*[F.col(f"b.{c}") for c in order])
    is_first = F.col("b.batch_id").isNull()
    added = F.struct(F.lit(1).alias("sign"), *[F.col(f"a.{c}").alias(c) for c in batch.columns])
    removed = F.struct(F.lit(-1).alias("sign"), *[F.col(f"b.{c}").alias(c) for c in batch.columns])
    changes = F.when(is_first, F.array(added)).otherwise(F.array(added, removed))
    return both.where(is_first | replaces).select(F.inline(changes))
