"""Shards that each hold the same mixture of sources: proportional stratified interleaving.

Rows are put in seeded random order within their source; the r-th of n rows has the
fractional rank (r - u) / n, where u is a number from 0 to 1 drawn for the source, so
that sources of one row spread over all ranks. Sorted by that, any stretch of rows holds every source
in proportion, so equal cuts are shards of equal counts and equal mixture. Only
built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored, without

#: Both orders are built in this many parts, so that no source or shard is sorted in one task.
PARTS = 4096


def _starts(counts: DataFrame, part: str, *group: str) -> DataFrame:
    """Rows in earlier parts (``before``) and in all parts (``total``), from ``rows`` per part."""
    own = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    return counts.select("*", (F.sum("rows").over(own.orderBy(part)) - F.col("rows")).alias("before"), F.sum("rows").over(own).alias("total"))


def assign_shards(df: DataFrame, shards: int = 16, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 up to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shard sizes differ by one row at most. A source's rows in a shard are off its even
    share by no more than the number of sources, and mostly by one or two. A NULL source is a source of its own; repeated rows are dealt
    like others. Existing columns named shard or slot are replaced.
    """
    df = without(df, "shard", "slot")
    columns = [F.col(f"row.`{c}`") for c in df.columns]
    dealt = df.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), F.col(key)).alias("mixed"))
    dealt = dealt.withColumn("part", F.shiftrightunsigned("mixed", 52))
    sizes = _starts(dealt.groupBy("source", "part").agg(F.count("*").alias("rows")), "part", "source")
    sizes = stored(sizes, "source-parts").toDF("of", "in", "rows", "before", "total")
    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("mixed"))
    ranked = dealt.withColumn("place", within).join(sizes, F.expr("source <=> of and part = in"))
    drawn = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 1) / F.lit(1 << 20)
    ranked = ranked.withColumn("rank", (F.col("before") + F.col("place") - drawn) / F.col("total"))
    ranked = stored(ranked.select("row", "source", "mixed", "rank", F.floor(F.col("rank") * PARTS).alias("stretch")), "ranked-rows")

    stretches = _starts(ranked.groupBy("stretch").agg(F.count("*").alias("rows")), "stretch")
    order = Window.partitionBy("stretch").orderBy("rank", "source", "mixed")
    # One row per stretch: PARTS rows at most.
    placed = ranked.withColumn("place", F.row_number().over(order)).join(F.broadcast(stretches), "stretch")
    placed = placed.withColumn("at", F.col("before") + F.col("place") - 1)
    placed = placed.withColumn("shard", F.expr(f"cast(at * {shards} div total as int)"))
    return placed.select(*columns, "shard", F.expr(f"at - (shard * total + {shards - 1}) div {shards}").alias("slot"))
