"""Small tables rewritten once per micro-batch as a new version folder ``batch_id=N``.

A replayed micro-batch rewrites its own version, so folds are exactly-once across
restarts; readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.sources.tables import path_exists


def versions(spark: SparkSession, root: str) -> list[int]:
    if not path_exists(spark, root):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest version written by an earlier batch, if any."""
    older = [v for v in versions(spark, root) if v < batch_id]
    return spark.read.parquet(f"{root}/batch_id={older[-1]}") if older else None


def latest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/batch_id={versions(spark, root)[-1]}")


def fold(
    spark: SparkSession, root: str, batch_id: int, delta: DataFrame, keys: list[str], sums: list[str]
) -> str:
    """Add a batch's signed sums to the previous version; keys whose first sum is 0 drop out."""
    before = previous(spark, root, batch_id)
    merged = delta if before is None else before.unionByName(delta)
    folded = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(sums[0]) != 0)
    path = f"{root}/batch_id={batch_id}"
    folded.write.mode("overwrite").parquet(path)
    return path
