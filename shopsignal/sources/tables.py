"""Stored tables: read by path, overwrite, overwrite with schema merge, partitioned writes.

The table format is a parameter (Parquet by default; ``delta`` works the same way
when its package is on the classpath). Writes are full overwrites, as every layer
is rebuilt from its inputs; never overwrite a path that the written plan reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

DEFAULT_FORMAT = "parquet"


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path`` (any Hadoop-compatible file system)."""
    try:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
    except AttributeError:
        return True


def existing_schema(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT):
    """Schema of the table stored at ``path``, or None when there is none."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Replace the table at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def write_merged_schema(spark: SparkSession, df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Replace all rows at ``path`` while keeping columns of the old schema as NULL.

    Only the old schema is read, never its rows, so the overwrite does not read
    the path it replaces.
    """
    old = existing_schema(spark, path, fmt)
    if old is not None:
        present = set(df.columns)
        extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields if f.name not in present]
        if extra:
            df = df.select("*", *extra)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    writer.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, columns: list[str], fmt: str = DEFAULT_FORMAT) -> str:
    """Replace the table at ``path``, laid out in one folder per value of ``columns``.

    A rebalance on the partition columns lets adaptive execution split a hot
    partition value over several tasks and coalesce small ones, so no task writes
    a whole busy month and few small files are produced.
    """
    (
        df.hint("rebalance", *columns)
        .write.format(fmt)
        .mode("overwrite")
        .partitionBy(*columns)
        .save(path)
    )
    return path


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{scratch_root(spark)}/shopsignal/{name}-{uuid.uuid4().hex[:12]}"
