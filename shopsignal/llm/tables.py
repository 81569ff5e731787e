"""Small helpers shared by the corpus jobs: stored intermediate tables and guarded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.sources.tables import new_run_folder

#: Rows of two or three numbers that are small enough to send to every executor.
BROADCAST_ROWS = 2_000_000
#: Bytes of the batches that Python functions get, where the session sets no limit: Spark's
#: 10,000 rows of long texts take much memory outside the JVM's heap.
BATCH_BYTES = "4m"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps.
    """
    path, conf = new_run_folder(df.sparkSession, name), df.sparkSession.conf
    limited = conf.get(_BATCH_LIMIT, None) is not None
    if not limited:
        conf.set(_BATCH_LIMIT, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if not limited:
            conf.unset(_BATCH_LIMIT)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow stored table for a broadcast join when its counted rows allow it.

    A larger table is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that a job is about to add under the same names."""
    return df.drop(*[c for c in df.columns if c.lower() in {n.lower() for n in names}])
