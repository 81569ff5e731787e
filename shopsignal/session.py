"""A Spark session configured for these jobs on a large cluster.

The jobs rely on adaptive execution: it coalesces small shuffle partitions,
splits skewed join and rebalance partitions (one key may hold a large share of
the lines), and picks broadcast joins at run time for small aggregated sides.
Everything else is left to the cluster's own defaults.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "shopsignal", shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the settings above; ``shuffle_partitions`` is the initial count before coalescing."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**SCALE_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
