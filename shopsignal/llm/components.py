"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node of the links.

    Each round sends every node to its smallest neighbour and carries the links
    along; loops vanish. Node ids must be hashes, or in random order: then the links
    left shrink by a constant share each round. Every round is a stored table.
    """
    spark = links.sparkSession
    left = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    found = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("to"))
        step = stored(step, "link-steps")
        if found is None:
            found = step.select("node", F.col("to").alias("component"))
        else:
            moved = found.join(step.withColumnRenamed("node", "component"), "component", "left")
            found = stored(moved.select("node", F.coalesce("to", "component").alias("component")), "components")
        one, two = step.toDF("a", "x"), step.toDF("b", "y")
        left = left.join(one, "a").join(two, "b").where("x <> y")
        left = stored(left.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if found is None:
        return spark.createDataFrame([], "node long, component long")
    return found
