"""Recurring themes in short messages, found from their words without labels.

Messages with the same words count as one row with a weight, so a stock phrase costs
no more than a rare one. Words are weighed by how few messages hold them, and k-means
groups the messages; each theme is then described by the words it has more often than
the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that can tell themes apart: the ones on most messages.
VOCABULARY = 4096
#: Groupings that are tried.
STARTS = 5

SCHEMA = "theme int, messages bigint, share double, words array<string>, samples array<string>"


def message_words(text: Column, ignored: Iterable[str] = ()) -> Column:
    """The distinct words of a message in order, without handles, links, numbers, stop words and ``ignored`` ones."""
    plain = F.regexp_replace(F.lower(text), r"@\w+|https?://\S+", " ")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(r"[\p{L}][\p{L}']+"), F.lit(0)))
    return F.array_sort(F.array_except(words, F.array(*[F.lit(w) for w in sorted({*StopWordsRemover.loadDefaultStopWords("english"), *ignored})])))


def _first(rows: DataFrame, order: Column, n: int, column: str) -> DataFrame:
    """The ``n`` first values of ``column`` per cluster, as a list in that order."""
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(order, column))
    top = rows.withColumn("place", place).where(F.col("place") <= n)
    listed = top.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("place", column))).alias("top"))
    return listed.select("cluster", F.col(f"top.{column}").alias(f"{column}s"))


def message_themes(messages: DataFrame, themes: int = 20, words: int = 8, samples: int = 3, ignored: Iterable[str] = ()) -> DataFrame:
    """One row per theme of ``text``: its number by size, messages and their share, telling words, common messages.

    ``ignored`` words, such as product names, don't form themes. Messages without words of their own, such as "???", belong to no theme. Fewer themes
    come out when the messages differ less.
    """
    split = messages.select(message_words(F.col("text"), ignored).alias("words"), "text").where(F.size("words") > 0)
    rows = split.groupBy("words").agg(F.count(F.lit(1)).cast("double").alias("n"), F.min("text").alias("sample")).checkpoint()
    if rows.isEmpty():
        return messages.sparkSession.createDataFrame([], SCHEMA)
    steps = [
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY, binary=True),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    rows = Pipeline(stages=steps).fit(rows).transform(rows).select("words", "n", "sample", "features").checkpoint()
    # k-means may stop at a poor grouping; of a few starts the best one counts.
    models = [KMeans(k=themes, seed=seed, initSteps=5, weightCol="n", predictionCol="cluster").fit(rows) for seed in range(STARTS)]
    placed = min(models, key=lambda m: m.summary.trainingCost).transform(rows).select("cluster", "words", "n", "sample").checkpoint()

    sizes = placed.groupBy("cluster").agg(F.sum("n").alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    sizes = sizes.select("cluster", "size", total.alias("total"))
    held = placed.select("cluster", "n", F.explode("words").alias("word")).groupBy("cluster", "word").agg(F.sum("n").alias("held"))
    everywhere = held.groupBy("word").agg(F.sum("held").alias("held_in_all"))
    shares = held.join(everywhere, "word").join(F.broadcast(sizes), "cluster")
    telling = F.col("held") / F.col("size") * F.log(F.col("held") / F.col("size") * F.col("total") / F.col("held_in_all"))
    named = _first(shares, telling.desc(), words, "word")
    shown = _first(placed, F.desc("n"), samples, "sample")
    # One row per theme from here on.
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("size"), "words"))
    return sizes.join(named, "cluster").join(shown, "cluster").select(
        number.alias("theme"), F.col("size").cast("bigint").alias("messages"), (F.col("size") / F.col("total")).alias("share"), "words", "samples"
    )
