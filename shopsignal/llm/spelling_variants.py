"""Spelling variants: words one letter apart, grouped under the form that is written most.

Each word is closed with a mark and turned in a ring (a permuterm index): "word$" also
stands as "ord$w", "rd$wo" and so on. An edited letter can always be turned to the end,
and what stands before it is the same in both words. So all rotations are sorted, and
neighbours lie together:

* a replaced letter: two rotations that are equal but for their last letter;
* an inserted or deleted one: a rotation that is all of a shorter word's rotation but
  for its last letter.

A group has one member a letter, however many words there are. It is scanned, never
paired: its two most written members tell each member's best neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored
from shopsignal.llm.words import text_slices

#: Letters of words; only A-Z are read as lower-case.
LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
COUNTED = 1 << 18
#: Rotations longer than this are sorted by a digest of theirs.
LONG = 64

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def count_words(df: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of at least ``min_length`` letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(f"[{LETTERS}]{{{min_length},}}")
        counts: Counter = Counter()

        def counted():
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches):
            joined = "\n".join(batch.column(0).drop_null().to_pylist())
            counts.update(run.findall(joined.encode().translate(_LOWER).decode()))
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    return df.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``place`` and ``shared``, all of a rotation that a neighbour has too; ``last``: the letter after it, if there is one.

    The same letter can be deleted at several places of a row of equal letters
    (book, bok); ``deletes`` marks one of them.
    """
    turned = words.select("place", "word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("i"))
    whole = turned.select("place", F.expr("substring(word, i + 1) || '$' || left(word, i)").alias("shared"), F.lit("").alias("last"), F.lit(False).alias("deletes"))
    skipping = turned.where("i < char_length(word)").select(
        "place",
        F.expr("substring(word, i + 2) || '$' || left(word, i)").alias("shared"),
        F.expr("substring(word, i + 1, 1)").alias("last"),
        F.expr("substring(word, i + 1, 1) <> substring(word, i + 2, 1)").alias("deletes"),
    )
    return whole.union(skipping).withColumn("shared", F.when(F.char_length("shared") > LONG, F.sha2("shared", 256)).otherwise(F.col("shared")))


def nearest_words(words: DataFrame) -> DataFrame:
    """``place``, ``n_near`` and ``near``, the smallest place among the words one edit away; only words that have one.

    ``words`` has one row a ``word``, and in ``place`` a number of its own.
    """
    group = Window.partitionBy("shared").orderBy("place", "last").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skips, shorter = F.col("last") != "", F.col("last") == ""
    scanned = _rotations(words).select(
        "place",
        "last",
        "deletes",
        F.count_if(skips).over(group).alias("replaced"),
        F.min(F.when(skips, F.col("place"))).over(group).alias("one"),
        F.nth_value(F.when(skips, F.col("place")), 2, True).over(group).alias("two"),
        F.max(F.when(shorter, F.col("place"))).over(group).alias("shorter"),
        F.count_if("deletes").over(group).alias("longer"),
        F.min(F.when(F.col("deletes"), F.col("place"))).over(group).alias("best_longer"),
    )
    other = F.when(F.col("one") == F.col("place"), F.col("two")).otherwise(F.col("one"))
    deleted = F.when(F.col("deletes"), F.col("shorter"))
    found = scanned.select(
        "place",
        F.when(shorter, F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(deleted.isNotNull(), 1).otherwise(0)).alias("n_near"),
        F.when(shorter, F.col("best_longer")).otherwise(F.least(other, deleted)).alias("near"),
    )
    return found.where("n_near > 0").groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``place`` and ``root``, the last of the chain of ``form``s that starts there."""
    reached = stored(forms.select("place", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("place").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "leftsemi").isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(df: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of at least ``min_length`` letters that occurs ``min_count`` times in all texts.

    ``n``: its occurrences; ``n_near``: other words one inserted, deleted or replaced
    letter away; ``form``: the one of these that occurs most (ties: the first in code-point
    order), if it does so ``ratio`` times as often as the word, and ``form_n``, its
    occurrences; ``root``: the last form of the chain, the word itself if it has none.
    NULL and empty texts have no words.
    """
    # Numbered by falling count, then spelling: the best neighbour is the one with the smallest number.
    counted = stored(count_words(df, text, min_length).where(f"n >= {min_count}"), "word-counts")
    words = stored(counted.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("place"), "word", "n"), "numbered-words")
    near = stored(nearest_words(words), "near-words")
    named = words.select(F.col("place").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    joined = words.join(near, "place", "left").join(named, "near", "left")
    takes = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        joined.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(takes, F.col(c)).alias(c) for c in ("near", "form", "form_n")]), "word-forms"
    )
    roots = _roots(judged.where("near is not null").select("place", F.col("near").alias("form")))
    ends = roots.join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").select("place", "root_word")
    return judged.join(ends, "place", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
