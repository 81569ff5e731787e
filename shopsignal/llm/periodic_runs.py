"""Passages that say the same words over and over, found at every period and taken out.

A run is a stretch in which each word equals the word one period earlier. The method
works octave by octave of periods:

* Texts are cut into overlapping tiles whose size follows the octave. Each tile is
  solved by itself: at every block boundary it is seen how far the text agrees with
  itself one period later, for all periods of the octave at once.
* The stretches of agreement (fragments) go by document and period to one place,
  where those that touch are stitched together.
* A stretch that agrees with itself at some period also does at its multiples; the
  smallest period stays.

Only fragments are shuffled, never texts, unless the runs found are too many to send
to every executor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.tables import BROADCAST_ROWS, stored
from shopsignal.llm.words import mix, sliced, split_words

#: The shortest run, in words.
LEAST_WORDS = 24
#: How often the repeated part stands in a run, at least.
LEAST_COPIES = 3
#: Periods below 16 share the blocks of 8 words of the first octave: a run of 24 words holds one.
FIRST_OCTAVE = 3
#: Blocks in a tile.
TILE_BLOCKS = 64
#: Pairs of words that are compared at once.
AT_ONCE = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _agreeing_blocks(blocks: np.ndarray, at: np.ndarray, ends: np.ndarray, size: int, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of the blocks that stand again one period later in the same text."""
    found = []
    rows = max(1, AT_ONCE // len(periods))
    for part in range(0, len(at), rows):
        here = at[part : part + rows]
        there = here[:, None] + periods
        same = blocks[np.minimum(there, len(blocks) - 1)] == blocks[here][:, None]
        row, column = np.nonzero(same & (there + size <= ends[here][:, None]))
        found.append((here[row], periods[column]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def fragments(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``first`` to ``last`` (exclusive) whose words stand again ``period`` words later, and their texts.

    The pieces of every run of LEAST_WORDS and LEAST_COPIES are found, and few others.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begins, ends = bounds[:-1][text], bounds[1:][text]
    # blocks[k] has a hash of the 2**k words from each word on.
    blocks, out = [hashes], []
    for octave in range(FIRST_OCTAVE, 63):
        size = 1 << octave
        periods = np.arange(size if octave > FIRST_OCTAVE else 1, 2 * size)
        least = max(LEAST_WORDS, LEAST_COPIES * int(periods[0]))
        if sizes.max(initial=0) < least:
            break
        while len(blocks) <= octave:
            half = 1 << (len(blocks) - 1)
            blocks.append(mix(blocks[-1][:-half] * np.uint64(0x9E3779B97F4A7C15) + blocks[-1][half:]))
        at = np.arange(0, len(blocks[octave]), size)
        at = at[(ends[at] - at >= size + periods[0]) & (ends[at] - begins[at] >= least)]
        if not len(at):
            continue
        at, period = _agreeing_blocks(blocks[octave], at, ends, size, periods)
        order = np.lexsort([at, period])
        at, period = at[order], period[order]
        follows = (period[1:] == period[:-1]) & (at[1:] == at[:-1] + size) & (at[1:] // (size * TILE_BLOCKS) == at[:-1] // (size * TILE_BLOCKS))
        opens = np.flatnonzero(np.concatenate([[True], ~follows])[: len(at)])
        closes = np.append(opens[1:], len(at))[: len(opens)] - 1
        period, first, last = period[opens], at[opens].copy(), at[closes] + size
        low, high = begins[first], ends[first]
        a, b = first.copy(), last.copy()
        for level in range(octave - 1, -1, -1):
            step, same = 1 << level, blocks[level]
            top = len(same) - 1
            back = np.maximum(a - step, 0)
            a -= step * ((a - step >= low) & (same[back] == same[np.minimum(back + period, top)]))
            b += step * ((b + period + step <= high) & (same[np.minimum(b, top)] == same[np.minimum(b + period, top)]))
        # What stops inside the tile is whole, and tells by its length whether it is a run.
        whole = (first - a < size - 1) & (b - last < size - 1)
        some = ~whole | (b - a + period >= np.maximum(LEAST_WORDS, LEAST_COPIES * period))
        out.append((text[first[some]], period[some], (a - low)[some], (b - low)[some]))
    if not out:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*out))


@sliced
def _repeats(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    text, *columns = fragments(words.hashes, words.bounds)
    order = np.argsort(text, kind="stable")
    rows = pa.StructArray.from_arrays([pa.array(c[order].astype(np.int64)) for c in columns], ["period", "first", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)), pa.int32()), rows)


@sliced
def _collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, runs):
        words = (text.as_py() or "").encode().split()
        if own.is_valid and len(own):
            kept = np.ones(len(words), bool)
            for run in own.as_py():
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def find_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run: ``key``, ``text_hash``, ``start`` (word number from 0), ``length`` and smallest ``period``, in words.

    Words are parted by ASCII white space and compared as they are written. Rows that
    repeat a key and text are one document; NULL, empty and short texts have no runs.
    """
    found = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.explode(F.arrow_udf(_repeats, "array<struct<period: long, first: long, last: long>>")(text)).alias("f"))
    found = found.select("key", "text_hash", "f.*").distinct()
    along = Window.partitionBy("key", "text_hash", "period").orderBy("first", "last")
    reach = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.withColumn("apart", F.when(F.col("first") <= reach, 0).otherwise(1)).withColumn("piece", F.sum("apart").over(along))
    whole = parted.groupBy("key", "text_hash", "period", "piece").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    whole = whole.withColumn("length", F.col("last") + F.col("period") - F.col("start"))
    whole = whole.where(f"length >= greatest({LEAST_WORDS}, {LEAST_COPIES} * period)")
    return whole.groupBy("key", "text_hash", "start", "length").agg(F.min("period").alias("period")).withColumnRenamed("key", key)


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``runs`` (by start, then period) and ``collapsed``, the text with each run cut to its first period.

    The words of ``collapsed`` are joined by one space; it is empty where the text is
    NULL or has no words. Existing columns with these names are replaced.
    """
    runs = stored(find_runs(df, key, text), "periodic-runs")
    listed = runs.groupBy(F.col(key).alias("_key"), F.col("text_hash").alias("_hash")).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("_runs"))
    if runs.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    columns = [c for c in df.columns if c.lower() not in ("runs", "collapsed")]
    joined = df.join(listed, df[key].eqNullSafe(F.col("_key")) & (F.xxhash64(df[text]) == F.col("_hash")), "left")
    ordered = F.coalesce(F.expr("transform(_runs, r -> named_struct('start', r.start, 'length', r.length, 'period', r.period))"), F.array().cast(RUNS))
    return joined.select(*[df[c] for c in columns], ordered.alias("runs"), F.arrow_udf(_collapse, "string")(df[text], ordered).alias("collapsed"))
