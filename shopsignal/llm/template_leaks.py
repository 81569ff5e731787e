"""Benchmark items inside documents, found even when their numbers, names or units were changed.

Texts become templates: every number, name and unit is replaced by a placeholder of its
type. Documents and items are joined on runs of template words. What stood in the
placeholders is then compared: a true copy, or one with new parameters, puts the same
new value wherever the item repeats an old one; texts that are merely alike don't.

Runs that many items hold (an instruction before each question) say little about one of
them, so a document must also share runs that are the item's own. Items too short for
templates are looked up as whole word sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import sent_if_small, stored
from shopsignal.llm.words import NOT_ALNUM, mix, sliced, split_words, windows

#: Template words in a compared run. Where over half are placeholders, their values are compared too.
WIDTH = 8
#: Runs that one copy must share with the item: 11 words in a row, or two separate runs of 9.
LEAST_RUNS = 4
#: The share of an item's runs that marks a document without any that are the item's own.
WHOLE = 0.9
#: Words in a row that items too short for LEAST_RUNS are looked up by.
PHRASE = 5
NUMBER, NAME, UNIT = 1, 2, 3
#: Units that stand behind a number.
UNITS = "mm cm m km in ft yd mi mg g kg t oz lb ml l s min h hours minutes seconds days weeks years dollars euros cents percent meters metres miles feet inches grams kilograms pounds liters litres degrees".split()
_UNITS = np.sort(split_words(pa.array([" ".join(UNITS)])).hashes)


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, types (0: a word as it is), hashes of what stood there, and each text's bounds.

    A name is a capitalised word that doesn't begin a sentence or line. Neighbouring
    placeholders of one type are one (New York, 3.5).
    """
    words = split_words(texts, NOT_ALNUM, lower=True)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), words.bounds
    data, starts = words.data, words.starts
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    breaks = np.concatenate([[0], np.cumsum(np.isin(data, list(b".!?:\n\"")))])
    second = data[np.minimum(starts + 1, len(data) - 1)]
    upper = ((data[starts] >= 65) & (data[starts] <= 90) & ~((second >= 65) & (second <= 90))) | ((data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    opens = np.ones(n, bool)
    opens[1:] = breaks[starts[1:]] > breaks[words.ends[:-1]]
    opens[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    types = np.where(digits[words.ends] > digits[starts], NUMBER, np.where(upper & ~opens, NAME, 0))
    after = np.concatenate([[False], types[:-1] == NUMBER])
    types[after & (types == 0) & np.isin(words.hashes, _UNITS)] = UNIT
    first = np.ones(n, bool)
    first[1:] = (types[1:] == 0) | (types[1:] != types[:-1])
    first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    at = np.flatnonzero(first)
    place = np.arange(n) - at[np.cumsum(first) - 1]
    values = np.add.reduceat(mix(words.hashes + place.astype(np.uint64)), at)
    types = types[at]
    return np.where(types > 0, types.astype(np.uint64), words.hashes[at]), types, values, np.searchsorted(at, words.bounds)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first template words and text numbers of all runs, and the templates' types, values, bounds."""
    hashes, types, values, bounds = templates(texts)
    words = split_words(pa.array([], pa.string()))._replace(hashes=hashes, bounds=bounds)
    runs, run_bounds = windows(words, WIDTH)
    exact, _ = windows(words._replace(hashes=values), WIDTH)
    text = np.repeat(np.arange(len(texts)), np.diff(run_bounds))
    at = np.arange(len(runs)) - run_bounds[:-1][text] + bounds[:-1][text]
    slots = np.concatenate([[0], np.cumsum(types > 0)])
    if len(at):
        runs = np.where(2 * (slots[at + WIDTH] - slots[at]) <= WIDTH, runs, exact)
    return runs, at, text, types, values, bounds


@sliced
def _run_hashes(texts: pa.Array) -> pa.Array:
    runs, _, text, *_ = _runs(texts)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(runs.view(np.int64)))


@sliced
def _run_slots(texts: pa.Array) -> pa.Array:
    runs, at, text, types, values, bounds = _runs(texts)
    slots = np.flatnonzero(types > 0)
    low, high = np.searchsorted(slots, at), np.searchsorted(slots, at + WIDTH)
    ends = np.concatenate([[0], np.cumsum(high - low)])
    picked = np.arange(ends[-1]) - np.repeat(ends[:-1] - low, high - low)
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[slots[picked]].view(np.int64)))
    rows = pa.StructArray.from_arrays([pa.array(runs.view(np.int64)), pa.array(at - bounds[:-1][text], pa.int64()), lists], ["run", "at", "slots"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)


@sliced
def _phrases(texts: pa.Array) -> pa.Array:
    """All runs of PHRASE words and where they begin; a shorter text is one run, which only an equal text has."""
    words = split_words(texts, NOT_ALNUM, lower=True)
    runs, bounds = windows(words, PHRASE)
    at = np.arange(len(runs)) - np.repeat(bounds[:-1], np.diff(bounds))
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < PHRASE))
    whole = counts[short].astype(np.uint64)
    for i in range(PHRASE - 1):
        more = counts[short] > i
        whole[more] = mix(whole[more] * np.uint64(31) + words.hashes[words.bounds[short[more]] + i])
    rows = [np.insert(x, bounds[short], y) for x, y in ((runs, whole), (at, 0))]
    ends = np.concatenate([[0], np.cumsum(np.diff(bounds) + np.isin(np.arange(len(texts)), short))])
    found = pa.StructArray.from_arrays([pa.array(rows[0].view(np.int64)), pa.array(rows[1], pa.int64())], ["run", "at"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)


def _short_leaks(rows: DataFrame, short: DataFrame) -> DataFrame:
    """Documents with all words of a short item in a row."""
    phrases = F.arrow_udf(_phrases, "array<struct<run: long, at: long>>")
    asked = short.select("item", phrases("text").alias("p")).select("item", F.size("p").alias("n"), F.explode("p").alias("r"))
    asked = stored(asked.select("item", "n", "r.run", F.col("r.at").alias("item_at")).distinct(), "short-items")
    found = rows.select("doc", F.explode(phrases("text")).alias("r")).select("doc", "r.run", "r.at")
    copies = found.join(sent_if_small(asked), "run").groupBy("doc", "item", "n", (F.col("at") - F.col("item_at")).alias("copy"))
    whole = copies.agg(F.count_distinct("item_at").alias("n_runs")).where("n_runs = n")
    return whole.select("doc", "item", "n_runs", F.lit(False).alias("altered"))


def _own_runs(items: DataFrame) -> DataFrame:
    """``items`` with ``own`` (no run of the item is held by fewer items) and the item's numbers of runs and own runs."""
    held = items.join(items.groupBy("run").agg(F.count_distinct("item").alias("held_by")), "run")
    least = held.groupBy("item").agg(F.min("held_by").alias("least"))
    held = held.join(least, "item").withColumn("own", F.expr("held_by = least"))
    sizes = held.groupBy("item").agg(F.count_distinct("run").alias("item_runs"), F.count_distinct(F.expr("if(own, run, null)")).alias("item_own"))
    return held.join(sizes, "item").drop("held_by", "least")


def find_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: ``key``, ``item``, ``n_runs`` (shared by the best copy), ``altered``.

    ``altered``: no copy in the document has all of the item's own numbers, names and
    units. Each copy is judged by itself, so a document may hold several. Runs equal to
    the item always count; changed ones don't where one old value has two new ones.

    A document must share LEAST_RUNS runs, and as many of those that the fewest items
    hold (all, if the item has fewer), or else nearly the whole item: a common
    instruction marks nothing. Items of fewer than ``WIDTH + LEAST_RUNS - 1`` template
    words are found where all their words stand in a row, unchanged; those of fewer than
    PHRASE words only where they are the whole document. NULL and empty texts match
    nothing. Rows that repeat a key are one document.
    """
    detail = F.arrow_udf(_run_slots, "array<struct<run: long, at: long, slots: array<long>>>")
    asked = stored(benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"), detail(item_text).alias("runs")), "benchmark-items")
    rows = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    items = asked.where(f"size(runs) >= {LEAST_RUNS}").select("item", F.explode("runs").alias("r")).select("item", "r.*").distinct()
    items = stored(_own_runs(items), "benchmark-runs")
    runs = rows.select("doc", F.explode(F.arrow_udf(_run_hashes, "array<long>")("text")).alias("run"))
    wanted = sent_if_small(stored(items.select("run").distinct(), "benchmark-templates"))
    suspects = stored(runs.join(wanted, "run", "leftsemi").groupBy("doc").count().where(f"count >= {LEAST_RUNS}").select("doc"), "suspects")

    found = rows.join(sent_if_small(suspects), "doc", "leftsemi").select("doc", F.explode(detail("text")).alias("r")).select("doc", "r.*")
    known = sent_if_small(items.withColumnsRenamed({"at": "item_at", "slots": "asked"}))
    # Runs of one copy lie equally far apart in the document and in the item.
    copy = (F.col("at") - F.col("item_at")).alias("copy")
    shared = stored(found.join(known, "run").select("doc", "item", copy, "run", "asked", "slots", "own", "item_runs", "item_own"), "shared-runs")
    pairs = shared.where("asked <> slots").select("doc", "item", "copy", F.explode(F.arrays_zip("asked", "slots")).alias("s"))
    torn = pairs.groupBy("doc", "item", "copy", "s.asked").agg((F.min("s.slots") < F.max("s.slots")).alias("torn")).where("torn")
    usable = shared.join(torn.select("doc", "item", "copy", "torn").distinct(), ["doc", "item", "copy"], "left").where("torn is null or asked = slots")
    copies = usable.groupBy("doc", "item", "copy").agg(F.count_distinct("run").alias("n_runs"), F.max(F.expr("asked <> slots")).alias("altered"))
    best = copies.groupBy("doc", "item").agg(F.max("n_runs").alias("n_runs"), F.min("altered").alias("altered"))
    sums = usable.groupBy("doc", "item", "item_runs", "item_own").agg(
        F.count_distinct("run").alias("all_runs"), F.count_distinct(F.expr("if(own, run, null)")).alias("own_runs")
    )
    telling = f"all_runs >= {LEAST_RUNS} and (own_runs >= least({LEAST_RUNS}, item_own) or n_runs >= {WHOLE} * item_runs)"
    leaks = best.join(sums, ["doc", "item"]).where(telling).select("doc", "item", "n_runs", "altered")

    short = asked.where(f"size(runs) < {LEAST_RUNS} and text is not null").select("item", "text")
    if not short.isEmpty():
        leaks = leaks.union(_short_leaks(rows, short)).groupBy("doc", "item").agg(F.max("n_runs").alias("n_runs"), F.min("altered").alias("altered"))
    return leaks.select(F.col("doc").alias(key), F.col("item").alias(item), "n_runs", "altered")


def without_leaks(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without the documents that hold a benchmark item."""
    leaking = stored(find_leaks(df, benchmark, key, text).select(key).distinct(), "leaking-documents")
    return df.join(sent_if_small(leaking), key, "leftanti")
