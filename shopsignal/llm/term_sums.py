"""Sums over the terms of texts, with each term's value taken from a table of any size.

Most terms of a text are among the frequent ones: those fit a small array that every
task holds. The others are joined by a shuffle; being rare, none of them is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored
from shopsignal.llm.words import sliced

#: The most terms that are sent to every task (16 bytes each).
FREQUENT = 1 << 20


def _least_times(table: DataFrame) -> int:
    """The smallest power of two that at most FREQUENT terms reach in ``times``."""
    bands = {r[0]: r[1] for r in table.groupBy(F.expr("cast(floor(log2(times)) as int)")).count().collect()}
    rows, band = 0, max(bands, default=0) + 1
    while band > 0 and rows + bands.get(band - 1, 0) <= FREQUENT:
        band -= 1
        rows += bands.get(band, 0)
    return 1 << band


def add_term_sums(df: DataFrame, text: str, table: DataFrame, terms: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """``df`` without ``text``, and with ``total`` (sum of values over all occurrences) and ``found`` (occurrences in the table).

    ``table`` is a stored table of ``term``, ``value`` and ``times`` (1 or more), one row
    a term. ``terms`` gives the term hashes of every text. Terms outside the table add nothing.
    """
    least = _least_times(table)
    head = table.where(F.col("times") >= least).select("term", F.col("value").cast("double").alias("value")).toArrow()
    known = head["term"].to_numpy()
    order = np.argsort(known)
    shared = df.sparkSession.sparkContext.broadcast((known[order], head["value"].to_numpy()[order]))

    @sliced
    def look_up(texts: pa.Array) -> pa.Array:
        keys, values = shared.value
        totals, found, rest, times, bounds = [], [], [], [], [0]
        for own in terms(texts):
            own, counts = np.unique(own.view(np.int64), return_counts=True)
            at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
            hit = keys[at] == own if len(keys) else np.zeros(len(own), bool)
            totals.append(float(values[at[hit]] @ counts[hit]))
            found.append(int(counts[hit].sum()))
            rest.append(own[~hit])
            times.append(counts[~hit])
            bounds.append(bounds[-1] + len(rest[-1]))
        pairs = [np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (rest, times)]
        others = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in pairs], ["term", "n"]))
        return pa.StructArray.from_arrays([pa.array(totals, pa.float64()), pa.array(found, pa.int64()), others], ["total", "found", "rest"])

    columns = [c for c in df.columns if c != text]
    looked_up = F.arrow_udf(look_up, "total double, found long, rest array<struct<term: long, n: long>>")
    rows = stored(df.select(*columns, F.monotonically_increasing_id().alias("_row"), looked_up(text).alias("_sums")), "frequent-terms")
    rare = rows.select("_row", F.explode("_sums.rest").alias("r")).select("_row", "r.term", "r.n")
    rare = rare.join(table.where(F.col("times") < least).select("term", "value"), "term")
    rare = rare.groupBy("_row").agg(F.sum(F.col("value") * F.col("n")).cast("double").alias("_total"), F.sum("n").alias("_found"))
    total = F.col("_sums.total") + F.coalesce("_total", F.lit(0.0))
    found = F.col("_sums.found") + F.coalesce("_found", F.lit(0))
    return rows.join(rare, "_row", "left").select(*columns, total.alias("total"), found.alias("found"))
