"""Topics of documents, learned from the corpus: groups of words that occur together.

Every document belongs to the topic whose word shares make its words likeliest, and every
topic's word shares are counted over its documents. Both are repeated over the whole
corpus in turn, starting from one document a topic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored
from shopsignal.llm.words import mix, sliced, split_words, text_slices

TOPICS = 16
#: Words are told apart by this many hash values.
PLACES = 1 << 14
ROUNDS = 6
#: Words of a starting document beyond which a longer one is no better.
ENOUGH = 1000
#: Documents' words that are scored at once.
STEP = 1 << 18


def _places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return (mix(words.hashes) % np.uint64(PLACES)).astype(np.int32), words.bounds


def _best(places: np.ndarray, bounds: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The likeliest topic of every document; -1 for one without words."""
    best = np.full(len(bounds) - 1, -1)
    some = np.flatnonzero(np.diff(bounds))
    at = 0
    while at < len(some):
        low = bounds[some[at]]
        to = max(at + 1, int(np.searchsorted(bounds[some + 1], low + STEP, "right")))
        high = bounds[some[to - 1] + 1]
        best[some[at:to]] = np.add.reduceat(logs[places[low:high]], bounds[some[at:to]] - low).argmax(1)
        at = to
    return best


def _logs(counts: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Log shares of each topic's words, drawn towards those of the corpus while the topic has few."""
    shares = (every + 0.1) / (every + 0.1).sum()
    return np.log((counts + ENOUGH * shares[:, None]) / (counts.sum(0) + ENOUGH)).astype(np.float32)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        places, bounds = _places(batch.column(0))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(places.astype(np.uint64) + np.uint64(1)))])
        own = mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(16)
        rank = (np.minimum(np.diff(bounds), ENOUGH) << 48) + own.astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(places)), pa.array(rank)], ["places", "rank"])


def _count(logs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES * TOPICS, np.int64)
        for batch in batches:
            lists = batch.column(0)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            places, bounds = lists.flatten().to_numpy(), bounds - bounds[0]
            topics = np.repeat(_best(places, bounds, logs), np.diff(bounds))
            counts += np.bincount(places * np.int64(TOPICS) + topics, minlength=len(counts))
        used = np.flatnonzero(counts.reshape(PLACES, TOPICS).any(1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * TOPICS, pa.int32()), pa.array(counts.reshape(PLACES, TOPICS)[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["place", "counts"])

    return count


def _counted(texts: DataFrame, logs: np.ndarray) -> np.ndarray:
    """Word counts of the topics (PLACES x TOPICS) when every text goes to its likeliest one."""
    sums = [F.sum(F.col("counts")[i]).alias(f"t{i}") for i in range(TOPICS)]
    # At most PLACES rows, whatever the corpus.
    table = texts.select("places").mapInArrow(_count(logs), "place long, counts array<long>").groupBy("place").agg(*sums).toArrow()
    counts = np.zeros((PLACES, TOPICS))
    if len(table):
        counts[table["place"].to_numpy()] = np.stack([table[f"t{i}"].to_numpy() for i in range(TOPICS)], 1)
    return counts


def learn_topics(df: DataFrame, text: str = "text") -> np.ndarray:
    """Log shares of words (PLACES x TOPICS), learned from all texts."""
    texts = stored(df.select(text).mapInArrow(_read, "places array<int>, rank long"), "text-words")
    first = [r[1] for r in texts.groupBy(F.col("rank") % TOPICS).agg(F.max("rank")).collect()]
    counts = np.zeros((PLACES, TOPICS))
    for topic, row in enumerate(texts.where(F.col("rank").isin(first)).dropDuplicates(["rank"]).orderBy("rank").collect()):
        np.add.at(counts[:, topic], np.array(row["places"], np.int64), 1)
    every = _counted(texts, np.zeros((PLACES, TOPICS), np.float32)).sum(1)
    for _ in range(ROUNDS):
        counts = _counted(texts, _logs(counts, every))
    return _logs(counts, every)


def text_topic(df: DataFrame, logs: np.ndarray, text: str = "text") -> Column:
    """A struct of the text's ``topic`` (NULL without words) and its number of ``words``."""
    shared = df.sparkSession.sparkContext.broadcast(logs)

    @sliced
    def read(texts: pa.Array) -> pa.Array:
        places, bounds = _places(texts)
        best = _best(places, bounds, shared.value)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32(), mask=best < 0), pa.array(np.diff(bounds), pa.int32())], ["topic", "words"])

    return F.arrow_udf(read, "topic int, words int")(text)
