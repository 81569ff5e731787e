"""A maximum-entropy language model over hashed features, and the scores that it gives texts.

The next word is predicted in two steps: its class, by a softmax over hashed features of
the words before it (the last one, the one before that, and both together), then the
word within its class, by its frequency. The most frequent words are classes of their
own, the others are classed by their last two bytes, which tell language and word form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored
from shopsignal.llm.term_sums import add_term_sums
from shopsignal.llm.words import mix, sliced, split_words, text_slices

CLASSES = 64
#: Classes of one frequent word each.
OWN = 24
#: The fewest buckets of context features; they grow with the square root of the vocabulary.
BUCKETS = 1 << 13
#: Tokens that one learner reads for each bucket.
LESSON = 128
#: Tokens of one gradient update.
STEP = 4096
RATE = 0.3
END = np.uint64(0x5DEECE66D1CE4E5B)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of all tokens (words, and an end after each text), and each text's bounds."""
    words = split_words(texts, lower=True)
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    last = words.ends - 1
    ending = lower[words.data[last]] * np.uint64(256) + lower[words.data[np.maximum(last - 1, words.starts)]]
    ending = OWN + (mix(ending + np.uint64(1)) % np.uint64(CLASSES - OWN)).astype(np.int64)
    stops = words.bounds[1:]
    return np.insert(words.hashes, stops, END), np.insert(ending, stops, OWN), words.bounds + np.arange(len(words.bounds))


def _classes(hashes: np.ndarray, endings: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """``frequent``: the sorted hashes of the words that are classes of their own."""
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, endings)


def _features(hashes: np.ndarray, bounds: np.ndarray, buckets: int) -> np.ndarray:
    """Three buckets per token; before a text stand two ends."""
    back = []
    for distance in (1, 2):
        earlier = np.full(len(hashes), END, np.uint64)
        earlier[distance:] = hashes[: max(0, len(hashes) - distance)]
        for shift in range(distance):
            at = bounds[:-1] + shift
            earlier[at[at < bounds[1:]]] = END
        back.append(earlier)
    one, two = back
    keys = (mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(mix(one) + two))
    return np.stack([(k % np.uint64(buckets - 1)).astype(np.int64) + 1 for k in keys], 1)


def _log_shares(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]] + weights[0]
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _learn(frequent: np.ndarray, start: np.ndarray):
    """Gradient updates over one partition; gives each touched bucket's weights and its uses."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, uses = start.copy(), np.full(len(start), 1e-6, np.float32), np.zeros(len(start), np.int64)
        for batch in text_slices(batches):
            hashes, endings, bounds = tokens(batch.column(0))
            classes, features = _classes(hashes, endings, frequent), _features(hashes, bounds, len(start))
            for a in range(0, len(hashes), STEP):
                seen, wanted = features[a : a + STEP], classes[a : a + STEP]
                errors = np.exp(_log_shares(weights, seen))
                errors[np.arange(len(wanted)), wanted] -= 1
                for column in (*seen.T, np.zeros(len(wanted), np.int64)):
                    order = np.argsort(column, kind="stable")
                    first = np.flatnonzero(np.diff(column[order], prepend=-1))
                    gradient, at = np.add.reduceat(errors[order], first), column[order][first]
                    squares[at] += (gradient**2).sum(1)
                    weights[at] -= RATE * gradient * 4 / np.sqrt(squares[at])[:, None]
                    uses[at] += np.diff(first, append=len(column))
        touched = np.flatnonzero(uses)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(touched) + 1) * CLASSES, pa.int32()), pa.array(weights[touched].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(touched), lists, pa.array(uses[touched])], ["bucket", "weights", "uses"])

    return learn


def train(texts: DataFrame, frequent: np.ndarray, n_tokens: int, n_words: int, rounds: int = 1) -> np.ndarray:
    """Weights (buckets x CLASSES) learned from the one column of ``texts``, which has ``n_tokens``, ``n_words`` of them distinct.

    The texts are dealt evenly to learners of about the same number of tokens, however
    they were partitioned before. In each round every learner starts from the same
    weights and updates them over its texts; then they are averaged by use. A learner
    that is lost starts again.
    """
    buckets = max(BUCKETS, 1 << round(np.log2(8 * np.sqrt(n_words + 1))))
    weights = np.zeros((buckets, CLASSES), np.float32)
    lessons = texts.repartition(max(1, round(n_tokens / (LESSON * buckets))))
    for _ in range(rounds):
        learned = lessons.mapInArrow(_learn(frequent, weights), "bucket long, weights array<float>, uses long")
        means = [(F.sum(F.col("weights")[i].cast("double") * F.col("uses")) / F.sum("uses")).alias(f"w{i}") for i in range(CLASSES)]
        # At most one row a bucket.
        table = learned.groupBy("bucket").agg(*means).toArrow()
        if len(table):
            weights[table["bucket"].to_numpy()] = np.stack([table[f"w{i}"].to_numpy() for i in range(CLASSES)], 1)
    return weights


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, endings, _ = tokens(batch.column(0))
        terms, first, times = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(endings[first]), pa.array(times, pa.int64())], ["term", "ending", "times"])


def score_texts(df: DataFrame, held_out: Column, text: str = "text", rounds: int = 1) -> DataFrame:
    """Every column but the text, and the scores of a model learned from the rows that aren't held out.

    ``held_out``; ``n_tokens`` (words and one end), ``n_known`` (tokens that are in the
    training texts), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies) and ``score`` (by the model). NULL and empty texts are an end alone. A
    NULL in ``held_out`` counts as false. Columns of ``df`` with these names are replaced.
    """
    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    columns = [c for c in df.columns if c != text and c.lower() not in names]
    rows = df.select(F.struct(F.lit(0), *columns).alias("_kept"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"))
    training = rows.where("not held_out").select("_text")
    counts = training.mapInArrow(_vocabulary, "term long, ending long, times long").groupBy("term", "ending").agg(F.sum("times").alias("times"))
    table = stored(counts.select("*", F.log10(F.col("times") + 1.0).alias("value")), "word-counts")

    top = table.orderBy(F.desc("times"), "term").limit(OWN).collect()
    frequent = np.sort(np.array([r["term"] for r in top] or [0], np.int64).view(np.uint64))
    sizes = np.zeros(CLASSES)
    for ending, times, terms in table.groupBy("ending").agg(F.sum("times"), F.count("*")).collect():
        sizes[ending] = times + terms
    total, distinct = table.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    for r in top:
        sizes[r["ending"]] -= r["times"] + 1
        sizes[np.searchsorted(frequent, np.int64(r["term"]).view(np.uint64))] = r["times"]
    # A class of endings keeps one share for words not seen in training; a frequent word is certain in its class.
    within = np.log10(sizes + 1)
    shared = df.sparkSession.sparkContext.broadcast(train(training, frequent, total, distinct, rounds))

    @sliced
    def score(texts: pa.Array) -> pa.Array:
        hashes, endings, bounds = tokens(texts)
        classes, features = _classes(hashes, endings, frequent), _features(hashes, bounds, len(shared.value))
        logs = np.empty(len(hashes))
        for a in range(0, len(hashes), STEP):
            chosen = classes[a : a + STEP]
            logs[a : a + STEP] = _log_shares(shared.value, features[a : a + STEP])[np.arange(len(chosen)), chosen] / np.log(10)
        sums = np.add.reduceat(logs - within[classes], bounds[:-1]) if len(texts) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.float64())], ["n", "log"])

    def terms(texts: pa.Array) -> list[np.ndarray]:
        hashes, _, bounds = tokens(texts)
        return [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    scored = rows.select("_kept", "held_out", F.arrow_udf(score, "n long, log double")("_text").alias("_classes"), "_text")
    summed = add_term_sums(scored, "_text", table, terms)
    return summed.select(
        *[F.col(f"_kept.`{c}`") for c in columns],
        "held_out",
        F.col("_classes.n").alias("n_tokens"),
        F.col("found").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("total") - F.col("_classes.n") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("total") + F.col("_classes.log")).alias("score"),
    )
