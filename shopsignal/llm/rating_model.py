"""Document quality from graded ratings, by ordinal regression on hashed text.

All grades share one weight per feature; ordered thresholds cut the score into grades
(a cumulative-link model with the logistic link). A document is described by which
words, word parts, punctuation runs and forms it has, not by how often, so that a few
telling words count in a long text too. Only features that go with the grade beyond chance get a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored, without
from shopsignal.llm.words import ALNUM, NOT_ALNUM, SPACES, mix, sliced, split_words

BITS = 20
#: Bytes of the word parts that are features.
PARTS = (5, 7)
#: Rated documents used for fitting, about; a larger number is sampled by a hash of the key.
RATED = 8_000
#: Standard errors by which a feature must depart from independence of the grade.
EVIDENCE = 6.0


def _parts(data: np.ndarray, size: int) -> np.ndarray:
    """One number for the ``size`` bytes from each place on, A-Z read as a-z; 0 where they hold a space or the data end."""
    values = np.arange(256, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values = values[data]
    parts, spaces = np.zeros(len(data), np.uint64), np.zeros(len(data), bool)
    for i in range(min(size, len(data))):
        parts[: len(data) - i] = (parts[: len(data) - i] << np.uint64(8)) | values[i:]
        spaces[: len(data) - i] |= values[i:] <= 32
    parts[spaces] = 0
    parts[max(0, len(data) - size + 1) :] = 0
    return parts


def features(texts: pa.Array, used: np.ndarray | None = None) -> list[np.ndarray]:
    """The sorted distinct feature numbers of every text, of those that ``used`` marks; none for a text without words."""
    plain = split_words(texts)
    kinds = [split_words(texts, NOT_ALNUM, lower=True), split_words(texts, ALNUM + SPACES)]
    data, offsets = plain.data, plain.offsets
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])[offsets]
    signs = np.concatenate([[0], np.cumsum(np.isin(data, list(b"#*$%&|<>!")))])[offsets]
    parts = [np.where(p > 0, mix(p + np.uint64(n)), 0) for n, p in ((n, _parts(data, n)) for n in PARTS)]
    out = []
    for i in range(len(texts)):
        own = [p[offsets[i] : max(offsets[i], offsets[i + 1] - n + 1)] for n, p in zip(PARTS, parts)]
        own += [mix(k.hashes[k.bounds[i] : k.bounds[i + 1]] + np.uint64(n)) for n, k in enumerate(kinds)]
        words = plain.hashes[plain.bounds[i] : plain.bounds[i + 1]]
        if not len(words):
            out.append(np.zeros(0, np.int64))
            continue
        size = offsets[i + 1] - offsets[i]
        forms = [
            min(9, 20 * (capitals[i + 1] - capitals[i]) // size),
            min(9, 50 * (signs[i + 1] - signs[i]) // size),
            10 * len(np.unique(words)) // len(words),
            len(words).bit_length(),
        ]
        own.append(mix(np.array([1000 * (n + 1) + f for n, f in enumerate(forms)], np.uint64)))
        numbers = (np.concatenate(own) >> np.uint64(64 - BITS)).astype(np.int64)
        out.append(np.unique(numbers if used is None else numbers[used[numbers]]))
    return out


class RatingModel:
    """``weights`` by feature number, and increasing ``thresholds``, one fewer than grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Per text, the probabilities of grades above 0, 1, ..."""
        scores = np.array([self.weights[f].sum() for f in features(texts, self.weights != 0)])
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50))) if len(scores) else np.zeros((0, len(self.thresholds)))


def fit(sets: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 400, decay: float = 1e-5) -> RatingModel:
    """Fit weights and thresholds to rated feature sets by gradient steps with momentum (Adam)."""
    # Counted set by set: all features in one array would take many times the memory of those that are chosen.
    counts = np.zeros((n_grades, 1 << BITS), np.int32)
    for own, grade in zip(sets, grades):
        counts[grade, own] += 1
    held = counts.sum(0)
    chosen = np.zeros(1 << BITS, bool)
    for k in range(n_grades - 1):
        above = grades > k
        share = above.mean() if len(grades) else 0.0
        extra = counts[k + 1 :].sum(0) - held * share
        chosen |= (held >= 5) & (np.abs(extra) > EVIDENCE * np.sqrt(held * max(share * (1 - share), 1e-9)))
    use = np.flatnonzero(chosen)
    inside = [np.searchsorted(use, own[chosen[own]]) for own in sets]
    rows, columns = np.repeat(np.arange(len(sets)), [len(x) for x in inside]), np.concatenate([*inside, np.zeros(0, np.int64)])
    above = np.stack([grades > k for k in range(n_grades - 1)], 1).astype(float)
    share = np.clip(above.mean(0) if len(grades) else np.full(n_grades - 1, 0.5), 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(1 / share - 1) + 1e-3 * np.arange(n_grades - 1))
    # The thresholds are the first one and the logarithms of the gaps after it, so they stay in order.
    x = np.concatenate([np.zeros(len(use)), cuts[:1], np.log(np.diff(cuts))])
    mean, square = np.zeros(len(x)), np.zeros(len(x))
    for step in range(1, steps + 1 if len(grades) else 1):
        weights, first, gaps = x[: len(use)], x[len(use)], np.exp(x[len(use) + 1 :])
        cuts = first + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(rows, weights=weights[columns], minlength=len(grades))
        tail = 1 / (1 + np.exp(np.clip(cuts - scores[:, None], -50, 50)))
        grade = np.concatenate([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))], 1)
        chance = np.maximum(grade[np.arange(len(grades)), grades] - grade[np.arange(len(grades)), grades + 1], 1e-12)
        slope = tail * (1 - tail) / chance[:, None]
        at = np.arange(n_grades - 1)
        pull = slope * ((grades[:, None] == at + 1).astype(float) - (grades[:, None] == at))
        by_cut = pull.mean(0)
        gradient = np.concatenate(
            [
                -np.bincount(columns, weights=pull.sum(1)[rows], minlength=len(use)) / len(grades) + decay * weights,
                [by_cut.sum()],
                np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
            ]
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[use] = x[: len(use)]
    return RatingModel(weights, x[len(use)] + np.concatenate([[0], np.cumsum(np.exp(x[len(use) + 1 :]))]))


def learn_ratings(df: DataFrame, ratings: DataFrame, grade: str, n_grades: int, key: str = "doc_id", text: str = "text", rated: int = RATED) -> RatingModel:
    """Fit to the documents of ``df`` that ``ratings`` grades from 0 to ``n_grades`` - 1.

    About ``rated`` of them are used. Ratings without a key or grade, or for documents not
    in ``df``, are left out; without any, every grade has the same chance.
    """
    usable = ratings.where(F.col(key).isNotNull() & F.col(grade).between(0, n_grades - 1)).select(key, F.col(grade).cast("int").alias("_grade"))
    share = min(1.0, rated / max(1, usable.count()))
    usable = usable.where(F.pmod(F.xxhash64(F.lit(3), key), F.lit(1_000_000)) < int(share * 1_000_000))
    # About ``rated`` rows of two numbers.
    sample = df.select(key, text).join(F.broadcast(usable), key)

    @sliced
    def described(texts: pa.Array) -> pa.Array:
        return pa.array(features(texts), pa.list_(pa.int32()))

    describe = F.arrow_udf(described, "array<int>")
    table = sample.select(key, "_grade", describe(text).alias("f")).toArrow()
    order = pc.sort_indices(table.select([key, "_grade"]), [(key, "ascending"), ("_grade", "ascending")]).to_numpy()
    # Views of the table, not a sorted copy.
    sets = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in table["f"]]
    return fit([sets[i] for i in order], table["_grade"].to_numpy()[order].astype(np.int64), n_grades)


def rate_texts(df: DataFrame, model: RatingModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """``df`` with ``expected_grade``, ``top_chance`` (of the best grade) and ``kept`` (``top_chance`` of ``least`` or more).

    A NULL text or one without words is rated 0 and not kept. Existing columns of these
    names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @sliced
    def rate(texts: pa.Array) -> pa.Array:
        tails = RatingModel(*shared.value).tails(texts)
        words = np.diff(split_words(texts).bounds) > 0
        return pa.StructArray.from_arrays([pa.array(tails.sum(1) * words), pa.array(tails[:, -1] * words)], ["grade", "top"])

    df = without(df, *[c for c in ("expected_grade", "top_chance", "kept") if c != text])
    rated = df.select("*", F.arrow_udf(rate, "grade double, top double")(text).alias("_rating"))
    return rated.select(*df.columns, F.col("_rating.grade").alias("expected_grade"), F.col("_rating.top").alias("top_chance"), (F.col("_rating.top") >= least).alias("kept"))
