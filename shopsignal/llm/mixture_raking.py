"""Sampling documents so that tokens meet target shares: iterative proportional fitting.

Tokens are added up per cell (source, language, topic). Raking multiplies cell weights
so that one margin after the other meets its targets, until all do. A document is then
kept with the probability of its cell, drawn from a hash of its key, so that a
repeated run keeps the same documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import sent_if_small, stored, without

#: The most cells that are raked in one process; more are raked by grouped sums over the cluster.
LOCAL_CELLS = 500_000
#: Categories of a margin that are sent to every task.
SENT = 200_000


def _joined(table: DataFrame, factors: dict[int, DataFrame]) -> DataFrame:
    return reduce(lambda t, i: t.join(factors[i], f"m{i}", "left"), factors, table)


def _product(margins) -> Column:
    return reduce(lambda product, i: product * F.col(f"f{i}"), margins, F.lit(1.0))


def _rake_here(cells: DataFrame, shares: dict[int, DataFrame], rounds: int, tolerance: float) -> dict[int, DataFrame]:
    table, wanted = cells.toArrow(), {i: s.toArrow() for i, s in shares.items()}
    places = {i: pc.index_in(table[f"m{i}"], wanted[i][f"m{i}"].combine_chunks()).to_numpy() for i in wanted}
    tokens = table["tokens"].to_numpy().astype(float)
    factors = {i: np.ones(len(w)) for i, w in wanted.items()}
    for _ in range(rounds):
        worst = 0.0
        for i, w in wanted.items():
            share = w["share"].to_numpy()
            others = np.prod([factors[j][places[j]] for j in factors if j != i], axis=0)
            now = np.bincount(places[i], tokens * others, len(share))
            worst = max(worst, float(np.abs(share - now * factors[i])[now > 0].max(initial=0)))
            factors[i] = np.divide(share, now, out=np.zeros(len(share)), where=now > 0)
        if worst < tolerance:
            break
    return {i: cells.sparkSession.createDataFrame(pa.table({f"m{i}": w[f"m{i}"], f"f{i}": factors[i]})) for i, w in wanted.items()}


def _rake_spread(cells: DataFrame, shares: dict[int, DataFrame], rounds: int, tolerance: float) -> dict[int, DataFrame]:
    factors = {i: s.select(f"m{i}", F.lit(1.0).alias(f"f{i}")) for i, s in shares.items()}
    for _ in range(rounds):
        worst = 0.0
        for i, share in shares.items():
            others = {j: f for j, f in factors.items() if j != i}
            now = _joined(cells, others).groupBy(f"m{i}").agg(F.sum(F.col("tokens") * _product(others)).alias("now"))
            changed = now.join(share, f"m{i}").join(factors[i], f"m{i}")
            off = F.when(F.col("now") > 0, F.abs(F.col("share") - F.col("now") * F.col(f"f{i}")))
            factor = F.when(F.col("now") > 0, F.col("share") / F.col("now")).otherwise(0.0)
            changed = stored(changed.select(f"m{i}", factor.alias(f"f{i}"), off.alias("off")), "mixture-factors")
            worst = max(worst, changed.agg(F.max("off")).first()[0] or 0.0)
            factors[i] = sent_if_small(changed.drop("off"), SENT)
        if worst < tolerance:
            break
    return factors


def rake(cells: DataFrame, shares: dict[int, DataFrame], rounds: int = 200, tolerance: float = 1e-6) -> dict[int, DataFrame]:
    """A factor ``f<i>`` for every category ``m<i>``, so that tokens times factors have the target shares on every margin."""
    fit = _rake_here if cells.count() <= LOCAL_CELLS else _rake_spread
    return fit(cells, shares, rounds, tolerance)


def _full_weight(weights: DataFrame, keep: float | None) -> float:
    """The weight from which on a cell keeps all its documents, when rates in proportion to the weights keep the share ``keep`` of all tokens."""
    top, total = weights.agg(F.max("weight"), F.sum("tokens")).first()
    if keep is None or not top:
        return top or 1.0
    limit = float("inf")
    while True:
        full = F.col("weight") >= limit
        whole, mass = weights.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("tokens") * F.col("weight")))).first()
        left = keep * total - whole
        lower = mass / left if mass > 0 and left > 0 else limit
        if lower >= limit * (1 - 1e-9):
            return limit
        limit = lower


def sampling_rates(df: DataFrame, margins: list[str], tokens: str, evenness: float = 0.3, targets: dict[str, dict[str, float]] | None = None, keep: float | None = None, within: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``sampling_rate``, the share of a document's cell to keep.

    Targets are token shares per category of a margin. A margin without given ones gets
    its present shares to the power 1 - ``evenness``: 0 leaves the mixture, 1 makes it
    even. ``keep`` is the share of all tokens to keep: a cell too small for its part of
    them keeps all its documents, and the others make up for it. Without ``keep``, rates
    are as high as they can be with every target met in full. NULL is a category.

    ``within`` maps a margin to an earlier one that its categories depend on, as topics do
    on the language: it is then evened out inside each category of that one, since targets
    for both on their own would contradict each other.
    """
    parents = {margins.index(a): margins.index(b) for a, b in (within or {}).items()}
    own = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")) for c in margins]
    named = [(F.concat_ws("\n", own[parents[i]], c) if i in parents else c).alias(f"m{i}") for i, c in enumerate(own)]
    keys = [f"m{i}" for i in range(len(margins))]
    cells = df.select(*named, F.col(tokens).alias("tokens")).groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "mixture-cells")
    shares = {}
    for i, name in enumerate(margins):
        if i in parents:
            above = f"m{parents[i]}"
            parts = cells.groupBy(f"m{i}", above).agg(F.pow(F.sum("tokens"), F.lit(1 - evenness)).alias("part"))
            parts = stored(parts, "mixture-shares")
            wholes = parts.groupBy(above).agg(F.sum("part").alias("whole")).join(shares[parents[i]], above)
            shares[i] = stored(parts.join(wholes, above).select(f"m{i}", (F.col("share") * F.col("part") / F.col("whole")).alias("share")), "mixture-shares")
            continue
        sums = cells.groupBy(f"m{i}").agg(F.sum("tokens").alias("tokens"))
        given = (targets or {}).get(name)
        if given:
            wanted = df.sparkSession.createDataFrame([(k, float(v)) for k, v in given.items()], f"m{i} string, share double")
            sums = sums.join(wanted, f"m{i}", "left").select(f"m{i}", F.coalesce("share", F.lit(0.0)).alias("share"))
        else:
            sums = sums.select(f"m{i}", F.pow("tokens", F.lit(1 - evenness)).alias("share"))
        sums = stored(sums, "mixture-shares")
        whole = sums.agg(F.sum("share")).first()[0] or 1.0
        shares[i] = sums.select(f"m{i}", (F.col("share") / whole).alias("share"))
    factors = {i: sent_if_small(stored(f, "mixture-factors"), SENT) for i, f in rake(cells, shares).items()}
    limit = _full_weight(stored(_joined(cells, factors).select("tokens", _product(factors).alias("weight")), "mixture-weights"), keep)
    df = without(df, "sampling_rate")
    rated = _joined(df.select(F.struct("*").alias("row"), *named), factors)
    rate = F.coalesce(F.least(F.lit(1.0), _product(factors) / limit), F.lit(1.0))
    return rated.select(*[F.col(f"row.`{c}`") for c in df.columns], rate.alias("sampling_rate"))


def sampled(df: DataFrame, key: str = "doc_id", seed: int = 7) -> Column:
    """Whether a row with a ``sampling_rate`` is in the sample; equal keys are kept or left together."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))
    return draw < F.col("sampling_rate")
