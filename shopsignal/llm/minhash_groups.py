"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

* A document's set of word shingles gets a signature of independent minimum hashes.
  Sets that agree on all rows of a band are candidates. With these bands a pair at the
  threshold of 0.8 shares none with a chance of 7 in 100 million.
* A candidate pair's signatures are compared batch by batch. After each batch the
  agreements so far give a posterior of the pair's similarity; where a similarity at
  the threshold has become less likely than the chosen miss probability, the pair is dropped.
* Survivors are compared on their whole sets.

Sets that share a band aren't paired at once. First each is compared with one other
set only: of those it shares bands with, the one that shares most bands with all (the
original of edited copies).

What is still in different groups is described by how it differs from the central set of
each of its bands. If two sets together differ from it in no more shingles than linked
sets may differ in, both link with it and are in one group already. So two sets that
link across groups share some of their differences, and these are joined on them, the
rarest first. Edits of one text are mostly different ones: a large group of texts that
are alike but below the threshold forms few pairs. A parity sketch, whose distance never
exceeds the true difference, drops most of these.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.components import components
from shopsignal.llm.exact_links import differences, linked_pairs, lowest_ids
from shopsignal.llm.shingle_join import SKETCH, set_key, shingle_sets
from shopsignal.llm.tables import stored
from shopsignal.llm.words import mix, sliced

BANDS, ROWS = 54, 6
#: Hashes of a signature that are compared before the next look at the posterior.
BATCH = 36
#: The most likely a dropped pair is to be similar after all.
MISS = 1e-6

_DRAWN = np.random.default_rng(11).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minimum hashes of every set, one row a set; no set is empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    columns = [mix(np.minimum.reduceat((shingles ^ salt) * odd, starts)) for salt, odd in _DRAWN.T]
    return np.stack(columns, axis=1)


def least_agreements(hashes: int, percent: int, values: int = 256, miss: float = MISS) -> int:
    """How many of so many hashes must agree for a pair to stay.

    With a uniform prior, the posterior chance of a similarity of t or more after m of n
    agreements is that of m or fewer successes in n + 1 trials at t. Only a part of each
    hash is compared; it agrees by chance once in ``values`` times.
    """
    t = percent / 100 + (1 - percent / 100) / values
    chance, m = 0.0, -1
    while chance < miss:
        m += 1
        chance += comb(hashes + 1, m) * t**m * (1 - t) ** (hashes + 1 - m)
    return m


def _describe(width: int):
    @sliced
    def describe(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        some = np.array([len(s) > 0 for s in sets], bool)
        hashes = np.zeros((len(sets), BANDS * ROWS), np.uint64)
        if some.any():
            hashes[some] = signatures([s for s in sets if len(s)])
        bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            bands = mix(bands * np.uint64(31) + hashes[:, i::ROWS])
        ends = pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32())
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([row.tobytes() for row in hashes.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))),
            ],
            ["n", "node", "signature", "bands"],
        )

    return F.arrow_udf(describe, "n long, node long, signature binary, bands array<long>")


def _may_link(percent: int):
    least = [least_agreements(n, percent) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(len(a), -1) for c in (a, b))
        agreed, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for batch, needed in enumerate(least):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            agreed[left] += (x[left, part] == y[left, part]).sum(axis=1)
            left = left[agreed[left] >= needed]
        return pa.array(np.isin(np.arange(len(a)), left))

    return compare


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the signatures leave, with the rows ``i`` and ``j`` that have these sets."""
    one = sets.select(F.col("node").alias("a"), F.col("id").alias("i"), F.col("signature").alias("s"))
    two = sets.select(F.col("node").alias("b"), F.col("id").alias("j"), F.col("signature").alias("t"))
    compared = pairs.join(one, "a").join(two, "b").where(F.arrow_udf(_may_link(percent), "boolean")("s", "t"))
    return stored(compared.select("a", "b", "i", "j"), "near-pairs")


def _centred(apart: DataFrame) -> DataFrame:
    """``apart`` with the most central set of each band, ``c``: the one that shares most bands with all."""
    sizes = apart.groupBy("band").agg(F.count("*").alias("size"))
    shared = apart.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = stored(apart.join(shared, "node"), "weighed-bands")
    centres = weighed.groupBy("band").agg(F.max(F.struct("weight", "node", "n", "component")).alias("c"))
    return weighed.join(centres, "band").where("node <> c.node")


def _central(apart: DataFrame, percent: int) -> DataFrame:
    """Each set, ``b``, with the most central set that it shares a band with, ``a``."""
    met = _centred(apart).where(f"100 * least(n, c.n) >= {percent} * greatest(n, c.n)")
    return met.groupBy(F.col("node").alias("b")).agg(F.max("c").alias("c")).select("b", F.col("c.node").alias("a"))


def _grouped(rows: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """``rows`` with the ``component`` of their ``node``: itself where it has no links."""
    found = components(links).withColumnRenamed("node", node)
    return rows.join(found, node, "left").withColumn("component", F.coalesce("component", node))


def _spread(rows: DataFrame, *by: str) -> DataFrame:
    """How many rows (``size``) the keys have that several components share."""
    sizes = rows.groupBy(*by).agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return sizes.where("low < high").drop("low", "high")


def alike_differences(unlike: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets, ``a`` and ``b``, that may link, by what they share of their differences from the same central set.

    ``unlike``: the central set ``a``, the set ``b``, its size ``n``, its ``component``, its
    parity sketch ``bits`` and the ``shingles`` that only one of both has. Two sets differ in all these shingles but
    those they share. So linked sets share one near the start of both lists, as long as
    the lists have the same order.
    """
    rows = unlike.select("a", "b", "n", "component", F.size("shingles").alias("differ"), F.explode("shingles").alias("shingle"))
    shared = rows.join(stored(_spread(rows, "a", "shingle"), "shared-differences"), ["a", "shingle"])
    # Shingles that sets of one component alone differ in come first; they are only counted.
    own = Window.partitionBy("a", "b")
    place = F.col("differ") - F.count("*").over(own) + F.row_number().over(own.orderBy("size", "shingle"))
    placed = shared.withColumn("place", place).drop("size").join(unlike.select("a", "b", "bits"), ["a", "b"])
    placed = stored(placed, "placed-differences")
    # Of two linked sets, the one with fewer differences shares one of its first.
    first = placed.where(f"{2 * percent} * (place - 1) <= {100 - percent} * n")
    distance = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(SKETCH // 64))
    may_share = "1 + least(x.differ - x.place, y.differ - y.place)"
    conditions = [
        "x.a = y.a and x.shingle = y.shingle and x.component <> y.component",
        "(x.differ < y.differ or x.differ = y.differ and x.b < y.b)",
        f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)",
        f"{100 + percent} * (x.differ + y.differ - 2 * ({may_share})) <= {100 - percent} * (x.n + y.n)",
        f"{100 + percent} * ({distance}) <= {100 - percent} * (x.n + y.n)",
    ]
    pairs = first.alias("x").join(placed.alias("y"), F.expr(" and ".join(conditions)))
    return pairs.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 2, percent: int = 80) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``component_id``, the smallest key reachable by links, and ``kept``: whether that is the row's own.

    Words are runs of anything but ASCII white space, A-Z read as a-z. A text with
    fewer than ``width`` words is one shingle; NULL, empty and blank texts have none
    and link with nothing. Keys are unique numbers; a repeated key gives a row each
    time. The bands are laid out for a ``percent`` of 80 or more.
    """
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = stored(texts.select("id", _describe(width)("text").alias("d")).select("id", "d.*"), "signatures")
    sets = described.where("n > 0").groupBy("node").agg(F.min_by(F.struct("id", "n", "signature", "bands"), "id").alias("s"))
    sets = stored(sets.select("node", "s.*"), "distinct-sets")
    members = sets.select("node", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1").select("band")
    apart = stored(members.join(shared, "band").withColumn("component", F.col("node")), "shared-bands")

    links = stored(linked_pairs(_near(_central(apart, percent), sets, percent), texts, width, percent), "set-links")
    joined = stored(_grouped(apart.drop("component"), links, "node"), "banded-groups")
    apart = stored(joined.join(_spread(joined, "band").select("band"), "band", "leftsemi"), "bands-apart")
    if not apart.isEmpty():
        rows = sets.select("node", "id")
        centred = _centred(apart).select(F.col("c.node").alias("a"), F.col("node").alias("b")).distinct()
        centred = stored(centred.join(rows.toDF("a", "i"), "a").join(rows.toDF("b", "j"), "b"), "centred-sets")
        unlike = stored(differences(centred, texts, width), "differences")
        close = unlike.where(f"{100 + percent} * size(shingles) <= {100 - percent} * (m + n)").select("a", "b")
        links = stored(links.union(close), "set-links")
        across = alike_differences(stored(_grouped(unlike, links, "b"), "grouped-differences"), percent)
        links = stored(links.union(linked_pairs(_near(across, sets, percent), texts, width, percent)), "set-links")
    grouped = lowest_ids(described, sets, links)
    return grouped.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def first_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without near duplicates: of each group the rows with the smallest key stay."""
    groups = near_duplicate_groups(df, key, text).where("not kept").select(F.col(key).alias("_dropped"))
    return df.join(groups.distinct(), df[key] == F.col("_dropped"), "leftanti")
