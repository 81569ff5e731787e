"""Exact comparison of candidate pairs of texts on their word shingles, with few texts sent around."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.components import components
from shopsignal.llm.shingle_join import SKETCH, parity_sketch, set_key, shingle_sets
from shopsignal.llm.tables import sent_if_small, stored
from shopsignal.llm.words import text_slices

#: Texts that are compared with one other text in the same task.
TOGETHER = 500


def _side_by_side(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``text``, ``a``, ``b`` and ``part``: the text of every ``b``, after the one of its ``a`` (where both are equal).

    ``i`` and ``j`` of a pair are rows of ``texts`` (``id``, ``text``) with these sets. A
    text is sent once for each pair that has it as ``b``, and once for each TOGETHER
    pairs as ``a``, so one text with any number of partners is no burden.
    """
    sizes = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    parted = stored(pairs.join(sizes, "a").withColumn("part", F.expr(f"pmod(xxhash64(b), partners div {TOGETHER} + 1)")), "parted-pairs")
    heads = parted.select("a", F.col("a").alias("b"), "part", F.col("i").alias("id")).distinct()
    needed = stored(parted.select("a", "b", "part", F.col("j").alias("id")).union(heads), "texts-to-compare")
    rows = texts.join(sent_if_small(needed), "id").select("text", "a", "b", "part")
    return rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"), "b")


def _paired_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """Pairs ``a``, ``b`` with both sets, each once, from rows that lie side by side."""
    group, head, last = None, None, None
    for batch in text_slices(batches):
        found = []
        sets = shingle_sets(batch.column(0), width)
        for own, a, b, part in zip(sets, *[batch.column(i).to_pylist() for i in (1, 2, 3)]):
            if set_key(own) != b:
                continue
            if a == b:
                group, head, last = (a, part), own, None
            elif group == (a, part) and b != last:
                found.append((a, b, head, own))
                last = b
        yield found


def linked_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets link; ``i`` and ``j`` are rows of ``texts`` (``id``, ``text``) with these sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _paired_sets(batches, width):
            found = []
            for a, b, x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return _side_by_side(pairs, texts).mapInArrow(compare, "a long, b long")


def differences(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """For pairs as in ``linked_pairs``: ``a``, ``b``, the sizes ``m`` and ``n`` of their sets, the shingles that only one has, and ``bits``, the parity sketch of ``b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _paired_sets(batches, width):
            columns = [pa.array(c, pa.int64()) for c in ([s[0] for s in sets], [s[1] for s in sets], [len(s[2]) for s in sets], [len(s[3]) for s in sets])]
            only = [np.setxor1d(x, y, assume_unique=True).view(np.int64) for _, _, x, y in sets]
            bits = [np.bitwise_xor.reduce(np.frombuffer(parity_sketch(y), np.int64).reshape(-1, SKETCH // 64)) for *_, y in sets]
            columns += [pa.array(c, pa.list_(pa.int64())) for c in (only, bits)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "m", "n", "shingles", "bits"])

    return _side_by_side(pairs, texts).mapInArrow(compare, "a long, b long, m long, n long, shingles array<long>, bits array<long>")


def lowest_ids(described: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """``described`` (``id``, ``node``) with ``component_id``: the smallest id reachable by links, its own without any."""
    groups = sets.join(components(links), "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    found = stored(groups.join(lowest, "component").select("node", "component_id"), "set-groups")
    return described.join(found, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
