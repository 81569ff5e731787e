"""Exact similarity join of documents on their word shingles, and the groups it forms.

Two documents link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold. The method is a partition of the shingle universe:

* Sets of about the same size (bands by powers of two; a set near the upper end of
  its band also takes part in the next) cut the space of shingle hashes into the
  same segments. A set's segment is known by one hash of the shingles in it.
* Linked sets differ in few shingles (``budget``), so of any ``budget + 1`` segments
  one is the same in both. Only that many filled segments, in hash order, are
  indexed, and some spare ones. A set with too few filled segments adds the
  segments' one-deletion neighbourhoods, which cover two differences each.
* Segments that many sets share (a passage found all over the corpus) are costly and
  say little. The spare segments pay for leaving them out. Only sets in which they
  outnumber the spare ones are indexed anew, by their rarest single shingles. Where
  one of these is still common, all that share it are first compared with the most
  typical of them, then what is still apart is compared in full.
* Candidates are sifted by a parity sketch, whose distance never exceeds the true
  difference, and verified on the texts' whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.llm.components import components
from shopsignal.llm.tables import sent_if_small, stored
from shopsignal.llm.words import mix, sliced, split_words, text_slices, windows

#: Sets that share a segment up to this number are compared pair by pair.
RARE = 16
#: Sets up to this size use single shingles as segments.
SMALL = 32
#: Shingles in a segment, at the upper end of a band.
FILL = 2.4
#: Bits of the smallest sketch.
SKETCH = 1024
#: Shingles for each bucket of the index: a task looks through one bucket at a time.
BUCKET = 1 << 20
#: Index entries that are packed together.
PACK = 1 << 18
#: The lower bytes of a segment's number that are stored, and those of a set's key.
SEGMENT_BYTES, SET_BYTES = 5, 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle, an empty one has none."""
    words = split_words(texts, lower=True)
    runs, bounds = windows(words, width)
    sets = []
    for i in range(len(texts)):
        if bounds[i] < bounds[i + 1]:
            own = np.sort(runs[bounds[i] : bounds[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            short = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            value = np.full(min(len(short), 1), len(short), np.uint64)
            for h in short:
                value = mix(value * np.uint64(31) + h)
            sets.append(value)
    return sets


def set_key(own: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal keys."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def parity_sketch(own: np.ndarray) -> bytes:
    """A bit per hash bucket: whether an odd number of shingles fell into it."""
    size = max(SKETCH, 1 << (len(own).bit_length() + 1))
    odd = np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """Never more than the number of shingles that only one of the two sets has."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def budget(n: int, percent: int) -> int:
    """The most shingles in which a set of n and a linked set of at least its size differ."""
    return (n + n * 100 // percent) * (100 - percent) // (100 + percent)


def segments(own: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The hashes under which a set is indexed, and how many widely shared ones it can do without."""
    n = len(own)
    need = budget(n, percent) + 1
    band = n.bit_length() - 1
    out, spare = [], budget(-(-n * percent // 100), percent) // 4
    for b in (band, band + 1):
        if b > band and n * 100 < percent << b:
            continue
        count = 1 << 32 if 2 << b <= SMALL else int((2 << b) / FILL)
        place = ((own >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        salt = place[first] * np.uint64(64) + np.uint64(b)
        sums = np.add.reduceat(mix(own), first)
        want = need + budget(n, percent) // 4
        out.append(mix(sums[:want] + mix(salt[:want])))
        if len(first) < want:
            spare = 0
        if len(first) < need:
            sizes = np.diff(np.append(first, n))
            many = np.repeat(sizes > 1, sizes)
            out.append(mix((np.repeat(sums, sizes) - mix(own))[many] + np.repeat(mix(salt), sizes)[many]))
    return np.concatenate(out), spare


def _describe(width: int):
    @sliced
    def describe(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parity_sketch(s) for s in sets], pa.binary()),
            ],
            ["n", "node", "sketch"],
        )

    return F.arrow_udf(describe, "n long, node long, sketch binary")


def _numbered(own: np.ndarray, percent: int, bits: int) -> tuple[np.ndarray, int]:
    """``segments`` as numbers: ``bits`` for the bucket, then SEGMENT_BYTES. Two segments seldom share one, and links are verified."""
    found, spare = segments(own, percent)
    return found >> np.uint64(64 - 8 * SEGMENT_BYTES - bits), spare


def _index(width: int, percent: int, bits: int):
    """Rows of ``segment``, ``node`` and ``spare``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            unique = {set_key(s): s for s in shingle_sets(batch.column(0), width) if len(s)}
            found = [_numbered(s, percent, bits) for s in unique.values()]
            if not found:
                continue
            sizes = [len(x) for x, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([x for x, _ in found]).view(np.int64)),
                    pa.array(np.repeat(np.array(list(unique), np.int64), sizes)),
                    pa.array(np.repeat(np.array([s for _, s in found], np.int32), sizes)),
                ],
                ["segment", "node", "spare"],
            )

    return index


def _first_holders(found: np.ndarray) -> np.ndarray:
    """Places in the sorted segments of the first RARE + 1 entries of each."""
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    return np.flatnonzero(np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found))) <= RARE)


def pack(unique: dict[int, np.ndarray]) -> pa.RecordBatch:
    """The segments of some sets, by set key, as a row for each bucket.

    An entry takes nine bytes, less than half of what it takes as a row, and its bytes
    lie in planes, the sorted ones of which compress well. RARE + 1 holders of a
    segment are enough to tell that it is a common one.
    """
    found = np.concatenate([*unique.values(), np.zeros(0, np.uint64)])
    keys = np.repeat(np.array(list(unique), np.int64), [len(x) for x in unique.values()])
    order = np.argsort(found, kind="stable")
    order = order[_first_holders(found[order])] if len(order) else order
    found, keys = found[order], keys[order]
    planes = np.concatenate([found.view(np.uint8).reshape(-1, 8)[:, :SEGMENT_BYTES], keys.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]], 1).T
    buckets, starts = np.unique(found >> np.uint64(8 * SEGMENT_BYTES), return_index=True)
    packed = [planes[:, a:b].tobytes() for a, b in zip(starts, np.append(starts[1:], len(found)))]
    return pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), pa.array(packed, pa.binary())], ["bucket", "entries"])


def unpack(bucket: int, packed: list[bytes]) -> pa.RecordBatch:
    """The segments of one bucket that several sets share, with up to RARE + 1 of these (the last bytes of their keys)."""
    planes = np.concatenate([np.frombuffer(p, np.uint8).reshape(SEGMENT_BYTES + SET_BYTES, -1) for p in packed], 1)
    found, ends = np.zeros((2, planes.shape[1], 8), np.uint8)
    found[:, :SEGMENT_BYTES], ends[:, :SET_BYTES] = planes[:SEGMENT_BYTES].T, planes[SEGMENT_BYTES:].T
    found, ends = found.view(np.int64).ravel(), ends.view(np.int64).ravel()
    order = np.lexsort((ends, found))
    found, ends = found[order], ends[order]
    new = np.concatenate([[True], (found[1:] != found[:-1]) | (ends[1:] != ends[:-1])])
    found, ends = found[new], ends[new]
    kept = _first_holders(found)
    found, ends = found[kept], ends[kept]
    _, holders = np.unique(found, return_counts=True)
    holders = np.repeat(holders, holders)
    several = holders > 1
    numbers = found[several] + (bucket << 8 * SEGMENT_BYTES)
    return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ends[several]), pa.array(holders[several])], ["segment", "key_end", "held_by"])


def _shared_segments(texts: DataFrame, width: int, percent: int, bits: int) -> DataFrame:
    """``segment``, ``key_end`` and ``held_by`` (at most RARE + 1) for the segments that several sets share."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unique, entries = {}, 0
        for batch in text_slices(batches):
            for own in shingle_sets(batch.column(0), width):
                if len(own) and (key := set_key(own)) not in unique:
                    unique[key], _ = _numbered(own, percent, bits)
                    entries += len(unique[key])
                if entries >= PACK:
                    yield pack(unique)
                    unique, entries = {}, 0
        yield pack(unique)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, packed = None, []
        for batch in batches:
            for bucket, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if bucket != current and packed:
                    yield unpack(current, packed)
                    packed = []
                current = bucket
                packed.append(entries)
        if packed:
            yield unpack(current, packed)

    dealt = texts.select("text").mapInArrow(packs, "bucket long, entries binary").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(buckets, "segment long, key_end long, held_by long")


def _similar(width: int, percent: int):
    @sliced
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, width), shingle_sets(b, width)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _close(percent: int):
    def close(a: pa.Array, b: pa.Array, m: pa.Array, n: pa.Array) -> pa.Array:
        limits = (m.to_numpy() + n.to_numpy()) * (100 - percent) // (100 + percent)
        pairs = zip(a.to_pylist(), b.to_pylist(), limits.tolist())
        return pa.array([sketch_distance(x, y) <= limit for x, y, limit in pairs], pa.bool_())

    return F.arrow_udf(close, "boolean")


def _pairs(members: DataFrame, *conditions: str) -> DataFrame:
    """Distinct pairs of nodes that share a segment and meet the conditions on rows x and y."""
    shared = " and ".join(["x.segment = y.segment", "x.node < y.node", *conditions])
    rows = members.alias("x").join(members.alias("y"), F.expr(shared))
    return rows.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _across(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a segment and whose sketches allow a link."""

    def folded(sketches: pa.Array) -> pa.Array:
        rows = [np.bitwise_xor.reduce(np.frombuffer(s, np.int64).reshape(-1, SKETCH // 64)) for s in sketches.to_pylist()]
        return pa.array(rows, pa.list_(pa.int64()))

    bits = sets.join(sent_if_small(stored(apart.select("node").distinct(), "nodes-apart")), "node", "leftsemi")
    bits = stored(bits.select("node", "n", F.arrow_udf(folded, "array<long>")("sketch").alias("bits")), "folded-sketches")
    distance = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(SKETCH // 64))
    return _pairs(
        apart.select("segment", "node", "component").join(bits, "node"),
        "x.component <> y.component",
        f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)",
        f"{100 + percent} * ({distance}) <= {100 - percent} * (x.n + y.n)",
    )


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of sets that link."""
    pairs = stored(pairs, "candidate-pairs")
    sets = sets.join(sent_if_small(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "node", "leftsemi")
    one = sets.select(F.col("node").alias("a"), F.col("n").alias("m"), F.col("sketch").alias("s"), F.col("id").alias("i"))
    two = sets.select(F.col("node").alias("b"), "n", F.col("sketch").alias("t"), F.col("id").alias("j"))
    near = pairs.join(one, "a").join(two, "b").where(f"100 * least(m, n) >= {percent} * greatest(m, n)")
    near = stored(near.where(_close(percent)("s", "t", "m", "n")).select("a", "b", "i", "j"), "near-pairs")
    ends = sent_if_small(near.select(F.explode(F.array("i", "j")).alias("id")).distinct())
    needed = stored(texts.join(ends, "id", "leftsemi").dropDuplicates(["id"]), "near-texts")
    both = near.join(needed.toDF("i", "x"), "i").join(needed.toDF("j", "y"), "j")
    return both.where(_similar(width, percent)("x", "y")).select("a", "b")


def _rarest_shingles(bound: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The chosen sets' rarest shingles, as many as two linked sets can't both do without.

    ``typical``: by how many of the sets a set's shingles are held on average; edited
    copies have shingles of their own, their common original has none.
    """

    @sliced
    def shingles(own: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(own, width)], pa.list_(pa.int64()))

    ids = sent_if_small(stored(sets.join(bound, "node", "leftsemi").select("id", "node", "n"), "bound-sets"))
    chosen = texts.join(ids, "id").dropDuplicates(["node"])
    rows = stored(chosen.select("node", "n", F.explode(F.arrow_udf(shingles, "array<long>")("text")).alias("segment")), "bound-shingles")
    sizes = stored(rows.groupBy("segment").agg(F.count("*").alias("size")).where("size > 1"), "shared-shingles")
    # Shingles that no other set has are the rarest; they are only counted.
    own = Window.partitionBy("node")
    placed = rows.join(sent_if_small(sizes), "segment").select(
        "segment", "node", "size", "n", (F.col("n") - F.count("*").over(own)).alias("alone"), F.sum("size").over(own).alias("held"), F.row_number().over(own.orderBy("size", "segment")).alias("place")
    )
    rarest = placed.where(f"100 * (alone + place - 1) <= {100 - percent} * n")
    return rarest.select("segment", "node", ((F.col("held") + F.col("alone")) / F.col("n")).alias("typical"))


def _still_apart(held: DataFrame, found: DataFrame) -> DataFrame:
    """Members, with their components, of the segments that more than one component holds."""
    members = stored(held.join(found, "node", "left").select("segment", "node", "typical", F.coalesce("component", "node").alias("component")), "members")
    spread = members.groupBy("segment").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(members.join(spread.select("segment"), "segment", "leftsemi"), "sets-apart")


def similarity_groups(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links.

    Words are runs of anything but ASCII white space, A-Z read as a-z. A text with
    fewer than ``width`` words is one shingle; NULL, empty and blank texts have none
    and link with nothing. Texts with equal sets link whatever their number. Keys
    are unique numbers; a repeated key gives a row each time.
    """
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    described = stored(texts.select("id", _describe(width)("text").alias("d")).select("id", "d.*"), "shingle-sets")
    sets = described.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.min_by("sketch", "id").alias("sketch"))
    sets = stored(sets, "distinct-sets")
    shingles = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = min((shingles // BUCKET).bit_length(), 63 - 8 * SEGMENT_BYTES)

    shared = stored(_shared_segments(texts, width, percent, bits), "shared-segments")
    # Sets whose keys end alike all become candidates.
    ends = sent_if_small(sets.select("node", "n", F.expr(f"node & {(1 << 8 * SET_BYTES) - 1}").alias("key_end")))
    rare = shared.where(f"held_by <= {RARE}").join(ends, "key_end").select("segment", "node", "n")
    pairs = _pairs(rare, f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
    links = stored(_verified(pairs, sets, texts, width, percent), "set-links")

    common = shared.where(f"held_by > {RARE}").select("segment").distinct()
    if not common.isEmpty():
        index = texts.select("text").mapInArrow(_index(width, percent, bits), "segment long, node long, spare int")
        held = index.join(sent_if_small(common), "segment", "leftsemi").distinct()
        bound = held.groupBy("node").agg(F.count("*").alias("held"), F.min("spare").alias("spare")).where("held > spare").select("node")
        held = stored(_rarest_shingles(stored(bound, "bound-nodes"), sets, texts, width, percent), "rarest-shingles")
        apart = held.withColumn("component", F.col("node"))
        for best in (F.struct("typical", "node"), F.struct(F.xxhash64("node"), "node")):
            pivots = apart.groupBy("segment").agg(F.max_by(F.struct("node", "component"), best).alias("p"))
            tests = apart.join(pivots, "segment").where("component <> p.component")
            tests = tests.select(F.least("node", "p.node").alias("a"), F.greatest("node", "p.node").alias("b")).distinct()
            links = stored(links.union(_verified(tests, sets, texts, width, percent)), "set-links")
            apart = _still_apart(held, components(links))
        links = stored(links.union(_verified(_across(apart, sets, percent), sets, texts, width, percent)), "set-links")

    groups = sets.join(components(links), "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    found = stored(groups.join(lowest, "component").select("node", "component_id"), "set-groups")
    return described.join(found, "node", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def first_of_each_group(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` without near duplicates: the row with the smallest key of each group stays."""
    groups = similarity_groups(df, key, text)
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(key), "near-duplicates")
    return df.join(sent_if_small(dropped), key, "leftanti")
