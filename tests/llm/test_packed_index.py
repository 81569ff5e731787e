"""The packed index of the similarity join against a plain dictionary of made-up segments."""

from collections import defaultdict

import numpy as np

from shopsignal.llm import shingle_join

BITS = 8 * shingle_join.SEGMENT_BYTES


def test_shared_segments_survive_packing():
    pick = np.random.default_rng(3)
    pool = pick.integers(0, 4 << BITS, 400).astype(np.uint64)
    sets = {int(k): np.unique(pick.choice(pool, 30)) for k in pick.integers(-(1 << 63), (1 << 63) - 1, 60)}
    common = np.uint64(5 << BITS)
    sets = {k: np.append(s, common) for k, s in sets.items()}
    holders = defaultdict(set)
    for key, own in sets.items():
        for segment in own.tolist():
            holders[segment].add(key & 0xFFFFFFFF)

    keys, packed = list(sets), defaultdict(list)
    for part in (keys[:25], keys[25:], keys[:5]):
        for row in shingle_join.pack({k: sets[k] for k in part}).to_pylist():
            packed[row["bucket"]].append(row["entries"])
    found = defaultdict(set)
    for bucket, entries in packed.items():
        for row in shingle_join.unpack(bucket, entries).to_pylist():
            found[row["segment"]].add(row["key_end"])
            assert row["held_by"] == min(len(holders[row["segment"]]), shingle_join.RARE + 1)
    assert set(found) == {s for s, h in holders.items() if len(h) > 1}
    assert all(found[s] == h for s, h in holders.items() if 1 < len(h) <= shingle_join.RARE)
    assert len(found[int(common)]) == shingle_join.RARE + 1


def test_no_sets_pack_to_no_rows():
    assert shingle_join.pack({}).num_rows == 0
