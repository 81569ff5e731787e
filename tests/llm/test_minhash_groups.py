"""Near-duplicate groups against a comparison of all pairs of made-up documents."""

import random

import pytest

from shopsignal.llm import minhash_groups

from .conftest import prose


def expected(rows):
    sets = {}
    for d, t, *_ in rows:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets[d] = {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())
    lowest = {d: d for d in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(len(sets)):
        before = dict(lowest)
        for a, b in linked:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    return {d: (len(s), lowest[d], lowest[d] == d) for d, s in sets.items()}


def edited(text, changes, seed):
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    texts = [prose(i, 10 + 9 * i) for i in range(40)]
    texts += [edited(texts[10 + i % 30], 1 + i % 12, i) for i in range(200)]
    texts += [edited(prose(77, 150), 3 + i % 9, i) for i in range(90)]
    texts += [texts[3], texts[3].upper(), None, "", " \n", "one", "One", "one two", prose(5, 20_000), "É é " * 40]
    rows = [(i * 7 % 1009, t, 0) for i, t in enumerate(texts)]
    found = minhash_groups.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, kept int")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows)
    assert 30 < sum(r.kept for r in found) < len(rows) - 100


@pytest.mark.parametrize("cut", [False, True])
def test_alike_texts_below_the_threshold_form_few_pairs(spark, monkeypatch, cut):
    """Edited copies of a made-up text that isn't there, too far apart to link, with words replaced or left out; some have copies of their own."""
    texts = []
    for i in range(250):
        changed = set(random.Random(i).sample(range(300), 13))
        texts.append(" ".join((f"n{i}x{w}" if not cut or w % 2 else "") if w in changed else f"w{w}" for w in range(300)))
    texts += [edited(texts[1 + 9 * i], 3 + i, i) for i in range(12)]
    compared, near = [], minhash_groups._near
    monkeypatch.setattr(minhash_groups, "_near", lambda pairs, *rest: compared.append(pairs.count()) or near(pairs, *rest))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    found = minhash_groups.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows)
    assert sum(compared) < 5 * len(texts)


def test_first_rows_stay_and_an_empty_table_is_empty(spark):
    df = spark.createDataFrame([(2, "a b c d", "x"), (1, "A b c d", "y"), (3, None, "z"), (None, "other words", "w")], "doc_id long, text string, component_id string")
    assert sorted(r.component_id for r in minhash_groups.first_of_each_group(df).collect()) == ["w", "y", "z"]
    assert minhash_groups.near_duplicate_groups(df.limit(0)).isEmpty()


def test_fewer_agreements_are_needed_at_a_smaller_chance_of_a_miss():
    least = [[minhash_groups.least_agreements(n, 80, miss=miss) for n in (36, 144, 324)] for miss in (1e-9, 1e-2)]
    assert all(a < b for a, b in zip(*least)) and 0.7 * 324 < least[1][2] < 0.8 * 324
