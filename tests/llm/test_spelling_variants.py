"""Spelling variants against a comparison of all pairs of made-up words."""

import random
import re
from collections import Counter

from shopsignal.llm import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    lower = re.compile("[A-Z]")
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", lower.sub(lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    base = ["letters", "aabbccc", "ééçñöx", "bookkeeper", "Straßen", "mississippi", "x" * 90]
    words = set(base)
    for _ in range(3):
        for w in sorted(words)[:150]:
            i, c = pick.randrange(len(w)), pick.choice("abcéÉsx")
            words |= {w[:i] + w[i + 1 :], w[:i] + c + w[i:], w[:i] + c + w[i + 1 :]}
    texts = [None, "", "12 $ letters$letter", "short", "É" * 7 + " "]
    for w in sorted(words):
        texts += [f"{w},{w.upper() if w.isascii() else w} {w}2{w}\n{w}"] * pick.choice([1, 1, 2, 6, 30, 160])
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)


def test_an_empty_table_has_no_words(spark):
    found = spelling_variants.spelling_variants(spark.createDataFrame([], "text string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()
