"""Periodic runs against a search of all periods on small made-up texts."""

import random

from shopsignal.llm import periodic_runs

from .conftest import prose


def all_runs(words):
    """Every run, by trying every period; a run's smallest period is the first one that finds it."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def looping(seed):
    """Made-up texts with loops of all lengths, some inside others, some broken by one word."""
    pick = random.Random(seed)
    words = prose(seed, pick.randint(0, 60)).split()
    for _ in range(pick.randint(1, 4)):
        part = [pick.choice("abc") for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 100]))]
        part = part * pick.choice([1, 2, 3]) + prose(seed + 1, pick.randint(0, 3)).split()
        words += (part * pick.randint(2, 9))[: pick.randint(20, 900)]
        if pick.random() < 0.3:
            words[pick.randrange(len(words))] = "x"
    return pick.choice([" ", "\n", " \t "]).join(words)


def test_runs_equal_a_search_of_all_periods(spark):
    texts = [looping(i) for i in range(150)]
    texts += [None, "", " \n", "a", "a " * 23, "a " * 24, "A a " * 12, "a " * 5000, prose(1, 3000), "é b " * 30]
    texts.append(" ".join((prose(5, 1500).split() * 4)[:5900]))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1), (4, texts[5], 2), (None, texts[6], 3), (None, texts[6], 3)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, RUNS int")).collect()
    assert len(found) == len(rows)
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == sorted((str(d), str(t)) for d, t, _ in rows)
    some = 0
    for r in found:
        words = (r.text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = all_runs(words)
        some += len(runs)
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        dropped = {i for s, p, n in runs for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert some > 200


def test_an_empty_table_has_no_runs(spark):
    found = periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"] and found.isEmpty()
