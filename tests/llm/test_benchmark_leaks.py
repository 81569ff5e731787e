"""The search for benchmark items against plain Python on small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shopsignal.llm import template_leaks as leaks

from .conftest import prose

WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
INSTRUCTION = "Read the following story with care and then answer the question below in one short sentence only."
QUESTIONS = [
    "Why did the old sailor refuse to leave the harbour before the storm had passed the island?",
    "Which of the two brothers hid the letter under the kitchen floor during that cold winter night?",
    "How many horses did the merchant sell after the bridge had been washed away by the river?",
    "What made the teacher change her mind about the small garden behind the new school building?",
    "When did the travellers notice that their guide had taken the wrong path through the forest?",
]


def template(text):
    """(type or word, value) per template word."""
    out, end = [], 0
    for m in WORD.finditer(text or ""):
        word, opens = m[0], not end or re.search('[.!?:\n"]', text[end : m.start()])
        kind = "number" if re.search("[0-9]", word) else "name" if re.match("[A-Z](?![A-Z])", word) and not opens else None
        if kind is None and out and out[-1][2] == "number" and word.lower() in leaks.UNITS:
            kind = "unit"
        out.append((word.lower(), end == 0, kind))
        end = m.end()
    merged = []
    for word, _, kind in out:
        if kind and merged and merged[-1][0] == kind:
            merged[-1] = (kind, merged[-1][1] + (word,))
        else:
            merged.append((kind or "=" + word, (word,)))
    return merged


def template_runs(text):
    """(run, where it begins, values in its placeholders)."""
    t = template(text)
    for i in range(len(t) - leaks.WIDTH + 1):
        part = t[i : i + leaks.WIDTH]
        slots = tuple(v for k, v in part if k[0] != "=")
        yield tuple(k for k, _ in part) if 2 * len(slots) <= leaks.WIDTH else tuple(v for _, v in part), i, slots


def every_pair(docs, items):
    runs = {k: set(template_runs(t)) for k, t in items.items()}
    runs = {k: r for k, r in runs.items() if len(r) >= leaks.LEAST_RUNS}
    held_by = Counter(run for r in runs.values() for run in {x[0] for x in r})
    found = set()
    for d, text in docs.items():
        own, low = list(template_runs(text)), [w.lower() for w in WORD.findall(text or "")]
        for k, item in items.items():
            asked = [w.lower() for w in WORD.findall(item or "")]
            if k not in runs:
                places = range(len(low) - len(asked) + 1) if len(asked) >= leaks.PHRASE else [0]
                if asked and (low == asked or len(asked) >= leaks.PHRASE and any(low[i : i + len(asked)] == asked for i in places)):
                    found.add((d, k, False))
                continue
            copies = defaultdict(list)
            for run, at, slots in own:
                for other, place, values in runs[k]:
                    if run == other:
                        copies[at - place].append((run, values, slots))
            usable = {}
            for c, rows in copies.items():
                new = defaultdict(set)
                for _, values, slots in rows:
                    if values != slots:
                        for a, b in zip(values, slots):
                            new[a].add(b)
                torn = any(len(b) > 1 for b in new.values())
                usable[c] = [r for r in rows if r[1] == r[2] or not torn]
            every = {r[0] for rows in usable.values() for r in rows}
            least = min(held_by[r[0]] for r in runs[k])
            rare = {r[0] for r in runs[k] if held_by[r[0]] == least}
            best = max((len({r[0] for r in rows}) for rows in usable.values()), default=0)
            whole = best >= leaks.WHOLE * len({r[0] for r in runs[k]})
            if len(every) >= leaks.LEAST_RUNS and (len(every & rare) >= min(leaks.LEAST_RUNS, len(rare)) or whole):
                found.add((d, k, all(any(v != s for _, v, s in rows) for rows in usable.values() if rows)))
    return found


def search(spark, docs, items):
    frames = [spark.createDataFrame(list(x.items()), f"{name} long, text string") for x, name in ((docs, "doc_id"), (items, "item_id"))]
    rows = leaks.find_leaks(*frames).collect()
    assert len({(r.doc_id, r.item_id) for r in rows}) == len(rows)
    return {(r.doc_id, r.item_id, r.altered) for r in rows}


def test_a_shared_instruction_marks_nothing(spark):
    items = {i: f"{INSTRUCTION} {q}" for i, q in enumerate(QUESTIONS)}
    docs = {1: f"{prose(1, 40)}. {INSTRUCTION} {prose(2, 40)}", 2: f"{prose(3, 40)}. {items[2]} {prose(4, 9)}", 3: QUESTIONS[4]}
    assert search(spark, docs, items) == {(2, 2, False), (3, 4, False)}


def test_short_and_number_heavy_items(spark):
    items = {1: "What colour is the sky at noon?", 2: "Why?", 3: "Add 3 kg, 4 m, 5 lb, 6 s, 7 oz, 8 ft, 9 g and 2 t.", 4: "3 5 8 13 21 34 55", 5: None, 6: ""}
    docs = {
        1: f"{prose(1, 30)} what Colour is the sky, at noon {prose(2, 30)}",
        2: "why",
        3: "But why? " + prose(3, 20),
        4: f"{prose(4, 20)}. {items[3]} {prose(5, 20)}",
        5: "Add 1 kg, 1 m, 1 lb, 1 s, 1 oz, 1 ft, 1 g and 1 t.",
        6: f"{prose(6, 9)} 1 2 3 5 8 13 21 34 55 89",
        7: "the sky at noon what colour is",
        8: None,
    }
    assert search(spark, docs, items) == {(1, 1, False), (2, 2, False), (4, 3, False), (6, 4, False)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_python(spark, seed):
    pick = random.Random(seed)
    extra = ["The shop sold 12 kg of rice to Maria and 7 kg of rice to Pedro, then 12 kg more at noon.", "Is it true that cats sleep a lot?", "7 km, 8 km or 9 km?"]
    items = dict(enumerate([*QUESTIONS[:3], *(f"{INSTRUCTION} {q}" for q in QUESTIONS), *extra, extra[0], None]))
    docs = {}
    for d in range(120):
        words = (pick.choice(list(items.values())) or "").split()
        for _ in range(pick.choice([0, 0, 1, 3])):
            if words:
                at = pick.randrange(len(words))
                words[at : at + pick.choice([0, 1])] = [pick.choice(["31", "Omar", "red", "kg", "12"])]
        cut = pick.choice([0, 0, 8, 15])
        docs[d] = " ".join([prose(d, pick.choice([0, 20])), *words[cut:], prose(d + 500, 5) if pick.random() < 0.5 else ""])
    expected = every_pair(docs, items)
    assert len(expected) > 60
    assert search(spark, docs, items) == expected
