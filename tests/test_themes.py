"""Themes planted in made-up messages are found again."""

import random

import pytest

from shopsignal.operators.themes import message_themes

THEMES = {
    "warranty": "how long does the warranty last for my {}",
    "invoice": "please send an invoice copy for the {}",
    "store": "can i collect the {} at your store tomorrow",
    "colour": "do you have this {} in another colour",
}
THINGS = ["chair", "lamp", "desk", "printer", "router", "shelf", "tablet", "binder"]


def test_planted_themes_are_found_again(spark):
    pick = random.Random(5)
    counts = {"warranty": 400, "invoice": 200, "store": 100, "colour": 50}
    texts = [f"@Help{pick.randrange(3)} {THEMES[t].format(pick.choice(THINGS))} {pick.choice(['', 'thanks', '!!', 'https://x.example/1'])}" for t, n in counts.items() for _ in range(n)]
    texts += [None, "", "???", "@someone 123"]
    found = message_themes(spark.createDataFrame([(t,) for t in texts], "text string"), themes=4, ignored=THINGS).orderBy("theme").collect()
    assert [r.messages for r in found] == list(counts.values())
    for r, theme in zip(found, counts):
        assert theme in r.words[:4] and all(theme in s for s in r.samples)
    assert sum(r.share for r in found) == pytest.approx(1)


def test_no_messages_have_no_themes(spark):
    assert message_themes(spark.createDataFrame([("??",)], "text string")).isEmpty()
