import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so", "pi") for b in ("n", "r", "st", "lla", "do", "ve")]


def prose(seed, n):
    """Invented words, made up for the tests."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, edited copies, blank, missing, long and repeated rows, and a column named like a result."""
    texts = [prose(i, 20 + 7 * i) for i in range(40)]
    texts += [texts[30], texts[30], texts[31] + " end", texts[32].upper(), "word " + texts[33], "", "  \n ", None, "one two", "One  two", prose(99, 30_000), "É " * 60]
    rows = [(i, t, f"s{i % 3}" if i % 10 else None, "en" if i % 2 else None, 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "no key", "s1", "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
