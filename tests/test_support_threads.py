"""Reply threads, sides and service times on hand-built exports, against a plain-Python walk."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import support as U

SCHEMA = "tweet_id bigint, author_id string, inbound string, created_at string, text string, response_tweet_id string, in_response_to_tweet_id bigint"


def ts(minute):
    t = dt.datetime(2024, 3, 4, 10, 0) + dt.timedelta(minutes=minute)
    return t.strftime("%a %b %d %H:%M:%S +0000 %Y")


# Made-up export rows: a chain of five, a thread answering a missing message,
# a two-message loop, a self-reply, repeated rows and an unanswered customer.
ROWS = [
    (1, "100", "True", ts(0), "my chair is broken", None, None),
    (2, "Shop", "False", ts(30), "@100 sorry", None, 1),
    (3, "100", " true ", ts(45), "still broken", None, 2),
    (4, "Shop", "false", ts(120), "@100 fixed", None, 3),
    (5, "100", "True", ts(130), "thanks", None, 4),
    (5, "100", "True", ts(130), "thanks", None, 4),
    (10, "200", "True", ts(5), "late package", None, 999),
    (11, "Shop", "False", ts(70), "@200 on its way", None, 10),
    (20, "300", "True", ts(1), "loop a", None, 21),
    (21, "300", "True", ts(2), "loop b", None, 20),
    (30, "400", "True", ts(3), "self", None, 30),
    (40, "500", "True", ts(4), "nobody answers", None, None),
    (40, "501", "True", "yesterday", "nobody answers, edited", None, None),
    (41, "500", "True", ts(9), "hello?", None, 40),
    (50, "Shop", None, None, None, None, None),
]


def python_threads(rows):
    parent = {}
    for r in rows:
        if r[6] is not None:
            parent[r[0]] = min(parent.get(r[0], r[6]), r[6])
        else:
            parent.setdefault(r[0], None)
    out = {}
    for t in parent:
        seen, node, depth = {t}, t, 0
        while parent.get(node) is not None and parent[node] in parent:
            node = parent[node]
            depth += 1
            if node in seen:
                node, depth = None, None
                break
            seen.add(node)
        out[t] = (node, depth)
    return out


@pytest.fixture(scope="module")
def export(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_threads_match_walk(export):
    summary = U.message_summary(export)
    got = {r.tweet_id: (r.root_id, r.depth, r.thread_size) for r in U.resolve_threads(summary).collect()}
    expected = python_threads(ROWS)
    sizes = {}
    for root, _ in expected.values():
        if root is not None:
            sizes[root] = sizes.get(root, 0) + 1
    assert got == {t: (root, depth, sizes.get(root)) for t, (root, depth) in expected.items()}
    assert got[5] == (1, 4, 5) and got[20][0] is None and got[30][0] is None and got[10] == (10, 0, 2)


def test_long_chain_resolves(spark):
    n = 300
    rows = [(i, "a", "True", ts(i), "x", None, i - 1 if i > 0 else None) for i in range(n)]
    summary = U.message_summary(spark.createDataFrame(rows, SCHEMA))
    got = {r.tweet_id: (r.root_id, r.depth) for r in U.resolve_threads(summary).collect()}
    assert got == {i: (0, i) for i in range(n)}


def test_thread_summary_and_unanswered(export):
    summary = U.message_summary(export)
    threads = U.resolve_threads(summary)
    rows = {r.root_id: r for r in U.thread_summary(summary, threads).collect()}
    assert (rows[1].messages, rows[1].customer_messages, rows[1].company_messages) == (5, 3, 2)
    assert rows[1].first_reply_minutes == pytest.approx(30.0)
    assert rows[10].first_reply_minutes == pytest.approx(65.0)
    assert rows[40].first_reply_minutes is None and 20 not in rows
    unanswered = {r.tweet_id: r for r in U.unanswered_complaints(summary, threads).collect()}
    assert set(unanswered) == {40}
    assert unanswered[40].author_id == "500" and unanswered[40].thread_size == 2


def test_response_time_quantiles(spark):
    # Made-up answers from two accounts with known delays in minutes.
    delays = {"A": [1, 2, 3, 4, 100], "B": [10, 10, 20, 30]}
    rows, next_id = [], 1
    for account, values in delays.items():
        for d in values:
            rows.append((next_id, f"c{next_id}", "True", ts(0), "q", None, None))
            rows.append((next_id + 1, account, "False", ts(d), "a", None, next_id))
            next_id += 2
    summary = U.message_summary(spark.createDataFrame(rows, SCHEMA))
    got = {r.author_id: r for r in U.company_response_times(summary).collect()}

    def lower_quantile(values, q):
        values = sorted(values)
        return next(v for v in values if sum(x <= v for x in values) >= q * len(values))

    for account, values in delays.items():
        assert got[account].responses == len(values)
        assert got[account].median_minutes == pytest.approx(lower_quantile(values, 0.5))
        assert got[account].p90_minutes == pytest.approx(lower_quantile(values, 0.9))
        assert got[account].within_hour_share == pytest.approx(sum(v <= 60 for v in values) / len(values))


def test_duplicate_texts_and_dates(spark):
    rows = [
        (1, "a", "True", ts(0), "My  order\tis LATE again", None, None),
        (2, "b", "TRUE", ts(1), " my order is late   again ", None, None),
        (3, "b", "True", ts(2), "my order is late again", None, None),
        (4, "c", "False", ts(3), "my order is late again", None, None),
        (5, "d", "True", ts(4), "short one", None, None),
        (6, "e", "True", ts(5), "short one", None, None),
    ]
    got = {r.norm_text: (r.authors, r.messages) for r in U.duplicate_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"my order is late again": (2, 3)}
    days = spark.createDataFrame([(dt.date(2024, 3, d),) for d in range(1, 15)], "d date")
    weeks = [r.w for r in days.select(U.monday_on_or_before(F.col("d")).alias("w")).collect()]
    assert all(w.weekday() == 0 and 0 <= (d - w).days < 7 for w, d in zip(weeks, [dt.date(2024, 3, x) for x in range(1, 15)]))


def test_exact_quantiles_match_sorting(spark):
    import random

    rng = random.Random(4)
    rows = []
    for key, n in (("hot", 3000), ("a", 7), ("b", 1), ("c", 40)):
        for _ in range(n):
            rows.append((key, float(rng.choice([rng.randrange(0, 50), rng.randrange(0, 100000)])) / 60))
    rows += [("ties", 5.0)] * 9 + [("ties", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.p50, r.p90) for r in U.exact_lower_quantiles(df, "k", "v", {"p50": 0.5, "p90": 0.9}, fanout=4).collect()}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        expected = tuple(next(v for v in values if sum(x <= v for x in values) >= q * len(values)) for q in (0.5, 0.9))
        assert got[key] == expected
