"""Support-thread queries against a plain-Python rebuild over the sample export."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shopsignal.plans import support
from shopsignal.plans.inputs import load_rules, table_path

MONTHS = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}
TIME = re.compile(r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) \+0000 ([0-9]{4})$")


def parse_time(text):
    m = TIME.match(text or "")
    if not m or m.group(1) not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(6)), MONTHS[m.group(1)], int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


@pytest.fixture(scope="module")
def model(sf001):
    rows = pq.read_table(table_path(sf001, "support_tweets")).to_pylist()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["tweet_id"]].append(r)
    tweets = {}
    for tid, rs in by_id.items():
        flags = [(r["inbound"] or "").strip().lower() for r in rs]
        created = min((r["created_at"] for r in rs if r["created_at"] is not None), default=None)
        parents = [r["in_response_to_tweet_id"] for r in rs if r["in_response_to_tweet_id"] is not None]
        texts = [r["text"] for r in rs if r["text"] is not None]
        tweets[tid] = {
            "customer": "true" in flags,
            "company": "false" in flags and "true" not in flags,
            "time": parse_time(created),
            "parent": min(parents) if parents else None,
            "author": min(r["author_id"] for r in rs),
            "text": min(texts) if texts else None,
        }
    roots = {}
    for tid in tweets:
        seen, node, depth = {tid}, tid, 0
        while tweets[node]["parent"] is not None and tweets[node]["parent"] in tweets:
            node = tweets[node]["parent"]
            depth += 1
            if node in seen:
                node = depth = None
                break
            seen.add(node)
        roots[tid] = (node, depth)
    return rows, tweets, roots


def test_threads_and_summaries(spark, sf001, model):
    rows, tweets, roots = model
    sizes = Counter(root for root, _ in roots.values() if root is not None)
    got = {r.tweet_id: (r.root_id, r.depth, r.thread_size) for r in support.tweet_threads(spark, sf001).collect()}
    assert got == {t: (root, depth, sizes.get(root)) for t, (root, depth) in roots.items()}

    members = defaultdict(list)
    for t, (root, _) in roots.items():
        if root is not None:
            members[root].append(t)
    summary = {r.root_id: r for r in support.thread_summary(spark, sf001).collect()}
    assert set(summary) == set(members)
    for root, ts in members.items():
        s = summary[root]
        assert (s.messages, s.customer_messages, s.company_messages) == (
            len(ts), sum(tweets[t]["customer"] for t in ts), sum(tweets[t]["company"] for t in ts))
        company_times = [tweets[t]["time"] for t in ts if tweets[t]["company"] and tweets[t]["time"]]
        start = tweets[root]["time"]
        assert s.started_at == start
        expected = None if start is None or not company_times else (min(company_times) - start).total_seconds() / 60
        assert s.first_reply_minutes == pytest.approx(expected) if expected is not None else s.first_reply_minutes is None

    answered = {roots[t][0] for t in tweets if tweets[t]["company"] and roots[t][0] is not None}
    expected = {t for t in tweets if tweets[t]["customer"] and roots[t][1] == 0 and t not in answered}
    got = {r.tweet_id: r for r in support.unanswered_complaints(spark, sf001).collect()}
    assert set(got) == expected
    assert all(got[t].author_id == tweets[t]["author"] and got[t].thread_size == sizes[t] for t in expected)


def test_top_complainers(spark, sf001, model):
    rows, tweets, roots = model
    per_author = defaultdict(set)
    for r in rows:
        if tweets[r["tweet_id"]]["customer"]:
            per_author[r["author_id"]].add(r["tweet_id"])
    ranked = sorted(per_author, key=lambda a: (-len(per_author[a]), a))[:20]
    got = support.top_complainers(spark, sf001).orderBy("rank").collect()
    assert [r.author_id for r in got] == ranked
    for r in got:
        assert r.messages == len(per_author[r.author_id])
        assert r.threads_started == sum(roots[t][1] == 0 for t in per_author[r.author_id])


def test_daily_and_weekly_trends(spark, sf001, model):
    rows, tweets, roots = model
    rules = load_rules(spark, sf001)

    def labels(text):
        if text is None or text == "":
            return ("Unknown", "Unknown", "Neutral")
        low = text.lower()
        c = next((r.label for r in rules.complaint if any(k in low for k in r.keywords)), "General Inquiry")
        p = next((r.label for r in rules.product if any(k in low for k in r.keywords)), "Unknown")
        neg, pos = sum(k in low for k in rules.negative), sum(k in low for k in rules.positive)
        return (c, p, "Negative" if neg > pos else "Positive" if pos > neg else "Neutral")

    daily, weekly = Counter(), defaultdict(Counter)
    for t in tweets.values():
        if t["customer"] and t["time"] is not None:
            c, p, s = labels(t["text"])
            day = t["time"].date()
            daily[(day, p, c)] += 1
            weekly[(day - dt.timedelta(days=day.weekday()), p)][s] += 1
    got = {(r.day, r.product_category, r.complaint_category): r.messages for r in support.complaint_trend_daily(spark, sf001).collect()}
    assert got == dict(daily)
    got = {(r.week, r.product_category): r for r in support.sentiment_by_product_week(spark, sf001).collect()}
    assert set(got) == set(weekly)
    for key, counts in weekly.items():
        r = got[key]
        assert (r.negative, r.positive, r.neutral) == (counts["Negative"], counts["Positive"], counts["Neutral"])
        assert r.net_score == pytest.approx((counts["Positive"] - counts["Negative"]) / sum(counts.values()))


def test_late_tweets_and_words(spark, sf001):
    import json

    topic = pq.read_table(table_path(sf001, "tweets_topic")).to_pylist()
    per_day = defaultdict(lambda: [0, 0, 0, 0, None])
    for r in topic:
        ts = r["timestamp"].replace(tzinfo=None) if r["timestamp"].tzinfo is None else r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except ValueError:
            obj = None
        created = parse_time(obj.get("created_at") if isinstance(obj, dict) and isinstance(obj.get("created_at"), str) else None)
        d = per_day[ts.date()]
        d[0] += 1
        if created is not None:
            hours = (ts - created).total_seconds() / 3600
            d[1] += 1
            d[2] += hours > 24
            d[3] += hours > 24 * 7
            d[4] = hours if d[4] is None else max(d[4], hours)
    got = {r.broker_date: r for r in support.late_tweets_report(spark, sf001).collect()}
    assert set(got) == set(per_day)
    for day, (n, timed, l1, l7, mx) in per_day.items():
        r = got[day]
        assert (r.messages, r.timed, r.late_1d, r.late_7d) == (n, timed, l1, l7)
        assert (r.max_delay_hours is None and mx is None) or r.max_delay_hours == pytest.approx(mx)

    words = support.word_frequencies_by_complaint(spark, sf001).collect()
    assert words and all(1 <= r.rank <= 20 for r in words)
    assert all(re.fullmatch(r"[^\W\d_]+", r.word) for r in words)
