"""Sales analytics against plain-Python computations over the same generated rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shopsignal.operators import sales_analytics as A

from silver_rows import frame, make_rows

ROWS = make_rows()
COLS = [f for f in (
    "row_id order_id order_date ship_date ship_mode customer_id segment region state city product_id "
    "category sub_category sales quantity discount profit order_year order_month profit_margin is_profitable"
).split()]


def recs():
    return [dict(zip(COLS, r)) for r in ROWS]


@pytest.fixture(scope="module")
def silver(spark):
    return frame(spark).cache()


def approx_equal(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def test_top_products_per_category(silver):
    sums = defaultdict(float)
    lines = Counter()
    for r in recs():
        if r["category"] is not None and r["product_id"] is not None:
            sums[(r["category"], r["product_id"])] += r["sales"]
            lines[(r["category"], r["product_id"])] += 1
    expected = {}
    for cat in {c for c, _ in sums}:
        ranked = sorted([p for c, p in sums if c == cat], key=lambda p: (-sums[(cat, p)], p))[:10]
        for i, p in enumerate(ranked, 1):
            expected[(cat, i)] = p
    got = {(r.category, r.rank): r.product_id for r in A.top_products_per_category(silver).collect()}
    assert got == expected


def test_top_customers_by_profit(silver):
    profit, orders = defaultdict(list), defaultdict(set)
    for r in recs():
        if r["customer_id"] is None:
            continue
        profit[r["customer_id"]].append(r["profit"])
        if r["order_id"] is not None:
            orders[r["customer_id"]].add(r["order_id"])
    totals = {c: total(v) for c, v in profit.items() if total(v) is not None}
    ranked = sorted(totals, key=lambda c: (-totals[c], c))[:20]
    got = A.top_customers_by_profit(silver).orderBy("rank").collect()
    assert [r.customer_id for r in got] == ranked
    assert [r.orders for r in got] == [len(orders[c]) for c in ranked]


def test_customer_rfm_and_cohorts(silver):
    latest = max(r["order_date"] for r in recs() if r["order_date"])
    got = {r.customer_id: r for r in A.customer_rfm(silver).collect()}
    per = defaultdict(list)
    for r in recs():
        if r["customer_id"] is not None:
            per[r["customer_id"]].append(r)
    assert set(got) == set(per)
    for c, rs in per.items():
        dates = [r["order_date"] for r in rs if r["order_date"]]
        last = max(dates) if dates else None
        assert got[c].last_order_date == last
        assert got[c].recency_days == (None if last is None else (latest - last).days)
        assert got[c].frequency == len({r["order_id"] for r in rs if r["order_id"]})
        assert approx_equal(got[c].monetary, sum(r["sales"] for r in rs))

    months = defaultdict(set)
    for r in recs():
        if r["customer_id"] is not None and r["order_date"] is not None:
            months[r["customer_id"]].add(r["order_date"].replace(day=1))
    expected = Counter()
    sizes = Counter()
    for c, ms in months.items():
        first = min(ms)
        sizes[first] += 1
        for m in ms:
            expected[(first, (m.year - first.year) * 12 + m.month - first.month)] += 1
    got = {(r.cohort_month, r.months_since): (r.customers, r.cohort_size) for r in A.cohort_retention(silver).collect()}
    assert got == {k: (v, sizes[k[0]]) for k, v in expected.items()}


def test_basket_pairs(silver):
    baskets = defaultdict(set)
    for r in recs():
        if r["order_id"] is not None and r["sub_category"] is not None:
            baskets[r["order_id"]].add(r["sub_category"])
    pairs, items = Counter(), Counter()
    for b in baskets.values():
        for x in b:
            items[x] += 1
        for x in b:
            for y in b:
                if x.encode() < y.encode():
                    pairs[(x, y)] += 1
    got = {(r.item_a, r.item_b): r for r in A.basket_pairs(silver).collect()}
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        row = got[(a, b)]
        assert (row.orders, row.orders_a, row.orders_b) == (n, items[a], items[b])
        assert approx_equal(row.support, n / len(baskets))


def test_order_totals_and_lag(silver):
    per = defaultdict(list)
    for r in recs():
        if r["order_id"] is not None:
            per[r["order_id"]].append(r)
    got = {r.order_id: r for r in A.order_totals(silver).collect()}
    assert set(got) == set(per)
    for o, rs in per.items():
        od = min((r["order_date"] for r in rs if r["order_date"]), default=None)
        sd = max((r["ship_date"] for r in rs if r["ship_date"]), default=None)
        assert (got[o].order_date, got[o].ship_date, got[o].lines) == (od, sd, len(rs))
        assert got[o].ship_lag_days == (None if od is None or sd is None else (sd - od).days)
        assert approx_equal(got[o].total_profit, total(r["profit"] for r in rs))
    lag = {r.ship_mode: r for r in A.shipping_lag_by_mode(silver).collect()}
    for mode in {r["ship_mode"] for r in recs()}:
        lags = [(r["ship_date"] - r["order_date"]).days for r in recs()
                if r["ship_mode"] == mode and r["order_date"] and r["ship_date"]]
        row = lag[mode]
        assert row.dated_lines == len(lags) and row.negative_lag_lines == sum(x < 0 for x in lags)
        assert (row.min_lag, row.max_lag) == ((min(lags), max(lags)) if lags else (None, None))


def test_daily_category_sales(silver):
    daily = defaultdict(float)
    for r in recs():
        if r["order_date"] and r["category"] is not None:
            daily[(r["category"], r["order_date"])] += r["sales"]
    got = {(r.category, r.order_date): r for r in A.daily_category_sales(silver).collect()}
    assert set(got) == set(daily)
    for (cat, day), value in daily.items():
        ytd = sum(v for (c, d), v in daily.items() if c == cat and d.year == day.year and d <= day)
        week = sum(v for (c, d), v in daily.items() if c == cat and day - dt.timedelta(days=6) <= d <= day)
        assert approx_equal(got[(cat, day)].ytd_sales, ytd)
        assert approx_equal(got[(cat, day)].avg_7d, week / 7)


def test_yoy_pivot_cube(silver):
    rs = [r for r in recs() if r["order_year"] is not None]
    latest = max(r["order_year"] for r in rs)
    cells = defaultdict(lambda: [0.0, 0.0])
    for r in rs:
        if r["order_year"] in (latest, latest - 1):
            cells[(r["category"], r["order_month"])][r["order_year"] == latest] += r["sales"]
    got = {(r.category, r.order_month): r for r in A.sales_yoy_growth(silver).collect()}
    assert set(got) == set(cells)
    for key, (prev, curr) in cells.items():
        assert approx_equal(got[key].prev_sales, prev) and approx_equal(got[key].curr_sales, curr)
        assert got[key].growth_pct is None if prev == 0 else approx_equal(got[key].growth_pct, (curr - prev) / prev * 100)

    pivot = {r.region: r for r in A.sales_pivot_region_category(silver).collect()}
    for region in {r["region"] for r in recs()}:
        mine = [r for r in recs() if r["region"] == region]
        other = sum(r["sales"] for r in mine if r["category"] not in ("Furniture", "Office Supplies", "Technology"))
        assert approx_equal(pivot[region].other, other)
        assert approx_equal(pivot[region].total, sum(r["sales"] for r in mine))

    cube = A.sales_cube(silver).collect()
    grand = [r for r in cube if r.grouping_id == 7]
    assert len(grand) == 1 and grand[0].lines == len(ROWS)
    finest = Counter((r["region"], r["category"], r["segment"]) for r in recs())
    assert {(r.region, r.category, r.segment): r.lines for r in cube if r.grouping_id == 0} == dict(finest)
    by_category = Counter(r["category"] for r in recs())
    assert {r.category: r.lines for r in cube if r.grouping_id == 5} == dict(by_category)


def test_groupings_with_null_keys(silver):
    bands = {(r.category, r.discount): r for r in A.discount_profit_bands(silver).collect()}
    expected = Counter((r["category"], r["discount"]) for r in recs())
    assert {k: v.lines for k, v in bands.items()} == dict(expected)
    loss = {(r.product_id, r.category) for r in A.loss_making_products(silver).collect()}
    profits = defaultdict(list)
    for r in recs():
        if r["product_id"] is not None:
            profits[(r["product_id"], r["category"])].append(r["profit"])
    assert loss == {k for k, v in profits.items() if total(v) is not None and total(v) < 0}
    monthly = {(r.order_year, r.order_month, r.category): r for r in A.monthly_category_sales(silver).collect()}
    groups = defaultdict(list)
    for r in recs():
        groups[(r["order_year"], r["order_month"], r["category"])].append(r)
    assert set(monthly) == set(groups)
    for k, rs in groups.items():
        assert monthly[k].orders == len({r["order_id"] for r in rs if r["order_id"]})
        assert monthly[k].customers == len({r["customer_id"] for r in rs if r["customer_id"]})
    states = {(r.region, r.state, r.city): r for r in A.sales_by_state(silver).collect()}
    assert sum(r.lines for r in states.values()) == len(ROWS)
