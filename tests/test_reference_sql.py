"""Queries over the raw exports against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from shopsignal.plans import ingest, sales, support

TABLES = ["order_lines", "support_tweets", "tweet_annotations", "keyword_rules"]

CASES = [
    (ingest.parse_sales_dates, ingest.DISTINCT_RAW_DATES_SQL, None),
    (ingest.quarantine_reason_counts, ingest.REJECTED_ROWS_PER_REASON_SQL, None),
    (ingest.order_lines_profile, ingest.EXPORT_COLUMN_PROFILE_SQL, None),
    (sales.order_line_duplicates, sales.REPEATED_ORDER_PRODUCT_LINES_SQL, None),
    (sales.customer_profile, sales.CUSTOMER_DIMENSION_SQL, None),
    (support.duplicate_texts, support.REPEATED_CUSTOMER_TEXTS_SQL, "norm_text"),
    (support.annotator_agreement, support.ANNOTATOR_AGREEMENT_SQL, None),
    (support.classify_support_tweets, support.KEYWORD_RULE_LABELS_SQL, "text"),
]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "date") and callable(value.date) and type(value).__name__ == "datetime":
        return value.date()
    return value


def keep(row, text_col, columns):
    """DuckDB lower-cases the dotted capital I differently from Spark and Java; leave such texts out."""
    if text_col is None:
        return True
    value = row[columns.index(text_col)]
    return value is None or "İ" not in value


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    return con


@pytest.mark.parametrize("query,sql,text_col", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, duck, sf001, query, sql, text_col):
    df = query(spark, sf001)
    columns = df.columns
    got = [tuple(normalize(v) for v in r) for r in df.collect()]
    result = duck.execute(sql)
    names = [d[0] for d in result.description]
    expected = [tuple(normalize(r[names.index(c)]) for c in columns) for r in result.fetchall()]
    got = sorted((r for r in got if keep(r, text_col, columns)), key=repr)
    expected = sorted((r for r in expected if keep(r, text_col, columns)), key=repr)
    assert got == expected
