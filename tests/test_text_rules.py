"""Keyword classifiers: native expressions against a plain-Python model of the rules."""

import pytest
from pyspark.sql import functions as F

from shopsignal.functions import text as X
from shopsignal.plans.inputs import load_rules


@pytest.fixture(scope="module")
def rules(spark, sf0001):
    return load_rules(spark, sf0001)


def python_labels(text, rules):
    """Plain-Python model: first matching rule wins; distinct keyword counts for sentiment."""
    if text is None or text == "":
        return ("Unknown", "Unknown", "Neutral")
    low = text.lower()
    complaint = next((r.label for r in rules.complaint if any(k in low for k in r.keywords)), "General Inquiry")
    product = next((r.label for r in rules.product if any(k in low for k in r.keywords)), "Unknown")
    neg = sum(k in low for k in rules.negative)
    pos = sum(k in low for k in rules.positive)
    sentiment = "Negative" if neg > pos else "Positive" if pos > neg else "Neutral"
    return (complaint, product, sentiment)


CASES = [
    (None, ("Unknown", "Unknown", "Neutral")),
    ("", ("Unknown", "Unknown", "Neutral")),
    ("   ", ("General Inquiry", "Unknown", "Neutral")),
    ("too expensive", ("Payment Issue", "Office Supplies", "Neutral")),
    ("damaged office chair", ("Product Defect", "Furniture", "Negative")),
    ("my membership card", ("Shipping Issue", "Unknown", "Neutral")),
    ("I love my new tablet", ("General Inquiry", "Furniture", "Positive")),
    ("Chocolate is good", ("Shipping Issue", "Unknown", "Neutral")),
    ("bad bad bad phone, good and great staff", ("Customer Service", "Technology", "Positive")),
    ("My CHAIR came LATE and broken", ("Shipping Issue", "Furniture", "Negative")),
    ("İPHONE arrived\nbroken 📦", ("Shipping Issue", "Technology", "Negative")),
]


def test_golden_labels(spark, rules):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    out = df.select(
        "i",
        X.complaint_category(F.col("text"), rules).alias("c"),
        X.product_category(F.col("text"), rules).alias("p"),
        X.sentiment(F.col("text"), rules).alias("s"),
    ).orderBy("i")
    got = [(r.c, r.p, r.s) for r in out.collect()]
    assert got == [expected for _, expected in CASES]
    assert [python_labels(t, rules) for t, _ in CASES] == got


def test_labels_match_python_model_on_real_messages(spark, rules, sf001):
    from shopsignal.plans.inputs import read_input

    texts = read_input(spark, sf001, "support_tweets").select("tweet_id", "text")
    labelled = texts.select(
        "text",
        X.complaint_category(F.col("text"), rules).alias("c"),
        X.product_category(F.col("text"), rules).alias("p"),
        X.sentiment(F.col("text"), rules).alias("s"),
    ).collect()
    assert labelled
    for row in labelled:
        assert (row.c, row.p, row.s) == python_labels(row.text, rules)


def test_word_count_and_normalization(spark):
    df = spark.createDataFrame([("Shelf package  is here ",), ("a\nb c",), ("x",)], "t string")
    rows = df.select(
        X.word_count(F.col("t")).alias("w"),
        F.length("t").alias("n"),
        X.normalized_text(F.col("t")).alias("norm"),
    ).collect()
    assert [(r.w, r.n) for r in rows] == [(6, 23), (2, 5), (1, 1)]
    assert [r.norm for r in rows] == ["shelf package is here", "a b c", "x"]
