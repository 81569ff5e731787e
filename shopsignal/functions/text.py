"""Keyword classifiers and text statistics as native column expressions.

Each classifier compiles its rules into one ``CASE WHEN`` (first match wins) or a
sum of ``contains`` tests, evaluated inside whole-stage codegen over the
lower-cased text. Matching is by plain substring with no word boundaries, so
"tablet" contains "table" and a repeated keyword counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal import rules as R


def _any_contains(lowered: Column, keywords) -> Column:
    return reduce(lambda acc, k: acc | lowered.contains(k), keywords[1:], lowered.contains(keywords[0]))


def _first_match(lowered: Column, label_rules, fallback: str) -> Column:
    chain = None
    for rule in label_rules:
        if not rule.keywords:
            continue
        test = _any_contains(lowered, list(rule.keywords))
        chain = F.when(test, F.lit(rule.label)) if chain is None else chain.when(test, F.lit(rule.label))
    return F.lit(fallback) if chain is None else chain.otherwise(F.lit(fallback))


def _missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def complaint_category(text: Column, rules: R.KeywordRules, lowered: Column | None = None) -> Column:
    """Complaint label of the highest-priority rule matched; General Inquiry if none.

    NULL or empty text is Unknown. ``lowered`` may pass a precomputed ``lower(text)``.
    """
    lowered = F.lower(text) if lowered is None else lowered
    return F.when(_missing(text), F.lit(R.MISSING_TEXT_COMPLAINT)).otherwise(
        _first_match(lowered, rules.complaint, R.NO_COMPLAINT_MATCH)
    )


def product_category(text: Column, rules: R.KeywordRules, lowered: Column | None = None) -> Column:
    """Product label of the highest-priority rule matched; Unknown if none or no text."""
    lowered = F.lower(text) if lowered is None else lowered
    return F.when(_missing(text), F.lit(R.NO_PRODUCT_MATCH)).otherwise(
        _first_match(lowered, rules.product, R.NO_PRODUCT_MATCH)
    )


def _hits(lowered: Column, keywords) -> Column:
    if not keywords:
        return F.lit(0)
    return reduce(lambda a, b: a + b, [lowered.contains(k).cast("int") for k in keywords])


def sentiment(text: Column, rules: R.KeywordRules, lowered: Column | None = None) -> Column:
    """Negative or Positive by the larger count of distinct keywords present; ties Neutral."""
    lowered = F.lower(text) if lowered is None else lowered
    negative = _hits(lowered, rules.negative)
    positive = _hits(lowered, rules.positive)
    return (
        F.when(_missing(text), F.lit(R.NEUTRAL))
        .when(negative > positive, F.lit(R.NEGATIVE))
        .when(positive > negative, F.lit(R.POSITIVE))
        .otherwise(F.lit(R.NEUTRAL))
    )


LOWER_TEXT = "_text_lower"


def with_labels(df: DataFrame, rules: R.KeywordRules, text_col: str = "text", prefix: str = "") -> DataFrame:
    """Adds complaint, product and sentiment labels of ``text_col``.

    The lower-cased text is computed once in its own projection; Spark keeps it
    there because the label expressions reference it many times.
    """
    text = F.col(text_col)
    staged = df.withColumn(LOWER_TEXT, F.lower(text))
    lowered = F.col(LOWER_TEXT)
    return staged.withColumns(
        {
            f"{prefix}complaint_category": complaint_category(text, rules, lowered),
            f"{prefix}product_category": product_category(text, rules, lowered),
            f"{prefix}sentiment": sentiment(text, rules, lowered),
        }
    ).drop(LOWER_TEXT)


def estimated_region(product: Column) -> Column:
    """A message's placeholder region from its product label."""
    chain = None
    for label, region in R.PRODUCT_REGION.items():
        test = product == F.lit(label)
        chain = F.when(test, F.lit(region)) if chain is None else chain.when(test, F.lit(region))
    return chain.otherwise(F.lit(R.DEFAULT_REGION))


def word_count(text: Column) -> Column:
    """Number of single-space characters plus one; newlines do not split words."""
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("int")


def normalized_text(text: Column) -> Column:
    """Lower case, every run of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def letter_words(text: Column) -> Column:
    """Maximal runs of Unicode letters in the lower-cased text, as an array."""
    pieces = F.split(F.lower(text), r"[^\p{L}]+")
    return F.filter(pieces, lambda w: w != "")
