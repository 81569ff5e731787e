"""Property test: keyword classifiers agree with a plain-Python model on generated texts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopsignal.functions import text as X
from shopsignal.rules import KeywordRules

# A small made-up rule set with overlapping keywords and shared words.
RULES = KeywordRules.from_rows(
    [
        ("complaint", "Shipping Issue", 1, "late"),
        ("complaint", "Shipping Issue", 1, "ship"),
        ("complaint", "Product Defect", 2, "broken"),
        ("complaint", "Payment Issue", 4, "price"),
        ("product", "Furniture", 1, "table"),
        ("product", "Technology", 2, "tablet"),
        ("sentiment", "Negative", 0, "late"),
        ("sentiment", "Negative", 0, "bad"),
        ("sentiment", "Positive", 0, "good"),
    ]
)

WORDS = ["late", "LATE", "chocolate", "ship", "membership", "broken", "price", "table", "Tablet", "bad", "good", " ", "\n", "İ", "ok"]


def model(text):
    if text is None or text == "":
        return ("Unknown", "Unknown", "Neutral")
    low = text.lower()
    complaint = next((r.label for r in RULES.complaint if any(k in low for k in r.keywords)), "General Inquiry")
    product = next((r.label for r in RULES.product if any(k in low for k in r.keywords)), "Unknown")
    neg, pos = sum(k in low for k in RULES.negative), sum(k in low for k in RULES.positive)
    return (complaint, product, "Negative" if neg > pos else "Positive" if pos > neg else "Neutral")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(WORDS), max_size=6).map("".join)), min_size=1, max_size=40))
def test_classifiers_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [(r.complaint_category, r.product_category, r.sentiment) for r in X.with_labels(df, RULES).orderBy("i").collect()]
    assert got == [model(t) for t in texts]
