"""Keyword rules for the three text classifiers, and the product-to-region mapping.

Rules are data: a small table with columns ``classifier`` (``complaint``, ``product``
or ``sentiment``), ``label``, ``priority`` (lower wins) and ``keyword`` (lower case).
The table is tiny and fixed-size, so it is read once on the driver and compiled into
native column expressions (see ``functions.text``); it is never joined against the
messages, which keeps classification a single codegen'd projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Labels given when no rule fires, or when the text is missing.
NO_COMPLAINT_MATCH = "General Inquiry"
NO_PRODUCT_MATCH = "Unknown"
MISSING_TEXT_COMPLAINT = "Unknown"
NEUTRAL = "Neutral"
NEGATIVE = "Negative"
POSITIVE = "Positive"

# The five complaint labels in rule order, then the fallback label.
COMPLAINT_LABELS = [
    "Shipping Issue",
    "Product Defect",
    "Customer Service",
    "Payment Issue",
    "General Inquiry",
]

# Product labels in rule order, then the fallback label.
PRODUCT_LABELS = ["Furniture", "Technology", "Office Supplies", "Unknown"]

SENTIMENT_LABELS = ["Negative", "Positive", "Neutral"]

# A message's region is a fixed placeholder derived from its product label;
# anything else, Unknown included, goes to the default region.
PRODUCT_REGION = {"Furniture": "West", "Technology": "Central"}
DEFAULT_REGION = "East"


@dataclass(frozen=True)
class LabelRule:
    label: str
    priority: int
    keywords: tuple[str, ...]


@dataclass(frozen=True)
class KeywordRules:
    """Rules grouped per classifier, in priority order."""

    complaint: tuple[LabelRule, ...] = ()
    product: tuple[LabelRule, ...] = ()
    negative: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    rows: tuple[tuple[str, str, int, str], ...] = field(default=())

    @classmethod
    def from_rows(cls, rows) -> "KeywordRules":
        """Build from ``(classifier, label, priority, keyword)`` tuples; copies collapse."""
        unique = sorted({(c, lab, int(p), k) for c, lab, p, k in rows})
        grouped: dict[tuple[str, str, int], list[str]] = {}
        for classifier, label, priority, keyword in unique:
            grouped.setdefault((classifier, label, priority), []).append(keyword)

        def ordered(kind):
            rules = [
                LabelRule(label, priority, tuple(sorted(set(words))))
                for (c, label, priority), words in grouped.items()
                if c == kind
            ]
            return tuple(sorted(rules, key=lambda r: (r.priority, r.label)))

        def words(label):
            return tuple(sorted({k for c, lab, _, k in unique if c == "sentiment" and lab == label}))

        return cls(
            complaint=ordered("complaint"),
            product=ordered("product"),
            negative=words(NEGATIVE),
            positive=words(POSITIVE),
            rows=tuple(unique),
        )

    @classmethod
    def from_table(cls, rules: DataFrame) -> "KeywordRules":
        """Read a rules table; it must stay small enough to compile into expressions."""
        rows = (
            rules.select("classifier", "label", "priority", "keyword")
            .where("classifier IS NOT NULL AND label IS NOT NULL AND keyword IS NOT NULL")
            .dropDuplicates()
            .collect()
        )
        return cls.from_rows(
            (r["classifier"], r["label"], 0 if r["priority"] is None else r["priority"], r["keyword"])
            for r in rows
        )

    def labels_of(self, classifier: str) -> list[str]:
        rules = self.complaint if classifier == "complaint" else self.product
        seen: list[str] = []
        for rule in rules:
            if rule.label not in seen:
                seen.append(rule.label)
        return seen
