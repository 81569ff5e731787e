"""How the keyword rules behave: labelling the export, keyword hits, conflicts, and human agreement.

Per-rule statistics are computed in one pass over the messages: the rule set is
compiled into one aggregate expression per rule (the rule table is small and
fixed), so no message is ever joined against the rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal import rules as R
from shopsignal.functions import text as X

LABEL_COLUMNS = {"complaint": "complaint_category", "product": "product_category", "sentiment": "sentiment"}
HUMAN_COLUMNS = {"complaint": "complaint_label", "product": "product_label", "sentiment": "sentiment_label"}


def classify(df: DataFrame, rules: R.KeywordRules, text_col: str = "text") -> DataFrame:
    return X.with_labels(df, rules, text_col)


def classify_export(raw: DataFrame, rules: R.KeywordRules) -> DataFrame:
    """Labels for every distinct (tweet_id, text) of the export, NULL text included."""
    pairs = raw.select("tweet_id", "text").distinct()
    return classify(pairs, rules).select("tweet_id", "text", "complaint_category", "product_category", "sentiment")


def keyword_hit_counts(silver_tweets: DataFrame, rules: R.KeywordRules) -> DataFrame:
    """Per rule row: messages containing its keyword, and those where its label decided.

    Each message yields the ids of the rules whose keyword it contains (one
    projection over the lower-cased text); the (message, rule) hits are then
    counted per rule and joined to the rule table, which is bounded and broadcast.
    """
    spark = silver_tweets.sparkSession
    staged = silver_tweets.withColumn(X.LOWER_TEXT, F.lower(F.col("text")))
    lowered = F.col(X.LOWER_TEXT)
    hit_ids = F.filter(
        F.array(*[F.when(lowered.contains(keyword), F.lit(i)) for i, (_, _, _, keyword) in enumerate(rules.rows)]),
        lambda x: x.isNotNull(),
    )
    hits = staged.select(F.explode(hit_ids).alias("rule_id"), *LABEL_COLUMNS.values())
    table = spark.createDataFrame(
        [(i, c, label, k) for i, (c, label, _, k) in enumerate(rules.rows)],
        "rule_id int, classifier string, label string, keyword string",
    )
    assigned = (
        F.when(F.col("classifier") == "complaint", F.col("complaint_category"))
        .when(F.col("classifier") == "product", F.col("product_category"))
        .otherwise(F.col("sentiment"))
    )
    counts = (
        hits.join(F.broadcast(table), "rule_id")
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("tweets"), F.count_if(assigned == F.col("label")).alias("decisive"))
    )
    return table.join(counts, "rule_id", "left").select(
        "classifier",
        "keyword",
        "label",
        F.coalesce(F.col("tweets"), F.lit(0)).cast("bigint").alias("tweets"),
        F.coalesce(F.col("decisive"), F.lit(0)).cast("bigint").alias("decisive"),
    )


def rule_conflicts(silver_tweets: DataFrame, rules: R.KeywordRules) -> DataFrame:
    """Messages matching keywords of labels other than the one priority assigned."""
    staged = silver_tweets.withColumn(X.LOWER_TEXT, F.lower(F.col("text")))
    lowered = F.col(X.LOWER_TEXT)
    parts = []
    for classifier, label_rules in (("complaint", rules.complaint), ("product", rules.product)):
        matched = F.array(
            *[
                F.when(reduce(lambda a, b: a | b, [lowered.contains(k) for k in rule.keywords]), F.lit(rule.label))
                for rule in label_rules
            ]
        )
        parts.append(
            staged.select(
                F.lit(classifier).alias("classifier"),
                F.col(LABEL_COLUMNS[classifier]).alias("assigned_label"),
                F.explode(F.array_distinct(F.filter(matched, lambda x: x.isNotNull()))).alias("other_label"),
            )
        )
    conflicts = parts[0].unionByName(parts[1]).where(F.col("other_label") != F.col("assigned_label"))
    return conflicts.groupBy("classifier", "assigned_label", "other_label").agg(F.count(F.lit(1)).alias("tweets"))


def smallest_text_per_tweet(raw: DataFrame) -> DataFrame:
    return raw.groupBy("tweet_id").agg(F.min("text").alias("text"))


def rules_vs_annotations(raw: DataFrame, annotations: DataFrame, rules: R.KeywordRules) -> DataFrame:
    """Confusion counts of rule labels against human labels, per classifier."""
    texts = classify(smallest_text_per_tweet(raw), rules)
    matched = annotations.join(texts, "tweet_id")
    long = matched.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("classifier"),
                        F.col(LABEL_COLUMNS[kind]).alias("rule_label"),
                        F.col(HUMAN_COLUMNS[kind]).alias("human_label"),
                    )
                    for kind in ("complaint", "product", "sentiment")
                ]
            )
        )
    ).where(F.col("human_label").isNotNull())
    return long.groupBy("classifier", "rule_label", "human_label").agg(F.count(F.lit(1)).alias("annotations"))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per label kind: messages with two or more labels, and how many have all labels equal."""
    per_tweet = annotations.groupBy("tweet_id").agg(
        *[
            agg
            for kind, col in HUMAN_COLUMNS.items()
            for agg in (F.count(col).alias(f"n_{kind}"), F.count_distinct(col).alias(f"k_{kind}"))
        ]
    )
    totals = per_tweet.agg(
        *[
            agg
            for kind in HUMAN_COLUMNS
            for agg in (
                F.count_if(F.col(f"n_{kind}") >= 2).alias(f"tweets_{kind}"),
                F.count_if((F.col(f"n_{kind}") >= 2) & (F.col(f"k_{kind}") == 1)).alias(f"agreeing_{kind}"),
            )
        ]
    )
    long = totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(kind).alias("kind"),
                        F.col(f"tweets_{kind}").alias("tweets"),
                        F.col(f"agreeing_{kind}").alias("agreeing"),
                    )
                    for kind in HUMAN_COLUMNS
                ]
            )
        )
    )
    return long.withColumn("agreement", F.try_divide(F.col("agreeing").cast("double"), F.col("tweets").cast("double")))
