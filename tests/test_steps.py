"""Pipeline steps run alone agree with the jobs that chain them."""

from shopsignal.plans import core, steps
from shopsignal.sources.tables import new_run_folder


def test_steps_compose_to_the_gold_chain(spark, sf001):
    gold = {r.category: r for r in core.sales_vs_complaints(spark, sf001).collect()}
    for r in steps.sales_summary(spark, sf001).collect():
        assert (r.order_count, r.unique_customers) == (gold[r.category].order_count, gold[r.category].unique_customers)
    for r in steps.complaints_summary(spark, sf001).collect():
        if r.product_category in gold:
            assert r.total_complaints == gold[r.product_category].total_complaints
    joined = {r.category: r for r in steps.category_complaint_join(spark, sf001).collect()}
    assert set(joined) == set(gold) and "complaint_rate" not in steps.category_complaint_join(spark, sf001).columns
    assert steps.dedup_sales(spark, sf001).count() == core.silver_sales(spark, sf001).count()
    assert steps.dedup_tweets(spark, sf001).count() == core.silver_tweets(spark, sf001).count()
    assert steps.filter_valid_sales(spark, sf001).count() >= steps.dedup_sales(spark, sf001).count()
    ranked = [(r.product_category, r.total_complaints) for r in steps.ranked_product_complaints(spark, sf001).collect()]
    assert ranked == sorted(ranked, key=lambda x: (x[0], -x[1]))
