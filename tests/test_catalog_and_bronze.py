"""Catalog registration, the SQL report over it, and bronze loading counts."""

import os
from shopsignal.plans import core
from shopsignal.plans.inputs import read_input


def test_bronze_counts(spark, sf001):
    counts = {r.table_name: r for r in core.bronze_row_counts(spark, sf001).collect()}
    for kind in ("sales", "tweets"):
        total = read_input(spark, sf001, f"{kind}_topic").count()
        assert counts[kind].records == total and 0 < counts[kind].decoded < total
    bronze = core.load_bronze_sales(spark, sf001)
    assert bronze.select("source_partition", "source_offset").distinct().count() == bronze.count()
