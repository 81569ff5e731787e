"""Validation, quarantine, JSON round trips, CSV exports, topic folders and table writes."""

import json

from pyspark.sql import functions as F

from shopsignal.operators import bronze as B
from shopsignal.operators import ingest as I
from shopsignal.operators import sales_analytics as A
from shopsignal.schemas import SALES_EXPORT_COLUMNS
from shopsignal.sources.tables import new_run_folder, read_table, write_merged_schema, write_partitioned
from shopsignal.sources.topics import publish, read_topic


def raw_line(**cells):
    base = {c: None for c in SALES_EXPORT_COLUMNS}
    base.update(
        row_id="1", order_id="O1", order_date="11/8/2016", ship_date="6/16/2016", customer_id="C1",
        customer_name="Café Núñez ", postal_code="05408", product_id="P1", category="Furniture",
        sales="12.5", quantity="2", discount="0.2", profit="-1.25",
    )
    base.update(cells)
    return tuple(base[c] for c in SALES_EXPORT_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_EXPORT_COLUMNS))


CASES = [
    (raw_line(), None),
    (raw_line(row_id=None), "row_id"),
    (raw_line(row_id="#N/A"), "row_id"),
    (raw_line(quantity=""), "quantity"),
    (raw_line(quantity="two"), "quantity"),
    (raw_line(sales="abc"), "sales"),
    (raw_line(sales="1,204.50"), "sales"),
    (raw_line(sales=""), None),
    (raw_line(sales=None), None),
    (raw_line(discount="10%"), "discount"),
    (raw_line(profit="#VALUE!"), "profit"),
    (raw_line(row_id="x", profit="#VALUE!"), "row_id"),
    (raw_line(row_id="+7", sales="-3.", discount=".5"), None),
]


def test_validation_reasons_and_counts(spark):
    df = raw_frame(spark, [r for r, _ in CASES])
    reasons = [r.reject_reason for r in I.with_reject_reason(df).collect()]
    assert reasons == [reason for _, reason in CASES]
    assert I.accepted_sales(df).count() + I.quarantined_sales(df).count() == df.count()
    q = {r.reason: r.raw_value for r in I.quarantined_sales(df).collect()}
    assert q["quantity"] in ("", "two") and q["row_id"] in (None, "#N/A", "x")


def test_messages_round_trip(spark):
    df = raw_frame(spark, [r for r, reason in CASES if reason is None])
    typed = I.stamp(I.sales_messages(I.accepted_sales(df)), "ingestion_timestamp", "2024-07-01T00:00:00")
    values = I.encode_json(typed)
    for v in values.collect():
        payload = json.loads(v.value)
        assert list(payload) == [*SALES_EXPORT_COLUMNS, "ingestion_timestamp"]
        assert "NaN" not in v.value
    first = json.loads(values.first().value)
    assert first["order_date"] == "2016-08-11T00:00:00" and first["ship_date"] is None
    assert first["postal_code"] == "05408" and first["customer_name"] == "Café Núñez "
    envelopes = values.select(
        F.lit(0).cast("bigint").alias("offset"), F.lit(0).alias("partition"), F.current_timestamp().alias("timestamp"),
        F.lit("t").alias("topic"), F.col("value").cast("binary").alias("value"),
    )
    decoded = B.decode_sales(envelopes).select(*typed.columns)
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, typed.collect()), key=str)


def test_topic_folder_appends_continue_offsets(spark):
    folder = new_run_folder(spark, "test-topic")
    msgs = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(50)], "value string").repartition(3)
    publish(msgs, topic="t", path=folder)
    publish(msgs, topic="t", path=folder)
    rows = read_topic(spark, path=folder).collect()
    assert len(rows) == 100
    assert len({(r.partition, r.offset) for r in rows}) == 100


def test_schema_merge_and_partitions(spark):
    folder = new_run_folder(spark, "test-tables")
    old = spark.createDataFrame([(1, "a", "web")], "id int, v string, legacy string")
    old.write.parquet(folder)
    new = spark.createDataFrame([(2, "b"), (3, "c")], "id int, v string")
    write_merged_schema(spark, new, folder)
    back = read_table(spark, folder)
    assert "legacy" in back.columns and sorted((r.id, r.legacy) for r in back.collect()) == [(2, None), (3, None)]
    part = spark.createDataFrame([(1, 2024, 1), (2, None, None)], "id int, y int, m int")
    write_partitioned(part, f"{folder}-parts", ["y", "m"])
    back = read_table(spark, f"{folder}-parts")
    assert sorted((r.id, r.y) for r in back.collect()) == [(1, 2024), (2, None)]


def test_profile_dates_and_customers(spark):
    rows = [r for r, _ in CASES] + [raw_line(region="west", category="Promo", customer_name="Café Núñez")]
    df = raw_frame(spark, rows)
    prof = {r.column_name: r for r in I.profile_export(df).collect()}
    assert len(prof) == 21 and prof["row_id"].nulls == 1 and prof["row_id"].invalid == 2
    # "abc", "1,204.50" and the empty cell fail the plain-decimal form.
    assert prof["sales"].invalid == 3 and prof["region"].invalid == 1 and prof["category"].invalid == 1
    assert prof["order_date"].invalid == 0 and prof["ship_date"].invalid == len(rows)
    dates = {r.raw: r.iso for r in I.distinct_raw_dates(df).collect()}
    assert dates == {"11/8/2016": "2016-08-11T00:00:00", "6/16/2016": None}
    profile = A.customer_profile(df).first()
    assert (profile.display_name, profile.name_variants, profile.lines) == ("Café Núñez", 2, len(rows))
