"""Sales messages with text around the JSON object, and merges that empty a month (made-up messages)."""

import datetime as dt
import json

from shopsignal.operators.bronze import decode_sales
from shopsignal.plans import jobs as J
from shopsignal.plans import merge as M


def envelopes(spark, payloads):
    rows = [(i, 0, dt.datetime(2024, 7, 1 + i), "superstore-sales", p.encode()) for i, p in payloads]
    return spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, topic string, value binary")


def message(order, date, sales=10.0):
    return json.dumps({"row_id": 1, "order_id": order, "product_id": "P", "order_date": date, "sales": sales, "quantity": 1, "profit": 1.0})


def test_only_whole_objects_decode(spark):
    one = message("A", "2024-01-05T00:00:00")
    payloads = [one, one + "\n", "\t" + one, one + one, one + " junk}", one + "]", "[" + one + "]", one[:-5], one + "," + one, one.replace("10.0", '"x"')]
    found = {r.source_offset: (r.order_id, r.sales) for r in decode_sales(envelopes(spark, enumerate(payloads))).collect()}
    assert [found[i] for i in range(len(payloads))] == [("A", 10.0)] * 3 + [(None, None)] * 6 + [("A", None)]


def test_a_text_field_takes_only_text(spark):
    odd = [5, -1.5, True, [1], {"region": "x"}, float("nan"), None, "n", '"region": 5', "a\\"]
    payloads = [json.dumps({"order_id": "A", "region": value, "city": "C"}) for value in odd] + ["{'order_id':'A'}"]
    found = {r.source_offset: (r.order_id, r.region, r.city) for r in decode_sales(envelopes(spark, [(i, p) for i, p in enumerate(payloads)])).collect()}
    expected = [("A", value if isinstance(value, str) else None, "C") for value in odd] + [(None, None, None)]
    assert [found[i] for i in range(len(payloads))] == expected


def test_merge_that_empties_a_month(spark, tmp_path):
    later = [(5, message("A", "2024-01-05T00:00:00")), (6, message("B", "2024-03-05T00:00:00"))]
    earlier = [(2, message("A", "2024-02-05T00:00:00"))]
    envelopes(spark, later).write.parquet(f"{tmp_path}/topic")
    J.load_bronze(spark, "sales", J.TopicSource(path=f"{tmp_path}/topic"), f"{tmp_path}/bronze")
    J.build_silver_sales(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
    for attempt in range(2):
        M.merge_silver_sales(spark, f"{tmp_path}/silver", envelopes(spark, earlier), f"{tmp_path}/staging-{attempt}")
        spark.catalog.clearCache()
        found = J.read_silver_sales(spark, f"{tmp_path}/silver").collect()
        assert len(found) == 2 and {r.order_id for r in found} == {"A", "B"}
