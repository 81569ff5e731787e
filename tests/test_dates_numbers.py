import datetime as dt

from pyspark.sql import functions as F

from shopsignal.functions.dates import day_first_date, iso_date_prefix, iso_midnight_text, tweet_time
from shopsignal.functions.numbers import decimal_or_null, integer_or_null


def test_day_first_dates(spark):
    cases = [
        ("11/8/2016", "2016-08-11T00:00:00"),
        ("6/16/2016", None),
        ("31/02/2016", None),
        ("31/2/2024", None),
        ("2024-03-05", None),
        ("1/1/24", None),
        (" 1/1/2024", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, c string")
    got = [r.d for r in df.orderBy("i").select(iso_midnight_text(day_first_date(F.col("c"))).alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_iso_prefix_dates(spark):
    cases = [
        ("2024-03-05T00:00:00", dt.date(2024, 3, 5)),
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-03-05 10:00:00", dt.date(2024, 3, 5)),
        ("2024-03-05x", None),
        ("2024-3-5", None),
        ("2024-02-30", None),
        ("Tue Oct 31 22:10:47 +0000 2017", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, c string")
    got = [r.d for r in df.orderBy("i").select(iso_date_prefix(F.col("c")).alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_tweet_time(spark):
    cases = [
        ("Tue Oct 31 22:10:47 +0000 2017", dt.datetime(2017, 10, 31, 22, 10, 47)),
        ("Xxx Feb 29 01:02:03 +0000 2024", dt.datetime(2024, 2, 29, 1, 2, 3)),
        ("Tue Feb 30 01:02:03 +0000 2024", None),
        ("Tue Oct 31 22:10:47 +0100 2017", None),
        ("2024-01-01 10:00:00", None),
        ("yesterday", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, c string")
    got = [r.t for r in df.orderBy("i").select(tweet_time(F.col("c")).alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_numbers(spark):
    df = spark.createDataFrame(
        [("1",), ("-3",), ("+7",), ("1.5",), ("1,204.50",), ("10%",), ("n/a",), ("#VALUE!",), ("",), (None,), (".5",), ("99999999999999999999",)],
        "c string",
    )
    rows = df.select(integer_or_null(F.col("c")).alias("i"), decimal_or_null(F.col("c")).alias("d")).collect()
    assert [r.i for r in rows] == [1, -3, 7, None, None, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [1.0, -3.0, None, 1.5, None, None, None, None, None, None, 0.5, 1e20]
