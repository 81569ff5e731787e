"""Seeded generator of small silver-sales rows with awkward values, for brute-force comparisons."""

import datetime as dt
import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("is_profitable", T.BooleanType()),
    ]
)

CATEGORIES = ["Furniture", "Office Supplies", "Technology", "furniture", None]
SUBS = ["Chairs", "Paper", "Phones", "Binders", "Tables", "paper", None]


def make_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        order_date = None if rng.random() < 0.05 else dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(730))
        ship_date = None
        if order_date is not None and rng.random() > 0.05:
            ship_date = order_date + dt.timedelta(days=rng.randrange(-2, 8))
        sales = round(rng.uniform(1, 500), 3)
        profit = None if rng.random() < 0.05 else round(rng.uniform(-100, 150), 4)
        customer = "KA-1" if rng.random() < 0.3 else (None if rng.random() < 0.03 else f"C-{rng.randrange(25)}")
        rows.append(
            (
                None if rng.random() < 0.02 else i,
                None if rng.random() < 0.02 else f"O-{rng.randrange(120)}",
                order_date,
                ship_date,
                rng.choice(["Ground", "Two Day", None]),
                customer,
                rng.choice(["Business", "Household", None]),
                rng.choice(["West", "East", "Central", "South", "west ", None]),
                rng.choice(["S1", "S2", None]),
                rng.choice(["C1", "C2"]),
                None if rng.random() < 0.02 else f"P-{rng.randrange(40)}",
                rng.choice(CATEGORIES),
                rng.choice(SUBS),
                sales,
                rng.randrange(1, 6),
                rng.choice([0.0, 0.1, 0.2, None]),
                profit,
                order_date.year if order_date else None,
                order_date.month if order_date else None,
                None if profit is None else profit / sales * 100,
                bool(profit is not None and profit > 0),
            )
        )
    return rows


def frame(spark, rows=None, partitions=3):
    return spark.createDataFrame(rows or make_rows(), SCHEMA).repartition(partitions)
