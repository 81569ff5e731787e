"""Schemas of the messages, raw exports and stored tables."""

from pyspark.sql import types as T

# Sales message fields in wire order, with their decoded types.
SALES_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("ingestion_timestamp", T.StringType()),
    ]
)

# Support-message fields in wire order; every field travels as text.
TWEET_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "tweet_id",
            "author_id",
            "text",
            "response_tweet_id",
            "in_response_to_tweet_id",
            "created_at",
            "ingestion_timestamp",
        )
    ]
)

# Columns of the raw sales export, snake_case, all read as text.
SALES_EXPORT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
]

# Header names of the sales CSV export, in the same order as SALES_EXPORT_COLUMNS.
SALES_EXPORT_HEADERS = [
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
]

# Columns of the support-message CSV export.
TWEET_EXPORT_COLUMNS = [
    "tweet_id",
    "author_id",
    "inbound",
    "created_at",
    "text",
    "response_tweet_id",
    "in_response_to_tweet_id",
]

# The envelope every topic record carries, whether read from a broker or from files.
TOPIC_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SALES_TOPIC = "superstore-sales"
TWEETS_TOPIC = "customer-tweets"

SILVER_SALES_COLUMNS = [f.name for f in SALES_MESSAGE_SCHEMA.fields if f.name != "ingestion_timestamp"] + [
    "order_year",
    "order_month",
    "order_quarter",
    "profit_margin",
    "is_profitable",
]

SILVER_TWEETS_COLUMNS = [
    "tweet_id",
    "author_id",
    "text",
    "response_tweet_id",
    "in_response_to_tweet_id",
    "created_at",
    "complaint_category",
    "product_category",
    "sentiment",
    "text_length",
    "word_count",
    "created_date",
]

# Gold table schemas, declared again when the tables are registered in a catalog.
GOLD_SCHEMAS = {
    "product_complaints": T.StructType(
        [
            T.StructField("product_category", T.StringType()),
            T.StructField("complaint_category", T.StringType()),
            T.StructField("total_complaints", T.LongType()),
            T.StructField("unique_customers", T.LongType()),
        ]
    ),
    "regional_analysis": T.StructType(
        [
            T.StructField("region", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("total_sales", T.DoubleType()),
            T.StructField("total_profit", T.DoubleType()),
            T.StructField("total_orders", T.LongType()),
            T.StructField("avg_profit_margin", T.DoubleType()),
            T.StructField("complaint_category", T.StringType()),
            T.StructField("total_complaints", T.LongType()),
            T.StructField("unique_complainers", T.LongType()),
        ]
    ),
    "sales_vs_complaints": T.StructType(
        [
            T.StructField("category", T.StringType()),
            T.StructField("total_sales", T.DoubleType()),
            T.StructField("total_profit", T.DoubleType()),
            T.StructField("order_count", T.LongType()),
            T.StructField("avg_discount", T.DoubleType()),
            T.StructField("unique_customers", T.LongType()),
            T.StructField("total_complaints", T.LongType()),
            T.StructField("complaint_customers", T.LongType()),
            T.StructField("negative_complaints", T.LongType()),
            T.StructField("defect_complaints", T.LongType()),
            T.StructField("complaint_rate", T.DoubleType()),
            T.StructField("profit_per_order", T.DoubleType()),
        ]
    ),
    "tweets_detail": T.StructType(
        [
            T.StructField(name, T.StringType())
            for name in (
                "tweet_id",
                "text",
                "complaint_category",
                "product_category",
                "sentiment",
                "created_at",
            )
        ]
    ),
}
