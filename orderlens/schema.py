"""Fixed schemas of the store tables, the order change feed and partner files.

Keys are 64-bit, money is DECIMAL(10,2) and timestamps carry no zone, so they
are read as TIMESTAMP_NTZ.  Nullability follows the store's declared rules;
the loaders do not enforce it (the audit reports violations instead).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sum of a money column: Spark widens DECIMAL(10,2) sums to DECIMAL(20,2).
MONEY_SUM = T.DecimalType(20, 2)
# quantity * unit_price is DECIMAL(21,2); its sums are DECIMAL(31,2).
LINE_MONEY = T.DecimalType(21, 2)
LINE_MONEY_SUM = T.DecimalType(31, 2)

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("country", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("price", MONEY, False),
    T.StructField("stock_quantity", T.IntegerType(), True),
])

ORDERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("order_date", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("total_amount", MONEY, True),
])

ORDER_ITEMS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("order_id", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("unit_price", MONEY, False),
])

ORDER_FEED = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("op", T.StringType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("order_date", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("total_amount", MONEY, True),
    T.StructField("event_time", T.TimestampNTZType(), False),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
])

IMPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

# Table name -> schema.  The names are the file stems in a store folder.
TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "order_feed": ORDER_FEED,
    "order_import_lines": IMPORT_LINES,
}

# The order statuses the store declares.
ORDER_STATUSES = ("pending", "completed", "cancelled")
COMPLETED = "completed"
