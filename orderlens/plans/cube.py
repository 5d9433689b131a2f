"""The sales cube: month, customer country and product category with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import is_completed, month_of
from orderlens.plans.products import line_revenue_col
from orderlens.schema import COMPLETED, LINE_MONEY_SUM
from orderlens.sources import load_table


def _order_categories(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                      completed_status: str) -> DataFrame:
    """One row per completed order and category, with ``first`` 1 on one row of each order."""
    headers = orders.filter(is_completed("status", completed_status) & F.col("order_date").isNotNull()) \
        .select(F.col("id").alias("order_id"), "customer_id", month_of("order_date").alias("month"))
    categories = products.select(F.col("id").alias("product_id"), "category")
    # The headers come last: grouping and numbering then reuse the order id's partitioning.
    rows = (order_items.select("order_id", "product_id", "quantity", line_revenue_col().alias("revenue"))
            .join(categories, "product_id").join(headers, "order_id")
            .groupBy("order_id", "customer_id", "month", "category")
            .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    number = F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
    return rows.withColumn("first", F.when(number == 1, 1).otherwise(0))


def sales_cube(order_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame,
               completed_status: str = COMPLETED) -> DataFrame:
    """Revenue, units, exact orders and exact buyers for all 8 subsets of month, country and category.

    ``by_month``, ``by_country`` and ``by_category`` tell a subtotal from a null value.  Guests and
    customers without an account have a null country; guests are no buyers.  No distinct count is
    needed: an order has one month and one country, so it is counted once per category or, over all
    categories, by its first row; a customer has one country, so customers are reduced to one row
    per subset of month and category and then counted.
    """
    per_customer = (_order_categories(order_items, orders, products, completed_status)
                    .groupBy("customer_id", "month", "category")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
                         F.count(F.lit(1)).alias("in_category"), F.sum("first").alias("in_all")))
    # Joined after the reduction, so guests are a few rows and not a share of all orders.
    placed = per_customer.join(customers.select(F.col("id").alias("customer_id"), "country"), "customer_id", "left")
    who = ["customer_id", "country"]
    buyers = placed.groupingSets(
        [[*who, "month", "category"], [*who, "month"], [*who, "category"], who],
        *who, "month", "category").agg(
        (F.grouping("month") == 0).alias("by_month"), (F.grouping("category") == 0).alias("by_category"),
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.when(F.grouping("category") == 0, F.sum("in_category")).otherwise(F.sum("in_all")).alias("orders"))
    cell = ["by_month", "by_category", "month", "category"]
    return (buyers.groupingSets([[*cell, "country"], cell], *cell, "country")
            .agg((F.grouping("country") == 0).alias("by_country"),
                 F.sum("revenue").cast(LINE_MONEY_SUM).alias("revenue"), F.sum("units").cast("long").alias("units"),
                 F.sum("orders").cast("long").alias("orders"), F.count("customer_id").alias("buyers"))
            .select("by_month", "by_country", "by_category", "month", "country", "category",
                    "revenue", "units", "orders", "buyers"))


def sales_cube_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return sales_cube(*(load_table(spark, store_dir, name) for name in
                        ("shop_order_items", "shop_orders", "shop_products", "shop_customers")))
