"""Stored monthly rollups, refreshed by period.

Each rollup is a report keyed by month, stored partitioned by month.  A
refresh recomputes only the requested months (the order scan is filtered to
those months, so Parquet statistics skip the rest) and replaces only their
partitions with dynamic partition overwrite; every other month keeps its
stored rows.  After a refresh the stored table equals a full rebuild.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import is_completed, money_total, month_of
from orderlens.operators import top_per_group
from orderlens.schema import COMPLETED, LINE_MONEY, LINE_MONEY_SUM, MONEY_SUM
from orderlens.session import checkpoint_dir
from orderlens.sinks.layout import empty_partition

TOP_K = 10
MONTHLY_SALES = T.StructType([T.StructField("month", T.DateType()), T.StructField("total_orders", T.LongType()),
                              T.StructField("total_revenue", MONEY_SUM), T.StructField("distinct_customers", T.LongType())])


def _completed_in_months(orders: DataFrame, months: Iterable[_dt.date] | None,
                         completed_status: str) -> DataFrame:
    cond = is_completed("status", completed_status) & F.col("order_date").isNotNull()
    if months is not None:
        months = sorted({m.replace(day=1) for m in months})
        if not months:
            return orders.filter(F.lit(False))
        # A range on the raw timestamp for file skipping, then the exact months.
        first = _dt.datetime(months[0].year, months[0].month, 1)
        last = months[-1]
        after = _dt.datetime(last.year + (last.month == 12), last.month % 12 + 1, 1)
        cond = cond & (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(after)) \
            & month_of("order_date").isin(*months)
    return orders.filter(cond)


def monthly_sales_rollup(orders: DataFrame, months: Iterable[_dt.date] | None = None,
                         completed_status: str = COMPLETED) -> DataFrame:
    """Per month: completed orders, revenue and distinct buyers."""
    return (_completed_in_months(orders, months, completed_status)
            .groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"), money_total().alias("total_revenue"),
                 F.count_distinct("customer_id").alias("distinct_customers")))


def top_customers_by_month(orders: DataFrame, months: Iterable[_dt.date] | None = None,
                           k: int = TOP_K, completed_status: str = COMPLETED) -> DataFrame:
    """Per month, customers whose completed revenue ranks in the top ``k`` (ties kept)."""
    per_customer = (_completed_in_months(orders, months, completed_status)
                    .filter(F.col("customer_id").isNotNull())
                    .groupBy(month_of("order_date").alias("month"), "customer_id")
                    .agg(money_total().alias("revenue"), F.count(F.lit(1)).alias("orders")))
    return top_per_group(per_customer, ["month"], [F.col("revenue").desc()], k, "rank") \
        .select("month", "customer_id", "revenue", "orders", F.col("rank").cast("int"))


def top_products_by_month(order_items: DataFrame, orders: DataFrame,
                          months: Iterable[_dt.date] | None = None, k: int = TOP_K,
                          completed_status: str = COMPLETED) -> DataFrame:
    """Per month, products whose completed line revenue ranks in the top ``k`` (ties kept)."""
    headers = _completed_in_months(orders, months, completed_status).select(
        F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    per_product = (order_items.filter(F.col("product_id").isNotNull())
                   .select("order_id", "product_id", "quantity",
                           (F.col("quantity") * F.col("unit_price")).cast(LINE_MONEY).alias("rev"))
                   .join(headers, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.sum("rev").cast(LINE_MONEY_SUM).alias("revenue"),
                        F.sum("quantity").cast("long").alias("units")))
    return top_per_group(per_product, ["month"], [F.col("revenue").desc()], k, "rank") \
        .select("month", "product_id", "revenue", "units", F.col("rank").cast("int"))


def write_rollup(rollup: DataFrame, path: str, months: Iterable[_dt.date] | None = None) -> None:
    """Store a month-keyed rollup partitioned by month.

    Without ``months`` the whole stored rollup is replaced.  With them, only those months
    and the ones present in ``rollup`` are, and a month that lost all its rows is emptied.
    """
    if months is None:
        _write(rollup, path, "static")
        return
    checkpoint_dir(rollup.sparkSession)
    rollup = rollup.checkpoint()  # computed once: its months are listed before it is written
    present = {row[0] for row in rollup.select("month").distinct().collect()}
    if present:
        _write(rollup, path, "dynamic")
    for month in {m.replace(day=1) for m in months} - present:
        empty_partition(rollup, path, "month", month)


def _write(rollup: DataFrame, path: str, mode: str) -> None:
    (rollup.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy("month").parquet(path))


def read_rollup(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored rollup with its schema (``month`` comes from the folder names)."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
