"""Order totals against the sum of their lines: why reports by customer and by product disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_completed, money_total, month_of
from orderlens.schema import COMPLETED, LINE_MONEY_SUM
from orderlens.session import fresh_dir
from orderlens.sources import load_table


def orders_with_line_totals(orders: DataFrame, order_items: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Completed, dated orders with ``line_total`` (null without lines)."""
    totals = order_items.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast(LINE_MONEY_SUM).alias("line_total"))
    return (orders.where(is_completed("status", completed_status) & F.col("order_date").isNotNull())
            .select("id", "customer_id", "order_date", "total_amount").join(totals, "id", "left"))


def monthly_reconciliation(compared: DataFrame) -> DataFrame:
    """Per month: orders that match their lines, differ from them or can't be compared, and both revenues."""
    differs = F.col("total_amount") != F.col("line_total")
    lines = F.coalesce(F.sum("line_total"), F.lit(0)).cast(LINE_MONEY_SUM)
    return (compared.groupBy(month_of("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.count(F.when(~differs, 1)).alias("matching_orders"),
        F.count(F.when(differs, 1)).alias("differing_orders"), F.count(F.when(differs.isNull(), 1)).alias("incomplete_orders"),
        money_total().alias("header_revenue"), lines.alias("line_revenue"))
        .withColumn("difference", (F.col("header_revenue") - F.col("line_revenue")).cast("decimal(32,2)")))


def revenue_reconciliation_job(spark: SparkSession, store_dir: str, base: str | None = None) -> DataFrame:
    """Write the differing orders under ``<base>/differing_orders`` and return the monthly figures."""
    base = base or fresh_dir(spark, "reconciliation")
    orders_with_line_totals(load_table(spark, store_dir, "shop_orders"), load_table(spark, store_dir, "shop_order_items")) \
        .write.parquet(f"{base}/orders")
    compared = spark.read.parquet(f"{base}/orders")
    compared.where(F.col("total_amount") != F.col("line_total")).write.parquet(f"{base}/differing_orders")
    return monthly_reconciliation(compared)
