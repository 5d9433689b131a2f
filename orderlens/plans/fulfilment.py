"""How long orders take from placement to completion, per order month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_completed, month_of, round_ratio
from orderlens.operators.ranking import percentiles_within_groups
from orderlens.plans.feed import upsert_orders
from orderlens.schema import COMPLETED
from orderlens.sources import load_table

MICROSECONDS_PER_HOUR = 3_600_000_000


def order_fulfilment_times(orders: DataFrame, feed: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Per month of the merged orders: orders, those completed in the feed, the exact median and 90th
    percentile of their hours until then, and the share cancelled."""
    completed = feed.where(is_completed("status", completed_status)).groupBy(F.col("order_id").alias("id")).agg(
        F.min("event_time").alias("completed_at"))
    placed = (upsert_orders(orders, feed).where(F.col("order_date").isNotNull()).join(completed, "id", "left")
              .select(month_of("order_date").alias("month"), "status", "completed_at",
                      (F.timestamp_diff("MICROSECOND", "order_date", "completed_at") / MICROSECONDS_PER_HOUR).alias("hours")))
    months = placed.groupBy("month").agg(
        F.count("*").alias("orders"), F.count("completed_at").alias("completed_in_feed"),
        F.count(F.when(is_completed("status", "cancelled"), 1)).alias("cancelled"))
    times = percentiles_within_groups(placed.where(F.col("hours").isNotNull()).select("month", "hours"), ["month"], "hours",
                                      {"median_hours": 0.5, "p90_hours": 0.9})
    return months.join(times, "month", "left").select(
        "month", "orders", "completed_in_feed", "median_hours", "p90_hours",
        round_ratio("cancelled", "orders", factor=100, num_scale=0).alias("cancelled_percent"))


def order_fulfilment_times_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_fulfilment_times(load_table(spark, store_dir, "shop_orders"), load_table(spark, store_dir, "order_feed"))
