"""Sales over time: order slices, daily, weekly and monthly totals, the daily summary
and the trends.

Every day-level report aggregates completed orders to one row per day before
anything else touches them, then left-joins that aggregate onto a calendar
spine whose size is fixed by the requested range.  Date bounds are written
as timestamp ranges on ``order_date`` so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import (day_of, is_completed, money_total, month_of, round_ratio,
                                 run_day, since, before, week_of, weekday_name, within_days)
from orderlens.operators import date_spine, fill_gaps, top_per_group
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.sources import load_table

AS_OF = _dt.date(2024, 11, 30)
HISTORY_START = _dt.date(2023, 1, 1)
SUMMARY_START = _dt.date(2024, 11, 1)
SUMMARY_END = _dt.date(2024, 11, 30)
SLICE_DAY = _dt.date(2024, 11, 29)
RANGE_START = _dt.datetime(2024, 1, 1)
RANGE_END = _dt.datetime(2024, 7, 1)
ORDER_COLUMNS = ["id", "customer_id", "order_date", "status", "total_amount"]


def completed_orders_in_range(orders: DataFrame, start: _dt.datetime = RANGE_START,
                              end: _dt.datetime = RANGE_END,
                              completed_status: str = COMPLETED) -> DataFrame:
    """Completed orders with ``start <= order_date < end``."""
    return orders.filter(is_completed("status", completed_status)
                         & since("order_date", start) & before("order_date", end)) \
        .select(*ORDER_COLUMNS)


def orders_on_day(orders: DataFrame, day: _dt.date = SLICE_DAY,
                  completed_status: str = COMPLETED) -> DataFrame:
    """Completed orders of one calendar day, any time from midnight to the next midnight."""
    return orders.filter(is_completed("status", completed_status)
                         & within_days("order_date", day, day)) \
        .select("id", "customer_id", "order_date", "total_amount")


def store_wide_totals(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Exactly one row of overall completed totals, also when nothing matches."""
    return orders.filter(is_completed("status", completed_status)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_total().alias("total_revenue"),
        F.count_distinct("customer_id").alias("buyers"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def daily_totals(orders: DataFrame, first: _dt.date | None = None, last: _dt.date | None = None,
                 completed_status: str = COMPLETED, day: str = "day") -> DataFrame:
    """Completed order count and revenue per calendar day (days with orders only)."""
    cond = is_completed("status", completed_status) & F.col("order_date").isNotNull()
    if first is not None and last is not None:
        cond = cond & within_days("order_date", first, last)
    return (orders.filter(cond)
            .groupBy(day_of("order_date").alias(day))
            .agg(F.count(F.lit(1)).alias("total_orders"), money_total().alias("total_revenue")))


def gap_filled_daily_revenue(orders: DataFrame, start: _dt.date = HISTORY_START,
                             end: _dt.date | None = None,
                             completed_status: str = COMPLETED) -> DataFrame:
    """Completed order count and revenue for every day from ``start`` to ``end``, zero when empty."""
    end = run_day(end)
    spark = orders.sparkSession
    daily = daily_totals(orders, start, end, completed_status)
    return fill_gaps(date_spine(spark, start, end), daily, "day",
                     {"total_orders": 0, "total_revenue": F.lit(0).cast(MONEY_SUM)}) \
        .select("day", F.col("total_orders").cast("long"),
                F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"))


def weekly_sales_report(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Completed revenue, orders and average order value per Monday-start week."""
    weekly = (orders
              .filter(is_completed("status", completed_status) & F.col("order_date").isNotNull())
              .groupBy(week_of("order_date").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("total_orders"), money_total().alias("total_revenue")))
    return weekly.select("week_start", "total_orders", "total_revenue",
                         round_ratio("total_revenue", "total_orders").alias("average_order_value"))


def _top_category_per_day(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                          first: _dt.date, last: _dt.date, completed_status: str) -> DataFrame:
    """Per day: the category with the highest line revenue (ties: first name, nulls last)."""
    day_orders = orders.filter(is_completed("status", completed_status)
                               & within_days("order_date", first, last)) \
        .select(F.col("id").alias("order_id"), day_of("order_date").alias("day"))
    lines = order_items.select("order_id", "product_id",
                               (F.col("quantity") * F.col("unit_price")).alias("rev"))
    # Aggregate lines per (day, product) before touching the catalogue, so the
    # product join sees one row per product and day rather than every line.
    per_product = (lines.join(day_orders, "order_id")
                   .groupBy("day", "product_id").agg(F.sum("rev").alias("rev")))
    per_category = (per_product
                    .join(products.select(F.col("id").alias("product_id"), "category"),
                          "product_id")
                    .groupBy("day", "category").agg(F.sum("rev").alias("rev")))
    best = top_per_group(per_category, ["day"],
                         [F.col("rev").desc(), F.col("category").asc_nulls_last()], 1, "_r")
    # rank is unique here: categories are distinct within a day.
    return best.select("day", F.col("category").alias("top_category"),
                       F.lit(True).alias("_has_lines"))


def daily_sales_summary(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                        start: _dt.date = SUMMARY_START, end: _dt.date = SUMMARY_END,
                        completed_status: str = COMPLETED) -> DataFrame:
    """Per day from ``start`` to ``end``: revenue, orders, average order value, top category.

    The average is revenue over all completed orders of the day (null amounts
    count as orders); an empty day has zeros.  The top category is by line
    revenue; 'N/A' on a day without lines, null when the null category wins.
    """
    spark = orders.sparkSession
    daily = daily_totals(orders, start, end, completed_status, day="date")
    top = _top_category_per_day(orders, order_items, products, start, end, completed_status) \
        .withColumnRenamed("day", "date")
    spine = date_spine(spark, start, end, "date")
    out = spine.join(daily, "date", "left").join(top, "date", "left")
    orders_n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM)
    return out.select(
        "date",
        revenue.alias("total_revenue"),
        orders_n.alias("total_orders"),
        F.coalesce(round_ratio(revenue, orders_n), F.lit(0.0)).alias("average_order_value"),
        F.when(F.col("_has_lines").isNull(), F.lit("N/A")).otherwise(F.col("top_category"))
        .alias("top_category"),
    )


def sales_trend(orders: DataFrame, as_of: _dt.date | None = None, days: int = 90, window: int = 7,
                threshold_pct: int = 30, completed_status: str = COMPLETED) -> DataFrame:
    """Gap-free daily sales for the last ``days`` days with trailing averages and a flag.

    Averages cover the day and up to ``window - 1`` earlier days inside the
    range.  The deviation compares the day's revenue with the unrounded
    average; the flag is raised when its absolute value exceeds
    ``threshold_pct`` percent.
    """
    as_of = run_day(as_of)
    spark = orders.sparkSession
    first = as_of - _dt.timedelta(days=days - 1)
    daily = daily_totals(orders, first, as_of, completed_status, day="sales_date")
    filled = fill_gaps(date_spine(spark, first, as_of, "sales_date"), daily, "sales_date",
                       {"total_orders": 0, "total_revenue": F.lit(0).cast(MONEY_SUM)})
    # ``days`` rows only: an unpartitioned window is the right tool.
    frame = Window.orderBy("sales_date").rowsBetween(-(window - 1), 0)
    stats = filled.select(
        "sales_date",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("total_revenue").over(frame).alias("_sum_rev"),
        F.sum("total_orders").over(frame).alias("_sum_orders"),
        F.count(F.lit(1)).over(frame).alias("_n"),
    )
    # revenue - sum/n compared with sum/n, scaled by n to stay exact.
    gap = F.col("total_revenue") * F.col("_n") - F.col("_sum_rev")
    flagged = (F.col("_sum_rev") != 0) & (F.abs(gap) * 100 > F.abs(F.col("_sum_rev")) * threshold_pct)
    return stats.select(
        "sales_date", "total_orders", "total_revenue",
        round_ratio("_sum_rev", "_n").alias("avg_7_days_revenue"),
        round_ratio("_sum_orders", "_n", num_scale=0).alias("avg_7_days_orders"),
        round_ratio(gap, "_sum_rev", 2, factor=100, num_scale=2, den_scale=2)
        .alias("current_date_revenue_vs_7_days_avg_pct"),
        weekday_name("sales_date").alias("day_of_week"),
        F.when(flagged, F.lit("Need to be Check")).otherwise(F.lit("Normal")).alias("flag"),
    )


def daily_status_breakdown(orders: DataFrame, start: _dt.date = SUMMARY_START,
                           end: _dt.date = SUMMARY_END) -> DataFrame:
    """Orders and revenue per day and stored status (null included) from ``start`` to ``end``.

    Statuses are kept exactly as stored, so misspelt values show up beside
    the allowed ones.
    """
    return (orders.filter(within_days("order_date", start, end))
            .groupBy(day_of("order_date").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("orders"), money_total().alias("revenue")))


def monthly_sales_trend(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Completed orders, revenue and exact distinct buyers per calendar month, with the
    change from the previous calendar month.

    The changes compare with the month just before; when that month had no
    completed order (or no revenue, for the revenue change) they are null.
    Orders are reduced to one row per month before the comparison, so the
    ordered window over months sees a handful of rows whatever the data size.
    """
    monthly = (orders
               .filter(is_completed("status", completed_status) & F.col("order_date").isNotNull())
               .groupBy(month_of("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("total_orders"), money_total().alias("total_revenue"),
                    F.count_distinct("customer_id").alias("buyers")))
    # One row per calendar month reaches this window.
    by_month = Window.orderBy("month")
    previous = F.lag(F.struct("month", "total_orders", "total_revenue")).over(by_month)
    adjacent = previous["month"] == F.add_months("month", -1)
    with_prev = monthly.withColumn("_p", F.when(adjacent, previous))
    prev_rev, prev_orders = F.col("_p.total_revenue"), F.col("_p.total_orders")
    return with_prev.select(
        "month", F.col("total_orders").cast("long"), "total_revenue",
        F.col("buyers").cast("long"),
        round_ratio("total_revenue", "total_orders").alias("average_order_value"),
        prev_rev.alias("prev_month_revenue"),
        round_ratio(F.col("total_revenue") - prev_rev, prev_rev, 2, factor=100, num_scale=2,
                    den_scale=2).alias("revenue_change_pct"),
        round_ratio(F.col("total_orders") - prev_orders, prev_orders, 2, factor=100,
                    num_scale=0).alias("orders_change_pct"))


# Entry points over a store folder, with the 2024 reporting defaults.

def completed_orders_in_range_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return completed_orders_in_range(load_table(spark, store_dir, "shop_orders"))


def orders_on_day_report(spark: SparkSession, store_dir: str,
                         day: _dt.date = SLICE_DAY) -> DataFrame:
    return orders_on_day(load_table(spark, store_dir, "shop_orders"), day)


def store_wide_totals_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return store_wide_totals(load_table(spark, store_dir, "shop_orders"))


def gap_filled_daily_revenue_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return gap_filled_daily_revenue(load_table(spark, store_dir, "shop_orders"), end=AS_OF)


def weekly_sales_report_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return weekly_sales_report(load_table(spark, store_dir, "shop_orders"))


def daily_sales_summary_report(spark: SparkSession, store_dir: str,
                               start: _dt.date = SUMMARY_START,
                               end: _dt.date = SUMMARY_END) -> DataFrame:
    return daily_sales_summary(load_table(spark, store_dir, "shop_orders"),
                               load_table(spark, store_dir, "shop_order_items"),
                               load_table(spark, store_dir, "shop_products"), start, end)


def daily_status_breakdown_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return daily_status_breakdown(load_table(spark, store_dir, "shop_orders"))


def sales_trend_report(spark: SparkSession, store_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return sales_trend(load_table(spark, store_dir, "shop_orders"), as_of)


def monthly_sales_trend_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return monthly_sales_trend(load_table(spark, store_dir, "shop_orders"))
