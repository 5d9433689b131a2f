"""Customer cohorts, month-to-month retention, the cohort-by-month retention matrix and
first versus repeat orders per month.

Plan shape: completed orders are first reduced to one row per (customer,
month) with a partial (map-side) aggregation, so a reseller account with a
large share of all orders contributes one row per month to every later
shuffle.  Per-customer ordering then runs over those few month rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import is_completed, money_total, month_of, round_ratio, since
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.sources import load_table

COHORT_START = _dt.date(2024, 1, 1)
COHORT_END = _dt.date(2025, 1, 1)


def customer_months(orders: DataFrame, start: _dt.date | None = None,
                    completed_status: str = COMPLETED) -> DataFrame:
    """One row per (customer_id, month) with completed orders: ``orders`` and ``revenue``.

    Orders without a customer or a date are left out; ``start`` drops earlier orders.
    """
    cond = is_completed("status", completed_status) & F.col("customer_id").isNotNull() \
        & F.col("order_date").isNotNull()
    if start is not None:
        cond = cond & since("order_date", start)
    return (orders.filter(cond)
            .groupBy("customer_id", month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), money_total().alias("revenue")))


def _with_next_month(months: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("month")
    return (months
            .withColumn("ordered_next_month",
                        F.coalesce(F.lead("month").over(w) == F.add_months("month", 1),
                                   F.lit(False)))
            .withColumn("_seq", F.row_number().over(w)))


def cohort_retention(orders: DataFrame, start: _dt.date = COHORT_START,
                     end: _dt.date | None = COHORT_END,
                     completed_status: str = COMPLETED) -> DataFrame:
    """Monthly cohorts of first-time buyers.

    A customer's cohort is the month of their first completed order on or after
    ``start`` (earlier orders are ignored).  Cohorts before ``end`` are kept;
    retention looks at the month after the cohort even when it lies at or past
    ``end``.  Columns: ``cohort_month, new_customers, first_month_revenue,
    running_total_customers, retention_rate_percent``.
    """
    firsts = _with_next_month(customer_months(orders, start, completed_status)) \
        .filter(F.col("_seq") == 1)
    if end is not None:
        firsts = firsts.filter(F.col("month") < F.lit(end))
    cohorts = firsts.groupBy(F.col("month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("first_month_revenue"),
        F.sum(F.col("ordered_next_month").cast("long")).alias("_retained"),
    )
    # One row per month: a global running total is cheap here.
    running = Window.orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, 0)
    return cohorts.select(
        "cohort_month",
        F.col("new_customers").cast("long").alias("new_customers"),
        "first_month_revenue",
        F.sum("new_customers").over(running).cast("long").alias("running_total_customers"),
        round_ratio("_retained", "new_customers", 2, factor=100, num_scale=0)
        .alias("retention_rate_percent"),
    )


def customer_cohort_matrix(orders: DataFrame, start: _dt.date = COHORT_START,
                           end: _dt.date | None = COHORT_END,
                           completed_status: str = COMPLETED) -> DataFrame:
    """Retention of each monthly cohort in every later month it is active.

    Cohorts are formed as in :func:`cohort_retention` (first completed order
    on or after ``start``, cohorts before ``end``).  One row per cohort and
    month offset in which at least one member has a completed order, later
    months past ``end`` included: ``months_since_first`` (0 for the cohort
    month), ``active_customers``, ``cohort_size``, ``retention_percent``
    (100 * active / size, 2 places half away from zero) and the members'
    ``revenue`` in that month.

    The cohort of each customer comes from a window over that customer's
    month rows, so one shuffle by customer serves both the cohort and the
    month offsets; the matrix is then a partial aggregation to one row per
    (cohort, offset).
    """
    months = customer_months(orders, start, completed_status)
    first = F.min("month").over(Window.partitionBy("customer_id"))
    members = months.withColumn("cohort_month", first)
    if end is not None:
        members = members.filter(F.col("cohort_month") < F.lit(end))
    offset = F.months_between("month", "cohort_month").cast("int")
    cells = members.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    # One row per month offset of a cohort reaches this window.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first",
        F.col("active_customers").cast("long"), F.col("cohort_size").cast("long"),
        round_ratio("active_customers", "cohort_size", 2, factor=100, num_scale=0)
        .alias("retention_percent"),
        "revenue")


def new_vs_returning_revenue(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Completed orders and revenue per calendar month, split into first and repeat orders.

    A customer's first order is their earliest completed order (by
    ``order_date``, then ``id``) over all history; every later completed order
    is a repeat order.  Orders without a customer or a date are left out.
    ``returning_revenue_pct`` is the repeat share of the month's revenue (2
    places, half away from zero; null when the revenue is 0).

    The first order of each customer is found by a partial ``min_by`` per
    customer and marked by joining on the order id, so a customer with a
    large share of all orders never meets its orders in one join partition.
    """
    valid = orders.filter(is_completed("status", completed_status)
                          & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    firsts = (valid.groupBy("customer_id")
              .agg(F.min_by("id", F.struct("order_date", "id")).alias("id"))
              .select("id", F.lit(True).alias("_first")))
    marked = valid.select("id", "order_date", "total_amount").join(firsts, "id", "left")
    first = F.coalesce(F.col("_first"), F.lit(False))
    amount = F.coalesce(F.col("total_amount"), F.lit(0))
    monthly = marked.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.when(first, F.lit(1))).alias("new_orders"),
        F.sum(F.when(first, amount).otherwise(0)).cast(MONEY_SUM).alias("new_revenue"),
        F.count(F.when(~first, F.lit(1))).alias("returning_orders"),
        F.sum(F.when(~first, amount).otherwise(0)).cast(MONEY_SUM).alias("returning_revenue"))
    total = F.col("new_revenue") + F.col("returning_revenue")
    return monthly.select(
        "month", F.col("new_orders").cast("long"), "new_revenue",
        F.col("returning_orders").cast("long"), "returning_revenue",
        round_ratio("returning_revenue", total, 2, factor=100, num_scale=2, den_scale=2)
        .alias("returning_revenue_pct"))


def next_month_retention(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Per (customer, month) with completed orders: the count and whether the next month has one."""
    return (_with_next_month(customer_months(orders, None, completed_status))
            .select("customer_id", "month", F.col("orders").cast("long").alias("orders"),
                    "ordered_next_month"))


def monthly_distinct_buyers(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Exact distinct buyers and order count per calendar month."""
    return (orders
            .filter(is_completed("status", completed_status) & F.col("customer_id").isNotNull()
                    & F.col("order_date").isNotNull())
            .groupBy(month_of("order_date").alias("month"))
            .agg(F.count_distinct("customer_id").alias("buyers"),
                 F.count(F.lit(1)).alias("orders")))


# Entry points over a store folder, with the 2024 reporting defaults.

def cohort_retention_report(spark: SparkSession, store_dir: str,
                            start: _dt.date = COHORT_START,
                            end: _dt.date | None = COHORT_END) -> DataFrame:
    return cohort_retention(load_table(spark, store_dir, "shop_orders"), start, end)


def customer_cohort_matrix_report(spark: SparkSession, store_dir: str,
                                  start: _dt.date = COHORT_START,
                                  end: _dt.date | None = COHORT_END) -> DataFrame:
    return customer_cohort_matrix(load_table(spark, store_dir, "shop_orders"), start, end)


def new_vs_returning_revenue_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return new_vs_returning_revenue(load_table(spark, store_dir, "shop_orders"))


def next_month_retention_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return next_month_retention(load_table(spark, store_dir, "shop_orders"))


def monthly_distinct_buyers_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return monthly_distinct_buyers(load_table(spark, store_dir, "shop_orders"))
