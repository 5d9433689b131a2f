"""How customers move between RFM segments from month to month, and what they spend."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import before, day_of, is_completed
from orderlens.operators import equal_count_buckets_per_group
from orderlens.plans.customers import rfm_score, segment_of
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.sources import load_table

FIRST_MONTH, LAST_MONTH = _dt.date(2024, 1, 1), _dt.date(2024, 11, 1)


def _next_month(month: _dt.date) -> _dt.date:
    return (month.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)


def month_end_standings(customers: DataFrame, orders: DataFrame, months: list[_dt.date],
                        completed_status: str = COMPLETED) -> DataFrame:
    """Per account and month with completed orders up to its end: their count, total and latest day.

    All months come from one pass: each account's orders are summed into one total per month end,
    before the shuffle.
    """
    ends = [(month, _next_month(month)) for month in months]
    dated = orders.filter(is_completed("status", completed_status) & F.col("customer_id").isNotNull()
                          & before("order_date", ends[-1][1]))

    def standing(month: _dt.date, end: _dt.date):
        seen = before("order_date", end)
        spend = F.coalesce(F.sum(F.when(seen, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM)
        return F.struct(F.lit(month).alias("month"), F.count(F.when(seen, 1)).alias("orders"), spend.alias("spend"),
                        F.datediff(F.lit(end - _dt.timedelta(days=1)), day_of(F.max(F.when(seen, F.col("order_date")))))
                        .alias("recency_days"))

    totals = dated.groupBy("customer_id").agg(F.array(*(standing(*end) for end in ends)).alias("standings"))
    accounts = customers.select(F.col("id").alias("customer_id"))
    return totals.join(accounts, "customer_id").select("customer_id", F.inline("standings")).filter("orders > 0")


def rfm_segment_moves(customers: DataFrame, orders: DataFrame, first: _dt.date, last: _dt.date,
                      completed_status: str = COMPLETED) -> DataFrame:
    """Customers and their spend per month (``first`` to ``last``) and pair of segments.

    ``from_segment`` is the segment at the end of the month before, null for customers who had not
    bought by then; ``to_segment`` is the one at the end of the month.  Staying counts as a move too.
    Segments are those of the RFM report run on each month's last day.
    """
    months = [(first.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)]
    while months[-1] < last.replace(day=1):
        months.append(_next_month(months[-1]))
    standings = month_end_standings(customers, orders, months, completed_status)
    scored = equal_count_buckets_per_group(standings, "month", ["spend", "customer_id"], 5, "quintile") \
        .withColumn("score", rfm_score("recency_days", "orders", "quintile"))
    # Who has bought once stays listed, so the row before is the month before.
    history = Window.partitionBy("customer_id").orderBy("month")
    moves = scored.withColumn("to_segment", segment_of("score")).select(
        "month", "to_segment", F.lag("to_segment").over(history).alias("from_segment"),
        (F.col("spend") - F.coalesce(F.lag("spend").over(history), F.lit(0))).alias("month_spend"))
    return (moves.filter(F.col("month") >= F.lit(months[1])).groupBy("month", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("month_spend").cast(MONEY_SUM).alias("month_revenue")))


def rfm_segment_moves_report(spark: SparkSession, store_dir: str, first: _dt.date = FIRST_MONTH,
                             last: _dt.date = LAST_MONTH) -> DataFrame:
    return rfm_segment_moves(load_table(spark, store_dir, "shop_customers"),
                             load_table(spark, store_dir, "shop_orders"), first, last)
