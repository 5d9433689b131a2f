"""Correction job for daily sales documents that late order changes have made wrong.

Each day's document is sent on the next morning.  Order changes that arrive later alter the day's
figures, or move an order to another day.  The job works out from the change feed what each
document said when it was sent, compares it with the orders as they are now, and sends the days
that differ again.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions import day_of, is_completed, round_ratio
from orderlens.operators import top_per_group
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.session import checkpoint_dir
from orderlens.sinks import api
from orderlens.sources import load_table

log = logging.getLogger(__name__)

SEND_HOUR = 8
GENERATED_AT = _dt.datetime(2025, 1, 4, 8, 0, 0)


def first_document_with(ingested_at: str, send_hour: int = SEND_HOUR) -> Column:
    """The first day whose document, sent at ``send_hour`` on the next day, knows of an event."""
    return F.to_date(F.col(ingested_at) - F.expr(f"INTERVAL {send_hour} HOURS") - F.expr("INTERVAL 1 MICROSECOND"))


def reported_orders(orders: DataFrame, feed: DataFrame, send_hour: int = SEND_HOUR,
                    completed_status: str = COMPLETED) -> DataFrame:
    """``id, day, total_amount, sent, current``: the completed orders of each day's document.

    ``sent`` marks what the document counted when it was sent, ``current`` what it would count now.
    An order's events are first reduced to the latest one per document day, so a busy order has
    at most one row per day before its versions are put in sequence.
    """
    version = F.struct("event_time", "event_id", "order_date", "status", "total_amount")
    known = (feed.groupBy(F.col("order_id").alias("id"), first_document_with("ingested_at", send_hour).alias("since"))
             .agg(F.max(version).alias("version")))
    by_day = Window.partitionBy("id").orderBy("since")
    # An event may arrive after a later one of its order; the latest known one counts.
    states = known.select("id", "since", F.lead("since").over(by_day).alias("until"),
                          F.max("version").over(by_day).alias("version")) \
        .select("id", "since", "until", "version.order_date", "version.status", "version.total_amount")
    first_change = known.groupBy("id").agg(F.min("since").alias("until"))
    stored = (orders.filter(is_completed("status", completed_status) & F.col("order_date").isNotNull())
              .select("id", "order_date", "status", "total_amount").join(first_change, "id", "left")
              .withColumn("since", F.lit(None).cast("date")))
    day = day_of("order_date")
    in_time = (F.col("since").isNull() | (F.col("since") <= day)) & (F.col("until").isNull() | (day < F.col("until")))
    return (stored.unionByName(states)
            .filter(is_completed("status", completed_status) & F.col("order_date").isNotNull())
            .select("id", day.alias("day"), "total_amount", in_time.alias("sent"),
                    F.col("until").isNull().alias("current"))
            .filter("sent OR current"))


def _top_categories(reported: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """``day, side, category``: the best category by line revenue of both versions of a document."""
    lines = order_items.select(F.col("order_id").alias("id"), "product_id",
                               (F.col("quantity") * F.col("unit_price")).alias("revenue"))
    sides = F.explode(F.array_compact(F.array(F.when(F.col("sent"), F.lit("sent")),
                                              F.when(F.col("current"), F.lit("current"))))).alias("side")
    per_product = (lines.join(reported.select("id", "day", "sent", "current"), "id")
                   .groupBy("day", "sent", "current", "product_id").agg(F.sum("revenue").alias("revenue")))
    per_category = (per_product.join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
                    .select("day", sides, "category", "revenue")
                    .groupBy("day", "side", "category").agg(F.sum("revenue").alias("revenue")))
    return top_per_group(per_category, ["day", "side"],
                         [F.col("revenue").desc(), F.col("category").asc_nulls_last()], 1, "_r")


def daily_sales_corrections(orders: DataFrame, feed: DataFrame, order_items: DataFrame, products: DataFrame,
                            send_hour: int = SEND_HOUR, completed_status: str = COMPLETED) -> DataFrame:
    """The days whose sent revenue, order count or top category differ from the current ones, with both.

    Only days with an order that changed after sending are summed.  A side without completed orders
    has 0, 0 and 'N/A'; a day without lines has 'N/A' too.
    """
    checkpoint_dir(orders.sparkSession)
    reported = reported_orders(orders, feed, send_hour, completed_status)
    changed = reported.filter("sent != current").select("day").distinct()
    reported = reported.join(changed, "day", "left_semi").checkpoint()

    def revenue(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(side), F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM)

    totals = reported.groupBy("day").agg(
        revenue("sent").alias("sent_revenue"), F.count_if("sent").alias("sent_orders"),
        revenue("current").alias("total_revenue"), F.count_if("current").alias("total_orders"))

    def best(side: str) -> Column:  # a null category can win, so having lines is told apart from its name
        found = F.max(F.when(F.col("side") == side, F.struct(F.lit(True).alias("found"), "category")))
        return F.when(found.isNull(), F.lit("N/A")).otherwise(found["category"])

    tops = _top_categories(reported, order_items, products).groupBy("day").agg(
        best("sent").alias("sent_top_category"), best("current").alias("top_category"),
        F.lit(True).alias("has_lines"))

    def named(column: str) -> Column:
        return F.when(F.col("has_lines").isNull(), F.lit("N/A")).otherwise(F.col(column)).alias(column)

    both = totals.join(tops, "day", "left").select(
        F.col("day").alias("date"), "sent_revenue", "sent_orders", named("sent_top_category"), "total_revenue",
        "total_orders", F.coalesce(round_ratio("total_revenue", "total_orders"), F.lit(0.0)).alias("average_order_value"),
        named("top_category"))
    same = (F.col("sent_revenue") == F.col("total_revenue")) & (F.col("sent_orders") == F.col("total_orders")) \
        & F.col("sent_top_category").eqNullSafe(F.col("top_category"))
    return both.filter(~same)


def daily_sales_corrections_job(spark: SparkSession, store_dir: str, generated_at: _dt.datetime | None = None,
                                attempts: int = api.ATTEMPTS, wait_s: float = api.WAIT_SECONDS,
                                transport=None) -> DataFrame:
    """Post the current document of every day that was reported wrongly; fail after the last attempt.

    Returns the corrected days as they were sent.
    """
    checkpoint_dir(spark)
    found = daily_sales_corrections(*(load_table(spark, store_dir, name) for name in (
        "shop_orders", "order_feed", "shop_order_items", "shop_products"))).checkpoint()
    payloads = api.sales_payloads(found, generated_at or _dt.datetime.now(_dt.timezone.utc))
    endpoint, token = (None, None) if transport else jobs.configured_endpoint(spark)
    outcomes = api.require_delivered(api.deliver(payloads, endpoint, token, attempts, wait_s, transport=transport))
    log.info("daily sales: %d corrected documents sent", outcomes.count())
    return found


def daily_sales_corrections_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return daily_sales_corrections_job(spark, store_dir, GENERATED_AT)
