"""The order change feed in batch: de-duplication, late events, status transitions,
the merged order table and the per-customer summary kept up to date from it.

Each feed event carries the whole order row after a change.  An order's
current row is its latest event: greatest ``event_time``, then greatest
``event_id``.  Picking it is an aggregation (``max_by``) with a map-side
partial step, so redelivered copies and busy orders cost one row per map
task, and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_completed, money_total
from orderlens.operators.sequence import previous_row
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.sources import load_table

ORDER_COLUMNS = ["id", "customer_id", "order_date", "status", "total_amount"]
LATE_AFTER_SECONDS = 24 * 3600


def dedupe_order_feed(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``; copies of an event are identical, so any one serves."""
    return feed.dropDuplicates(["event_id"])


def event_order() -> Column:
    """Sort key of feed events: event time, then event id."""
    return F.struct(F.col("event_time"), F.col("event_id"))


def latest_order_versions(feed: DataFrame) -> DataFrame:
    """The current row of every order in the feed, as order-table columns plus its event key."""
    latest = feed.groupBy("order_id").agg(
        F.max_by(F.struct("customer_id", "order_date", "status", "total_amount",
                          "event_time", "event_id"), event_order()).alias("_v"))
    return latest.select(F.col("order_id").alias("id"), "_v.customer_id", "_v.order_date",
                         "_v.status", "_v.total_amount", "_v.event_time", "_v.event_id")


def upsert_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """The order table with the feed applied: latest event per order wins, new orders added.

    Applying the same feed twice, or a feed with redelivered copies, gives the
    same table.
    """
    latest = latest_order_versions(feed).select(*ORDER_COLUMNS)
    untouched = orders.select(*ORDER_COLUMNS).join(latest.select("id"), "id", "left_anti")
    return untouched.unionByName(latest)


def late_feed_events(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Distinct events that arrived more than ``late_after_seconds`` after they happened."""
    delay = F.timestamp_diff("SECOND", F.col("event_time"), F.col("ingested_at"))
    late = F.col("ingested_at") > F.col("event_time") + F.make_dt_interval(
        secs=F.lit(late_after_seconds))
    # Copies of an event are identical, so the few late ones are picked before they are compared.
    return (dedupe_order_feed(feed.filter(late))
            .select("event_id", "order_id", "event_time", "ingested_at",
                    delay.cast("long").alias("delay_seconds")))


def feed_status_changes(feed: DataFrame, split: str = "day") -> DataFrame:
    """Events that change their order's status (and each order's first event), in event order.

    Statuses compare null-safely, so null to null is no change.  The previous
    event is found per order and calendar day, so a busy order never lands in
    one task whole; ``split="range"`` spreads even one order's events of one
    day over many tasks (see :func:`previous_row`).
    """
    events = dedupe_order_feed(feed).select("event_id", "order_id", "event_time", "status")
    with_prev = previous_row(events, "order_id", "event_time", "event_id",
                             ["event_id", "status"], split=split)
    changed = F.col("prev_event_id").isNull() | ~F.col("prev_status").eqNullSafe(F.col("status"))
    return with_prev.filter(changed).select(
        "event_id", "order_id", "event_time",
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))


def customer_summary(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Per customer with completed orders: count, revenue and latest order date."""
    return (orders.filter(is_completed("status", completed_status)
                          & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"), money_total().alias("total_revenue"),
                 F.max("order_date").alias("last_order_date")))


def refresh_customer_summary(summary: DataFrame, orders: DataFrame, feed: DataFrame,
                             completed_status: str = COMPLETED) -> DataFrame:
    """Bring a stored customer summary up to date with a batch of feed events.

    ``summary`` is that of ``orders``, which do not hold the events yet.  The old version of each
    changed order is taken off its customer's figures and the new one added.  Other orders are read
    again only for customers who lost the order of their last date.  The result equals
    ``customer_summary(upsert_orders(orders, feed))``.
    """
    latest = latest_order_versions(feed)
    counted = is_completed("status", completed_status) & F.col("customer_id").isNotNull()
    amount, date = F.coalesce("total_amount", F.lit(0)), F.col("order_date")
    never = F.lit(None).cast("timestamp_ntz")
    old = orders.join(latest.select("id"), "id", "left_semi").filter(counted).select(
        "customer_id", F.lit(-1).alias("n"), (-amount).alias("amount"), never.alias("added"), date.alias("removed"))
    new = latest.filter(counted).select(
        "customer_id", F.lit(1).alias("n"), amount.alias("amount"), date.alias("added"), never.alias("removed"))
    changes = old.unionByName(new).groupBy("customer_id").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("added").alias("added"),
        F.max("removed").alias("removed"))
    updated = summary.join(changes, "customer_id", "full").select(
        "customer_id",
        (F.coalesce("order_count", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("order_count"),
        (F.coalesce("total_revenue", F.lit(0)) + F.coalesce("amount", F.lit(0))).cast(MONEY_SUM).alias("total_revenue"),
        F.greatest("last_order_date", "added").alias("last_order_date"),
        F.coalesce((F.col("removed") == F.col("last_order_date"))
                   & (F.col("added").isNull() | (F.col("added") < F.col("last_order_date"))), F.lit(False))
        .alias("lost_last")).filter("order_count > 0")
    lost = updated.filter("lost_last").select("customer_id")
    found = (upsert_orders(orders, feed).filter(counted).join(lost, "customer_id", "left_semi")
             .groupBy("customer_id").agg(F.max("order_date").alias("found")))
    return updated.join(found, "customer_id", "left").select(
        "customer_id", "order_count", "total_revenue",
        F.when(F.col("lost_last"), F.col("found")).otherwise(F.col("last_order_date")).alias("last_order_date"))


# Entry points over a store folder.

def dedupe_order_feed_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return dedupe_order_feed(load_table(spark, store_dir, "order_feed"))


def late_feed_events_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return late_feed_events(load_table(spark, store_dir, "order_feed"))


def feed_status_changes_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return feed_status_changes(load_table(spark, store_dir, "order_feed"))
