"""Streaming jobs over the feed delivered as several files, across a stop and a restart."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import feed, reference_sql
from orderlens.schema import ORDER_FEED
from orderlens.sinks import layout, order_store
from orderlens.sources import load_table
from orderlens.streaming import feed_streams
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _drop_feed_files(spark, store_dir, target, days):
    """Write the feed as one file per arrival day, the days in ``days`` only."""
    events = load_table(spark, store_dir, "order_feed") \
        .withColumn("_day", F.to_date("ingested_at").cast("string"))
    for day in days:
        (events.filter(F.col("_day") == day).drop("_day").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(target, f"arrived={day}")))


@pytest.fixture(scope="module")
def arrival_days(spark, sf001):
    feed_df = load_table(spark, sf001, "order_feed")
    return sorted(r[0] for r in feed_df.select(F.to_date("ingested_at").cast("string"))
                  .distinct().collect())


def _run_in_two_parts(spark, sf001, arrival_days, scratch_dir, start):
    source = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "out")
    half = len(arrival_days) // 2
    _drop_feed_files(spark, sf001, source, arrival_days[:half])
    start(spark, f"{source}/*", out, max_files_per_trigger=3)
    _drop_feed_files(spark, sf001, source, arrival_days[half:])
    start(spark, f"{source}/*", out, max_files_per_trigger=3)
    return out


def test_customer_totals_survive_restart(spark, sf001, arrival_days, scratch_dir):
    out = _run_in_two_parts(spark, sf001, arrival_days, scratch_dir,
                            feed_streams.start_customer_totals)
    batches = [d for d in os.listdir(os.path.join(out, "totals")) if d.startswith("batch_id=")]
    assert len(batches) > 2
    cols, want = duck_rows(sf001, reference_sql("customer_totals_stream"))
    assert_same_rows(spark_rows(feed_streams.read_customer_totals(spark, out)), want, cols)


def test_daily_totals_survive_restart(spark, sf001, arrival_days, scratch_dir):
    out = _run_in_two_parts(spark, sf001, arrival_days, scratch_dir, feed_streams.start_daily_totals)
    cols, want = duck_rows(sf001, reference_sql("daily_totals_stream"))
    assert_same_rows(spark_rows(feed_streams.read_daily_totals(spark, out)), want, cols)


def test_order_merge_survives_restart_and_equals_batch(spark, sf001, arrival_days, scratch_dir):
    orders = load_table(spark, sf001, "shop_orders")
    order_store.create_store(orders, os.path.join(scratch_dir, "out", "orders"))
    out = _run_in_two_parts(spark, sf001, arrival_days, scratch_dir, feed_streams.start_order_merge)
    batch = feed.upsert_orders(orders, load_table(spark, sf001, "order_feed"))
    assert_same_rows(spark_rows(feed_streams.read_merged_orders(spark, out)), spark_rows(batch))


def test_upsert_is_idempotent(spark, sf001):
    orders = load_table(spark, sf001, "shop_orders")
    events = load_table(spark, sf001, "order_feed")
    once = feed.upsert_orders(orders, events)
    twice = feed.upsert_orders(once, events.unionByName(events))
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_refreshed_summary_equals_rebuild(spark, sf001):
    orders = load_table(spark, sf001, "shop_orders")
    events = load_table(spark, sf001, "order_feed")
    stored = feed.customer_summary(orders)
    refreshed = feed.refresh_customer_summary(stored, orders, events)
    rebuilt = feed.customer_summary(feed.upsert_orders(orders, events))
    assert_same_rows(spark_rows(refreshed), spark_rows(rebuilt))


def test_late_stale_and_repeated_events(spark, scratch_dir):
    T = dt.datetime

    def event(eid, order, cust, day, status, amount, at, arrived):
        return (eid, "update", order, cust, day, status, Decimal(amount), at, arrived)

    early, late = T(2024, 5, 2, 23), T(2024, 5, 9, 8)
    # Invented feed: two arrival files, the second one a week late.
    drops = {
        "1": [event(1, 1, 1, T(2024, 5, 1, 10), "completed", "10.00", T(2024, 5, 1, 10), early),
              event(2, 2, 1, T(2024, 5, 1, 11), "completed", "20.00", T(2024, 5, 1, 11), early),
              event(3, 3, 2, T(2024, 5, 2, 9), "pending", "5.00", T(2024, 5, 2, 9), early)],
        # An older event of order 1 (ignored), order 2 cancelled, a week-late order 4,
        # a repeated copy of event 2 and order 3 completed.
        "2": [event(4, 1, 1, T(2024, 5, 1, 10), "pending", "10.00", T(2024, 5, 1, 9), late),
              event(5, 2, 1, T(2024, 5, 1, 11), "cancelled", "20.00", T(2024, 5, 3), late),
              event(6, 4, 2, T(2024, 5, 1, 15), "completed", "7.50", T(2024, 5, 1, 15), late),
              event(2, 2, 1, T(2024, 5, 1, 11), "completed", "20.00", T(2024, 5, 1, 11), late),
              event(7, 3, 2, T(2024, 5, 2, 9), "completed", "5.00", T(2024, 5, 2, 12), late)],
    }
    source = os.path.join(scratch_dir, "feed")
    days_out, totals_out = os.path.join(scratch_dir, "days"), os.path.join(scratch_dir, "totals")
    for name, rows in drops.items():
        spark.createDataFrame(rows, ORDER_FEED).coalesce(1).write.parquet(
            os.path.join(source, f"arrived={name}"))
        feed_streams.start_daily_totals(spark, f"{source}/*", days_out)
        feed_streams.start_customer_totals(spark, f"{source}/*", totals_out)
    days = {tuple(r) for r in feed_streams.read_daily_totals(spark, days_out).collect()}
    assert days == {(dt.date(2024, 5, 1), 2, Decimal("17.50"), 8.75),
                    (dt.date(2024, 5, 2), 1, Decimal("5.00"), 5.0)}
    totals = {tuple(r) for r in feed_streams.read_customer_totals(spark, totals_out).collect()}
    assert totals == {(1, 1, Decimal("10.00")), (2, 2, Decimal("12.50"))}


def test_a_batch_run_again_changes_nothing(spark, sf001, scratch_dir):
    events = load_table(spark, sf001, "order_feed")
    first, second = events.where("event_id % 2 = 0"), events
    feed_streams.start_customer_totals(spark, os.path.join(sf001, "none*"), scratch_dir)
    write = feed_streams.totals_sink(scratch_dir, feed_streams.CUSTOMER_KEY, F.col("customer_id"))
    for number, batch in ((0, first), (1, second), (1, second), (2, first)):
        write(batch, number)
    cols, want = duck_rows(sf001, reference_sql("customer_totals_stream"))
    assert_same_rows(spark_rows(feed_streams.read_customer_totals(spark, scratch_dir)), want, cols)


def test_large_ids_stay_exact(spark, scratch_dir):
    large, day = 2 ** 53 + 1, dt.datetime(2024, 5, 1)
    rows = [(1, "insert", 1, large, day, "completed", Decimal("1.00"), day, day),
            (2, "update", 1, None, day, "pending", None, day - dt.timedelta(days=1), day)]
    spark.createDataFrame(rows, ORDER_FEED).write.parquet(os.path.join(scratch_dir, "feed", "arrived=1"))
    out = os.path.join(scratch_dir, "out")
    feed_streams.start_customer_totals(spark, os.path.join(scratch_dir, "feed", "*"), out)
    assert [tuple(r) for r in feed_streams.read_customer_totals(spark, out).collect()] == [(large, 1, Decimal("1.00"))]


def test_a_broken_off_swap_is_finished_from_the_staged_months(spark, sf001, scratch_dir):
    orders, events = load_table(spark, sf001, "shop_orders"), load_table(spark, sf001, "order_feed")
    path, staging = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "staged")
    order_store.create_store(orders, path)
    changes = feed.latest_order_versions(events)
    _, months = order_store.stage_changes(spark, path, changes, staging)
    # Made up for the test: one month is gone, as if the job had died while replacing it.
    layout.replace_months(orders.limit(0), path, [max(m for m in months if m)])
    assert order_store.merge_changes(spark, path, changes, staging)
    merged = order_store.read_store(spark, path).select(*feed.ORDER_COLUMNS)
    assert_same_rows(spark_rows(merged), spark_rows(feed.upsert_orders(orders, events)))
    # The same changes once more replace no month.
    assert order_store.merge_changes(spark, path, changes, staging + "-again") == []
