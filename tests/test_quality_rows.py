"""Data-quality and change-feed reports on a few faulty rows, all invented for these tests."""

import datetime as dt
from decimal import Decimal

from orderlens.plans import feed, quality

T = dt.datetime
ORDER = "id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
EVENT = ("event_id long, op string, order_id long, customer_id long, order_date timestamp_ntz, status string, "
         "total_amount decimal(10,2), event_time timestamp_ntz, ingested_at timestamp_ntz")


def test_emails_that_differ_in_case_and_spaces_are_one(spark):
    accounts = spark.createDataFrame([(3, "Ann@example.com "), (1, "ann@example.com"), (2, "ann@example.com"),
                                      (4, "bo@example.com"), (5, None), (6, None)], "id long, email string")
    assert [tuple(r) for r in quality.duplicate_emails(accounts).collect()] == [("ann@example.com", 3, [1, 2, 3], 2)]


def test_lines_and_orders_without_their_other_half(spark):
    orders = spark.createDataFrame([(1, None, None, "completed", None), (2, 9, None, "Completed", None),
                                    (3, 7, None, None, None)], ORDER)
    lines = spark.createDataFrame([(1, 1, 5), (2, None, 5), (3, 8, 6), (4, 1, None)], "id long, order_id long, product_id long")
    found = quality.orphan_order_items(lines, orders, spark.createDataFrame([(5,)], "id long"))
    assert sorted((r["id"], r["reason"]) for r in found.collect()) == [
        (2, "missing_order"), (3, "unknown_order"), (3, "unknown_product"), (4, "missing_product")]
    strays = quality.orders_without_account(orders, spark.createDataFrame([(7,)], "id long"))
    assert {r["id"]: r["reason"] for r in strays.collect()} == {1: "guest", 2: "unknown_customer"}
    assert {tuple(r) for r in quality.status_domain_counts(orders).collect()} == {
        ("completed", 1, True), ("Completed", 1, False), (None, 1, False)}


def test_events_are_late_after_a_full_day(spark):
    noon = T(2024, 5, 1, 12)
    events = [(n, "update", n, 1, noon, "completed", Decimal(1), noon, T(2024, 5, 2, 12, 0, second))
              for n, second in ((1, 0), (2, 1), (2, 1))]
    late = feed.late_feed_events(spark.createDataFrame(events, EVENT)).collect()
    assert [(r["event_id"], r["delay_seconds"]) for r in late] == [(2, 86401)]


def test_summary_follows_withdrawn_moved_and_undated_orders(spark):
    def day(n):
        return T(2024, 5, n)

    orders = spark.createDataFrame([
        (1, 1, day(1), "completed", Decimal(10)), (2, 1, day(9), "completed", Decimal(20)),
        (3, 2, day(3), "completed", Decimal(5)), (4, 3, day(4), "completed", None),
        (5, 4, None, "completed", Decimal(7)), (6, 5, day(6), "completed", Decimal(8)),
        (7, 5, day(6), "completed", Decimal(9))], ORDER)
    events = spark.createDataFrame([
        (1, "update", 2, 1, day(9), "cancelled", Decimal(20), day(10), day(10)),  # the last order goes
        (2, "update", 3, 3, day(2), "completed", Decimal(5), day(10), day(10)),  # another customer's, and the only one
        (3, "update", 5, 4, day(5), "completed", Decimal(7), day(10), day(10)),  # gets a date
        (4, "update", 6, 5, day(2), "completed", Decimal(8), day(10), day(10)),  # an equally late one stays
        (5, "insert", 8, None, day(2), "completed", Decimal(8), day(10), day(10))], EVENT)
    summary = feed.refresh_customer_summary(feed.customer_summary(orders), orders, events)
    assert {r[0]: tuple(r)[1:] for r in summary.collect()} == {
        1: (1, Decimal(10), day(1)), 3: (2, Decimal(5), day(4)), 4: (1, Decimal(7), day(5)), 5: (2, Decimal(17), day(6))}
    rebuilt = feed.customer_summary(feed.upsert_orders(orders, events))
    assert {tuple(r) for r in summary.collect()} == {tuple(r) for r in rebuilt.collect()}
