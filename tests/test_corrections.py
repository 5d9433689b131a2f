"""Daily documents that late order changes made wrong (all orders here are invented)."""

import datetime as dt
import functools
import os
from decimal import Decimal

import pytest

from orderlens import corrections
from orderlens.sinks import api

T, D = dt.datetime, Decimal
ORDER = "id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
EVENT = ("event_id long, op string, order_id long, customer_id long, order_date timestamp_ntz, status string, "
         "total_amount decimal(10,2), event_time timestamp_ntz, ingested_at timestamp_ntz")


def corrected(spark, orders, events):
    items = [(n, o[0], 1 + o[0] % 2, 1, D("2.00")) for n, o in enumerate(orders)]
    found = corrections.daily_sales_corrections(
        spark.createDataFrame(orders, ORDER), spark.createDataFrame(events, EVENT),
        spark.createDataFrame(items, "id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"),
        spark.createDataFrame([(1, "Pens"), (2, None)], "id long, category string"))
    return {r["date"].day: tuple(r)[1:] for r in found.collect()}


def event(number, order, date, status, amount, happened, arrived):
    return number, "update", order, 1, date, status, D(amount), happened, arrived


def test_only_changes_after_sending_are_corrected(spark):
    noon = [None] + [T(2024, 3, d, 12) for d in range(1, 8)]
    orders = [(d * 2, 1, noon[d], "completed", D("10.00")) for d in range(1, 7)]
    events = [
        event(1, 2, noon[1], "completed", "12.00", noon[1], T(2024, 3, 2, 8)),  # just in time
        event(2, 4, noon[2], "cancelled", "10.00", noon[2], T(2024, 3, 3, 8, 0, 0, 1)),  # just too late
        event(3, 6, noon[3], "completed", "11.00", noon[4], T(2024, 3, 3, 13)),
        event(4, 6, noon[3], "completed", "99.00", noon[3], T(2024, 3, 9)),  # late, but older than the last
        event(5, 8, noon[5], "completed", "10.00", noon[5], T(2024, 3, 20)),  # moves to the next day
        event(6, 12, noon[6], "completed", "10.00", noon[6], T(2024, 3, 20)),  # changes nothing
    ]
    expected = {
        2: (D("10.00"), 1, "Pens", D("0.00"), 0, 0.0, "N/A"),
        4: (D("10.00"), 1, "Pens", D("0.00"), 0, 0.0, "N/A"),
        5: (D("10.00"), 1, "Pens", D("20.00"), 2, 10.0, "Pens"),
    }
    assert corrected(spark, orders, events) == expected
    assert corrected(spark, orders[::-1], events[::-1] + events) == expected
    assert corrected(spark, orders, []) == {}


def test_a_null_category_is_not_a_missing_one(spark):
    day = T(2024, 3, 1, 12)
    orders = [(1, 1, day, "pending", D("5.00"))]  # its line's product has no category
    late = [event(1, 1, day, "completed", "5.00", day, T(2024, 3, 5))]
    assert corrected(spark, orders, late) == {1: (D("0.00"), 0, "N/A", D("5.00"), 1, 5.0, None)}


def test_each_corrected_day_is_sent_once(spark, sf0001, scratch_dir):
    sent = corrections.daily_sales_corrections_job(
        spark, sf0001, transport=functools.partial(api.outbox_transport, scratch_dir))
    days = {r["date"].isoformat() for r in sent.collect()}
    assert days and {name[-15:-5] for name in os.listdir(scratch_dir)} == days


def test_the_job_fails_when_documents_are_refused(spark, sf0001, scratch_dir):
    blocked = os.path.join(scratch_dir, "a-file")
    open(blocked, "w").close()
    with pytest.raises(api.DeliveryFailed):
        corrections.daily_sales_corrections_job(spark, sf0001, attempts=1, wait_s=0,
                                                transport=functools.partial(api.outbox_transport, blocked))
