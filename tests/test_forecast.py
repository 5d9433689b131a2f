"""Demand forecast: held-out accuracy, and independence from later sales."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import forecast
from orderlens.sources import load_table

TABLES = ("shop_order_items", "shop_orders", "shop_products")


@pytest.mark.parametrize("size, low, high", [("sf0.001", 0.75, 0.98), ("sf0.01", 0.75, 0.98), ("sf0.1", 0.85, 0.95)])
def test_forecast_covers_demand_that_it_has_not_seen(spark, data_root, size, low, high):
    found = forecast.forecast_quality(forecast.demand_forecast_report(spark, os.path.join(data_root, size))).first()
    assert low <= found["covered"] <= high
    assert found["forecast_cost"] < found["flat_cost"]


def test_later_sales_do_not_change_the_forecast(spark, sf0001):
    items, orders, products = (load_table(spark, sf0001, name) for name in TABLES)
    known = orders.filter(F.col("order_date") < F.lit(forecast.AS_OF + dt.timedelta(days=1)))
    full, cut = ({r["product_id"]: r["forecast_units"] for r in
                  forecast.demand_forecast(items, some, products, forecast.AS_OF).collect()} for some in (orders, known))
    assert full == cut


def test_periods_end_on_the_given_day_and_steady_sales_need_no_margin(spark):
    as_of = dt.date(2024, 6, 30)
    # One order of 3 units every 5 days, the last one on the given day, and one long after it.
    days = [as_of - dt.timedelta(days=5 * n) for n in range(20)] + [as_of + dt.timedelta(days=n) for n in (10, 11)]
    orders = spark.createDataFrame([(n, dt.datetime(d.year, d.month, d.day, 23, 59), "completed") for n, d in enumerate(days)],
                                   "id long, order_date timestamp_ntz, status string")
    items = spark.createDataFrame([(n, 1, 3, Decimal(1)) for n in range(len(days))],
                                  "order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    products = spark.createDataFrame([(1,), (2,)], "id long")
    got = {r[0]: tuple(r)[1:] for r in forecast.demand_forecast(items, orders, products, as_of, days=10).collect()}
    assert got == {1: (6, 3, 6.0), 2: (0, 0, 0.0)}
