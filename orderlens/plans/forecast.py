"""Demand forecast: the units of each product that will last for the next weeks in nine of ten cases."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_completed, run_day, within_days
from orderlens.schema import COMPLETED
from orderlens.sources import load_table

AS_OF = _dt.date(2024, 10, 16)
LEVEL_PERIODS = 6  # periods whose mean is a product's demand level
TEST_PERIODS = 4  # past periods on which the safety margin is measured


def demand_by_period(order_items: DataFrame, orders: DataFrame, products: DataFrame, as_of: _dt.date,
                     days: int, periods: int, completed_status: str = COMPLETED) -> DataFrame:
    """Per product: units sold in the ``days`` after ``as_of`` (``next``) and in each of the
    ``periods`` stretches of ``days`` up to it (array ``past``, latest first); 0 without sales."""
    headers = orders.filter(is_completed("status", completed_status) & within_days(
        "order_date", as_of - _dt.timedelta(days=days * periods - 1), as_of + _dt.timedelta(days=days))).select(
        F.col("id").alias("order_id"),
        F.floor(F.datediff(F.lit(as_of), F.to_date("order_date")) / days).cast("int").alias("period"))

    def units(period: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period") == period, F.col("quantity"))), F.lit(0)).cast("long")

    sold = (order_items.filter(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity")
            .join(headers, "order_id").groupBy("product_id")
            .agg(units(-1).alias("next"), F.array(*(units(p) for p in range(periods))).alias("past")))
    none = F.array_repeat(F.lit(0).cast("long"), periods)
    return (products.select(F.col("id").alias("product_id")).join(sold, "product_id", "left")
            .select("product_id", F.coalesce("next", F.lit(0)).alias("next"), F.coalesce("past", none).alias("past")))


def _level(skip: int) -> Column:
    """Mean demand of the ``LEVEL_PERIODS`` periods known before the last ``skip`` ones."""
    return sum(F.col("past")[skip + i] for i in range(LEVEL_PERIODS)) / F.lit(float(LEVEL_PERIODS))


def _spread(level: Column) -> Column:
    """Unit in which surprises are measured: they grow with the root of the demand."""
    return F.sqrt(level + 1)


def demand_forecast(order_items: DataFrame, orders: DataFrame, products: DataFrame, as_of: _dt.date | None = None,
                    days: int = 45, certainty: float = 0.9, completed_status: str = COMPLETED) -> DataFrame:
    """Units of each product that the ``days`` after ``as_of`` should not exceed, with ``certainty``.

    A product's level is its mean demand over six periods.  The margin above it is learned from
    the past: for each of the last four periods, every product's demand is compared with the level
    known before, and the margin is the one that would have been enough in the wanted share of all
    cases.  Sales after ``as_of`` only fill ``actual_units``, for comparison; so does
    ``flat_units``, what the average of the last two periods would have ordered.
    """
    demand = demand_by_period(order_items, orders, products, run_day(as_of), days,
                              LEVEL_PERIODS + TEST_PERIODS, completed_status)
    surprises = F.array(*((F.col("past")[t] - _level(t + 1)) / _spread(_level(t + 1)) for t in range(TEST_PERIODS)))
    margin = demand.select(F.explode(surprises).alias("surprise")).agg(
        F.percentile_approx("surprise", certainty, 100_000).alias("margin"))
    enough = F.ceil(_level(0) + F.col("margin") * _spread(_level(0)))
    return demand.crossJoin(F.broadcast(margin)).select(  # the margin is one row
        "product_id", F.greatest(enough, F.lit(0)).cast("long").alias("forecast_units"),
        F.col("next").alias("actual_units"), ((F.col("past")[0] + F.col("past")[1]) / 2.0).alias("flat_units"))


def forecast_quality(forecast: DataFrame, certainty: float = 0.9) -> DataFrame:
    """One row: the share of products whose demand was covered, and the mean cost of the forecast and
    of the flat average, where a missing unit costs ``certainty`` and one too many the rest."""
    def cost(units: str) -> Column:
        missing = F.col("actual_units") - F.col(units)
        return F.avg(F.greatest(missing * F.lit(certainty), -missing * F.lit(1 - certainty)))

    covered = (F.col("actual_units") <= F.col("forecast_units")).cast("double")
    return forecast.agg(F.avg(covered).alias("covered"), cost("forecast_units").alias("forecast_cost"),
                        cost("flat_units").alias("flat_cost"))


def demand_forecast_report(spark: SparkSession, store_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return demand_forecast(load_table(spark, store_dir, "shop_order_items"), load_table(spark, store_dir, "shop_orders"),
                           load_table(spark, store_dir, "shop_products"), as_of)
