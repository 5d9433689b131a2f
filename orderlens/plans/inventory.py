"""Stock cover: 90-day sales rate, days until stock-out, status and reorder advice,
per product and summed per category.

Sales are summed per product from the lines of completed orders in the
window, so the catalogue join sees one row per product.  Status bands are
decided on exact values by cross-multiplying (``stock * days < 7 * units``),
never on rounded or floating-point quotients.  The business-priority
position is a total order over all listed products, numbered across range
partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import day_of, is_completed, round_ratio, run_day, within_days
from orderlens.operators import global_positions
from orderlens.schema import COMPLETED
from orderlens.sources import load_table

AS_OF = _dt.date(2024, 11, 30)

# Stock statuses in business-priority order.
STATUS_ORDER = ("Critical", "Low", "Adequate", "Dead Stock", "Overstocked")
ALERT_STATUSES = ("Critical", "Low")


def _ceil_div(a: Column, b: int) -> Column:
    """Exact ``ceil(a / b)`` for integers ``a`` and a positive integer ``b``."""
    return ((a + F.pmod(-a, F.lit(b))) / F.lit(b)).cast("long")


def stock_cover(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                as_of: _dt.date | None = None, days: int = 90, cover_days: int = 45,
                completed_status: str = COMPLETED) -> DataFrame:
    """Per product with stock or recent sales: rate, days to stock-out, status and reorder.

    The window is the ``days`` calendar days ending on ``as_of``.  Null stock
    counts as 0.  Reorder quantity is ``max(ceil(units * cover_days / days) -
    stock, 0)``.  Besides the report columns the rows carry the exact stock
    and units (``_stock``, ``_units``), the status priority (``_priority``)
    and the exact days of cover (``_exact_days``).
    """
    as_of = run_day(as_of)
    first = as_of - _dt.timedelta(days=days - 1)
    window_orders = orders.filter(is_completed("status", completed_status)
                                  & within_days("order_date", first, as_of)) \
        .select(F.col("id").alias("order_id"), "order_date")
    sales = (order_items.select("order_id", "product_id", "quantity")
             .join(window_orders, "order_id")
             .groupBy("product_id")
             .agg(F.sum("quantity").cast("long").alias("units"),
                  F.max("order_date").alias("_last")))
    stock = F.coalesce(F.col("stock_quantity"), F.lit(0)).cast("long")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    base = (products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            "category", "stock_quantity")
            .join(sales, "product_id", "left")
            .withColumn("_stock", stock).withColumn("_units", units)
            .filter((F.col("_stock") > 0) | (F.col("_units") > 0)))

    s, u = F.col("_stock"), F.col("_units")
    sold = u > 0
    status = (F.when(~sold, F.lit("Dead Stock"))
              .when(s * days < u * 7, F.lit("Critical"))
              .when(s * days < u * 30, F.lit("Low"))
              .when(s * days <= u * 90, F.lit("Adequate"))
              .otherwise(F.lit("Overstocked")))
    priority = F.lit(len(STATUS_ORDER))
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        priority = F.when(F.col("stock_status") == name, F.lit(i)).otherwise(priority)
    # Exact days for ordering: a decimal quotient with 18 places.
    exact_days = F.when(sold, (s * days).cast("decimal(20,0)") / u.cast("decimal(20,0)"))

    return base.select(
        "product_id", "product_name", "category", "stock_quantity",
        u.alias("units_sold_90"),
        round_ratio(u, F.lit(days), num_scale=0).alias("daily_sales_rate"),
        F.when(sold, round_ratio(s * days, u, num_scale=0)).alias("days_until_stockout"),
        day_of("_last").alias("last_order_date"),
        status.alias("stock_status"),
        F.greatest(_ceil_div(u * cover_days, days) - s, F.lit(0)).cast("long")
        .alias("reorder_quantity"),
        exact_days.alias("_exact_days"), s, u,
    ).withColumn("_priority", priority)


def inventory_status(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                     as_of: _dt.date | None = None, days: int = 90, cover_days: int = 45,
                     completed_status: str = COMPLETED) -> DataFrame:
    """:func:`stock_cover` of every listed product with its business-priority position."""
    as_of = run_day(as_of)
    listed = stock_cover(products, order_items, orders, as_of, days, cover_days,
                         completed_status)
    order = [F.col("_priority").asc(), F.col("_exact_days").asc_nulls_first(),
             F.col("product_id").asc()]
    numbered = global_positions(listed, order, "_pos", "_n")
    return numbered.select(
        "product_id", "product_name", "category", "stock_quantity", "units_sold_90",
        "daily_sales_rate", "days_until_stockout", "last_order_date", "stock_status",
        "reorder_quantity", (F.col("_pos") + 1).cast("long").alias("position"))


def category_inventory_cover(products: DataFrame, order_items: DataFrame, orders: DataFrame,
                             as_of: _dt.date | None = None, days: int = 90, cover_days: int = 45,
                             completed_status: str = COMPLETED) -> DataFrame:
    """Stock cover summed per category, for buyers who plan a whole category at once.

    Over the products :func:`stock_cover` lists (null category is one
    group): product count, total stock, 90-day units, daily sales rate, days
    of cover of the whole category (``stock * days / units``, null without
    sales), the counts of Critical and Low products and the summed reorder
    quantity.  Rates and days are rounded to 2 places half away from zero
    from exact totals.
    """
    as_of = run_day(as_of)
    listed = stock_cover(products, order_items, orders, as_of, days, cover_days,
                         completed_status)
    per_category = listed.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("_stock").alias("_s"), F.sum("_units").alias("_u"),
        F.sum((F.col("stock_status") == "Critical").cast("long")).alias("critical_products"),
        F.sum((F.col("stock_status") == "Low").cast("long")).alias("low_products"),
        F.sum("reorder_quantity").alias("reorder_quantity"))
    s, u = F.col("_s"), F.col("_u")
    return per_category.select(
        "category", F.col("products").cast("long"), s.cast("long").alias("total_stock"),
        u.cast("long").alias("units_sold_90"),
        round_ratio(u, F.lit(days), num_scale=0).alias("daily_sales_rate"),
        F.when(u > 0, round_ratio(s * days, u, num_scale=0)).alias("days_of_cover"),
        F.col("critical_products").cast("long"), F.col("low_products").cast("long"),
        F.col("reorder_quantity").cast("long"))


def low_stock_alert(inventory: DataFrame, statuses=ALERT_STATUSES) -> DataFrame:
    """Rows of :func:`inventory_status` that run out within 30 days (Critical or Low)."""
    return inventory.filter(F.col("stock_status").isin(*statuses)).select(
        "product_id", "product_name", "category", "stock_quantity", "units_sold_90",
        "days_until_stockout", "stock_status", "reorder_quantity", "position")


def category_inventory_cover_report(spark: SparkSession, store_dir: str,
                                    as_of: _dt.date = AS_OF) -> DataFrame:
    return category_inventory_cover(load_table(spark, store_dir, "shop_products"),
                                    load_table(spark, store_dir, "shop_order_items"),
                                    load_table(spark, store_dir, "shop_orders"), as_of)


def inventory_status_report(spark: SparkSession, store_dir: str,
                            as_of: _dt.date = AS_OF) -> DataFrame:
    return inventory_status(load_table(spark, store_dir, "shop_products"),
                            load_table(spark, store_dir, "shop_order_items"),
                            load_table(spark, store_dir, "shop_orders"), as_of)
