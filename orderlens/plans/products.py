"""Product and category reports over order lines.

Order lines are the largest table.  Every report here joins lines to the
filtered order headers once, reduces them to one row per product (or per
product and month) with a partial aggregation, and only then joins the
catalogue, so the catalogue join and any window see one row per product.
Line revenue is ``quantity * unit_price`` in exact decimals.
"""

from __future__ import annotations

import datetime as _dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import (is_completed, month_of, on_or_before_day, round_ratio,
                                 run_day, since, before)
from orderlens.operators import deal_out, rank_within_groups, top_per_group
from orderlens.schema import COMPLETED, LINE_MONEY, LINE_MONEY_SUM
from orderlens.sources import load_table

AS_OF = _dt.date(2024, 11, 30)
PIVOT_YEAR = 2024


def line_revenue_col() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast(LINE_MONEY)


def line_revenue(order_items: DataFrame) -> DataFrame:
    """Every order line with ``line_revenue = quantity * unit_price``."""
    return order_items.select("id", "order_id", "product_id", "quantity", "unit_price",
                              line_revenue_col().alias("line_revenue"))


def _completed_headers(orders: DataFrame, completed_status: str, *extra: Column) -> DataFrame:
    cond = is_completed("status", completed_status)
    for c in extra:
        cond = cond & c
    return orders.filter(cond)


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                           "category")


def order_lines_enriched(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                         completed_status: str = COMPLETED) -> DataFrame:
    """Completed order lines with their order header and product."""
    headers = _completed_headers(orders, completed_status).select(
        F.col("id").alias("order_id"), "customer_id", "order_date")
    return (order_items.join(headers, "order_id")
            .join(_catalogue(products), "product_id")
            .select("id", "order_id", "customer_id", "order_date", "product_id", "product_name",
                    "category", "quantity", "unit_price", line_revenue_col().alias("line_revenue")))


def _sum_money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(LINE_MONEY_SUM)


def sales_per_product(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                      as_of: _dt.date | None = None, completed_status: str = COMPLETED) -> DataFrame:
    """Completed revenue and units per listed product up to ``as_of``, and revenue of the two
    full months before its month."""
    as_of = run_day(as_of)
    this_month = as_of.replace(day=1)
    last_month = (this_month - _dt.timedelta(days=1)).replace(day=1)
    prev_month = (last_month - _dt.timedelta(days=1)).replace(day=1)
    headers = _completed_headers(orders, completed_status,
                                 on_or_before_day("order_date", as_of)).select(
        F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    rev = line_revenue_col()
    per_product = (order_items.select("order_id", "product_id", "quantity", rev.alias("rev"))
                   .join(headers, "order_id")
                   .groupBy("product_id")
                   .agg(_sum_money(F.col("rev")).alias("total_revenue"),
                        F.sum("quantity").cast("long").alias("total_units"),
                        _sum_money(F.when(F.col("month") == F.lit(last_month), F.col("rev")))
                        .alias("last_month_revenue"),
                        _sum_money(F.when(F.col("month") == F.lit(prev_month), F.col("rev")))
                        .alias("prev_month_revenue")))
    return per_product.join(_catalogue(products), "product_id")


def product_performance(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                        as_of: _dt.date | None = None, top_fraction: float = 0.2,
                        completed_status: str = COMPLETED) -> DataFrame:
    """Per product with completed sales up to ``as_of``: revenue, units, rank and share in its
    category, the two full months before ``as_of``'s month and their change, and a top flag.

    Categories are compared as stored (null is one category).  Rank leaves
    gaps after ties.  The flag marks products whose relative rank
    ``(rank - 1) / (products - 1)`` is at most ``top_fraction``; a lone
    product counts 0.
    """
    as_of = run_day(as_of)
    joined = sales_per_product(order_items, orders, products, as_of, completed_status)
    ranked = rank_within_groups(joined, ["category"], "total_revenue", "product_id",
                                rank="revenue_rank", size="_n", total="_category_total")
    num, den = _fraction(top_fraction)
    top = (F.col("_n") == 1) | ((F.col("revenue_rank") - 1) * den <= (F.col("_n") - 1) * num)
    change = F.col("last_month_revenue") - F.col("prev_month_revenue")
    return ranked.select(
        "product_id", "product_name", "category", "total_revenue", "total_units",
        F.col("revenue_rank").cast("long"),
        round_ratio("total_revenue", "_category_total", 2, factor=100, num_scale=2, den_scale=2)
        .alias("pct_of_category_revenue"),
        "last_month_revenue", "prev_month_revenue",
        round_ratio(change, "prev_month_revenue", 2, factor=100, num_scale=2, den_scale=2)
        .alias("mom_revenue_change_pct"),
        F.when(top, F.lit("Top 20%")).otherwise(F.lit("Normal")).alias("top_20_flag"),
    )


def _fraction(x: float) -> tuple[int, int]:
    """``x`` as an exact fraction of small integers, for exact comparisons."""
    f = Fraction(str(x)).limit_denominator(10 ** 6)
    return f.numerator, f.denominator


def category_revenue_totals(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                            completed_status: str = COMPLETED) -> DataFrame:
    """All-time completed line revenue, units and distinct products per stored category."""
    headers = _completed_headers(orders, completed_status).select(F.col("id").alias("order_id"))
    per_product = (order_items.select("order_id", "product_id", "quantity",
                                      line_revenue_col().alias("rev"))
                   .join(headers, "order_id")
                   .groupBy("product_id")
                   .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units")))
    return (per_product.join(products.select(F.col("id").alias("product_id"), "category"),
                             "product_id")
            .groupBy("category")
            .agg(F.sum("rev").cast(LINE_MONEY_SUM).alias("revenue"),
                 F.sum("units").cast("long").alias("units"),
                 F.count(F.lit(1)).alias("products")))


def monthly_category_revenue(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                             completed_status: str = COMPLETED) -> DataFrame:
    """Completed line revenue, units and distinct orders per (month, stored category)."""
    headers = _completed_headers(orders, completed_status, F.col("order_date").isNotNull()) \
        .select(F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    # Lines of one order share the order's month, so (order, category) rows are
    # formed first; the month totals then count each order once per category.
    # Headers are joined last, so that grouping reuses the partitioning by order.
    per_order = (order_items.select("order_id", "product_id", "quantity",
                                    line_revenue_col().alias("rev"))
                 .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
                 .join(headers, "order_id")
                 .groupBy("month", "category", "order_id")
                 .agg(F.sum("rev").alias("rev"), F.sum("quantity").alias("units")))
    return per_order.groupBy("month", "category").agg(
        F.sum("rev").cast(LINE_MONEY_SUM).alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def category_repeat_rate(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                         within_days: int = 90, completed_status: str = COMPLETED) -> DataFrame:
    """Per category: its buyers and the share who bought from it again within ``within_days``.

    A buyer of a category has a completed order (with a customer and a date)
    holding a line of one of its products; null category is one group.  A
    buyer repeats when their second such order, in (order_date, id) order,
    is dated at most ``within_days`` calendar days after the first.
    ``repeat_rate_pct`` is 100 * repeat buyers / buyers, 2 places half away
    from zero.

    Lines are reduced to one row per (customer, category, order); only each
    group's two earliest orders are kept, with a partial top-k before the
    shuffle, so a customer with a large share of all orders sends at most two
    rows per map task.  Tasks that join lines to orders hold a bounded number of lines.
    """
    headers = _completed_headers(orders, completed_status, F.col("customer_id").isNotNull(),
                                 F.col("order_date").isNotNull()) \
        .select(F.col("id").alias("order_id"), "customer_id", "order_date")
    n_lines = order_items.count()
    lines = (order_items.select("order_id", "product_id")
             .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
             .select("order_id", "category"))
    bought = (deal_out(lines, n_lines, "order_id").join(deal_out(headers, n_lines, "order_id"), "order_id")
              .select("customer_id", "category", "order_id", "order_date")
              .distinct())
    # (order_date, order_id) is unique within a group, so rank numbers the rows.
    earliest = [F.col("order_date").asc(), F.col("order_id").asc()]
    two = top_per_group(bought, ["customer_id", "category"], earliest, 2, "_r")
    following = F.lead("order_date").over(Window.partitionBy("customer_id", "category").orderBy(*earliest))
    buyers = two.withColumn("_second", following).where(F.col("_r") == 1)
    repeat = F.coalesce(F.datediff(F.to_date("_second"), F.to_date("order_date")) <= within_days, F.lit(False))
    per_category = buyers.groupBy("category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(repeat, F.lit(1))).alias("repeat_buyers"))
    return per_category.select(
        "category", F.col("buyers").cast("long"), F.col("repeat_buyers").cast("long"),
        round_ratio("repeat_buyers", "buyers", 2, factor=100, num_scale=0)
        .alias("repeat_rate_pct"))


def monthly_product_revenue_pivot(order_items: DataFrame, orders: DataFrame,
                                  year: int = PIVOT_YEAR,
                                  completed_status: str = COMPLETED) -> DataFrame:
    """Per product: completed line revenue of each month of ``year`` as its own column.

    The twelve months are fixed, so the pivot is twelve conditional sums in a
    single aggregation rather than a pivot that first scans for its values.
    """
    headers = _completed_headers(orders, completed_status,
                                 since("order_date", _dt.date(year, 1, 1)),
                                 before("order_date", _dt.date(year + 1, 1, 1))) \
        .select(F.col("id").alias("order_id"), F.month("order_date").alias("m"))
    lines = (order_items.filter(F.col("product_id").isNotNull())
             .select("order_id", "product_id", line_revenue_col().alias("rev"))
             .join(headers, "order_id"))
    months = [_sum_money(F.when(F.col("m") == m, F.col("rev"))).alias(f"rev_{year}_{m:02d}")
              for m in range(1, 13)]
    return lines.groupBy("product_id").agg(*months)


# Entry points over a store folder.

def _lines_orders_products(spark: SparkSession, store_dir: str):
    return (load_table(spark, store_dir, "shop_order_items"),
            load_table(spark, store_dir, "shop_orders"),
            load_table(spark, store_dir, "shop_products"))


def line_revenue_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return line_revenue(load_table(spark, store_dir, "shop_order_items"))


def order_lines_enriched_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_lines_enriched(*_lines_orders_products(spark, store_dir))


def product_performance_report(spark: SparkSession, store_dir: str,
                               as_of: _dt.date = AS_OF) -> DataFrame:
    return product_performance(*_lines_orders_products(spark, store_dir), as_of=as_of)


def category_revenue_totals_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return category_revenue_totals(*_lines_orders_products(spark, store_dir))


def category_repeat_rate_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return category_repeat_rate(*_lines_orders_products(spark, store_dir))


def monthly_category_revenue_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return monthly_category_revenue(*_lines_orders_products(spark, store_dir))


def monthly_product_revenue_pivot_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return monthly_product_revenue_pivot(load_table(spark, store_dir, "shop_order_items"),
                                         load_table(spark, store_dir, "shop_orders"))
