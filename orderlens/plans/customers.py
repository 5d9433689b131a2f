"""Customer reports: totals, RFM segments, spend quintiles, churn, high-value buyers,
favourite categories, order gaps and purchase patterns.

Every per-customer figure is computed with a partial (map-side) aggregation
before any shuffle, so a single account with a large share of the orders
adds only one pre-aggregated row per map task.  Account details are joined
after aggregation, on one row per customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import (day_of, is_completed, money_total, on_or_before_day, round_ratio,
                                 run_day, since)
from orderlens.operators import equal_count_buckets, tied_favourites, top_per_group
from orderlens.operators.sequence import previous_row
from orderlens.schema import COMPLETED, MONEY_SUM
from orderlens.sources import load_table

AS_OF = _dt.date(2024, 11, 30)
YEAR = 2024
HIGH_VALUE_SINCE = _dt.date(2024, 1, 1)

_WIDE = "decimal(38,0)"


def _completed(orders: DataFrame, completed_status: str, *extra: Column) -> DataFrame:
    cond = is_completed("status", completed_status)
    for c in extra:
        cond = cond & c
    return orders.filter(cond)


def _accounts(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("id").alias("customer_id"), "name", "email")


# ---------------------------------------------------------------- totals

def customer_order_totals(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Per customer id (known account or not): completed orders, revenue and mean amount."""
    return (_completed(orders, completed_status, F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), money_total().alias("revenue"),
                 F.sum("total_amount").alias("_amount_sum"),
                 F.count("total_amount").alias("_amount_n"))
            .select("customer_id", "orders", "revenue",
                    round_ratio("_amount_sum", "_amount_n").alias("avg_amount")))


def customer_order_enrichment(customers: DataFrame, orders: DataFrame,
                              completed_status: str = COMPLETED) -> DataFrame:
    """Every account with its completed order count and revenue (zero without orders)."""
    totals = (_completed(orders, completed_status, F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("completed_orders"), money_total().alias("revenue")))
    return (customers.select(F.col("id").alias("customer_id"), "name", "email", "country")
            .join(totals, "customer_id", "left")
            .select("customer_id", "name", "email", "country",
                    F.coalesce("completed_orders", F.lit(0)).cast("long").alias("completed_orders"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def customer_first_last_order(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """First and last completed order time per customer and the days between their dates."""
    return (_completed(orders, completed_status, F.col("customer_id").isNotNull(),
                       F.col("order_date").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
            .withColumn("lifetime_days",
                        F.datediff(day_of("last_order"), day_of("first_order"))))


def customers_ordering_in_year(customers: DataFrame, orders: DataFrame, year: int = YEAR,
                               completed_status: str = COMPLETED) -> DataFrame:
    """Accounts with at least one completed order in ``year``, each once."""
    in_year = _completed(orders, completed_status,
                         since("order_date", _dt.date(year, 1, 1)),
                         F.col("order_date") < F.lit(_dt.datetime(year + 1, 1, 1)))
    return customers.join(in_year.select(F.col("customer_id").alias("id")).distinct(), "id", "left_semi")


def high_value_customers(customers: DataFrame, orders: DataFrame,
                         since_day: _dt.date = HIGH_VALUE_SINCE, more_than: int = 5) -> DataFrame:
    """Accounts with more than ``more_than`` orders of any status since ``since_day``."""
    counts = (orders.filter(since("order_date", since_day) & F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("order_count"), money_total().alias("total_revenue"))
              .filter(F.col("order_count") > more_than))
    return (counts.join(_accounts(customers), "customer_id")
            .select("customer_id", "name", "email", "order_count", "total_revenue"))


def churn_risk(customers: DataFrame, orders: DataFrame, as_of: _dt.date | None = None,
               idle_days: int = 90, completed_status: str = COMPLETED) -> DataFrame:
    """Buying accounts whose last completed order is more than ``idle_days`` before ``as_of``."""
    as_of = run_day(as_of)
    per_customer = (_completed(orders, completed_status, F.col("customer_id").isNotNull(),
                               F.col("order_date").isNotNull(),
                               on_or_before_day("order_date", as_of))
                    .groupBy("customer_id")
                    .agg(F.max("order_date").alias("_last"),
                         F.count(F.lit(1)).alias("completed_orders"),
                         money_total().alias("lifetime_revenue"))
                    .withColumn("last_order_date", day_of("_last"))
                    .withColumn("days_idle", F.datediff(F.lit(as_of), F.col("last_order_date")))
                    .filter(F.col("days_idle") > idle_days))
    return (per_customer.join(_accounts(customers), "customer_id")
            .select("customer_id", "name", "email", "last_order_date", "days_idle",
                    "completed_orders", "lifetime_revenue"))


# ---------------------------------------------------------------- quintiles and RFM

def customer_spend(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Completed spend per customer id, nulls counting 0."""
    return (_completed(orders, completed_status, F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(money_total().alias("spend")))


def spend_quintiles(orders: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """Equal-count spend quintile of every buying customer id (5 = highest spend)."""
    spend = customer_spend(orders, completed_status)
    return equal_count_buckets(spend, ["spend", "customer_id"], 5, "quintile") \
        .select("customer_id", "spend", "quintile")


def _band(value: Column, steps, ascending: bool) -> Column:
    """Score 5..2 by the first threshold met, else 1."""
    expr = None
    for score, limit in steps:
        cond = value <= limit if ascending else value >= limit
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(1))


# Recency thresholds in days (score 5, 4, 3, 2) and order-count thresholds.
RECENCY_STEPS = ((5, 30), (4, 90), (3, 180), (2, 365))
FREQUENCY_STEPS = ((5, 20), (4, 11), (3, 6), (2, 3))
# Segment labels by the lowest total score that earns them.
SEGMENTS = (("Champions", 12), ("Loyal", 9), ("At Risk", 6))


def rfm_score(recency_days: str, orders: str, spend_quintile: str) -> Column:
    """Sum of the recency, frequency and monetary scores."""
    return (_band(F.col(recency_days), RECENCY_STEPS, True)
            + _band(F.col(orders), FREQUENCY_STEPS, False)
            + F.col(spend_quintile)).cast("int")


def segment_of(score: str) -> Column:
    """Segment label of an RFM score."""
    segment = None
    for label, low in SEGMENTS:
        cond = F.col(score) >= low
        segment = F.when(cond, F.lit(label)) if segment is None else segment.when(cond, F.lit(label))
    return segment.otherwise(F.lit("Lost"))


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: _dt.date | None = None,
                 completed_status: str = COMPLETED) -> DataFrame:
    """Recency, frequency and monetary scores of every buying account, with a segment.

    Monetary is the exact spend quintile over all scored accounts, ordered by
    spend then customer id, computed without a single-partition window.
    """
    as_of = run_day(as_of)
    per_customer = (_completed(orders, completed_status, F.col("customer_id").isNotNull(),
                               F.col("order_date").isNotNull(),
                               on_or_before_day("order_date", as_of))
                    .groupBy("customer_id")
                    .agg(F.max("order_date").alias("_last"),
                         F.count(F.lit(1)).alias("frequency_count"),
                         money_total().alias("monetary_value")))
    scored = (per_customer.join(_accounts(customers), "customer_id")
              .withColumn("recency_days", F.datediff(F.lit(as_of), day_of("_last"))))
    scored = equal_count_buckets(scored, ["monetary_value", "customer_id"], 5, "_m")
    return (scored.withColumn("rfm_score", rfm_score("recency_days", "frequency_count", "_m"))
            .select("customer_id", F.col("name").alias("customer_name"), "email",
                    F.col("recency_days").cast("int"), "frequency_count", "monetary_value",
                    "rfm_score", segment_of("rfm_score").alias("segment")))


# ---------------------------------------------------------------- categories and sequences

def customer_category_units(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units per (customer_id, category) over the lines of ``orders``.

    Each line takes its category from the catalogue, then lines are summed per
    (customer, category) with a partial aggregation, so only one shuffle of
    the reduced rows follows the joins.  (Summing per customer and product
    first would shuffle nearly every line, since a customer rarely buys the
    same product twice.)  Products must exist and have a category.
    """
    lines = order_items.select("order_id", "product_id", "quantity") \
        .filter(F.col("product_id").isNotNull())
    categories = products.filter(F.col("category").isNotNull()) \
        .select(F.col("id").alias("product_id"), "category")
    return (lines.join(categories, "product_id")
            .join(orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
            .groupBy("customer_id", "category")
            .agg(F.sum("quantity").cast("long").alias("units")))


def favourite_category_per_customer(orders: DataFrame, order_items: DataFrame,
                                    products: DataFrame,
                                    completed_status: str = COMPLETED) -> DataFrame:
    """Each customer's favourite category by units; tied names joined alphabetically."""
    buying = _completed(orders, completed_status, F.col("customer_id").isNotNull())
    units = customer_category_units(buying, order_items, products)
    return tied_favourites(units, "customer_id", "category", "units").select(
        "customer_id", F.col("labels").alias("favourite_categories"),
        F.col("top_amount").cast("long").alias("top_units"), "tied")


def order_gap_days(orders: DataFrame, completed_status: str = COMPLETED,
                   split: str = "day") -> DataFrame:
    """Every completed order with the same customer's previous completed order and the gap.

    ``split="range"`` suits a customer with very many orders on single days
    (see :func:`previous_row`).
    """
    base = _completed(orders, completed_status, F.col("customer_id").isNotNull(),
                      F.col("order_date").isNotNull()) \
        .select("id", "customer_id", "order_date")
    with_prev = previous_row(base, "customer_id", "order_date", "id", ["id", "order_date"],
                             split=split)
    return with_prev.select(
        "id", "customer_id", "order_date",
        F.col("prev_id").alias("prev_order_id"),
        F.col("prev_order_date"),
        F.datediff(day_of("order_date"), day_of("prev_order_date")).alias("gap_days"))


def _rounded_stddev(m: Column, total: Column, squares: Column) -> Column:
    """Population deviation of ``m`` gaps with sum ``total`` and sum of squares
    ``squares``, rounded to 2 places half away from zero.

    The variance is the exact rational ``(m*squares - total^2) / m^2``; the
    rounded value ``R`` is found from a floating-point estimate and then
    corrected with the exact integer test ``((2R-1) m)^2 <= 40000 v``.
    """
    v = (m.cast(_WIDE) * squares.cast(_WIDE) - total.cast(_WIDE) * total.cast(_WIDE))
    est = F.floor((F.sqrt(v.cast("double")) * 200 / m.cast("double") + 1) / 2).cast(_WIDE)
    lhs_v = v * F.lit(40000).cast(_WIDE)

    def fits(r: Column) -> Column:  # (2r - 1) * m <= 200 * sqrt(v), for r >= 1
        t = (r * 2 - 1) * m.cast(_WIDE)
        return (r <= 0) | (t * t <= lhs_v)

    r = F.when(~fits(est), est - 1).when(fits(est + 1), est + 1).otherwise(est)
    return F.when(m > 0, r.cast("double") / 100)


def purchase_patterns(customers: DataFrame, orders: DataFrame, order_items: DataFrame,
                      products: DataFrame, year: int = YEAR, min_orders: int = 3,
                      edge: int = 3, completed_status: str = COMPLETED) -> DataFrame:
    """Cadence, spread, favourite category, average value, trend and lifetime of repeat buyers.

    Customers qualify with at least ``min_orders`` completed orders in total
    and one in ``year``; metrics use all their completed orders.  Gaps come
    from a per-(customer, day) summary: orders on the same day have gap 0 and
    consecutive active days contribute their distance, so no per-customer
    window over raw orders is needed.
    """
    # Every figure is per customer, so unknown accounts are dropped by the final
    # join with the accounts rather than by a semi join on each branch.
    accounts = _accounts(customers)
    valid = _completed(orders, completed_status, F.col("customer_id").isNotNull(),
                       F.col("order_date").isNotNull())

    # One row per (customer, order day): counts, amounts and the step from the
    # previous active day.  Same-day orders add zero gaps, so the gap list is
    # fully described by these rows; the window sees one row per active day.
    days = valid.groupBy("customer_id", day_of("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("_amount_sum"),
        F.count("total_amount").alias("_amount_n"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    steps = days.withColumn("_step", F.datediff("_day", F.lag("_day").over(by_day)))
    totals = steps.groupBy("customer_id").agg(
        F.sum("_n").alias("total_orders"),
        F.sum(F.when(F.year("_day") == year, F.col("_n"))).alias("_in_year"),
        F.sum("_amount_sum").alias("_amount_sum"),
        F.sum("_amount_n").alias("_amount_n"),
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
        F.coalesce(F.sum(F.col("_step").cast("long") * F.col("_step")), F.lit(0))
        .alias("_squares"),
    ).filter((F.col("total_orders") >= min_orders) & (F.col("_in_year") >= 1))

    # Mean amount of the first and the last ``edge`` orders, ties broken by id.
    first = top_per_group(valid, ["customer_id"],
                          [F.col("order_date").asc(), F.col("id").asc()], edge, "_r")
    last = top_per_group(valid, ["customer_id"],
                         [F.col("order_date").desc(), F.col("id").desc()], edge, "_r")
    # ``rank`` equals ``row_number`` here: (order_date, id) is unique per customer.
    edges = (first.groupBy("customer_id").agg(F.sum("total_amount").alias("_fs"),
                                              F.count("total_amount").alias("_fn"))
             .join(last.groupBy("customer_id").agg(F.sum("total_amount").alias("_ls"),
                                                   F.count("total_amount").alias("_ln")),
                   "customer_id"))
    increasing = (F.col("_fn") > 0) & (F.col("_ln") > 0) & \
        (F.col("_ls") * F.col("_fn") > F.col("_fs") * F.col("_ln"))

    # Only the orders of qualifying customers meet the order lines.
    repeat = (valid.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.year("order_date") == year).alias("_in_year"))
              .filter((F.col("_n") >= min_orders) & (F.col("_in_year") >= 1)))
    theirs = valid.join(repeat, "customer_id", "left_semi")
    favourite = tied_favourites(customer_category_units(theirs, order_items, products),
                                "customer_id", "category", "units") \
        .select("customer_id", F.col("labels").alias("most_frequent_category"))

    lifetime = F.datediff("_last", "_first")
    m = F.col("total_orders") - 1
    return (totals.join(accounts, "customer_id")
            .join(edges, "customer_id")
            .join(favourite, "customer_id", "left")
            .select(
                "customer_id", F.col("name").alias("customer_name"), "email",
                F.col("total_orders").cast("long"),
                round_ratio(lifetime, m, num_scale=0).alias("avg_days_between_orders"),
                _rounded_stddev(m, lifetime, F.col("_squares")).alias("stddev_days_between_orders"),
                "most_frequent_category",
                round_ratio("_amount_sum", "_amount_n").alias("avg_order_value"),
                F.when(increasing, F.lit("Increasing")).otherwise(F.lit("Decreasing"))
                .alias("trend_indicator"),
                lifetime.alias("customer_lifetime_days")))


# ---------------------------------------------------------------- entry points

def _tables(spark: SparkSession, store_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, store_dir, n) for n in names]


def customer_order_totals_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return customer_order_totals(load_table(spark, store_dir, "shop_orders"))


def customer_order_enrichment_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return customer_order_enrichment(*_tables(spark, store_dir, "shop_customers", "shop_orders"))


def customer_first_last_order_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return customer_first_last_order(load_table(spark, store_dir, "shop_orders"))


def customers_ordering_in_year_report(spark: SparkSession, store_dir: str,
                                      year: int = YEAR) -> DataFrame:
    return customers_ordering_in_year(*_tables(spark, store_dir, "shop_customers", "shop_orders"),
                                      year=year)


def high_value_customers_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return high_value_customers(*_tables(spark, store_dir, "shop_customers", "shop_orders"))


def churn_risk_report(spark: SparkSession, store_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return churn_risk(*_tables(spark, store_dir, "shop_customers", "shop_orders"), as_of=as_of)


def spend_quintiles_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return spend_quintiles(load_table(spark, store_dir, "shop_orders"))


def rfm_segments_report(spark: SparkSession, store_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return rfm_segments(*_tables(spark, store_dir, "shop_customers", "shop_orders"), as_of=as_of)


def favourite_category_per_customer_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return favourite_category_per_customer(
        *_tables(spark, store_dir, "shop_orders", "shop_order_items", "shop_products"))


def order_gap_days_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return order_gap_days(load_table(spark, store_dir, "shop_orders"))


def purchase_patterns_report(spark: SparkSession, store_dir: str, year: int = YEAR) -> DataFrame:
    return purchase_patterns(*_tables(spark, store_dir, "shop_customers", "shop_orders",
                                      "shop_order_items", "shop_products"), year=year)
