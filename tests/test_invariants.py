"""Laws the reports keep on any data: row counts, totals, bucket sizes, and results
that do not depend on how the input tables are partitioned."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import cohorts, customers, inventory, products, sales
from orderlens.sources import load_table
from tests.compare import assert_same_rows, spark_rows

TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, data_root):
    return os.path.join(data_root, request.param)


def test_sales_trend_has_one_row_per_day(spark, store):
    trend = sales.sales_trend(load_table(spark, store, "shop_orders"), dt.date(2024, 11, 30), 90)
    days = [r[0] for r in trend.select("sales_date").collect()]
    assert len(days) == len(set(days)) == 90
    assert (min(days), max(days)) == (dt.date(2024, 9, 2), dt.date(2024, 11, 30))


def test_last_running_total_is_the_sum_of_cohorts(spark, store):
    rows = cohorts.cohort_retention(load_table(spark, store, "shop_orders")) \
        .orderBy("cohort_month").collect()
    assert rows
    assert rows[-1]["running_total_customers"] == sum(r["new_customers"] for r in rows)


def test_quintiles_are_equal_count_and_ordered_by_spend(spark, store):
    q = customers.spend_quintiles(load_table(spark, store, "shop_orders"))
    stats = {r["quintile"]: r for r in q.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("n"), F.min("spend").alias("lo"),
        F.max("spend").alias("hi")).collect()}
    assert sorted(stats) == [1, 2, 3, 4, 5]
    sizes = [stats[k]["n"] for k in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert all(stats[k]["hi"] <= stats[k + 1]["lo"] for k in range(1, 5))


def test_cohort_matrix_agrees_with_cohort_retention(spark, store):
    orders = load_table(spark, store, "shop_orders")
    matrix = {(r["cohort_month"], r["months_since_first"]): r
              for r in cohorts.customer_cohort_matrix(orders).collect()}
    for r in cohorts.cohort_retention(orders).collect():
        first = matrix[(r["cohort_month"], 0)]
        assert first["active_customers"] == first["cohort_size"] == r["new_customers"]
        assert first["revenue"] == r["first_month_revenue"]
        nxt = matrix.get((r["cohort_month"], 1))
        assert (nxt["retention_percent"] if nxt else 0.0) == r["retention_rate_percent"]


def test_category_cover_sums_the_product_rows(spark, store):
    tables = {n: load_table(spark, store, n) for n in TABLES}
    args = (tables["shop_products"], tables["shop_order_items"], tables["shop_orders"])
    listed = inventory.inventory_status(*args)
    summed = listed.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.sum(F.coalesce(F.col("stock_quantity"), F.lit(0))).cast("long").alias("total_stock"),
        F.sum("units_sold_90").cast("long").alias("units_sold_90"),
        F.sum("reorder_quantity").cast("long").alias("reorder_quantity"))
    cover = inventory.category_inventory_cover(*args).select(
        "category", "products", "total_stock", "units_sold_90", "reorder_quantity")
    assert_same_rows(spark_rows(cover), spark_rows(summed))


def test_each_buyer_has_exactly_one_first_order(spark, store):
    orders = load_table(spark, store, "shop_orders")
    split = cohorts.new_vs_returning_revenue(orders).agg(
        F.sum("new_orders"), F.sum("returning_orders")).first()
    valid = orders.filter((F.col("status") == "completed") & F.col("customer_id").isNotNull()
                          & F.col("order_date").isNotNull())
    assert split[0] == valid.select("customer_id").distinct().count()
    assert split[0] + split[1] == valid.count()


# Each report as a function of the four tables (customers, products, orders, lines).
PARTITION_FREE = {
    "rfm_segments": lambda c, p, o, i: customers.rfm_segments(c, o),
    "spend_quintiles": lambda c, p, o, i: customers.spend_quintiles(o),
    "purchase_patterns": lambda c, p, o, i: customers.purchase_patterns(c, o, i, p),
    "order_gap_days": lambda c, p, o, i: customers.order_gap_days(o),
    "inventory_status": lambda c, p, o, i: inventory.inventory_status(p, i, o),
    "product_performance": lambda c, p, o, i: products.product_performance(i, o, p),
    "cohort_retention": lambda c, p, o, i: cohorts.cohort_retention(o),
    "monthly_sales_trend": lambda c, p, o, i: sales.monthly_sales_trend(o),
    "new_vs_returning_revenue": lambda c, p, o, i: cohorts.new_vs_returning_revenue(o),
}


@pytest.mark.parametrize("name", sorted(PARTITION_FREE))
def test_result_does_not_depend_on_input_partitioning(spark, sf001, name):
    tables = [load_table(spark, sf001, n) for n in TABLES]
    base = spark_rows(PARTITION_FREE[name](*tables))
    scattered = [t.repartition(7, F.rand(seed=11)) for t in tables]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(PARTITION_FREE[name](*scattered))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(again, base)
