"""Tasks hold a bounded number of rows, however well those rows compress."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import baskets, products

LINES, TASK_ROWS = 20_000, 500


@pytest.fixture()
def store(spark, monkeypatch):
    monkeypatch.setattr("orderlens.operators.dealing.TASK_ROWS", TASK_ROWS, raising=False)
    items = spark.range(LINES).select("id", F.expr("id div 4").alias("order_id"), F.expr("id % 7").alias("product_id"),
                                      F.lit(1).alias("quantity"))
    orders = spark.range(LINES // 4).select("id", F.expr("id % 1000").alias("customer_id"), F.lit("completed").alias("status"),
                                            F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(id div 1000 * 50)").alias("order_date"))
    return items, orders, spark.range(7).select("id", F.lit("Toys").alias("category"))


def test_basket_lines_are_dealt_out_by_number(store):
    held = baskets.baskets(*store)
    sizes = [row["count"] for row in held.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == LINES and max(sizes) < 2 * TASK_ROWS


def test_repeat_rate_joins_lines_in_bounded_tasks(store):
    rates = products.category_repeat_rate(*store)
    assert f", {LINES // TASK_ROWS}), REPARTITION_BY_NUM" in rates._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in rates.collect()] == [("Toys", 1000, 1000, 100.0)]
