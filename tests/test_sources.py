"""Typed loads, schema validation, lenient file reads and the JDBC reader."""

import os
import uuid
from collections import Counter

import pytest

from orderlens.schema import ORDERS
from orderlens.sources import SchemaMismatch, conform, load_store_tables, store_table_overview
from orderlens.sources.jdbc import even_ranges, read_jdbc_table
from orderlens.sources.lenient import read_lenient
from tests.compare import assert_same_rows, spark_rows


def test_load_store_tables_types(spark, sf001):
    tables = load_store_tables(spark, sf001)
    assert tables.orders.schema.simpleString() == \
        "struct<id:bigint,customer_id:bigint,order_date:timestamp_ntz,status:string," \
        "total_amount:decimal(10,2)>"
    overview = {(r["table_name"], r["column_name"]): r for r in
                store_table_overview(spark, sf001).collect()}
    assert overview[("shop_orders", "id")]["row_count"] == 22000
    assert overview[("shop_products", "price")]["data_type"] == "decimal(10,2)"


def test_conform_widens_and_rejects(spark):
    narrow = spark.createDataFrame([(1, 2, None, "x", None)],
                                   "id int, customer_id int, order_date date, status string, "
                                   "total_amount decimal(8,2)")
    out = conform(narrow, ORDERS)
    assert out.schema.simpleString() == ORDERS.simpleString()
    # An INT amount could exceed DECIMAL(10,2), so it is not a lossless widening.
    wide_int = narrow.withColumn("total_amount", narrow["id"])
    with pytest.raises(SchemaMismatch):
        conform(wide_int, ORDERS)
    bad = spark.createDataFrame([(1, "a")], "id long, customer_id string")
    with pytest.raises(SchemaMismatch) as err:
        conform(bad, ORDERS, "shop_orders")
    assert "customer_id" in str(err.value) and "order_date: missing" in str(err.value)


def test_read_lenient_splits_bad_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "orders.csv")
    # Invented partner rows; the third and fifth cannot be parsed.
    with open(path, "w") as fh:
        fh.write("id,customer_id,order_date,status,total_amount\n"
                 "1,10,2024-01-02 03:04:05,completed,12.50\n"
                 "2,,2024-01-03 00:00:00,pending,\n"
                 "x3,11,2024-01-04 00:00:00,completed,1.00\n"
                 "4,12,,cancelled,3.00\n"
                 "5,13,not a time,completed,2.00\n")
    good, bad = read_lenient(spark, path, ORDERS, "csv",
                             {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"})
    assert sorted(r["id"] for r in good.collect()) == [1, 2, 4]
    raws = sorted(r["raw"] for r in bad.collect())
    assert raws == ["5,13,not a time,completed,2.00", "x3,11,2024-01-04 00:00:00,completed,1.00"]


def test_jdbc_reads_in_parallel_ranges(spark, sf0001):
    from orderlens.sources import load_table
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    orders = load_table(spark, sf0001, "shop_orders")
    (orders.write.format("jdbc").option("url", url).option("dbtable", "shop_orders")
     .option("driver", driver).mode("overwrite").save())
    back = read_jdbc_table(spark, "shop_orders", url, "id", 3, {"driver": driver})
    sizes = back.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert max(sizes) <= -(-orders.count() // 3)
    assert_same_rows(spark_rows(back), spark_rows(orders))
    # The same table by its location, as every job names it.
    spark.conf.set("spark.orderlens.jdbc.driver", driver)
    try:
        assert_same_rows(spark_rows(load_table(spark, url, "shop_orders")), spark_rows(orders))
    finally:
        spark.conf.unset("spark.orderlens.jdbc.driver")


@pytest.mark.parametrize("ids", [range(1000), [2 ** i for i in range(60)], [5], [*range(300), *range(10 ** 12, 10 ** 12 + 700)]])
def test_ranges_hold_even_shares_of_uneven_ids(ids):
    ids = sorted(ids)

    def counts(start, end, width):
        found = Counter((i - start) // width for i in ids if start <= i < end)
        assert len(found) <= 200
        return found

    bounds = even_ranges(counts, ids[0], ids[-1] + 1, 7)
    held = [sum(a <= i < b for i in ids) for a, b in zip(bounds, bounds[1:])]
    assert sum(held) == len(ids) and max(held) <= -(-len(ids) // 7)
    assert len(held) <= 14
