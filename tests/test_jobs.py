"""The report pack, the nightly refresh, the migration and the newer reports on small and generated rows."""

import datetime as dt
import glob
import json
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import migration, report_pack, store_refresh
from orderlens.operators.ranking import percentiles_within_groups
from orderlens.plans import baskets, feed
from orderlens.schema import CUSTOMERS, ORDER_FEED, ORDERS
from orderlens.sinks import layout, rollups
from orderlens.sources import load_store_tables, load_table
from orderlens.sources.partner_files import import_orders
from tests.compare import assert_same_rows, spark_rows

RUN = dt.datetime(2024, 12, 1, 8)
AS_OF = dt.date(2024, 11, 30)


def _lines(folder):
    """The exported rows in the order of file names."""
    return [json.loads(line) for path in sorted(glob.glob(f"{folder}/part-*")) for line in open(path)]


def _sorts_as(rows, order):
    """Whether neighbours stand in the order of (name, descending, nulls last)."""
    for before, after in zip(rows, rows[1:]):
        for name, descending, nulls_last in order:
            a, b = before[name], after[name]
            if a == b:
                continue
            if a is None or b is None:
                ordered = (b is None) == nulls_last
            else:
                ordered = (a > b) == descending
            if not ordered:
                return False
            break
    return True


def test_report_pack_writes_each_report_in_order(spark, sf0001, scratch_dir):
    tables = load_store_tables(spark, sf0001)
    manifest = {r.report: r for r in report_pack.write_report_pack(spark, tables, scratch_dir, AS_OF, RUN).collect()}
    found = report_pack.reports(tables, AS_OF)
    assert set(manifest) == set(found)
    for name, report in found.items():
        rows = _lines(os.path.join(scratch_dir, f"{name}_20241201_080000"))
        assert list(rows[0]) == report.columns
        assert len(rows) == manifest[name].rows_written == report.count()
        assert _sorts_as(rows, report_pack.ORDERS[name])
        key = report_pack.KEYS[name]
        assert (manifest[name].first_key, manifest[name].last_key) == (str(rows[0][key]), str(rows[-1][key]))
    with pytest.raises(Exception):  # an earlier run stays as it is
        report_pack.write_report_pack(spark, tables, scratch_dir, AS_OF, RUN)


def test_report_pack_names_empty_reports(spark, sf0001, scratch_dir):
    tables = load_store_tables(spark, sf0001)
    empty = type(tables)(*[t.limit(0) for t in (tables.customers, tables.products, tables.orders, tables.order_items)])
    rows = {r.report: tuple(r)[1:] for r in report_pack.write_report_pack(spark, empty, scratch_dir, AS_OF, RUN).collect()}
    assert rows["rfm_segments"] == (0, None, None)
    assert rows["sales_trend"] == (90, "2024-09-02", "2024-11-30")


def _files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/*/*.parquet")}


def test_nightly_refresh_equals_a_rebuild_and_leaves_other_months(spark, sf001, scratch_dir):
    orders, events = load_table(spark, sf001, "shop_orders"), load_table(spark, sf001, "order_feed")
    lines = load_table(spark, sf001, "order_import_lines")
    store_refresh.create_stored_tables(orders, scratch_dir)
    before = _files(f"{scratch_dir}/monthly_sales")
    months = store_refresh.refresh_stored_tables(spark, scratch_dir, events, lines, RUN)
    merged = feed.upsert_orders(orders, events)
    merged = merged.unionByName(import_orders(lines).select(*merged.columns).join(merged.select("id"), "id", "left_anti"))
    assert_same_rows(spark_rows(store_refresh.read_monthly_sales(spark, scratch_dir)),
                     spark_rows(rollups.monthly_sales_rollup(merged)))
    assert_same_rows(spark_rows(layout.read_orders_by_month(spark, f"{scratch_dir}/orders").drop("order_month")), spark_rows(merged))
    after = _files(f"{scratch_dir}/monthly_sales")
    untouched = {path for path in before if path in after}
    assert all(before[path] == after[path] for path in untouched)
    assert all(f"month={month}" not in path for month in months for path in untouched)
    # Once more, with every event twice: nothing is written again.
    assert store_refresh.refresh_stored_tables(spark, scratch_dir, events.unionByName(events), lines, RUN + dt.timedelta(days=1)) == []
    assert _files(f"{scratch_dir}/monthly_sales") == after


def test_a_month_that_loses_its_last_order_loses_its_total(spark, scratch_dir):
    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 3)
    orders = spark.createDataFrame([(1, 1, may, "completed", Decimal("5.00")), (2, 1, june, "completed", Decimal("7.00"))], ORDERS)
    moved = spark.createDataFrame([(1, "update", 1, 1, june, "completed", Decimal("6.00"), june, june)], ORDER_FEED)
    lines = spark.createDataFrame([("f.csv", 1, "id"), ("f.csv", 2, "2,1,2024-05-01 00:00:00,completed,9"), ("f.csv", 3, "bad")],
                                  "file_name string, line_no int, line string")
    store_refresh.create_stored_tables(orders, scratch_dir)
    assert set(store_refresh.refresh_stored_tables(spark, scratch_dir, moved, lines, RUN)) == {may.date().replace(day=1), june.date().replace(day=1)}
    assert [tuple(r) for r in store_refresh.read_monthly_sales(spark, scratch_dir).collect()] == [
        (dt.date(2024, 6, 1), 2, Decimal("13.00"), 1)]
    assert spark.read.parquet(f"{scratch_dir}/monthly_sales").count() == 1
    assert spark.read.parquet(f"{scratch_dir}/partner_20241201_080000/quarantine").count() == 1


def test_migration_merges_accounts_and_sets_orders_aside(spark, scratch_dir):
    day = dt.datetime(2024, 5, 3)
    customers = spark.createDataFrame([(i, email, "n", None, None) for i, email in (
        (3, "A@x.org"), (5, " a@X.org "), (7, " "), (8, ""), (9, "b@x.org"))], CUSTOMERS)
    orders = spark.createDataFrame([(1, 5, day, " Completed", None), (2, 7, None, None, None), (3, None, day, "PENDING", None),
                                    (4, 3, day, "shipped", None), (5, 99, day, "cancelled", None), (6, 8, day, "cancelled", None)], ORDERS)
    migration.migrate_store(spark, customers, orders, scratch_dir)
    kept = layout.read_orders_by_month(spark, f"{scratch_dir}/orders")
    assert {(r.id, r.customer_id, r.status) for r in kept.collect()} == {
        (1, 3, "completed"), (2, 7, None), (3, None, "pending"), (6, 8, "cancelled")}
    assert {(r.id, r.status, r.reason) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()} == {
        (4, "shipped", "unknown status"), (5, "cancelled", "unknown customer")}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/merged_accounts").collect()] == [(5, 3)]
    accounts = spark.read.parquet(f"{scratch_dir}/customers")
    assert {(r.id, r.email) for r in accounts.collect()} == {(3, "a@x.org"), (7, ""), (8, ""), (9, "b@x.org")}
    # The new schema migrates to itself.
    again = os.path.join(scratch_dir, "again")
    migration.migrate_store(spark, accounts, kept.drop("order_month"), again)
    assert_same_rows(spark_rows(layout.read_orders_by_month(spark, f"{again}/orders")), spark_rows(kept))
    assert spark.read.parquet(f"{again}/quarantine").isEmpty()


def test_pairs_of_a_very_large_basket_are_counted_once(spark):
    rng = random.Random(3)
    held = {1: range(1200), **{order: rng.sample(range(1200), rng.choice([1, 2, 5])) for order in range(2, 60)}}
    expected = Counter((a, b) for products in held.values() for a in products for b in products if a < b)
    rows = spark.createDataFrame([(order, product) for order, products in held.items() for product in products],
                                 "order_id long, product_id long")
    assert {(r.a, r.b): r.orders_together for r in baskets.pair_counts(rows).collect()} == expected


def test_percentiles_of_groups_with_ties(spark):
    values = {"a": [3.0, 1.0, 1.0, 1.0, 9.5], "b": [2.0], "c": [float(i % 7) for i in range(100)], None: [1.0, 2.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double").repartition(5)
    found = {r.k: (r.half, r.most) for r in percentiles_within_groups(rows, ["k"], "v", {"half": 0.5, "most": 0.9}).collect()}
    expected = rows.groupBy("k").agg(F.percentile("v", F.array(F.lit(0.5), F.lit(0.9))).alias("p")).collect()
    assert found == {r.k: tuple(r.p) for r in expected}
