"""Exports, API delivery, layouts and rollups: what they write, read back."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import cohorts, reference_sql
from orderlens.sinks import api, exports, layout, rollups
from orderlens.sources import load_table
from tests.compare import assert_same_rows, duck_rows, spark_rows

RUN = dt.datetime(2024, 12, 1, 8, 0, 0)


def test_json_export_keeps_nulls_numbers_and_earlier_runs(spark, sf001, scratch_dir):
    report = cohorts.cohort_retention_report(spark, sf001)
    first = exports.export_json(report, scratch_dir, "cohort", RUN)
    assert first.path.endswith("cohort_20241201_080000") and first.rows == report.count()
    second = exports.export_json(report, scratch_dir, "cohort", RUN + dt.timedelta(days=1))
    assert os.path.isdir(first.path) and os.path.isdir(second.path)
    with pytest.raises(Exception):
        exports.export_json(report, scratch_dir, "cohort", RUN)
    line = json.loads(open(glob.glob(f"{first.path}/part-*")[0]).readline())
    assert isinstance(line["first_month_revenue"], (int, float))
    # A row with a null field keeps the key with an explicit null.
    nulls = spark.createDataFrame([(1, None)], "a int, b string")
    out = exports.export_json(nulls, scratch_dir, "nulls", RUN)
    text = "".join(open(p).read() for p in glob.glob(f"{out.path}/part-*"))
    assert '"b":null' in text


def test_cohort_export_job_reads_back_the_report(spark, sf001, scratch_dir):
    got = jobs.cohort_export_job(spark, sf001, end=cohorts.COHORT_END, run_ts=RUN, base=scratch_dir)
    assert os.path.isdir(os.path.join(scratch_dir, "cohort_20241201_080000"))
    cols, want = duck_rows(sf001, reference_sql("cohort_retention"))
    assert_same_rows(spark_rows(got), want, cols)


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, scratch_dir):
    texts = ["two\nlines", "a\r\nb", 'say "hi", twice', "", None, " spaced ", "\\", '\\"', "\\N", "null", ",", "\n"]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, name string").repartition(2)
    result = exports.export_csv(rows, scratch_dir, "texts", RUN)
    assert_same_rows(spark_rows(exports.read_csv_export(spark, result.path, rows.schema)), spark_rows(rows))


def test_observed_count_needs_no_second_pass(spark, scratch_dir):
    df = spark.range(1234)
    counted, obs = exports.observed(df)
    counted.write.parquet(os.path.join(scratch_dir, "x"))
    assert obs.get["rows"] == 1234


class Flaky:
    """A made-up transport that fails a fixed number of times, then accepts."""

    def __init__(self, failures, status=503):
        self.failures, self.status, self.calls = failures, status, 0

    def __call__(self, body, key):
        self.calls += 1
        if self.calls <= self.failures:
            return self.status
        return 200


def test_retries_until_success_and_gives_up_after_three():
    pauses = []
    flaky = Flaky(2)
    assert api.send_with_retries(flaky, "{}", "k", sleep=pauses.append) == (3, 200, None)
    assert pauses == [3.0, 3.0]
    used, status, error = api.send_with_retries(Flaky(5), "{}", "k", sleep=pauses.append)
    assert (used, status) == (3, 503) and "503" in error


def _fails_always():
    return Flaky(10 ** 9, 500)


def _fails_twice():
    # Each task gets its own transport: two failures, then success.
    return Flaky(2)


def test_api_job_posts_one_document_and_fails_when_undeliverable(spark, sf001):
    doc = jobs.daily_sales_api_job(spark, sf001, dt.date(2024, 11, 29),
                                   dt.datetime(2024, 11, 30, 8), wait_s=0, transport=_fails_twice)
    rows = doc.collect()
    assert len(rows) == 1 and rows[0]["report_type"] == "daily_sales"
    assert rows[0]["generated_at"] == "2024-11-30T08:00:00Z"
    summary = jobs.sales.daily_sales_summary_report(spark, sf001, dt.date(2024, 11, 29),
                                                    dt.date(2024, 11, 29)).first()
    assert rows[0]["data"]["total_orders"] == summary["total_orders"]
    assert rows[0]["data"]["top_category"] == summary["top_category"]
    with pytest.raises(api.DeliveryFailed):
        jobs.daily_sales_api_job(spark, sf001, dt.date(2024, 11, 29),
                                 dt.datetime(2024, 11, 30, 8), wait_s=0, transport=_fails_always)


def test_empty_day_document(spark, sf001):
    doc = jobs.daily_sales_api_job(spark, sf001, dt.date(2030, 1, 1), dt.datetime(2030, 1, 2),
                                   wait_s=0, transport=_fails_twice).first()
    assert doc["data"]["total_orders"] == 0 and doc["data"]["top_category"] == "N/A"
    assert doc["data"]["total_revenue"] == 0.0 and doc["data"]["average_order_value"] == 0.0


def test_outbox_delivery_is_idempotent(spark, sf001, scratch_dir):
    payloads = jobs.daily_sales_payloads_report(spark, sf001)
    outbox = os.path.join(scratch_dir, "outbox")
    for _ in range(2):
        api.require_delivered(api.deliver(payloads, "file://" + outbox, wait_s=0))
    files = sorted(os.listdir(outbox))
    assert len(files) == 30 and files[0] == "daily_sales_2024-11-01.json"
    doc = json.load(open(os.path.join(outbox, files[0])))
    assert list(doc) == ["report_type", "date", "data", "generated_at"]
    assert list(doc["data"]) == ["total_revenue", "total_orders", "average_order_value",
                                 "top_category"]


def test_replacing_one_month_leaves_the_others(spark, sf001, scratch_dir):
    orders = load_table(spark, sf001, "shop_orders")
    path = os.path.join(scratch_dir, "by_month")
    layout.write_orders_by_month(orders, path)
    stored = layout.read_orders_by_month(spark, path)
    assert_same_rows(spark_rows(stored.drop("order_month")), spark_rows(orders))
    month = dt.date(2024, 3, 1)
    changed = orders.filter(F.trunc("order_date", "month") == F.lit(month)) \
        .withColumn("status", F.lit("audited"))
    layout.replace_months(changed, path)
    after = layout.read_orders_by_month(spark, path)
    other = F.col("order_month").isNull() | (F.col("order_month") != F.lit(month))
    assert_same_rows(spark_rows(after.filter(other)), spark_rows(stored.filter(other)))
    assert {r[0] for r in after.filter(~other).select("status").distinct().collect()} == {"audited"}
    pruned = layout.orders_in_months(spark, path, month, month)
    assert "PartitionFilters: [isnotnull(order_month" in pruned._jdf.queryExecution() \
        .executedPlan().toString()
    # Listing a month with no rows empties it.
    layout.replace_months(orders.limit(0), path, [month])
    assert layout.orders_in_months(spark, path, month, month).count() == 0
    assert_same_rows(spark_rows(layout.read_orders_by_month(spark, path).filter(other)),
                     spark_rows(stored.filter(other)))
    # Any other reader of the files finds the orders and nothing else.
    assert spark.read.parquet(path).count() == stored.filter(other).count()


def test_rollup_refresh_equals_rebuild(spark, sf001, scratch_dir):
    orders = load_table(spark, sf001, "shop_orders")
    path = os.path.join(scratch_dir, "rollup")
    rollups.write_rollup(rollups.monthly_sales_rollup(orders), path)
    # Later changes touch November only: cancel every November order.
    later = orders.withColumn("status", F.when(
        F.trunc("order_date", "month") == F.lit(dt.date(2024, 11, 1)), F.lit("cancelled"))
        .otherwise(F.col("status")))
    refreshed = [dt.date(2024, 11, 1)]
    rollups.write_rollup(rollups.monthly_sales_rollup(later, refreshed), path, refreshed)
    full = rollups.monthly_sales_rollup(later)
    stored = rollups.read_rollup(spark, path, full.schema)
    assert_same_rows(spark_rows(stored), spark_rows(full))


def test_clustered_tables_join_without_shuffle(spark, sf001):
    # Large tables are not broadcast; turn broadcasting off to see the join they get.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = jobs.write_clustered_tables_job(spark, sf001, buckets=4)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_part = plan[plan.find("SortMergeJoin"):]
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(order_id" not in join_part
    assert "Exchange hashpartitioning(id" not in join_part
