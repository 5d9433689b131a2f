"""Scheduled jobs: exports, alerts, API delivery, stored layouts and rollups.

Each job reads a store folder, runs a report, writes its output below the
session's output folder (``spark.orderlens.outputDir``, else a folder beside
the checkpoint data) and returns what it wrote, read back with the report's
schema.  Every run writes to a new folder, so earlier runs stay untouched.
Elapsed time and rows written are logged for each export.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import run_day
from orderlens.plans import cohorts, customers, feed, inventory, products, sales
from orderlens.schema import COMPLETED
from orderlens.session import checkpoint_dir, fresh_dir
from orderlens.sinks import api, exports, layout, rollups
from orderlens.sources import load_table, store_table_overview
from orderlens.sources.partner_files import write_import

log = logging.getLogger(__name__)

RUN_TS = _dt.datetime(2024, 12, 1, 8, 0, 0)
GENERATED_AT = _dt.datetime(2024, 12, 1, 8, 0, 0)
API_DAY = _dt.date(2024, 11, 29)
API_GENERATED_AT = _dt.datetime(2024, 11, 30, 8, 0, 0)
REFRESH_MONTHS = (_dt.date(2024, 10, 1), _dt.date(2024, 11, 1))
ENDPOINT_CONF, ENDPOINT_ENV = "spark.orderlens.api.endpoint", "ORDERLENS_API_ENDPOINT"
TOKEN_CONF, TOKEN_ENV = "spark.orderlens.api.token", "ORDERLENS_API_TOKEN"


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def _export_json_and_read(spark: SparkSession, report: DataFrame, name: str,
                          run_ts: _dt.datetime | None, base: str | None) -> DataFrame:
    base = base or fresh_dir(spark, "exports")
    result = exports.export_json(report, base, name, run_ts)
    log.info("%s export: %d rows in %.2fs at %s", name, result.rows, result.seconds, result.path)
    return exports.read_json_export(spark, result.path, _schema_of(report))


# ---------------------------------------------------------------- exports

def cohort_export_job(spark: SparkSession, store_dir: str,
                      start: _dt.date = cohorts.COHORT_START, end: _dt.date | None = None,
                      run_ts: _dt.datetime | None = None, base: str | None = None) -> DataFrame:
    """Cohort retention written as JSON lines under ``cohort_<run stamp>``."""
    report = cohorts.cohort_retention(load_table(spark, store_dir, "shop_orders"), start, end)
    return _export_json_and_read(spark, report, "cohort", run_ts, base)


def rfm_export_job(spark: SparkSession, store_dir: str, as_of: _dt.date | None = None,
                   run_ts: _dt.datetime | None = None, base: str | None = None) -> DataFrame:
    """RFM segments written as JSON lines under ``rfm_<run stamp>``."""
    report = customers.rfm_segments(load_table(spark, store_dir, "shop_customers"),
                                    load_table(spark, store_dir, "shop_orders"), as_of)
    return _export_json_and_read(spark, report, "rfm", run_ts, base)


def export_report_json_job(spark: SparkSession, store_dir: str, run_ts: _dt.datetime = RUN_TS,
                           base: str | None = None) -> DataFrame:
    """Product performance (a report with null fields) exported as JSON lines."""
    report = products.product_performance_report(spark, store_dir)
    return _export_json_and_read(spark, report, "product_performance", run_ts, base)


def export_report_csv_job(spark: SparkSession, store_dir: str, run_ts: _dt.datetime = RUN_TS,
                          base: str | None = None) -> DataFrame:
    """The daily sales summary exported as CSV with a header row."""
    report = sales.daily_sales_summary_report(spark, store_dir)
    base = base or fresh_dir(spark, "exports")
    result = exports.export_csv(report, base, "daily_sales", run_ts)
    return exports.read_csv_export(spark, result.path, _schema_of(report))


def low_stock_alert_job(spark: SparkSession, store_dir: str,
                        as_of: _dt.date | None = None, run_ts: _dt.datetime | None = None,
                        base: str | None = None) -> DataFrame:
    """Critical and Low stock rows exported as CSV under ``low_stock_<run stamp>``."""
    alert = inventory.low_stock_alert(inventory.inventory_status_report(spark, store_dir, run_day(as_of)))
    base = base or fresh_dir(spark, "alerts")
    result = exports.export_csv(alert, base, "low_stock", run_ts)
    log.info("low stock alert: %d rows at %s", result.rows, result.path)
    return exports.read_csv_export(spark, result.path, _schema_of(alert))


# The same jobs as they ran for the close of November 2024.

def cohort_export_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return cohort_export_job(spark, store_dir, end=cohorts.COHORT_END, run_ts=RUN_TS)


def rfm_export_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return rfm_export_job(spark, store_dir, customers.AS_OF, RUN_TS)


def low_stock_alert_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return low_stock_alert_job(spark, store_dir, inventory.AS_OF, RUN_TS)


def observed_row_count_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write the enriched order lines and report the rows written, counted while writing."""
    report = products.order_lines_enriched_report(spark, store_dir)
    counted, observation = exports.observed(report, "order_lines_enriched_rows")
    path = fresh_dir(spark, "order-lines")
    started = time.monotonic()
    counted.write.mode("errorifexists").parquet(path)
    rows = int(observation.get["rows"])
    seconds = time.monotonic() - started
    log.info("order_lines_enriched: %d rows written to %s in %.2fs", rows, path, seconds)
    return spark.createDataFrame(
        [("order_lines_enriched", path, rows)],
        "report string, path string, rows_written long")


# ---------------------------------------------------------------- API documents

def daily_sales_payloads_report(spark: SparkSession, store_dir: str,
                                start: _dt.date = sales.SUMMARY_START,
                                end: _dt.date = sales.SUMMARY_END,
                                generated_at: _dt.datetime = GENERATED_AT) -> DataFrame:
    summary = sales.daily_sales_summary_report(spark, store_dir, start, end)
    return api.sales_payloads(summary, generated_at)


def configured_endpoint(spark: SparkSession) -> tuple[str, str | None]:
    endpoint = spark.conf.get(ENDPOINT_CONF, None) or os.environ.get(ENDPOINT_ENV)
    if not endpoint:
        # No endpoint configured: deliver to an outbox folder for hand-off.
        outbox = fresh_dir(spark, "outbox")
        endpoint = outbox if outbox.startswith("file:") else "file:" + outbox
    token = spark.conf.get(TOKEN_CONF, None) or os.environ.get(TOKEN_ENV)
    return endpoint, token


def deliver_payloads_job(spark: SparkSession, store_dir: str, attempts: int = api.ATTEMPTS,
                         wait_s: float = api.WAIT_SECONDS) -> DataFrame:
    """Send every November daily document to the configured endpoint; one outcome per day."""
    endpoint, token = configured_endpoint(spark)
    outcomes = api.deliver(daily_sales_payloads_report(spark, store_dir), endpoint, token,
                           attempts, wait_s)
    return api.require_delivered(outcomes)


def daily_sales_api_job(spark: SparkSession, store_dir: str, day: _dt.date | None = None,
                        generated_at: _dt.datetime | None = None,
                        attempts: int = api.ATTEMPTS, wait_s: float = api.WAIT_SECONDS,
                        transport=None) -> DataFrame:
    """Summarise one day (default today) and post its document; fail after the last attempt.

    Returns the document that was sent.
    """
    day = day or _dt.date.today()
    generated_at = generated_at or _dt.datetime.now(_dt.timezone.utc)
    summary = sales.daily_sales_summary_report(spark, store_dir, day, day)
    payload = api.sales_payloads(summary, generated_at).select(
        "report_type", "date", "data", "generated_at")
    checkpoint_dir(spark)
    payload = payload.checkpoint()  # what is returned is what was sent
    endpoint, token = (None, None) if transport else configured_endpoint(spark)
    outcomes = api.require_delivered(
        api.deliver(payload, endpoint, token, attempts, wait_s, transport=transport))
    log.info("daily sales %s delivered (%d document)", day, outcomes.count())
    return payload


def daily_sales_api_job_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return daily_sales_api_job(spark, store_dir, API_DAY, API_GENERATED_AT)


# ---------------------------------------------------------------- stored tables

def merge_customer_summary_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Build the customer summary, store it, refresh it from the feed and store the result."""
    orders = load_table(spark, store_dir, "shop_orders")
    base = fresh_dir(spark, "customer-summary")
    first = feed.customer_summary(orders)
    first.write.mode("errorifexists").parquet(f"{base}/v0")
    stored = spark.read.schema(_schema_of(first)).parquet(f"{base}/v0")
    refreshed = feed.refresh_customer_summary(stored, orders,
                                              load_table(spark, store_dir, "order_feed"))
    refreshed.write.mode("errorifexists").parquet(f"{base}/v1")
    return spark.read.schema(_schema_of(first)).parquet(f"{base}/v1")


def write_orders_by_month_job(spark: SparkSession, store_dir: str,
                              month: _dt.date = _dt.date(2024, 11, 1)) -> DataFrame:
    """Lay orders out by month, then replace one month alone; returns the stored layout."""
    orders = load_table(spark, store_dir, "shop_orders")
    path = fresh_dir(spark, "orders-by-month")
    layout.write_orders_by_month(orders, path)
    month_rows = layout.read_orders_by_month(spark, path) \
        .filter(F.col(layout.MONTH_COLUMN) == F.lit(month)).drop(layout.MONTH_COLUMN)
    # Rewriting a month from its own stored rows leaves the layout unchanged;
    # the rows are staged first because the month's files are being replaced.
    staged = fresh_dir(spark, "month-stage")
    month_rows.write.parquet(staged)
    layout.replace_months(spark.read.parquet(staged), path, [month])
    return layout.read_orders_by_month(spark, path)


def write_clustered_tables_job(spark: SparkSession, store_dir: str, buckets: int | None = None) -> DataFrame:
    """Store orders and lines bucketed by order id (orders sorted by date, lines by order) and
    join them without a shuffle; returns completed line revenue per order day.

    The number of buckets grows with the tables, unless ``buckets`` names it."""
    orders, items = load_table(spark, store_dir, "shop_orders"), load_table(spark, store_dir, "shop_order_items")
    buckets = buckets or layout.bucket_count(orders, items)
    suffix = uuid.uuid4().hex[:8]
    base = fresh_dir(spark, "clustered")
    orders_table, items_table = f"orders_by_id_{suffix}", f"order_items_by_order_{suffix}"
    layout.write_clustered(orders, orders_table, "id",
                           ["order_date"], buckets, f"{base}/orders")
    layout.write_clustered(items, items_table,
                           "order_id", ["order_id"], buckets, f"{base}/order_items")
    o = spark.table(orders_table).filter(F.col("status") == COMPLETED)
    i = spark.table(items_table)
    joined = i.join(o.select(F.col("id").alias("order_id"), "order_date"), "order_id")
    return (joined.groupBy(F.to_date("order_date").alias("day"))
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
                 F.count(F.lit(1)).alias("lines")))


def _refresh(spark: SparkSession, build, schema_df: DataFrame, name: str,
             months=REFRESH_MONTHS) -> DataFrame:
    path = fresh_dir(spark, name)
    rollups.write_rollup(build(None), path)
    rollups.write_rollup(build(months), path, months)
    return rollups.read_rollup(spark, path, _schema_of(schema_df))


def refresh_monthly_rollups_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Store the monthly sales rollup, then refresh October and November 2024."""
    orders = load_table(spark, store_dir, "shop_orders")

    def build(months):
        return rollups.monthly_sales_rollup(orders, months)
    return _refresh(spark, build, build(None), "monthly-rollup")


def top_customers_by_month_job(spark: SparkSession, store_dir: str) -> DataFrame:
    orders = load_table(spark, store_dir, "shop_orders")

    def build(months):
        return rollups.top_customers_by_month(orders, months)
    return _refresh(spark, build, build(None), "top-customers")


def top_products_by_month_job(spark: SparkSession, store_dir: str) -> DataFrame:
    items = load_table(spark, store_dir, "shop_order_items")
    orders = load_table(spark, store_dir, "shop_orders")

    def build(months):
        return rollups.top_products_by_month(items, orders, months)
    return _refresh(spark, build, build(None), "top-products")


def order_file_import_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Import partner order lines: accepted orders to a table, bad lines to quarantine."""
    base = fresh_dir(spark, "partner-import")
    lines = load_table(spark, store_dir, "order_import_lines")
    accepted, rejected = write_import(lines, f"{base}/orders", f"{base}/quarantine")
    log.info("partner import: %d orders accepted, %d lines quarantined", accepted, rejected)
    return spark.read.parquet(f"{base}/orders")


def load_store_tables_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Typed, validated load of the four store tables, listed column by column with row counts."""
    return store_table_overview(spark, store_dir)
