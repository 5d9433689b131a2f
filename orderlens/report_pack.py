"""The report pack: six analytical reports for one date, each written as a sorted export.

The date is taken once, when the job starts, so a run over midnight describes one day.  Each
report is computed once and kept in the checkpoint folder; the sorted export and
its first and last row are read from there.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import run_day
from orderlens.jobs import RUN_TS
from orderlens.plans import cohorts, customers, inventory, products, sales
from orderlens.session import checkpoint_dir, fresh_dir
from orderlens.sinks import exports
from orderlens.sources import StoreTables, load_store_tables

log = logging.getLogger(__name__)

# Sort orders: column, descending, nulls last.
ORDERS = {
    "cohort_retention": [("cohort_month", False, False)],
    "product_performance": [("category", False, True), ("revenue_rank", False, False), ("product_id", False, False)],
    "rfm_segments": [("rfm_score", True, True), ("monetary_value", True, True), ("customer_id", False, False)],
    "sales_trend": [("sales_date", False, False)],
    "inventory_status": [("position", False, False)],
    "purchase_patterns": [("total_orders", True, False), ("avg_order_value", True, False), ("customer_id", False, False)],
}
KEYS = {"cohort_retention": "cohort_month", "sales_trend": "sales_date", "product_performance": "product_id",
        "inventory_status": "product_id", "rfm_segments": "customer_id", "purchase_patterns": "customer_id"}


def reports(tables: StoreTables, as_of: _dt.date) -> dict[str, DataFrame]:
    """The six reports by name."""
    lines = (tables.order_items, tables.orders, tables.products)
    return {
        "cohort_retention": cohorts.cohort_retention(tables.orders),
        "product_performance": products.product_performance(*lines, as_of=as_of),
        "rfm_segments": customers.rfm_segments(tables.customers, tables.orders, as_of),
        "sales_trend": sales.sales_trend(tables.orders, as_of),
        "inventory_status": inventory.inventory_status(tables.products, tables.order_items, tables.orders, as_of),
        "purchase_patterns": customers.purchase_patterns(tables.customers, *[lines[i] for i in (1, 0, 2)]),
    }


def write_report_pack(spark: SparkSession, tables: StoreTables, base: str, as_of: _dt.date | None = None,
                      run_ts: _dt.datetime | None = None) -> DataFrame:
    """Write each report under ``<base>/<report>_<run stamp>``; one row per report, even an empty one.

    ``rows_written`` counts its rows; ``first_key`` and ``last_key`` name its first and last one.
    """
    as_of = run_day(as_of)
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    checkpoint_dir(spark)
    written = []
    for name, report in reports(tables, as_of).items():
        started = time.monotonic()
        report, key = report.checkpoint(), F.col(KEYS[name]).cast("string")
        result = exports.export_sorted_json(report, base, name, run_ts, ORDERS[name])
        ends = [report.orderBy(*exports.by_order(ORDERS[name], backwards)).select(key).first() for backwards in (False, True)]
        written.append((name, result.rows, *[row and row[0] for row in ends]))
        log.info("%s of %s: %d rows in %.2fs", name, as_of, result.rows, time.monotonic() - started)
    return spark.createDataFrame(written, "report string, rows_written long, first_key string, last_key string")


def report_pack_job(spark: SparkSession, store: str, as_of: _dt.date | None = None,
                    run_ts: _dt.datetime | None = None, base: str | None = None) -> DataFrame:
    """The pack over a store folder or, with a ``jdbc:`` URL, a database; today's unless told otherwise."""
    return write_report_pack(spark, load_store_tables(spark, store), base or fresh_dir(spark, "exports"), as_of, run_ts)


def report_pack_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """The pack for the close of November 2024."""
    return report_pack_job(spark, store_dir, sales.AS_OF, RUN_TS)
