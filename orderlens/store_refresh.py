"""Nightly refresh: the stored order table and its monthly sales rollup take in the day's changes.

Changes come from the order feed (latest event per order) and from partner files (orders that
the table does not have yet).  Only months that a changed order enters, leaves or stays in are
written again, in the table and in the rollup.  The rollup goes first: if the job breaks off in
between, the next run still finds the same changes.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs import RUN_TS
from orderlens.plans.feed import latest_order_versions
from orderlens.session import fresh_dir
from orderlens.sinks import order_store, rollups
from orderlens.sinks.exports import run_folder
from orderlens.sources import load_table
from orderlens.sources.partner_files import write_import

log = logging.getLogger(__name__)


def create_stored_tables(orders: DataFrame, base: str) -> None:
    """The order table ``<base>/orders`` and its rollup ``<base>/monthly_sales``, from scratch."""
    order_store.create_store(orders, f"{base}/orders")
    rollups.write_rollup(rollups.monthly_sales_rollup(orders), f"{base}/monthly_sales")


def read_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return rollups.read_rollup(spark, f"{base}/monthly_sales", rollups.MONTHLY_SALES)


def refresh_stored_tables(spark: SparkSession, base: str, feed: DataFrame, partner_lines: DataFrame,
                          run_ts: _dt.datetime | None = None) -> list[_dt.date | None]:
    """Apply a feed and partner files to the stored tables; returns the months that were replaced.

    Partner orders are accepted under ``partner_<run stamp>``, where bad lines are quarantined too.  They
    never replace an order.  Running the job again with the same input replaces no month.
    """
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    imported = run_folder(base, "partner", run_ts)
    accepted, rejected = write_import(partner_lines, f"{imported}/orders", f"{imported}/quarantine")
    latest = latest_order_versions(feed)
    partner = (spark.read.parquet(f"{imported}/orders").join(latest.select("id"), "id", "left_anti")
               .select(*latest.columns[:5], *[F.lit(None).cast(latest.schema[c].dataType).alias(c) for c in latest.columns[5:]]))
    staged, months = order_store.stage_changes(spark, f"{base}/orders", latest.unionByName(partner), run_folder(base, "staged", run_ts))
    dated = [month for month in months if month]
    if dated:  # the staged months are whole, so their totals are too
        rollups.write_rollup(rollups.monthly_sales_rollup(staged, dated), f"{base}/monthly_sales", dated)
    order_store.swap_months(staged, f"{base}/orders", months)
    log.info("refresh: %d partner orders accepted, %d lines quarantined, %d months replaced", accepted, rejected, len(months))
    return months


def nightly_store_refresh_job(spark: SparkSession, store_dir: str) -> DataFrame:
    """Start stored tables from the order export, refresh them once and return the rollup."""
    base = fresh_dir(spark, "store")
    create_stored_tables(load_table(spark, store_dir, "shop_orders"), base)
    refresh_stored_tables(spark, base, load_table(spark, store_dir, "order_feed"),
                          load_table(spark, store_dir, "order_import_lines"), RUN_TS)
    return read_monthly_sales(spark, base)
