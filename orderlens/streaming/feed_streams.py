"""Totals and the stored order table, kept current from the order change feed.

The feed is read as a file stream with its fixed schema.  Each order's
current row is its latest event (greatest ``event_time``, then ``event_id``),
so an update may arrive before its insert and a redelivered copy changes
nothing.

Every micro-batch is an ordinary Spark job.  It picks the latest event per order,
joins these with what earlier batches stored of the same orders, and keeps those that are newer.
The order's old row is taken off the totals and its new one added, so a batch computes only the
customers or days that it touches.  A batch writes to folders of its own, ``batch_id=<n>``, and reads
those of earlier batches only: when a batch is run again after a failure, it writes the same rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import day_of, is_completed, money_total, round_ratio
from orderlens.plans.feed import ORDER_COLUMNS, latest_order_versions
from orderlens.schema import MONEY_SUM, ORDER_FEED
from orderlens.session import fresh_dir
from orderlens.sinks import order_store
from orderlens.sources import load_table, table_path

log = logging.getLogger(__name__)

CHANGES = ("id long, customer_id long, order_date timestamp_ntz, status string, total_amount decimal(10,2), "
           "event_time timestamp_ntz, event_id long")
CUSTOMER_KEY, DAY_KEY = "customer_id long", "date date"


def read_feed_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files: a folder, a glob, or one file.

    New files that appear in a folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = source.rstrip("/")
    if source.endswith(".parquet") and not any(ch in source for ch in "*?[{"):
        # The file source takes a plain path as its partition base, which must
        # be a folder; a pattern matching exactly this one file avoids that.
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What the batches before ``batch_id`` (all, without one) stored under ``path``."""
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
    return rows if batch_id is None else rows.where(F.col("batch_id") < batch_id)


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the latest batch."""
    values = [c for c in rows.columns if c not in (key, "batch_id")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row")).select(key, "row.*")


def _totals_schema(key: str) -> str:
    return f"{key}, orders long, revenue {MONEY_SUM.simpleString()}"


def _totals_of(orders: DataFrame, key: Column, name: str) -> DataFrame:
    """Completed orders and their revenue per key; rows without one are left out."""
    return (orders.where(is_completed() & key.isNotNull()).groupBy(key.alias(name))
            .agg(F.count("*").alias("orders"), money_total().alias("revenue")))


def totals_sink(out_dir: str, key: str, key_of: Column):
    """A ``foreachBatch`` writer that keeps totals per ``key`` (DDL) current under ``out_dir``."""
    name = key.split()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = latest_order_versions(batch)
        stored = _earlier(spark, f"{out_dir}/orders", CHANGES, batch_id)
        known = _latest(stored.join(latest.select("id"), "id", "left_semi"), "id")
        old = known.select("id", F.struct("event_time", "event_id").alias("old_event"))
        newer = latest.join(old, "id", "left").where(
            F.col("old_event").isNull() | (F.struct("event_time", "event_id") > F.col("old_event"))).drop("old_event")
        newer.write.mode("overwrite").parquet(f"{out_dir}/orders/batch_id={batch_id}")

        newer = spark.read.schema(CHANGES).parquet(f"{out_dir}/orders/batch_id={batch_id}")
        replaced = known.join(newer.select("id"), "id", "left_semi")
        less = _totals_of(replaced, key_of, name).select(name, (-F.col("orders")).alias("orders"), (-F.col("revenue")).alias("revenue"))
        change = _totals_of(newer, key_of, name).unionByName(less)
        before = _latest(_earlier(spark, f"{out_dir}/totals", _totals_schema(key), batch_id)
                         .join(change.select(name), name, "left_semi"), name)
        (change.unionByName(before).groupBy(name)
         .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
         .write.mode("overwrite").parquet(f"{out_dir}/totals/batch_id={batch_id}"))

    return write


def _start(events: DataFrame, sink, name: str, checkpoint: str, available_now: bool):
    writer = events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        log.info("%s: stream caught up (last progress %s)", name,
                 query.lastProgress and query.lastProgress.get("batchId"))
    return query


def _start_totals(spark: SparkSession, feed_source: str, out_dir: str, key: str, key_of: Column, name: str,
                  available_now: bool, max_files_per_trigger: int | None):
    # The first batch finds folders without rows.
    for folder, schema in (("orders", CHANGES), ("totals", _totals_schema(key))):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/{folder}/batch_id=-1")
    return _start(read_feed_stream(spark, feed_source, max_files_per_trigger), totals_sink(out_dir, key, key_of),
                  name, f"{out_dir}/_checkpoint", available_now)


def start_customer_totals(spark: SparkSession, feed_source: str, out_dir: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``out_dir/totals`` current with completed orders and revenue per customer."""
    return _start_totals(spark, feed_source, out_dir, CUSTOMER_KEY, F.col("customer_id"), "customer_totals",
                         available_now, max_files_per_trigger)


def read_customer_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _latest(_earlier(spark, f"{out_dir}/totals", _totals_schema(CUSTOMER_KEY)), "customer_id")
    return rows.where(F.col("orders") > 0).select("customer_id", F.col("orders").alias("completed_orders"), "revenue")


def start_daily_totals(spark: SparkSession, feed_source: str, out_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep ``out_dir/totals`` current with completed orders and revenue per order day."""
    return _start_totals(spark, feed_source, out_dir, DAY_KEY, day_of("order_date"), "daily_totals",
                         available_now, max_files_per_trigger)


def read_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = _latest(_earlier(spark, f"{out_dir}/totals", _totals_schema(DAY_KEY)), "date")
    return rows.where(F.col("orders") > 0).select(
        "date", F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"),
        round_ratio("revenue", "orders").alias("average_order_value"))


def start_order_merge(spark: SparkSession, feed_source: str, out_dir: str, orders: DataFrame | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Merge the feed into the order table ``out_dir/orders``, which ``orders`` starts, if given."""
    path = f"{out_dir}/orders"
    if orders is not None:
        order_store.create_store(orders, path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        months = order_store.merge_changes(batch.sparkSession, path, latest_order_versions(batch),
                                           f"{out_dir}/staged/batch_id={batch_id}")
        log.info("order merge, batch %d: %d months replaced", batch_id, len(months))

    return _start(read_feed_stream(spark, feed_source, max_files_per_trigger), merge, "order_merge",
                  f"{out_dir}/_checkpoint", available_now)


def read_merged_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored order table with every change so far."""
    return order_store.read_store(spark, f"{out_dir}/orders").select(*ORDER_COLUMNS)


# Entry points over a store folder: replay the stored feed as a stream into a
# fresh output folder, run until caught up, and read the stored result.

def customer_totals_stream_report(spark: SparkSession, store_dir: str) -> DataFrame:
    out = fresh_dir(spark, "customer-totals")
    start_customer_totals(spark, table_path(store_dir, "order_feed"), out)
    return read_customer_totals(spark, out)


def daily_totals_stream_report(spark: SparkSession, store_dir: str) -> DataFrame:
    out = fresh_dir(spark, "daily-totals")
    start_daily_totals(spark, table_path(store_dir, "order_feed"), out)
    return read_daily_totals(spark, out)


def upsert_orders_from_feed_report(spark: SparkSession, store_dir: str) -> DataFrame:
    out = fresh_dir(spark, "order-merge")
    start_order_merge(spark, table_path(store_dir, "order_feed"), out, load_table(spark, store_dir, "shop_orders"))
    return read_merged_orders(spark, out)
