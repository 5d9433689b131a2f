"""The stored order table, partitioned by month and brought up to date in place.

Beside the order columns, each row keeps the feed event it comes from, so a change
that arrives twice or late never undoes a newer one.  An update finds the months that
changed orders leave or enter, writes these months anew to a staging folder and then swaps
them in.  Other months keep their files.

The staged months are whole.  Should an update break off while it swaps them in, running
it again with the same staging folder finishes the swap instead of starting from a
half-replaced table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import month_of
from orderlens.schema import ORDERS
from orderlens.session import finished
from orderlens.sinks.layout import MONTH_COLUMN, replace_months, write_orders_by_month

EVENT_FIELDS = [T.StructField("event_time", T.TimestampNTZType()), T.StructField("event_id", T.LongType())]
COLUMNS = [*ORDERS.fieldNames(), "event_time", "event_id"]


def create_store(orders: DataFrame, path: str) -> None:
    """Store orders that come from no event."""
    write_orders_by_month(orders.select(*ORDERS.fieldNames(), *[F.lit(None).cast(f.dataType).alias(f.name)
                                                                for f in EVENT_FIELDS]), path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The order columns, their event and ``order_month``."""
    schema = T.StructType([*ORDERS.fields, *EVENT_FIELDS, T.StructField(MONTH_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _newer_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that the table lacks, with the month that each order leaves (``left_month``)."""
    known = stored.join(changes.select("id"), "id", "left_semi").select(
        "id", F.struct(MONTH_COLUMN, "event_time", "event_id").alias("old"))
    # A row of the table without an event gives way to any event; rows without one only add orders.
    newer = F.col("event_id").isNotNull() & (F.col("old.event_id").isNull() | (
        F.struct("event_time", "event_id") > F.struct("old.event_time", "old.event_id")))
    return (changes.select(*COLUMNS).join(known, "id", "left").where(F.col("old").isNull() | newer)
            .select(*COLUMNS, F.col("old").isNull().alias("added"), F.col(f"old.{MONTH_COLUMN}").alias("left_month")))


def stage_changes(spark: SparkSession, path: str, changes: DataFrame,
                  staging: str) -> tuple[DataFrame, list[_dt.date | None]]:
    """Whole months with the changes applied, and the list of these months (None: without a date).

    ``changes`` has one row per order: its columns and event.  Nothing in the table itself changes
    before :func:`swap_months`.
    """
    if not finished(spark, f"{staging}/months"):
        stored = read_store(spark, path)
        _newer_changes(stored, changes).write.mode("overwrite").parquet(f"{staging}/changes")
        applied = spark.read.parquet(f"{staging}/changes")
        months = _months(applied)
        here = F.col(MONTH_COLUMN).isin([m for m in months if m]) | (
            F.col(MONTH_COLUMN).isNull() if None in months else F.lit(False))
        (stored.where(here).join(applied.select("id"), "id", "left_anti").select(*COLUMNS)
         .unionByName(applied.select(*COLUMNS)).write.mode("overwrite").parquet(f"{staging}/months"))
    return spark.read.parquet(f"{staging}/months"), _months(spark.read.parquet(f"{staging}/changes"))


def _months(applied: DataFrame) -> list[_dt.date | None]:
    """Calendar months that a changed order enters, leaves or stays in; there are few."""
    left = applied.where(~F.col("added")).select("left_month")
    return [row[0] for row in applied.select(month_of("order_date").alias("left_month")).union(left).distinct().collect()]


def swap_months(staged: DataFrame, path: str, months: list[_dt.date | None]) -> None:
    """Put the staged months in place of the stored ones."""
    if months:
        replace_months(staged, path, months)


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, staging: str) -> list[_dt.date | None]:
    """Bring the table up to date; returns the months that were replaced."""
    staged, months = stage_changes(spark, path, changes, staging)
    swap_months(staged, path, months)
    return months
