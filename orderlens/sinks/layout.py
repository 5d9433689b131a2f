"""Physical layouts of the order tables for date-range and join-heavy workloads.

* ``write_orders_by_month`` partitions orders by calendar month of
  ``order_date`` so a month filter prunes whole folders and a single month
  can be replaced alone (dynamic partition overwrite).
* ``write_clustered`` stores a table bucketed on its join key and sorted by
  date inside each bucket.  Two tables bucketed the same way on the join key
  join without a shuffle, and per-file min/max statistics on the sort column
  let range filters skip files.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions import month_of
from orderlens.schema import ORDERS

MONTH_COLUMN = "order_month"
ROWS_PER_BUCKET = 4_000_000  # a task writes one bucket, about 150 MB of order lines


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(MONTH_COLUMN, month_of("order_date"))


def _range_by_month(rows: DataFrame) -> DataFrame:
    """Range-partition on (month, time, id) and sort within partitions.

    Each task then holds a contiguous slice of one or two months, so a month
    is written as a few similar-sized files by several tasks (never by one
    task holding the whole month), and each file covers a narrow range of
    ``order_date`` for min/max skipping.
    """
    keys = [F.col(MONTH_COLUMN).asc_nulls_first(), F.col("order_date").asc_nulls_first(),
            F.col("id").asc_nulls_first()]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_orders_by_month(orders: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write orders partitioned by ``order_month`` (null dates in their own partition)."""
    (_range_by_month(with_order_month(orders))
     .write.mode(mode)
     .option("partitionOverwriteMode", "static")  # months that the orders lack go, too
     .partitionBy(MONTH_COLUMN)
     .parquet(path))


def empty_partition(rows: DataFrame, path: str, column: str, value: _dt.date | None) -> None:
    """Leave a file without rows in one partition of a stored table."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value.isoformat()
    (rows.limit(0).drop(column).coalesce(1).write.mode("overwrite")
     .parquet(f"{path.rstrip('/')}/{column}={folder}"))


def replace_months(rows: DataFrame, path: str,
                   months: Iterable[_dt.date | None] | None = None) -> None:
    """Replace whole months of the layout and leave every other month as it is.

    ``rows`` holds order columns; each row's month decides its partition.
    The months replaced are those present in ``rows`` plus ``months`` (None:
    orders without a date), so a month can also be emptied by listing it with
    no rows.  ``rows`` must not read from ``path`` itself.
    """
    staged = with_order_month(rows)
    present = {row[0] for row in staged.select(MONTH_COLUMN).distinct().collect()}
    if present:
        (_range_by_month(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH_COLUMN).parquet(path))
    for month in {m and m.replace(day=1) for m in months or ()} - present:
        empty_partition(staged, path, MONTH_COLUMN, month)


def read_orders_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the layout back with the order schema plus ``order_month``."""
    schema = T.StructType(ORDERS.fields + [T.StructField(MONTH_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def orders_in_months(spark: SparkSession, path: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Orders of months ``first`` to ``last``; the filter prunes partitions."""
    return read_orders_by_month(spark, path).filter(
        F.col(MONTH_COLUMN).between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))


def bucket_count(*tables: DataFrame) -> int:
    """Buckets for tables that are joined with each other, so that the largest has at most
    ``ROWS_PER_BUCKET`` rows to a bucket on average."""
    return max(1, *[-(-table.count() // ROWS_PER_BUCKET) for table in tables])


def write_clustered(df: DataFrame, table: str, key: str, sort_by: Sequence[str], buckets: int,
                    path: str | None = None, mode: str = "overwrite") -> None:
    """Save ``df`` as a table bucketed by ``key`` and sorted by ``sort_by`` within buckets.

    With ``path`` the table's files live there (an external table);
    otherwise in the session's warehouse.  Rows are first hash-partitioned
    the way the buckets are, so each task writes exactly one bucket file.
    """
    writer = (df.repartition(buckets, key).write.mode(mode).format("parquet")
              .bucketBy(buckets, key).sortBy(*sort_by))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
