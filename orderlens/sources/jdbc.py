"""Parallel reads of the store tables from a relational database over JDBC.

The connection URL comes from configuration: ``spark.orderlens.jdbc.url``,
else the ``DATABASE_URL`` environment variable.  A table is split into range
reads of about equal row counts on a numeric key, however unevenly its ids are
spread: the database counts the rows of some hundred ranges, and again within those
that hold too many.  Only these counts reach the driver.  Rows are then conformed to the
table's fixed schema, exactly as the Parquet loads are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import TABLES
from orderlens.sources.store import conform

URL_CONF = "spark.orderlens.jdbc.url"
URL_ENV = "DATABASE_URL"
DRIVER_CONF = "spark.orderlens.jdbc.driver"  # class name, for drivers that do not register themselves
PIECES = 200  # ranges that one query counts
FETCH_ROWS = 10_000  # rows in a task's memory at a time; some database drivers otherwise load a whole range
STORE_TABLES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")


def configured_url(spark: SparkSession) -> str:
    url = spark.conf.get(URL_CONF, None) or os.environ.get(URL_ENV)
    if not url:
        raise RuntimeError(f"set {URL_CONF} or {URL_ENV} to the database's JDBC URL")
    return url


def even_ranges(counts: Callable[[int, int, int], dict[int, int]], low: int, high: int,
                reads: int) -> list[int]:
    """Bounds that cut the ids from ``low`` to ``high`` into ranges of at most a ``reads``-th of the rows.

    ``counts(start, end, width)`` gives the rows of each piece of ``width`` ids from ``start`` on.
    """
    share, pieces, waiting = None, [], [(low, high)]
    while waiting:
        start, end = waiting.pop()
        width = max(1, -(-(end - start) // PIECES))
        found = counts(start, end, width)
        share = share or max(1, -(-sum(found.values()) // reads))
        for part, n in found.items():
            piece = (start + part * width, min(end, start + (part + 1) * width))
            if n > share and width > 1:
                waiting.append(piece)
            else:
                pieces.append((piece[0], n))
    bounds, held = [low], 0
    for start, n in sorted(pieces):
        if held and held + n > share:
            bounds.append(start)
            held = 0
        held += n
    return [*bounds, high]


def read_jdbc_table(spark: SparkSession, table: str, url: str | None = None,
                    partition_by: str | None = "id", num_partitions: int | None = None,
                    properties: dict[str, str] | None = None, quote: str = '"') -> DataFrame:
    """Read one store table, split into at least ``num_partitions`` range reads on ``partition_by``.

    ``quote`` quotes the key in the bounds query (standard SQL double quotes
    by default; a backtick for MySQL).  ``properties`` are options of Spark's JDBC
    reader; a ``fetchsize`` there replaces the default of ``FETCH_ROWS``.
    """
    url = url or configured_url(spark)
    driver = spark.conf.get(DRIVER_CONF, None)
    options = {"preferTimestampNTZ": "true", "fetchsize": str(FETCH_ROWS),
               **({"driver": driver} if driver else {}), **(properties or {})}

    def answer(query: str) -> list:
        return spark.read.format("jdbc").options(url=url, query=query, **options).load().collect()

    predicates = None
    if partition_by:
        key = f"{quote}{partition_by}{quote}"
        low, high = answer(f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")[0]
        if low is not None:
            def counts(start: int, end: int, width: int) -> dict[int, int]:
                rows = answer(f"SELECT part, COUNT(*) AS n FROM (SELECT FLOOR(({key} - {start}) / {width}) AS part "
                              f"FROM {table} WHERE {key} >= {start} AND {key} < {end}) counted GROUP BY part")
                return {int(part): int(n) for part, n in rows}

            bounds = even_ranges(counts, int(low), int(high) + 1,
                                 num_partitions or spark.sparkContext.defaultParallelism)
            predicates = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(bounds, bounds[1:])] + [f"{key} IS NULL"]
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=options)
    else:
        df = spark.read.format("jdbc").options(url=url, dbtable=table, **options).load()
    lowered = df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
    return conform(lowered, TABLES[table], table)


def read_store_tables_jdbc(spark: SparkSession, url: str | None = None,
                           num_partitions: int | None = None,
                           properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The four store tables, each read in parallel ranges of its ``id``."""
    return {t: read_jdbc_table(spark, t, url, "id", num_partitions, properties)
            for t in STORE_TABLES}
