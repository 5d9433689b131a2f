"""Typed loads of the store tables.

Each table is read from Parquet, checked against its fixed schema and
projected to exactly the declared columns and types.  Only lossless widenings
are accepted (INT to BIGINT, a narrower decimal to the declared one, a
zone-less timestamp); anything else fails fast with the offending columns.
The projection keeps Parquet pushdown and pruning intact: casts to the stored
type are removed by the optimizer, so filters written by the reports still
reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in an incompatible type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _widens_to(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ShortType, T.ByteType))
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.DecimalType) and isinstance(stored, (T.IntegerType, T.LongType)):
        int_digits = 10 if isinstance(stored, T.IntegerType) else 19
        return declared.precision - declared.scale >= int_digits
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.DateType)
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` to ``schema``, failing on missing or incompatible columns."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    columns = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"{field.name}: missing")
            continue
        if not _widens_to(found.dataType, field.dataType):
            problems.append(f"{field.name}: stored as {found.dataType.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
            continue
        col = F.col(f"`{found.name}`")
        if found.dataType != field.dataType:
            col = col.cast(field.dataType)
        columns.append(col.alias(field.name))
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*columns)


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema, from a store folder or a database.

    A ``base_dir`` that starts with ``jdbc:`` is the URL of a database that holds the table.
    """
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    if base_dir.startswith("jdbc:"):
        from orderlens.sources.jdbc import read_jdbc_table  # that module needs this one
        return read_jdbc_table(spark, name, base_dir)
    return conform(spark.read.parquet(table_path(base_dir, name)), TABLES[name], name)


@dataclass(frozen=True)
class StoreTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame


def load_store_tables(spark: SparkSession, base_dir: str) -> StoreTables:
    """Typed load of the four store tables of ``base_dir``."""
    return StoreTables(
        customers=load_table(spark, base_dir, "shop_customers"),
        products=load_table(spark, base_dir, "shop_products"),
        orders=load_table(spark, base_dir, "shop_orders"),
        order_items=load_table(spark, base_dir, "shop_order_items"),
    )


def store_table_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed load of the four store tables, summarised as one row per column.

    Loading validates every schema; the result lists table, column, declared
    type and whether the declared rules allow nulls, plus the table's row
    count, so a scheduled run can confirm the inputs before reporting on them.
    """
    tables = load_store_tables(spark, base_dir)
    parts = []
    for name, df in (("shop_customers", tables.customers), ("shop_products", tables.products),
                     ("shop_orders", tables.orders), ("shop_order_items", tables.order_items)):
        columns = F.array(*[
            F.struct(F.lit(pos + 1).alias("column_position"),
                     F.lit(field.name).alias("column_name"),
                     F.lit(field.dataType.simpleString()).alias("data_type"),
                     F.lit(field.nullable).alias("nullable"))
            for pos, field in enumerate(TABLES[name].fields)])
        # One count per table (answered from Parquet footers), then one row per column.
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "row_count",
                                    F.inline(columns)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
