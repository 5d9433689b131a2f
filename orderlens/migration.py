"""Migration to the recommended schema: one account per email, a closed set of statuses,
orders partitioned by month.

Nothing is lost: each merged account is listed with the one it went to, and an order that breaks
a rule is set aside unchanged, with the reason.  Migrating the result again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.quality import normalise_text
from orderlens.schema import ORDER_STATUSES, ORDERS
from orderlens.session import fresh_dir
from orderlens.sinks.layout import read_orders_by_month, write_orders_by_month
from orderlens.sources import load_table

UNKNOWN_STATUS, UNKNOWN_CUSTOMER = "unknown status", "unknown customer"


def merged_accounts(customers: DataFrame) -> DataFrame:
    """``id`` of each account and ``kept_id``, the smallest id that has the same email.

    Emails are compared without surrounding white space and case.  Accounts without an email stay apart.
    """
    keyed = customers.select("id", F.nullif(normalise_text("email"), F.lit("")).alias("email"))
    # A row per email, so an email that very many accounts share is one row on this side.
    firsts = keyed.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("id").alias("kept_id"))
    return (keyed.join(firsts, "email", "left").groupBy("id")
            .agg(F.min(F.coalesce("kept_id", "id")).alias("kept_id")))


def migrated_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """The accounts that are kept, with their email in its normal form."""
    kept = accounts.where(F.col("id") == F.col("kept_id")).select("id")
    return customers.join(kept, "id", "left_semi").withColumn("email", normalise_text("email"))


def judged_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """The orders with ``new_customer_id``, ``new_status`` and the ``reason`` to set them aside, if any."""
    # Merged, never broadcast by guess: accounts grow with the store, and adaptive execution splits a busy customer.
    known = accounts.select(F.col("id").alias("customer_id"), F.col("kept_id").alias("new_customer_id"))
    status = normalise_text("status")
    return (orders.join(known, "customer_id", "left").withColumn("new_status", status)
            .withColumn("reason", F.when(~status.isin(*ORDER_STATUSES), UNKNOWN_STATUS)
                        .when(F.col("customer_id").isNotNull() & F.col("new_customer_id").isNull(), UNKNOWN_CUSTOMER)))


def migrate_store(spark: SparkSession, customers: DataFrame, orders: DataFrame, base: str) -> None:
    """Write ``customers``, ``merged_accounts``, ``orders`` (by month) and ``quarantine`` under ``base``."""
    merged_accounts(customers).write.parquet(f"{base}/accounts")
    accounts = spark.read.parquet(f"{base}/accounts")
    migrated_customers(customers, accounts).write.parquet(f"{base}/customers")
    accounts.where(F.col("id") != F.col("kept_id")).write.parquet(f"{base}/merged_accounts")
    judged = judged_orders(orders, accounts)
    write_orders_by_month(judged.where(F.col("reason").isNull()).select(
        "id", F.col("new_customer_id").alias("customer_id"), "order_date", F.col("new_status").alias("status"), "total_amount"),
        f"{base}/orders")
    judged.where(F.col("reason").isNotNull()).select(*ORDERS.fieldNames(), "reason").write.parquet(f"{base}/quarantine")


def migrate_store_schema_job(spark: SparkSession, store_dir: str, base: str | None = None) -> DataFrame:
    """Migrate a store folder and return the orders of the new schema."""
    base = base or fresh_dir(spark, "migrated")
    migrate_store(spark, load_table(spark, store_dir, "shop_customers"), load_table(spark, store_dir, "shop_orders"), base)
    return read_orders_by_month(spark, f"{base}/orders")
