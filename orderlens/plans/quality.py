"""Data-quality audits of the store tables against their declared rules.

The store declares keys, not-null columns, text lengths, a status domain and
foreign keys, but the exported tables are not forced to obey them.  These
jobs count and list the violations.  The row-level rules of a table are
conditional counts in one aggregation.  For a foreign key, rows are counted per
referenced id before the join, so an id that very many rows share is a single row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import ORDER_STATUSES
from orderlens.sources import load_table

# Declared maximum text lengths, in characters.
EMAIL_MAX = 255
NAME_MAX = 255
COUNTRY_MAX = 100
CATEGORY_MAX = 100


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _rules(stats: DataFrame) -> DataFrame:
    """Turn a one-row frame of rule counts into (rule, violations) rows."""
    return stats.unpivot([], stats.columns, "rule", "violations") \
        .select("rule", F.col("violations").cast("long"))


def _unknown(rows: DataFrame, fk: str, keys: DataFrame, rule: str) -> DataFrame:
    """One row with the number of ``rows`` whose ``fk`` is no ``id`` of ``keys``."""
    per_key = rows.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(keys.select(F.col("id").alias(fk)), fk, "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias(rule)))


def normalise_text(c: str | Column) -> Column:
    """Lower case with surrounding Unicode white space removed.

    Letters are mapped one by one: a capital sigma never becomes the final form, and a
    dotted capital I becomes a plain i.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.translate(F.regexp_replace(col, r"(?U)^\s+|\s+\z", ""), "\u03a3\u0130", "\u03c3i"))


def audit_constraints(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      order_items: DataFrame) -> DataFrame:
    """One row per declared rule with its violation count (0 when clean)."""
    cust = customers.agg(
        _count_if(F.col("email").isNull()).alias("customers_email_null"),
        _count_if(F.col("name").isNull()).alias("customers_name_null"),
        _count_if(F.char_length("email") > EMAIL_MAX).alias("customers_email_too_long"),
        _count_if(F.char_length("name") > NAME_MAX).alias("customers_name_too_long"),
        _count_if(F.char_length("country") > COUNTRY_MAX).alias("customers_country_too_long"),
    )
    dup = (customers.filter(F.col("email").isNotNull()).groupBy("email")
           .agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                .alias("customers_email_duplicate")))
    prod = products.agg(
        _count_if(F.col("name").isNull()).alias("products_name_null"),
        _count_if(F.col("price").isNull()).alias("products_price_null"),
        _count_if(F.char_length("category") > CATEGORY_MAX).alias("products_category_too_long"),
        _count_if(F.col("stock_quantity") < 0).alias("products_stock_negative"),
    )
    ords = orders.agg(
        _count_if(F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES))
        .alias("orders_status_invalid"),
        _count_if(F.col("status").isNull()).alias("orders_status_null"),
    )
    items = order_items.agg(
        _count_if(F.col("order_id").isNull()).alias("items_order_null"),
        _count_if(F.col("product_id").isNull()).alias("items_product_null"),
        _count_if(F.col("quantity") <= 0).alias("items_quantity_not_positive"),
    )
    unknown = [_unknown(orders, "customer_id", customers, "orders_customer_unknown"),
               _unknown(order_items, "order_id", orders, "items_order_unknown"),
               _unknown(order_items, "product_id", products, "items_product_unknown")]
    parts = [cust, dup, prod, ords, items, *unknown]
    out = _rules(parts[0])
    for part in parts[1:]:
        out = out.unionByName(_rules(part))
    return out


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Groups of accounts whose emails match ignoring case and surrounding white space."""
    return (customers.filter(F.col("email").isNotNull())
            .withColumn("normalized_email", normalise_text("email"))
            .groupBy("normalized_email")
            .agg(F.count(F.lit(1)).alias("account_count"),
                 F.array_sort(F.collect_list("id")).alias("customer_ids"),
                 F.count_distinct("email").alias("distinct_spellings"))
            .filter(F.col("account_count") >= 2))


def orphan_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (line, reason): its order or product is missing (null) or unknown."""
    order_ids = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order_known"))
    product_ids = products.select(F.col("id").alias("product_id"),
                                  F.lit(True).alias("_product_known"))
    lines = (order_items.select("id", "order_id", "product_id")
             .join(order_ids, "order_id", "left")
             .join(product_ids, "product_id", "left"))
    reasons = F.array(
        F.when(F.col("order_id").isNull(), F.lit("missing_order")),
        F.when(F.col("order_id").isNotNull() & F.col("_order_known").isNull(),
               F.lit("unknown_order")),
        F.when(F.col("product_id").isNull(), F.lit("missing_product")),
        F.when(F.col("product_id").isNotNull() & F.col("_product_known").isNull(),
               F.lit("unknown_product")),
    )
    return (lines.select("id", "order_id", "product_id",
                         F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
            .select("id", "reason", "order_id", "product_id"))


def orders_without_account(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with no customer ('guest') or an unknown one ('unknown_customer')."""
    guests = orders.filter(F.col("customer_id").isNull()).withColumn("reason", F.lit("guest"))
    unknown = (orders.filter(F.col("customer_id").isNotNull())
               .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")
               .withColumn("reason", F.lit("unknown_customer")))
    cols = ["id", "customer_id", "order_date", "status", "total_amount", "reason"]
    return guests.select(*cols).unionByName(unknown.select(*cols))


def status_domain_counts(orders: DataFrame) -> DataFrame:
    """Each stored status value (null included) with its order count and domain membership."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("in_domain",
                        F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))))


def category_spelling_variants(products: DataFrame) -> DataFrame:
    """Categories stored under several spellings that differ only in case or surrounding spaces."""
    return (products.filter(F.col("category").isNotNull())
            .withColumn("normalized_category", normalise_text("category"))
            .groupBy("normalized_category")
            .agg(F.array_sort(F.collect_set("category")).alias("spellings"),
                 F.count(F.lit(1)).alias("products"))
            .filter(F.size("spellings") >= 2))


# Entry points over a store folder.

def audit_constraints_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return audit_constraints(*(load_table(spark, store_dir, n) for n in
                               ("shop_customers", "shop_products", "shop_orders",
                                "shop_order_items")))


def duplicate_emails_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return duplicate_emails(load_table(spark, store_dir, "shop_customers"))


def orphan_order_items_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return orphan_order_items(load_table(spark, store_dir, "shop_order_items"),
                              load_table(spark, store_dir, "shop_orders"),
                              load_table(spark, store_dir, "shop_products"))


def orders_without_account_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return orders_without_account(load_table(spark, store_dir, "shop_orders"),
                                  load_table(spark, store_dir, "shop_customers"))


def status_domain_counts_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return status_domain_counts(load_table(spark, store_dir, "shop_orders"))


def category_spelling_variants_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return category_spelling_variants(load_table(spark, store_dir, "shop_products"))
