"""Products bought together, counted over the baskets of completed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import is_completed
from orderlens.operators import deal_out, top_per_group
from orderlens.schema import COMPLETED
from orderlens.session import checkpoint_dir
from orderlens.sources import load_table

COMPANIONS = 5
PART_PRODUCTS = 500  # products of one basket that a task pairs with all others of it
SHARES = 8  # tasks that count the companions of one product


def baskets(order_items: DataFrame, orders: DataFrame, products: DataFrame, completed_status: str = COMPLETED) -> DataFrame:
    """``order_id`` and ``product_id``, once for each product that a completed order holds."""
    n_lines = order_items.count()
    lines = (order_items.where(F.col("quantity") > 0).select("order_id", "product_id")
             .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    completed = orders.where(is_completed("status", completed_status)).select(F.col("id").alias("order_id"))
    return (deal_out(lines, n_lines, "order_id").join(deal_out(completed, n_lines, "order_id"), "order_id")
            .select("order_id", "product_id").distinct())


def whole_baskets(held: DataFrame) -> DataFrame:
    """``order_id`` and its products as ``basket``, stored, from a row per order and product."""
    checkpoint_dir(held.sparkSession)
    return held.groupBy("order_id").agg(F.collect_list("product_id").alias("basket")).checkpoint()


def companion_counts(whole: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``orders_together`` for each two products of some basket, both ways round.

    Rows with the same ``a`` and ``share`` lie in one task; a product's companions are dealt over ``SHARES`` of these.

    A basket's pairs grow with the square of its size, so a large one is cut into parts: each part's
    products meet all others of the basket in a task of their own.
    """
    size = F.size("basket").cast("long")
    n_pairs, n_large = whole.agg(F.sum(size * size), F.sum(F.when(size > PART_PRODUCTS, size * size))).first()
    starts = F.sequence(F.lit(1), F.size("basket"), F.lit(PART_PRODUCTS))
    large = deal_out(whole.where(size > PART_PRODUCTS).select("order_id", "basket", F.explode(starts).alias("start")),
                     n_large or 0, "order_id", "start")
    parts = (whole.where(size <= PART_PRODUCTS).select("basket", F.col("basket").alias("part"))
             .union(large.select("basket", F.slice("basket", F.col("start"), PART_PRODUCTS))))
    pairs = (parts.select("basket", F.explode("part").alias("a")).select("a", F.explode("basket").alias("b"))
             .where(F.col("a") != F.col("b")).withColumn("share", F.pmod(F.hash("b"), F.lit(SHARES))))
    return deal_out(pairs, n_pairs or 0, "a", "share").groupBy("a", "share", "b").agg(F.count("*").alias("orders_together"))


def pair_counts(held: DataFrame) -> DataFrame:
    """``a`` < ``b`` and ``orders_together`` for each pair of products that some basket holds."""
    return companion_counts(whole_baskets(held)).where(F.col("a") < F.col("b")).drop("share")


def frequently_bought_together(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                               companions: int = COMPANIONS, completed_status: str = COMPLETED) -> DataFrame:
    """Per product, the ``companions`` products most often bought in the same order, with their lift.

    Lift compares how often two products meet with how often they would by chance; equally frequent
    companions go by id.
    """
    whole = whole_baskets(baskets(order_items, orders, products, completed_status))
    n_baskets = whole.count()
    holding = whole.select(F.explode("basket").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = companion_counts(whole).withColumnsRenamed({"a": "product_id", "b": "companion_id"})
    order = [F.col("orders_together").desc(), F.col("companion_id").asc()]
    leading = top_per_group(pairs, ["product_id", "share"], order, companions).drop("rank")
    best = top_per_group(deal_out(leading, products.count() * SHARES * companions, "product_id"), ["product_id"], order, companions)
    by_chance = F.col("n").cast("double") * F.col("companion_n")
    return (best.join(holding, "product_id")
            .join(holding.select(F.col("product_id").alias("companion_id"), F.col("n").alias("companion_n")), "companion_id")
            .select("product_id", "companion_id", F.col("rank").cast("int"), "orders_together",
                    (F.col("orders_together").cast("double") * n_baskets / by_chance).alias("lift")))


def frequently_bought_together_report(spark: SparkSession, store_dir: str) -> DataFrame:
    return frequently_bought_together(*[load_table(spark, store_dir, name) for name in (
        "shop_order_items", "shop_orders", "shop_products")])
