"""Market-basket analysis: products bought together.

A basket is the set of distinct non-null product_id on one order's lines.
Frequent product sets are mined with Spark's parallel FP-growth: item counts
first prune every product below the support, then each basket is projected
onto per-item groups and the conditional FP-trees are grown in parallel, one
group per task.  Where only pairs are wanted they are counted directly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_MIN_ORDERS = 20
SET_MIN_SHARE = 0.01


def baskets(order_lines: DataFrame) -> DataFrame:
    """One row per order with at least one product: ``items``, its distinct product ids.

    ``collect_set`` is bounded by the products of a single order.
    """
    return (
        order_lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )


def order_count(order_lines: DataFrame) -> int:
    """Distinct non-null order ids on the lines."""
    return (
        order_lines.where(F.col("order_id").isNotNull())
        .agg(F.countDistinct("order_id").alias("n"))
        .first()["n"]
    )


def frequent_sets(basket_rows: DataFrame, min_orders: int, orders: int) -> DataFrame:
    """Every product set in at least ``min_orders`` of the baskets, with its count.

    ``orders`` is the number of orders the support is measured against
    (baskets without products count in it but contain no set).
    """
    if orders == 0:
        return basket_rows.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
    # FP-growth takes a relative support; step just under min_orders / orders
    # so float rounding cannot drop a set at exactly min_orders, then filter
    # on the exact count.
    support = max((min_orders - 0.5) / orders, 0.0)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(basket_rows)
    return (
        model.freqItemsets.where(F.col("freq") >= min_orders)
        .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("orders"))
    )


def frequent_product_sets(order_lines: DataFrame, share: float = SET_MIN_SHARE) -> DataFrame:
    """Product sets of any size in at least ceil(share x orders) baskets."""
    n = order_count(order_lines)
    min_orders = max(math.ceil(share * n), 1)
    found = frequent_sets(baskets(order_lines), min_orders, n)
    return found.select("items", F.size("items").alias("size"), "orders")


def product_pair_counts(order_lines: DataFrame, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` orders.

    A product on fewer orders can be in no such pair and is dropped first.  Each
    order then has one row per product, which lists that product's pairs only, so
    a very large order is spread over many rows; the pairs are counted before
    they are shuffled.
    """
    bought = (
        order_lines.where(F.col("product_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    common = bought.groupBy("product_id").count().where(F.col("count") >= min_orders)
    items = baskets(bought.join(common.select("product_id"), "product_id", "left_semi"))
    firsts = items.select("items", F.explode("items").alias("product_a"))
    others = F.filter("items", lambda other: other > F.col("product_a"))
    return (
        firsts.select("product_a", F.explode(others).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
