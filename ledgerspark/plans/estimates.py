"""Approximate answers in bounded memory: distinct counts, quantiles, heavy
hitters and sampled totals.

Each estimate is a mergeable summary: map tasks build partial sketches and
only those small summaries cross the shuffle, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import month_start
from ledgerspark.plans.facts import latest_orders, line_totals, with_seller_regions

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of a group


def approx_customers_by_region_month(sales_orders: DataFrame, bridge: DataFrame) -> DataFrame:
    """Estimated distinct customers per seller region and order month.

    HyperLogLog sketches (lgK 14) are built per task and merged; small
    cardinalities are held in the sketch's exact list mode.
    """
    orders = (
        latest_orders(sales_orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "employee_id", month_start("order_date").alias("month"))
    )
    return (
        with_seller_regions(orders, bridge, "inner")
        .groupBy("region_id", "month")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch"))
        .select(
            "region_id",
            "month",
            F.hll_sketch_estimate("_sketch").cast("bigint").alias("customers"),
        )
    )


def _priced_lines_by_category(
    order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    lines = line_totals(order_lines).where(F.col("line_total").isNotNull())
    product_dim = products.select("product_id", "category_id").join(
        F.broadcast(categories.select("category_id")), "category_id"
    )
    return lines.join(product_dim, "product_id")


def line_total_quantiles_by_category(
    order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Exact line count and approximate quartiles and 95th percentile per category.

    Greenwald-Khanna summaries return actual line totals whose rank is within
    1/10000 of the group size of the exact rank.
    """
    lines = _priced_lines_by_category(order_lines, products, categories)
    q = F.percentile_approx("line_total", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return (
        lines.groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "category_id",
            "lines",
            *[F.col("_q")[i].cast("decimal(30,4)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def heavy_hitter_products(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines with a product, and their line count.

    A frequent-items summary (Karp et al.) with support slightly below the
    threshold finds every candidate in memory bounded by 1/support per task;
    the candidates (at most that many) are then counted exactly in a second
    pass with a broadcast filter, so the reported counts are exact.
    """
    lines = order_lines.select("product_id").where(F.col("product_id").isNotNull())
    support = share * 0.9
    candidates = lines.stat.freqItems(["product_id"], support).select(
        F.explode("product_id_freqItems").alias("product_id")
    )
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = (
        lines.join(F.broadcast(candidates), "product_id")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.where(F.col("lines") >= total * share).select("product_id", "lines")


def sampled_revenue_by_category(
    order_lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    fraction: float = 0.01,
    seed: int | None = None,
) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of order lines.

    Each line is kept independently with probability ``fraction`` (Spark's
    per-partition Bernoulli sampler, before any join).  The Horvitz-Thompson
    estimate scales the kept total by 1/fraction; its standard error is
    sqrt((1 - fraction) x sum of squared kept totals) / fraction.
    """
    sampled = order_lines.sample(withReplacement=False, fraction=fraction, seed=seed)
    lines = _priced_lines_by_category(sampled, products, categories)
    scale = 1.0 / fraction
    amount = F.col("line_total").cast("double")
    return lines.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("sample_lines"),
        (F.sum(amount) * scale).alias("revenue_estimate"),
        (F.sqrt(F.sum(amount * amount) * (1.0 - fraction)) * scale).alias("std_error"),
    )
