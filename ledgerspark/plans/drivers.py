"""Why a category's revenue changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import year_of
from ledgerspark.functions.money import scaled_amount, sum_or_zero
from ledgerspark.plans.facts import latest_orders, line_totals

PARTS = ["price_effect", "volume_effect", "new_products", "lost_products"]


def revenue_change_drivers(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Each category's change in revenue, split into prices, volume, and products won and lost.

    A product sold in both years would have brought its old revenue times the growth in
    units at unchanged prices: up to there the change is volume, the rest is price.  The
    change of a product without units in one of the years counts as won or lost as a
    whole.  The four parts add up to the change exactly.  A category has a row for each
    year in which it sold something, if it did in the year before too.

    Lines are summed per product and year first; each sum then stands beside the year
    before it by a second grouping, with no join of years.
    """
    orders = latest_orders(sales_orders).select("order_id", year_of("order_date").alias("order_year"))
    sold = (
        line_totals(order_lines)
        .where("line_total is not null")
        .join(orders.where("order_year is not null"), "order_id")
        .groupBy("product_id", "order_year")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
    )
    # Each year's sums count as new in their own year and as old in the next.
    sides = F.array(
        F.struct(F.col("order_year").alias("year"), F.lit(True).alias("new")),
        F.struct((F.col("order_year") + 1).alias("year"), F.lit(False).alias("new")),
    )
    dated = sold.select("product_id", "revenue", "units", F.inline(sides))

    def side(value: str, new: bool) -> Column:
        return F.when(F.col("new") == new, F.col(value))

    pairs = (
        dated.groupBy("product_id", "year")
        .agg(
            sum_or_zero(side("revenue", True)).alias("revenue"),
            sum_or_zero(side("revenue", False)).alias("old_revenue"),
            F.coalesce(F.sum(side("units", True)), F.lit(0)).alias("units"),
            F.coalesce(F.sum(side("units", False)), F.lit(0)).alias("old_units"),
            F.max("new").alias("has_new"),
            F.min("new").alias("only_new"),
        )
        .join(products.select("product_id", "category_id"), "product_id")
    )
    change = F.col("revenue") - F.col("old_revenue")
    kept, won = "units > 0 and old_units > 0", "units > 0 and old_units <= 0"
    at_old_prices = scaled_amount(F.col("old_revenue"), F.col("units"), F.col("old_units"))
    split = pairs.withColumn("change", change).withColumn("volume", F.when(F.expr(kept), at_old_prices))
    parts = {
        "price_effect": F.when(F.expr(kept), F.col("revenue") - F.col("volume")),
        "volume_effect": F.when(F.expr(kept), F.col("volume") - F.col("old_revenue")),
        "new_products": F.when(F.expr(won), F.col("change")),
        "lost_products": F.when(F.expr("units <= 0"), F.col("change")),
    }
    return (
        split.groupBy("category_id", F.col("year").alias("order_year"))
        .agg(
            sum_or_zero("change").alias("change"),
            *[sum_or_zero(parts[name]).alias(name) for name in PARTS],
            F.max("has_new").alias("has_new"),
            F.min("only_new").alias("only_new"),
        )
        .where("has_new and not only_new")
        .join(F.broadcast(categories.select("category_id", "category_name")), "category_id")
        .select("category_id", "category_name", "order_year", "change", *PARTS)
    )
