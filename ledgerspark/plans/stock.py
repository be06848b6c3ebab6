"""Stock given out to the orders that wait for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ranking import in_sections, running_totals
from ledgerspark.plans.facts import latest_orders


def stock_allocation(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """What each unshipped order gets of each product's stock, oldest order first.

    An order wants the sum of its lines' quantities, returns subtracted.  Orders
    without a date come last, and a missing or negative stock is none.  ``ready`` tells
    that nothing of the whole order is short.

    What earlier orders want is a running total, worked out section by section, so a
    product that most orders hold is never in one task.
    """
    waiting = latest_orders(sales_orders).where("shipped_date is null").select("order_id", "order_date")
    stock = products.select(
        "product_id", F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).alias("stock")
    )
    wanted = (
        order_lines.where("product_id is not null")
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").cast("long").alias("wanted"))
        .where("wanted > 0")
        .join(waiting, "order_id")
        .join(stock, "product_id")
        .withColumn("undated", F.col("order_date").isNull())
    )
    order = ["undated", "order_date", "order_id"]
    queue = running_totals(
        in_sections(wanted, ["product_id"], order), ["product_id"], order, {"so_far": F.col("wanted")}
    )
    left = F.greatest(F.col("stock") - (F.col("so_far") - F.col("wanted")), F.lit(0))
    # An order has one row for each product at most.
    whole_order = Window.partitionBy("order_id")
    return (
        queue.withColumn("allocated", F.least("wanted", left).cast("long"))
        .withColumn("short", F.col("wanted") - F.col("allocated"))
        .withColumn("ready", F.max("short").over(whole_order) == 0)
        .select("order_id", "product_id", "order_date", "wanted", "allocated", "short", "ready")
    )
