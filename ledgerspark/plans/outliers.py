"""Order lines far outside their product's usual range.

The quartiles are exact.  Equal totals are counted first, and the counts are added up
along each product's totals in sections, so a product on a third of all lines is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ranking import in_sections, running_totals
from ledgerspark.plans.facts import line_totals
from ledgerspark.session import materialize

#: How many times the distance between the quartiles a usual total may lie beyond them.
REACH = 3


def usual_ranges(lines: DataFrame) -> DataFrame:
    """``low`` and ``high`` per ``product_id``, from the quartiles of its ``line_total``.

    A quartile is the total at place ceil(n / 4) or ceil(3n / 4) of the product's n
    totals in rising order.
    """
    counts = lines.groupBy("product_id", "line_total").agg(F.count(F.lit(1)).alias("n"))
    sections = in_sections(counts, ["product_id"], ["line_total"])
    sizes = materialize(sections.groupBy("product_id").agg(F.sum("n").alias("size")), "sizes")
    placed = running_totals(sections, ["product_id"], ["line_total"], {"place": F.col("n")})

    def quartile(quarters: int):
        reached = F.col("place") * 4 >= F.col("size") * quarters
        return F.min(F.when(reached, F.col("line_total")))

    quartiles = placed.join(sizes, "product_id").groupBy("product_id").agg(
        quartile(1).alias("q1"), quartile(3).alias("q3")
    )
    beyond = (F.col("q3") - F.col("q1")) * REACH
    return quartiles.select(
        "product_id",
        (F.col("q1") - beyond).cast("decimal(38,4)").alias("low"),
        (F.col("q3") + beyond).cast("decimal(38,4)").alias("high"),
    )


def suspect_order_lines(order_lines: DataFrame) -> DataFrame:
    """Lines whose total is below ``low`` or above ``high`` of their product.

    Lines without a product or a total are not judged; repeated lines count and are
    returned as often as given.
    """
    lines = line_totals(order_lines).where("product_id is not null and line_total is not null")
    ranges = materialize(usual_ranges(lines), "usual-ranges")
    return (
        lines.join(ranges, "product_id")
        .where("line_total < low or line_total > high")
        .select(*order_lines.columns, "line_total", "low", "high")
    )
