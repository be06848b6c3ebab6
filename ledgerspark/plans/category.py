"""Category extremes: each category's top single-line product per year, and
its largest and smallest buyers.

The report ranks single order lines, not summed sales, and labels every buyer
row with one product (the lowest product_id among tied top products), so
after a tie a buyer may appear beside a product it did not buy.  Both rules
are kept on purpose: they define the published report.

Category x year groups are bounded by the fixed category table and the
calendar, so their maxima, minima and labels are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import render_amount
from ledgerspark.functions.text import text_or_none
from ledgerspark.operators.aggregates import ordered_string_agg
from ledgerspark.operators.pivots import pivot_cells
from ledgerspark.operators.selection import group_leaders, trailing_years
from ledgerspark.plans.facts import line_totals

YEAR_SLOTS = 3


def product_line_range(category_fact: DataFrame) -> DataFrame:
    """Per category, year and product: the largest and smallest line total.

    The one full pass over the fact for the extremes report: a partial
    aggregate, so the hot product's lines are reduced inside each map task.
    Rows without a year or line total drop.  Names are part of the first grouping, as
    Spark would sort all lines to find the largest text of each group.
    """
    keys = ["category_id", "order_year", "product_id"]
    return (
        category_fact.where(F.col("order_year").isNotNull() & F.col("line_total").isNotNull())
        .groupBy(*keys, "category_name", "product_name")
        .agg(F.max("line_total").alias("hi"), F.min("line_total").alias("lo"))
        .groupBy(*keys)
        .agg(
            F.max("category_name").alias("category_name"),
            F.max("product_name").alias("product_name"),
            F.max("hi").alias("hi"),
            F.min("lo").alias("lo"),
        )
    )


def top_line_products(line_range: DataFrame) -> DataFrame:
    """Products holding the largest single line total per category and year."""
    leaders = group_leaders(
        line_range, ["category_id", "order_year"], "hi", bounded_groups=True
    )
    return leaders.select(
        "category_id",
        "category_name",
        "order_year",
        "product_id",
        "product_name",
        F.col("hi").alias("top_total"),
        "lo",
    )


def top_product_buyers(category_fact: DataFrame, top_products: DataFrame) -> DataFrame:
    """Distinct buyers and line totals of the top products in their top year."""
    keys = top_products.select("category_id", "order_year", "product_id")
    return (
        category_fact.join(keys, ["category_id", "order_year", "product_id"], "left_semi")
        .select(
            "category_id",
            "category_name",
            "order_year",
            "product_id",
            "product_name",
            "company_name",
            "line_total",
        )
        .distinct()
    )


def lines_at_ends(order_lines: DataFrame, top_products: DataFrame) -> DataFrame:
    """Order lines of the top products with a total at one of the product's ends.

    The pooled ends of a category and year are ends of the products that reach them, so
    all rows of ``extreme_buyer_rows`` come from these lines.  ``top_products`` should be
    a stored table, so that Spark knows that it is small.
    """
    ends = top_products.select("product_id", F.explode(F.array("top_total", "lo")).alias("line_total"))
    return line_totals(order_lines).join(ends, ["product_id", "line_total"], "left_semi")


def extreme_buyer_rows(category_fact: DataFrame, top_products: DataFrame) -> DataFrame:
    """Distinct (category, year, company, total) at the smallest or largest line
    total of the pooled top products, with the group's label and end flags.

    The pooled ends and the label come from the (small) top-product table;
    the second pass over the fact is a join with those few keys, which
    Spark broadcasts when its size check (static or adaptive) allows.
    """
    ends = top_products.groupBy("category_id", "order_year").agg(
        F.min("lo").alias("_lo"),
        F.max("top_total").alias("_hi"),
        F.min("product_id").alias("label_product_id"),
        F.min_by("product_name", "product_id").alias("label_product_name"),
    )
    keys = top_products.select("category_id", "order_year", "product_id").join(
        F.broadcast(ends), ["category_id", "order_year"]
    )
    return (
        category_fact.where(F.col("line_total").isNotNull())
        .join(keys, ["category_id", "order_year", "product_id"])
        .where((F.col("line_total") == F.col("_lo")) | (F.col("line_total") == F.col("_hi")))
        .select(
            "category_id",
            "category_name",
            "order_year",
            "label_product_id",
            "label_product_name",
            "company_name",
            F.col("line_total").alias("total"),
            (F.col("line_total") == F.col("_hi")).alias("is_max"),
            (F.col("line_total") == F.col("_lo")).alias("is_min"),
        )
        .distinct()
    )


def extreme_buyers(extremes: DataFrame) -> DataFrame:
    return extremes.select(
        "category_name",
        "order_year",
        "label_product_id",
        "label_product_name",
        "company_name",
        "total",
    )


def category_extremes_by_year(extremes: DataFrame) -> DataFrame:
    return extremes.select(
        "category_name",
        "order_year",
        "label_product_name",
        "company_name",
        "total",
        "is_max",
        "is_min",
    )


def buyer_summary(extremes: DataFrame) -> DataFrame:
    """One text per category and year: 'product company-total' entries joined
    with ', ', largest total first, then company name.  Null names print
    'None'; totals print as plain decimals ('50.0', '25.5')."""
    entry = F.concat(
        text_or_none("label_product_name"),
        F.lit(" "),
        text_or_none("company_name"),
        F.lit("-"),
        render_amount(F.col("total")),
    )
    return (
        extremes.withColumn("_entry", entry)
        .groupBy("category_name", "order_year")
        .agg(
            ordered_string_agg(
                "_entry", ["total DESC", "company_name ASC NULLS LAST", "_entry"]
            ).alias("summary")
        )
    )


def category_extremes_matrix(extremes: DataFrame, years: int = YEAR_SLOTS) -> DataFrame:
    """Category x latest-years matrix of buyer summaries.

    ``year_1`` is the latest year with any extreme row, ``year_2`` and
    ``year_3`` the calendar years before it, '' where a category has nothing.
    One row per category with a row in those years.
    """
    recent = trailing_years(extremes, "order_year", years)
    summary = buyer_summary(recent)
    latest = summary.agg(F.max("order_year")).scalar()
    slotted = summary.withColumn("_slot", (latest - F.col("order_year")).cast("int"))
    names = [f"year_{i + 1}" for i in range(years)]
    wide = pivot_cells(
        slotted, "category_name", "_slot", "summary", list(range(years)), fill="", names=names
    )
    return wide.orderBy("category_name")


def year_headers(extremes: DataFrame, template: str, years: int = YEAR_SLOTS) -> list[str]:
    """Column titles naming the actual years, e.g. ``'AÑO{slot} ({year})'``.

    Costs one scalar aggregate; used only when a report is written in a layout
    that names its year columns.
    """
    latest = extremes.agg(F.max("order_year")).first()[0]
    if latest is None:
        return [f"year_{i + 1}" for i in range(years)]
    return [template.format(slot=i + 1, year=latest - i) for i in range(years)]
