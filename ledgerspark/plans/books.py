"""Book-sales analytics: units and revenue by author, publisher, store and
payment term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import year_of
from ledgerspark.functions.money import sum_or_zero
from ledgerspark.functions.text import fold_key
from ledgerspark.operators.selection import top_n_with_ties

REVENUE_TYPE = "decimal(38,4)"


def _dated_sales(title_sales: DataFrame, titles: DataFrame) -> DataFrame:
    """Sales with a date, inner-joined to their title, with the sale's revenue."""
    return (
        title_sales.where(F.col("ord_date").isNotNull())
        .select("title_id", "qty", year_of("ord_date").alias("sale_year"))
        .join(titles.select("title_id", "price", "pub_id", "type"), "title_id")
        .withColumn("revenue", F.col("qty") * F.col("price"))
    )


def author_sales_by_year(
    title_sales: DataFrame, titles: DataFrame, title_authors: DataFrame, authors: DataFrame
) -> DataFrame:
    """Units and revenue of each author's titles per sales year.

    Co-authored titles count in full for every author.  Sales are first
    reduced per title and year, so the hot title is summed on the map side
    before it fans out to its authors.
    """
    per_title = _dated_sales(title_sales, titles).groupBy("title_id", "sale_year").agg(
        F.sum("qty").alias("units"), F.sum("revenue").alias("revenue")
    )
    per_author = (
        per_title.join(title_authors.select("title_id", "au_id"), "title_id")
        .groupBy("au_id", "sale_year")
        .agg(
            sum_or_zero("units", "bigint").alias("units"),
            sum_or_zero("revenue", REVENUE_TYPE).alias("revenue"),
        )
    )
    names = authors.select("au_id", "au_fname", "au_lname")
    return per_author.join(names, "au_id", "left").select(
        "au_id", "au_fname", "au_lname", "sale_year", "units", "revenue"
    )


def publisher_sales_by_year(title_sales: DataFrame, titles: DataFrame) -> DataFrame:
    """Units and revenue per publisher, title type and sales year; null publisher
    or type form their own groups."""
    return (
        _dated_sales(title_sales, titles)
        .groupBy("pub_id", "type", "sale_year")
        .agg(
            sum_or_zero("qty", "bigint").alias("units"),
            sum_or_zero("revenue", REVENUE_TYPE).alias("revenue"),
        )
    )


def store_top_titles(title_sales: DataFrame, titles: DataFrame, n: int = 3) -> DataFrame:
    """The n titles selling most units in each store, ties at the cut kept."""
    units = (
        title_sales.where(
            F.col("stor_id").isNotNull() & F.col("title_id").isNotNull() & F.col("qty").isNotNull()
        )
        .groupBy("stor_id", "title_id")
        .agg(F.sum("qty").cast("bigint").alias("units"))
    )
    top = top_n_with_ties(units, ["stor_id"], [F.col("units").desc()], n)
    return top.join(titles.select("title_id", "title"), "title_id", "left").select(
        "stor_id", "title_id", "title", "units", "rank"
    )


def payterms_summary(title_sales: DataFrame) -> DataFrame:
    """Sales count and units per payment term, spelling variants merged
    (trimmed, inner white space collapsed, lower case)."""
    return title_sales.groupBy(fold_key("payterms").alias("payterms_key")).agg(
        F.count(F.lit(1)).alias("sales"),
        sum_or_zero("qty", "bigint").alias("units"),
    )
