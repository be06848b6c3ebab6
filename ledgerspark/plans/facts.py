"""Fact tables the reports start from.

Join order is chosen for scale: orders are joined to customers and the seller's
regions while still one row per order, lines are pre-aggregated per order where
a report needs no line detail, and only the fixed reference tables (regions,
territories, employee territories, categories) are broadcast by hint.
Customers and products grow with the data, so their joins are left to Spark's
size check and to adaptive execution, which splits skewed partitions (one
product is on about a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import year_of
from ledgerspark.functions.money import line_total
from ledgerspark.functions.text import full_name
from ledgerspark.operators.versions import latest_version

LINE_TOTAL_TYPE = "decimal(30,4)"


def latest_orders(sales_orders: DataFrame) -> DataFrame:
    """Current orders: each order_id's row with the largest updated_at."""
    return latest_version(sales_orders, "order_id", "updated_at")


def employee_region_bridge(
    employee_territories: DataFrame, territories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Distinct (employee_id, region_id, region_name) through territories.

    Inner joins: a territory or region that does not exist gives nothing, and
    a pair listed twice counts once.  All three inputs are fixed-size
    reference tables, so the result is small at any scale and safe to
    broadcast.
    """
    return (
        employee_territories.select("employee_id", "territory_id")
        .join(F.broadcast(territories.select("territory_id", "region_id")), "territory_id")
        .join(F.broadcast(regions.select("region_id", "region_name")), "region_id")
        .select("employee_id", "region_id", "region_name")
        .distinct()
    )


def with_seller_regions(orders: DataFrame, bridge: DataFrame, how: str = "left") -> DataFrame:
    """Fan each order out to every distinct region of its employee.

    The bridge is bounded by the fixed territory tables, so it is broadcast and
    the orders are not shuffled.
    """
    return orders.join(F.broadcast(bridge), "employee_id", how)


def line_totals(order_lines: DataFrame) -> DataFrame:
    """Order lines with ``line_total`` = unit_price x quantity (decimal(30,4))."""
    return order_lines.withColumn("line_total", line_total().cast(LINE_TOTAL_TYPE))


def per_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per order_id present in the lines: line count, units and total.

    ``order_total`` is null when every line total of the order is null, so
    later sums can still tell "no value" apart.  A partial aggregate: each map
    task sums its own lines before the shuffle on order_id.
    """
    return line_totals(order_lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("order_total"),
    )


def regional_sales_fact(
    sales_orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    bridge: DataFrame,
) -> DataFrame:
    """Order lines with customer, product, year, line total and seller region.

    Every current order appears: with each of its lines (repeats count) or,
    without lines, once with null line columns; and once per distinct region
    of its employee, or once with null region.  ``order_customer_id`` is the
    order's customer key, ``customer_id``/``product_id`` the matched
    dimension keys (null when unknown).
    """
    orders = (
        latest_orders(sales_orders)
        .select(
            "order_id",
            F.col("customer_id").alias("order_customer_id"),
            "employee_id",
            year_of("order_date").alias("order_year"),
        )
    )
    customer_dim = customers.select(
        F.col("customer_id").alias("_cust_key"), "customer_id", "company_name"
    )
    orders = orders.join(
        customer_dim, orders.order_customer_id == customer_dim._cust_key, "left"
    ).drop("_cust_key")
    orders = with_seller_regions(orders, bridge)
    lines = line_totals(order_lines).select(
        "order_id", F.col("product_id").alias("line_product_id"), "unit_price", "quantity", "line_total"
    )
    product_dim = products.select("product_id", "product_name")
    fact = orders.join(lines, "order_id", "left")
    fact = fact.join(product_dim, fact.line_product_id == product_dim.product_id, "left")
    return fact.select(
        "order_id",
        "order_customer_id",
        "customer_id",
        "company_name",
        "order_year",
        "product_id",
        "product_name",
        "unit_price",
        "quantity",
        "line_total",
        "region_id",
        "region_name",
    )


def category_sales_fact(
    sales_orders: DataFrame,
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Order lines whose order, customer, product and category all exist.

    Inner joins throughout; repeated lines count.  ``order_year`` is null for
    an order without a date.  Orders are joined to customers while still one
    row per order; categories are a fixed reference table and are broadcast.
    """
    orders = latest_orders(sales_orders).select(
        "order_id", "customer_id", year_of("order_date").alias("order_year")
    )
    orders = orders.join(customers.select("customer_id", "company_name"), "customer_id")
    product_dim = products.select("product_id", "product_name", "category_id").join(
        F.broadcast(categories.select("category_id", "category_name")), "category_id"
    )
    lines = line_totals(order_lines).select(
        "order_id", "product_id", "unit_price", "quantity", "line_total"
    )
    fact = lines.join(orders, "order_id").join(product_dim, "product_id")
    return fact.select(
        "order_id",
        "customer_id",
        "company_name",
        "order_year",
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "unit_price",
        "quantity",
        "line_total",
    )


def royalty_sales_fact(
    title_sales: DataFrame,
    titles: DataFrame,
    title_authors: DataFrame,
    authors: DataFrame,
) -> DataFrame:
    """One row per title sale and author share; sales without title or author kept.

    Left joins: sale -> title -> the title's shares -> author.  A missing share
    counts 100.  ``title_id`` and ``au_id`` are the matched keys of titles and
    authors, null when unmatched.  ``author`` is first name, a space, last name, null when either
    part or the author is missing.  Row count is the sum over sales of
    max(1, matching shares).
    """
    sales = title_sales.select(F.col("title_id").alias("sale_title_id"), "qty")
    title_dim = titles.select("title_id", "title", "price")
    shares = title_authors.select(
        F.col("title_id").alias("share_title_id"), F.col("au_id").alias("share_au_id"), "royaltyper"
    )
    author_dim = authors.select("au_id", "au_fname", "au_lname")
    fact = sales.join(title_dim, sales.sale_title_id == title_dim.title_id, "left")
    fact = fact.join(shares, fact.title_id == shares.share_title_id, "left")
    fact = fact.join(author_dim, fact.share_au_id == author_dim.au_id, "left")
    return fact.select(
        "au_id",
        full_name("au_fname", "au_lname").alias("author"),
        "title_id",
        "title",
        "price",
        F.coalesce(F.col("royaltyper"), F.lit(100)).alias("royaltyper"),
        "qty",
    )
