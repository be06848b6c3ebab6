"""Order analytics over the current version of each order.

Every query here starts from ``latest_orders`` (one row per order_id, newest
updated_at) and exact decimal line totals.  Lines are aggregated per order
before they meet the orders wherever the report needs no line detail, which
turns the largest join of the model into a join of two tables keyed and
partitioned by order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import month_start, year_of
from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.joins import join_null_safe
from ledgerspark.operators.selection import top_n_with_ties
from ledgerspark.operators.versions import version_history
from ledgerspark.plans.facts import latest_orders, line_totals, per_order_lines, with_seller_regions

SPEND_TYPE = "decimal(38,4)"
PIVOT_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)


def orders_with_totals(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Current orders with line count, units, and the exact total of their lines
    (0 for an order without lines or whose line totals are all null)."""
    per_order = per_order_lines(order_lines)
    return (
        latest_orders(sales_orders)
        .join(per_order, "order_id", "left")
        .withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"))
        .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("bigint"))
        .withColumn("order_total", F.coalesce(F.col("order_total"), F.lit(0)).cast(SPEND_TYPE))
    )


def order_totals(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per current order: line count, units, gross and discounted totals.

    net sums line_total x (1 - discount), each line rounded half up to four
    decimals.  The float discount is read through its shortest decimal text
    (0.05, not 0.0500000007), so the arithmetic stays exact.
    """
    discount = F.col("discount").cast("string").cast("decimal(12,8)")
    lines = line_totals(order_lines).withColumn(
        "net_line", F.round(F.col("line_total") * (F.lit(1) - discount), 4)
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("gross"),
        F.sum("net_line").alias("net"),
    )
    return (
        latest_orders(sales_orders)
        .select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.col("gross"), F.lit(0)).cast(SPEND_TYPE).alias("gross"),
            F.coalesce(F.col("net"), F.lit(0)).cast(SPEND_TYPE).alias("net"),
        )
    )


def _lines_with_category(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Lines inner-joined to their current order, product and category."""
    orders = latest_orders(sales_orders).select(
        "order_id", "customer_id", year_of("order_date").alias("order_year")
    )
    product_dim = products.select("product_id", "product_name", "category_id").join(
        F.broadcast(categories.select("category_id", "category_name")), "category_id"
    )
    lines = line_totals(order_lines).select("order_id", "product_id", "quantity", "line_total")
    return lines.join(orders, "order_id").join(product_dim, "product_id")


def revenue_by_category_year(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Revenue, units and line count per category and order year."""
    lines = _lines_with_category(sales_orders, order_lines, products, categories)
    return (
        lines.where(F.col("order_year").isNotNull())
        .groupBy("category_id", "category_name", "order_year")
        .agg(
            sum_or_zero("line_total", SPEND_TYPE).alias("revenue"),
            sum_or_zero("quantity", "bigint").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def category_revenue_yoy(revenue: DataFrame) -> DataFrame:
    """Revenue against the same category's previous calendar year.

    The yearly table is small (categories x years), so a per-category window
    is cheap; ``lag`` counts only when it is exactly the year before.
    """
    w = Window.partitionBy("category_id").orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(w))
    out = revenue.select("category_id", "order_year", "revenue").withColumn("prev_revenue", prev)
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")).cast("double")
        / F.col("prev_revenue").cast("double"),
    )
    return out.withColumn("growth", growth)


def category_revenue_pivot(revenue: DataFrame, years=PIVOT_YEARS) -> DataFrame:
    """Category-name x year matrix of revenue, 0 where a year has none."""
    wide = revenue.groupBy("category_name").pivot("order_year", list(years)).agg(F.first("revenue"))
    return wide.select(
        "category_name",
        *[F.coalesce(F.col(str(y)), F.lit(0)).cast(SPEND_TYPE).alias(f"y{y}") for y in years],
    )


def top_products_per_category_year(
    sales_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    n: int = 5,
) -> DataFrame:
    """The n highest-revenue products per category and year, ties at the cut kept."""
    lines = _lines_with_category(sales_orders, order_lines, products, categories)
    revenue = (
        lines.where(F.col("order_year").isNotNull())
        .groupBy("category_id", "order_year", "product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            sum_or_zero("line_total", SPEND_TYPE).alias("revenue"),
        )
    )
    ranked = top_n_with_ties(
        revenue, ["category_id", "order_year"], [F.col("revenue").desc()], n
    )
    return ranked.select(
        "category_id", "order_year", "product_id", "product_name", "revenue", "rank"
    )


def customer_category_spend(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Spend and order count per customer and category, with the category's share
    of the customer's spend (null when that spend is 0).

    An order counts on its first line in a category.  With the lines sorted by order
    and category for the join anyway, that needs no table of all pairs in memory, as
    a distinct count would.
    """
    orders = latest_orders(sales_orders).select("order_id", "customer_id").where("customer_id is not null")
    product_dim = products.select("product_id", "category_id").join(
        F.broadcast(categories.select("category_id")), "category_id"
    )
    lines = line_totals(order_lines).select("order_id", "product_id", "line_total")
    lines = lines.join(product_dim, "product_id").drop("product_id").repartition("order_id")
    in_category = Window.partitionBy("order_id", "category_id").orderBy("category_id")
    spend = (
        lines.withColumn("line_number", F.row_number().over(in_category))
        .join(orders, "order_id")
        .groupBy("customer_id", "category_id")
        .agg(
            sum_or_zero("line_total", SPEND_TYPE).alias("spend"),
            F.count(F.when(F.col("line_number") == 1, True)).alias("orders"),
        )
    )
    total = F.sum("spend").over(Window.partitionBy("customer_id"))
    return spend.withColumn(
        "share", F.when(total != 0, F.col("spend").cast("double") / total.cast("double"))
    )


def product_sales_by_year(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Units, revenue and distinct buyers per product and order year.

    Distinct buyers are counted by Spark's two-level distinct aggregation, so
    the hot product's customers are de-duplicated on the map side first.
    """
    orders = latest_orders(sales_orders).select(
        "order_id", "customer_id", year_of("order_date").alias("order_year")
    )
    lines = line_totals(order_lines).where(F.col("product_id").isNotNull())
    sales = (
        lines.join(orders, "order_id")
        .where(F.col("order_year").isNotNull())
        .groupBy("product_id", "order_year")
        .agg(
            sum_or_zero("quantity", "bigint").alias("units"),
            sum_or_zero("line_total", SPEND_TYPE).alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )
    return sales.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "order_year", "units", "revenue", "customers"
    )


def revenue_by_region_month(
    sales_orders: DataFrame, order_lines: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Revenue and order count per seller region and calendar month.

    Orders without lines, without a date or without a region drop.  Lines are
    totalled per order first; the bridge is broadcast, so each (order, region)
    pair is one row and counting rows counts distinct orders.
    """
    per_order = per_order_lines(order_lines).select("order_id", "order_total")
    orders = (
        latest_orders(sales_orders)
        .where(F.col("order_date").isNotNull())
        .select("order_id", "employee_id", month_start("order_date").alias("month"))
    )
    rows = with_seller_regions(orders.join(per_order, "order_id"), bridge, "inner")
    return rows.groupBy("region_id", "region_name", "month").agg(
        sum_or_zero("order_total", SPEND_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def employee_sales_ranking(
    sales_orders: DataFrame, order_lines: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Sales per employee within each seller region and year, ranked.

    rank = 1 + the number of employees of the region and year with strictly
    larger revenue.  Employees come from a fixed reference table, so a region
    and year window holds at most that many rows.
    """
    orders = orders_with_totals(sales_orders, order_lines).select(
        "employee_id", year_of("order_date").alias("order_year"), "order_total"
    ).where(F.col("employee_id").isNotNull() & F.col("order_year").isNotNull())
    revenue = (
        with_seller_regions(orders, bridge, "inner")
        .groupBy("region_id", "order_year", "employee_id")
        .agg(sum_or_zero("order_total", SPEND_TYPE).alias("revenue"))
    )
    w = Window.partitionBy("region_id", "order_year").orderBy(F.col("revenue").desc())
    return revenue.withColumn("rank", F.rank().over(w))


def customer_order_summary(
    sales_orders: DataFrame, order_lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Lifetime orders, spend and first and last order date per customer id."""
    orders = orders_with_totals(sales_orders, order_lines).where(F.col("customer_id").isNotNull())
    summary = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        sum_or_zero("order_total", SPEND_TYPE).alias("spend"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return summary.join(customers.select("customer_id", "company_name"), "customer_id", "left").select(
        "customer_id", "company_name", "orders", "spend", "first_order", "last_order"
    )


def customer_running_spend(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each customer's orders by (order_date, order_id) with the running spend.

    A single window over a customer would put one customer's whole history
    (a tenth of all orders for the largest buyer) in one task.  The running
    sum is therefore built in two levels: the total of all earlier days comes
    from a window over per-day totals (at most one row per calendar day and
    customer), and only one day of one customer is ordered within a task.
    """
    orders = (
        orders_with_totals(sales_orders, order_lines)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_id", "order_date", "order_total")
    )
    within_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    orders = orders.withColumn("_day_running", F.sum("order_total").over(within_day))
    days = orders.groupBy("customer_id", "order_date").agg(F.sum("order_total").alias("_day_total"))
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.withColumn(
        "_before", F.coalesce(F.sum("_day_total").over(earlier), F.lit(0))
    ).drop("_day_total")
    return orders.join(days, ["customer_id", "order_date"]).select(
        "customer_id",
        "order_id",
        "order_date",
        "order_total",
        (F.col("_before") + F.col("_day_running")).cast(SPEND_TYPE).alias("running_spend"),
    )


def customer_top_orders(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders tied at their customer's largest order total; all orders without a
    customer form one group."""
    orders = orders_with_totals(sales_orders, order_lines).select(
        "customer_id", "order_id", "order_total"
    )
    maxima = orders.groupBy("customer_id").agg(F.max("order_total").alias("_max"))
    joined = join_null_safe(orders, maxima, ["customer_id"])
    return joined.where(F.col("order_total") == F.col("_max")).select(
        "customer_id", "order_id", "order_total"
    )


def customer_cohort_retention(sales_orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order in each later month.

    Works on distinct (customer, month) pairs, so a customer's orders within
    one month collapse before any join.
    """
    active = (
        latest_orders(sales_orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(F.broadcast(sizes), "cohort_month")
    )


def shipping_delay_by_carrier_year(sales_orders: DataFrame) -> DataFrame:
    """Shipped orders, mean and median delay in days, and late count per carrier
    and order year.

    The median is exact without buffering a group: delays are whole days, so
    a histogram per group (a partial aggregate) and a running count over its
    few distinct values find the lower middle value.
    """
    shipped = (
        latest_orders(sales_orders)
        .where(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull())
        .select(
            "ship_via",
            year_of("order_date").alias("order_year"),
            F.datediff(F.to_date("shipped_date"), F.to_date("order_date")).alias("delay"),
            (F.col("shipped_date") > F.col("required_date")).alias("is_late"),
        )
    )
    keys = ["ship_via", "order_year"]
    hist = shipped.groupBy(*keys, "delay").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_late").cast("int")).alias("late_n"),
    )
    group = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("delay").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hist = hist.withColumn("_total", F.sum("n").over(group)).withColumn(
        "_cum", F.sum("n").over(running)
    )
    return hist.groupBy(*keys).agg(
        F.sum("n").alias("shipped"),
        (F.sum(F.col("delay") * F.col("n")) / F.sum("n")).cast("double").alias("mean_days"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("delay"))).alias("median_days"),
        F.coalesce(F.sum("late_n"), F.lit(0)).cast("bigint").alias("late"),
    )


def order_version_history(sales_orders: DataFrame) -> DataFrame:
    """Every distinct version of each order with the interval it was current."""
    history = version_history(sales_orders, "order_id", "updated_at")
    return history.select(
        "order_id",
        "updated_at",
        F.col("version_number").alias("version"),
        "valid_from",
        "valid_to",
        "is_current",
        "customer_id",
        "shipped_date",
        "freight",
    )


def late_order_versions(sales_orders: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Versions per order month, how many arrived late, and the largest lag in days."""
    versions = sales_orders.where(F.col("order_date").isNotNull()).dropDuplicates(
        ["order_id", "updated_at"]
    )
    # A difference of two times without a zone, so the session's zone has no say.
    lag_days = F.expr("extract(DAY FROM (updated_at - order_date))")
    late = F.col("updated_at") > F.col("order_date") + F.expr(f"INTERVAL {late_after_days} DAYS")
    return versions.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(late.cast("int")).cast("bigint").alias("late"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
    )



def customer_rfm_scores(summary: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    ``summary`` is ``customer_order_summary``.  Each score is
    1 + floor(5 x (r - 1) / n), r being the customer's position from worst
    to best with ties sharing the lowest position and n the customer count.
    Positions come from exact distributed ranks (``count_strictly_below``),
    never from a window over all customers.
    """
    from ledgerspark.operators.ranking import count_strictly_below
    from ledgerspark.session import materialize

    reference = latest_orders(sales_orders).agg(F.max("order_date")).scalar()
    base = (
        summary.where(F.col("last_order").isNotNull())
        .select(
            "customer_id",
            F.datediff(F.to_date(reference), F.to_date("last_order")).alias("recency_days"),
            "orders",
            "spend",
        )
        .withColumn("_neg_recency", -F.col("recency_days"))
    )
    base = materialize(base, "rfm-base")
    scored = count_strictly_below(base, "_neg_recency", "_r_below")
    scored = count_strictly_below(scored, "orders", "_f_below")
    scored = count_strictly_below(scored, "spend", "_m_below")
    total = base.agg(F.count(F.lit(1))).scalar()

    def score(below: str):
        return (F.floor(F.col(below) * 5 / total) + 1).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "orders",
        "spend",
        score("_r_below").alias("r_score"),
        score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    )
