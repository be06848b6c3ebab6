"""What was known when: published revenue that late order versions restate, and the
orders that were open at the end of each month.

Both spread an order over the dates at which it counts without a row for each order
and date.  Orders that count over the same dates are added up first, so what is spread
over the calendar no longer grows with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import month_start, year_of
from ledgerspark.functions.money import sum_or_zero
from ledgerspark.operators.versions import version_history
from ledgerspark.plans.facts import latest_orders, per_order_lines

AMOUNT = "decimal(38,4)"


def revenue_restatements(
    sales_orders: DataFrame, order_lines: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Revenue per seller region and order year as it was known on each 1 January.

    On such a day an order counts in its newest version written before it, in each
    distinct region of that version's employee.  The days run from the first one after
    the earliest version to the first one after the latest.  Order lines carry no time
    and count in full.  ``change`` compares with the same region and order year one
    year earlier, where nothing known counts 0.
    """
    # The newest versions are current up to the last of the days.
    last = sales_orders.agg(F.max(year_of("updated_at")) + 1).scalar()
    current = (
        version_history(
            sales_orders.select("order_id", "employee_id", "order_date", "updated_at"),
            "order_id",
            "updated_at",
        )
        .where(F.col("order_date").isNotNull())
        .select(
            "order_id",
            "employee_id",
            year_of("order_date").alias("order_year"),
            (year_of("valid_from") + 1).alias("first_year"),
            F.coalesce(year_of("valid_to"), last).alias("last_year"),
        )
        .where("first_year <= last_year")
    )
    totals = per_order_lines(order_lines).select("order_id", "order_total")
    known_at = F.explode(F.sequence("first_year", "last_year")).alias("known_year")
    known = (
        current.join(totals, "order_id", "left")
        .groupBy("employee_id", "order_year", "first_year", "last_year")
        .agg(F.count(F.lit(1)).alias("orders"), sum_or_zero("order_total", AMOUNT).alias("revenue"))
        .join(F.broadcast(bridge), "employee_id")
        .select("region_id", "order_year", "orders", "revenue", known_at)
        .groupBy("region_id", "order_year", "known_year")
        .agg(F.sum("orders").alias("orders"), sum_or_zero("revenue", AMOUNT).alias("revenue"))
    )
    # One row for each region and pair of years.
    years = Window.partitionBy("region_id", "order_year").orderBy("known_year")
    year_before = years.rangeBetween(-1, -1)
    published = F.coalesce(F.sum("revenue").over(year_before), F.lit(0))
    return known.select(
        "region_id",
        "order_year",
        F.make_date("known_year", F.lit(1), F.lit(1)).alias("known_at"),
        "orders",
        "revenue",
        (F.col("revenue") - published).cast(AMOUNT).alias("change"),
    )


def order_backlog_by_month(sales_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders not shipped by the end of each month, the overdue ones, and their value.

    Months run from the earliest order date to the latest, those without any order
    included.  An order opens in its month and closes in the month it ships, if that
    is a later one; it is overdue from the month of its required date.
    """
    orders = (
        latest_orders(sales_orders)
        .where(F.col("order_date").isNotNull())
        .select(
            "order_id",
            month_start("order_date").alias("opened"),
            month_start("required_date").alias("due"),
            month_start("shipped_date").alias("closed"),
        )
    )
    totals = per_order_lines(order_lines).select("order_id", "order_total")
    alike = (
        orders.join(totals, "order_id", "left")
        .groupBy("opened", "due", "closed")
        .agg(F.count(F.lit(1)).alias("orders"), sum_or_zero("order_total", AMOUNT).alias("total"))
    )

    def event(month: Column, until: Column, orders: Column, overdue: Column, total: Column) -> Column:
        """What changes in ``month``, if the order is still open then."""
        counts = month.isNotNull() & (until.isNull() | (until > month))
        return F.when(
            counts,
            F.struct(
                month.alias("month"), orders.alias("orders"), overdue.alias("overdue"),
                total.cast(AMOUNT).alias("total"),
            ),
        )

    none, never = F.lit(0).cast("long"), F.lit(None).cast("date")
    opened, closed = F.col("opened"), F.col("closed")
    orders_, total = F.col("orders"), F.col("total")
    late = F.when(F.col("due").isNotNull(), F.greatest("opened", "due"))
    events = F.array(
        event(opened, closed, orders_, none, total),
        event(F.when(closed > opened, closed), never, -orders_, none, -total),
        event(late, closed, none, orders_, none),
        event(F.when(closed > late, closed), never, none, -orders_, none),
    )
    changes = (
        alike.select(F.inline(F.filter(events, lambda e: e.isNotNull())))
        .groupBy("month")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "overdue", "total")])
    )
    calendar = orders.agg(F.min("opened").alias("first"), F.max("opened").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    # As many rows as there are months.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "month", "left").select(
        "month",
        F.coalesce(F.sum("orders").over(so_far), none).alias("open_orders"),
        F.coalesce(F.sum("overdue").over(so_far), none).alias("overdue"),
        F.coalesce(F.sum("total").over(so_far), none).cast(AMOUNT).alias("open_value"),
    )
