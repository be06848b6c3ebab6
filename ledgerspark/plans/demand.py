"""Monthly demand per product, forecast for the next months and checked on the latest.

A product's level is its mean demand over the last twelve months.  The season comes from
all products together: how the same month of past years compared with the twelve months
that were known when it had to be forecast.  That is one small factor for each month to
forecast, learned from monthly totals, so no product's history is ever gathered.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.plans.facts import latest_orders
from ledgerspark.session import materialize

AHEAD = 3  # months to forecast, and months to check the forecast on
YEAR = 12


def _month_number(date: str) -> Column:
    return (F.year(date) * YEAR + F.month(date) - 1).cast("int")


def season_factor(totals: dict[int, int], last: int, ahead: int) -> float:
    """How demand ``ahead`` months after month ``last`` should compare with the mean of the
    twelve months up to ``last``: the median of past years, or 1 if there is none.

    ``totals`` maps month numbers to demand; months after ``last`` are not looked at.
    """
    first = min(totals)
    found = []
    month = last + ahead - YEAR
    while month - ahead - YEAR + 1 >= first:
        known = sum(totals.get(m, 0) for m in range(month - ahead - YEAR + 1, month - ahead + 1))
        if known > 0:
            found.append(max(0, totals.get(month, 0)) * YEAR / known)
        month -= YEAR
    return median(found) if found else 1.0


def product_demand_forecast(
    sales_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Forecast units of each product for the next three months and the latest three.

    Forecasts of the latest three months use older months only, so ``actual`` beside them
    shows how far the method can be trusted.  ``actual`` is null for months to come.
    Returns lower demand; products without lines are forecast as 0.  Without any dated
    order there is no latest month, and no row.
    """
    dated = latest_orders(sales_orders).where(F.col("order_date").isNotNull())
    orders = dated.select("order_id", _month_number("order_date").alias("number"))
    last = orders.agg(F.max("number")).first()[0]
    demand = materialize(
        orders.join(order_lines.select("order_id", "product_id", "quantity"), "order_id")
        .groupBy("product_id", "number")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")),
        "demand",
    )
    # One row for each calendar month.
    totals = {r.number: r.units for r in demand.groupBy("number").agg(F.sum("units").alias("units")).collect()}
    last = last or 0
    first = min(totals, default=last)

    def between(low: int, high: int) -> Column:
        return F.sum(F.when(F.col("number").between(low, high), F.col("units")))

    checked = last - AHEAD
    actuals = {month: f"actual_{month - checked}" for month in range(checked + 1, last + 1)}
    levels = demand.groupBy("product_id").agg(
        between(checked - YEAR + 1, checked).alias("level_before"),
        between(last - YEAR + 1, last).alias("level_now"),
        *[between(month, month).alias(name) for month, name in actuals.items()],
    )

    def forecast(level: str, known: int, ahead: int) -> Column:
        months = max(1, min(YEAR, known - first + 1))
        factor = season_factor(totals, known, ahead) if totals else 1.0
        return F.greatest(F.coalesce(level, F.lit(0)) * F.lit(factor / months), F.lit(0.0))

    def row(month: int, predicted: Column, actual: Column) -> Column:
        day = F.make_date(F.lit(month // YEAR), F.lit(month % YEAR + 1), F.lit(1))
        return F.struct(day.alias("month"), predicted.alias("forecast"), actual.alias("actual"))

    steps = range(1, AHEAD + 1)
    rows = [
        row(month, forecast("level_before", checked, month - checked), F.coalesce(name, F.lit(0)).cast("long"))
        for month, name in actuals.items()
    ] + [row(last + ahead, forecast("level_now", last, ahead), F.lit(None).cast("long")) for ahead in steps]
    found = products.select("product_id").join(levels, "product_id", "left")
    return found.where(F.lit(last > 0)).select("product_id", F.inline(F.array(*rows)))
