"""Demand forecasts, royalty statements and database split plans on small rows.

All orders, sales and keys are made up for the tests.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.plans.demand import product_demand_forecast, season_factor
from ledgerspark.sources.split_plan import split_plan
from ledgerspark.sources.tables import SourceTables
from tests.conftest import data_dir


def orders_frame(spark, dates):
    rows = [(i, date, datetime(2030, 1, 1)) for i, date in enumerate(dates)]
    return spark.createDataFrame(rows, "order_id long, order_date timestamp_ntz, updated_at timestamp_ntz")


def test_forecast_follows_the_season(spark):
    # Product 1 sells 100 in December and 10 in other months; product 2 never sells.
    dates = [datetime(2020 + i // 12, i % 12 + 1, 5) for i in range(45)]  # to September 2023
    orders = orders_frame(spark, [*dates, None])
    lines = [(i, 1, 100 if date.month == 12 else 10) for i, date in enumerate(dates)] + [(45, 1, 9_999), (0, 1, None)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long, quantity int")
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    found = defaultdict(dict)
    for r in product_demand_forecast(orders, lines, products).collect():
        found[r.product_id][f"{r.month:%Y-%m}"] = (round(r.forecast, 6), r.actual)
    months = ["2023-07", "2023-08", "2023-09", "2023-10", "2023-11", "2023-12"]
    assert found[1] == dict(zip(months, [(10, 10), (10, 10), (10, 10), (10, None), (10, None), (100, None)]))
    assert found[2] == dict(zip(months, [(0, 0)] * 3 + [(0, None)] * 3))
    assert product_demand_forecast(orders.limit(0), lines, products).count() == 0
    assert product_demand_forecast(orders, lines.limit(0), products).where("forecast <> 0").count() == 0


def test_season_factor_looks_back_only():
    totals = {month: 10 for month in range(40)}
    assert season_factor(totals, 30, 2) == season_factor(totals | {31: 999, 39: -5}, 30, 2) == 1
    assert season_factor({5: 0, 6: -3}, 40, 1) == 1


def test_forecast_on_the_tables(spark):
    tables = SourceTables(spark, data_dir("sf0.01"))
    found = {(r.product_id, r.month): r for r in jobs.product_demand_forecast(spark, tables).collect()}
    assert len(found) == 6 * tables.products.count()
    months = sorted({month for _, month in found})
    orders = jobs.sales_orders_latest(spark, tables).select("order_id", "order_date")
    lines = tables.order_lines.join(orders, "order_id")
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    demand = {(r.product_id, r.month): r.n or 0 for r in lines.groupBy("product_id", month).agg(F.sum("quantity").alias("n")).collect()}
    miss = plain_miss = 0
    for (product, month), r in found.items():
        if month in months[:3]:
            assert r.actual == demand.get((product, month), 0)
            miss += abs(r.forecast - r.actual)
            plain_miss += abs(demand.get((product, month.replace(year=month.year - 1)), 0) - r.actual)
    assert miss <= 0.9 * plain_miss
    # Other quantities in the checked months change none of their forecasts.
    late = orders.where(F.col("order_date") >= F.lit(months[0])).select("order_id", F.lit(True).alias("late"))
    changed = tables.order_lines.join(late, "order_id", "left")
    changed = changed.withColumn("quantity", F.when(F.col("late"), F.lit(77)).otherwise(F.col("quantity")))
    again = product_demand_forecast(tables.sales_orders, changed, tables.products)
    assert all(r.forecast == found[r.product_id, r.month].forecast for r in again.where(F.col("month") <= F.lit(months[2])).collect())


@pytest.mark.parametrize("text", [False, True])
def test_split_plan_bounds_every_range(spark, text):
    share = 10
    numbers = [7] * 95 + [8] * 9 + [-3] * 9 + list(range(20, 60)) + [60] * 11 + [61]
    values = [f"k'{chr(300 + n)}" if n > 30 else f"K{n}" for n in numbers] if text else numbers
    kind = "string" if text else "long"
    rows = spark.createDataFrame([(v,) for v in values], f"k {kind}")
    found = split_plan({"t": rows, "none": rows.limit(0)}, {"t": "k", "none": "k"}, share).collect()
    empty = [r for r in found if r.table_name == "none"]
    assert [(r.split_no, r.lower, r.upper, r.row_count, r.predicate) for r in empty] == [(1, None, None, 0, "1 = 1")]
    plan = sorted((r for r in found if r.table_name == "t"), key=lambda r: r.split_no)
    assert [r.split_no for r in plan] == list(range(1, len(plan) + 1)) and len(plan) <= 1 + 2 * len(values) / share

    def place(value):
        return value.encode() if text else int(value)

    total = 0
    for before, r in zip([None, *plan], plan):
        assert r.lower == (before.upper if before else None)
        held = Counter(
            v for v in values
            if (r.lower is None or place(v) >= place(r.lower)) and (r.upper is None or place(v) < place(r.upper))
        )
        assert sum(held.values()) == r.row_count
        assert len(held) == 1 or r.row_count < 2 * share
        total += r.row_count
    assert total == len(values) and plan[-1].upper is None
