"""Stock allocation and revenue drivers on small rows made for the tests."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerspark.functions.money import scaled_amount
from ledgerspark.plans.drivers import revenue_change_drivers
from ledgerspark.plans.orders import customer_category_spend
from ledgerspark.plans.stock import stock_allocation


def orders(spark, rows):
    columns = "order_id long, order_date string, shipped_date string, updated_at string"
    frame = spark.createDataFrame(rows, columns)
    return frame.withColumns({c: F.to_timestamp_ntz(c) for c in frame.columns[1:]})


def test_stock_goes_to_the_oldest_orders(spark):
    """One product is wanted by every order, so its queue spans all sections."""
    rng = random.Random(1)
    dates = {i: rng.choice([None, "2024-01-01", "2024-01-02", "2024-03-01"]) for i in range(300)}
    versions = [(i, d, None, "2024-05-01") for i, d in dates.items()]
    versions += [(i, "2020-01-01", None, "2024-04-01") for i in range(9)]  # replaced ones
    versions += [(999, "2020-01-01", "2024-02-01", "2024-05-01")]  # went out already
    lines = [(i, 1, rng.randrange(1, 9)) for i in [*dates, *dates, 999]]
    lines += [(5, 2, 3), (5, 2, -3), (6, 2, 4), (6, 2, None), (7, 3, 1), (8, None, 1), (9, 77, 1)]
    products = [(1, 1000), (2, None), (3, -5)]
    found = stock_allocation(
        orders(spark, versions),
        spark.createDataFrame(lines, "order_id long, product_id long, quantity int"),
        spark.createDataFrame(products, "product_id long, units_in_stock int"),
    ).collect()
    wanted = {i: sum(q for o, p, q in lines if (o, p) == (i, 1)) for i in dates}
    left, expected = 1000, {(6, 2): (4, 0), (7, 3): (1, 0)}
    for i in sorted(dates, key=lambda i: (dates[i] is None, dates[i] or "", i)):
        expected[i, 1] = (wanted[i], min(left, wanted[i]))
        left -= expected[i, 1][1]
    assert {(r.order_id, r.product_id): (r.wanted, r.allocated) for r in found} == expected
    assert len(found) == len(expected) and all(r.short == r.wanted - r.allocated for r in found)
    late = {i for (i, _), (all_of_it, got) in expected.items() if got < all_of_it}
    assert {r.order_id for r in found if not r.ready} == late


def test_scaled_amount_rounds_once(spark):
    rng = random.Random(2)
    rows = [(Decimal(rng.randrange(-10**12, 10**12)) / 10_000, rng.randrange(1, 10**9), rng.randrange(1, 10**9)) for _ in range(300)]
    # The last of these is just below a half, so that rounding it twice would round it up.
    rows += [(Decimal("0.0001"), 1, 2), (Decimal("-0.0001"), 1, 2), (Decimal("0.0001"), 499_999_999, 10**9)]
    frame = spark.createDataFrame(rows, "amount decimal(38,4), part long, whole long")
    found = frame.select("*", scaled_amount(*map(F.col, frame.columns)).alias("scaled")).collect()
    for amount, part, whole, scaled in found:
        assert scaled == (amount * part / whole).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_change_is_split_between_prices_volume_and_products(spark):
    versions = [(y, f"{y}-06-01", None, "2024-01-01") for y in (2020, 2021, 2023)]
    lines = [
        (2020, 1, 10, 3), (2021, 1, 12, 4),  # 30 to 48: 10 more from volume, 8 from the price
        (2020, 2, 5, 2),  # lost
        (2021, 3, 7, 1),  # won
        (2021, 4, 9, -1),  # only returned
        (2023, 1, 1, 1), (2021, 1, None, 9),
    ]
    found = revenue_change_drivers(
        orders(spark, versions),
        spark.createDataFrame(lines, "order_id long, product_id long, unit_price int, quantity int")
        .withColumn("unit_price", F.col("unit_price").cast("decimal(19,4)")),
        spark.createDataFrame([(p, 1) for p in range(1, 5)], "product_id long, category_id int"),
        spark.createDataFrame([(1, "Tea"), (2, "None sold")], "category_id int, category_name string"),
    )
    # 2022 has no lines, so neither it nor 2023 can be compared with the year before.
    assert [tuple(r) for r in found.collect()] == [(1, "Tea", 2021, 6, 8, 10, 7, -19)]


def test_category_orders_are_counted_without_a_table_of_orders(spark):
    """An order with several lines in a category counts once there."""
    orders = [(1, "a", "2024-01-01"), (2, "a", "2024-01-01"), (3, None, "2024-01-01")]
    orders = spark.createDataFrame(orders, "order_id long, customer_id string, updated_at string")
    lines = [(1, 1, 2, 1), (1, 1, 2, 1), (1, 2, 3, 1), (1, 3, 3, 1), (2, 1, None, 1), (3, 1, 9, 1)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long, unit_price int, quantity int")
    products = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "product_id long, category_id int")
    categories = spark.createDataFrame([(1,), (2,)], "category_id int")
    found = customer_category_spend(orders, lines, products, categories)
    assert {(r.customer_id, r.category_id, int(r.spend), r.orders) for r in found.collect()} == {
        ("a", 1, 7, 2),
        ("a", 2, 3, 1),
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in plan if "Aggregate" in step and "order_id" in step]
