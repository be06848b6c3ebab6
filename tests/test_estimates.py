"""Approximate queries against exact answers computed by DuckDB over the same
tables, within each estimator's stated error."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerspark import jobs
from ledgerspark.plans import estimates
from ledgerspark.sources.tables import SourceTables
from tests.conftest import data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]

LATEST_ORDERS_AND_BRIDGE = """
WITH o AS (
  SELECT * FROM sales_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
b AS (
  SELECT DISTINCT et.employee_id, r.region_id
  FROM employee_territories et
  JOIN territories t ON t.territory_id = et.territory_id
  JOIN regions r ON r.region_id = t.region_id
)
"""

PRICED_LINES = """
SELECT p.category_id, l.unit_price * l.quantity AS line_total
FROM order_lines l
JOIN products p ON p.product_id = l.product_id
JOIN categories c ON c.category_id = p.category_id
WHERE l.unit_price * l.quantity IS NOT NULL
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_customers_close_to_exact(spark, folder):
    source = data_dir(folder)
    exact = dict(
        ((r, str(m)), n)
        for r, m, n in duck_for(source).execute(
            LATEST_ORDERS_AND_BRIDGE
            + """
            SELECT b.region_id, CAST(date_trunc('month', o.order_date) AS DATE), count(DISTINCT o.customer_id)
            FROM o JOIN b ON b.employee_id = o.employee_id
            WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
            GROUP BY ALL
            """
        ).fetchall()
    )
    got = {(r["region_id"], str(r["month"])): r["customers"] for r in jobs.approx_customers_by_region_month(spark, source).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        # lgK 14: about 0.8% standard error; allow four of them plus one.
        assert abs(got[key] - n) <= 0.033 * n + 1, (key, got[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_data_values_within_rank_error(spark, folder):
    source = data_dir(folder)
    values = defaultdict(list)
    for cat, total in duck_for(source).execute(PRICED_LINES).fetchall():
        values[cat].append(total)
    rows = jobs.line_total_quantiles_by_category(spark, source).collect()
    assert {r["category_id"] for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r["category_id"]])
        n = len(xs)
        assert r["lines"] == n
        err = n / estimates.QUANTILE_ACCURACY + 1
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            v = r[name]
            assert v in xs
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= p * n + err and at_or_below >= p * n - err, (r["category_id"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_are_exactly_the_frequent_products(spark, folder):
    source = data_dir(folder)
    want = sorted(
        duck_for(source).execute(
            """
            WITH l AS (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL)
            SELECT product_id, count(*) FROM l GROUP BY product_id
            HAVING count(*) >= 0.01 * (SELECT count(*) FROM l)
            """
        ).fetchall()
    )
    got = sorted((r["product_id"], r["lines"]) for r in jobs.heavy_hitter_products(spark, source).collect())
    assert got == want


def test_heavy_hitters_find_a_product_just_above_the_share(spark):
    # Product 0 is on exactly 1% of lines and must be found; product 1 is just below.
    rows = [(0,)] * 100 + [(1,)] * 99 + [(None,)] * 50 + [(i,) for i in range(2, 9803)]
    df = spark.createDataFrame(rows, "product_id int").repartition(8)
    got = sorted(tuple(r) for r in estimates.heavy_hitter_products(df).collect())
    assert got == [(0, 100)]


def test_full_sample_is_the_exact_revenue(spark):
    source = data_dir("sf0.01")
    t = SourceTables(spark, source)
    exact = defaultdict(Decimal)
    for cat, total in duck_for(source).execute(PRICED_LINES).fetchall():
        exact[cat] += total
    rows = estimates.sampled_revenue_by_category(t.order_lines, t.products, t.categories, fraction=1.0, seed=7).collect()
    assert {r["category_id"] for r in rows} == set(exact)
    for r in rows:
        assert r["revenue_estimate"] == pytest.approx(float(exact[r["category_id"]]), rel=1e-9)
        assert r["std_error"] == 0


def test_sampled_revenue_within_its_standard_error(spark):
    source = data_dir("sf0.01")
    t = SourceTables(spark, source)
    exact = defaultdict(Decimal)
    for cat, total in duck_for(source).execute(PRICED_LINES).fetchall():
        exact[cat] += total
    first = estimates.sampled_revenue_by_category(t.order_lines, t.products, t.categories, fraction=0.05, seed=11)
    rows = first.collect()
    again = estimates.sampled_revenue_by_category(t.order_lines, t.products, t.categories, fraction=0.05, seed=11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    misses = 0
    for r in rows:
        if r["sample_lines"] < 30:
            continue
        misses += abs(r["revenue_estimate"] - float(exact[r["category_id"]])) > 4 * r["std_error"]
    assert misses == 0
    kept = sum(r["sample_lines"] for r in rows)
    lines = sum(1 for _ in duck_for(source).execute(PRICED_LINES).fetchall())
    assert abs(kept - 0.05 * lines) <= 5 * math.sqrt(0.05 * 0.95 * lines)
