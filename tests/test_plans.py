"""Physical-plan properties that must hold at any scale: no pairing of all rows
with all rows, no row-at-a-time Python, and scans that read only the columns
and rows a query needs."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.sources.tables import read_table
from tests.conftest import data_dir

# Operators that pair every row of one side with every row of the other, or
# evaluate Python one row at a time.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Queries that run streams, merges or writes when built and return what they stored;
# the plans inside them are those of the other queries.
BUILT_BY_RUNNING = {
    "order_lines_accepted",
    "order_lines_quarantine",
    "order_version_history",
    "sales_orders_latest",
    "sales_reports_batch",
    "sales_source_load",
    "title_sales_quarantine",
    "written_report_cells",
    "daily_orders_stream",
    "incremental_regional_fact",
    "order_lines_stream_dedup",
    "sales_orders_stream_upsert",
    "top_customers_stream",
}
QUERIES = [
    name
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__ and not name.startswith("_")
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in QUERIES if n not in BUILT_BY_RUNNING])
def test_no_all_pairs_join_or_row_python(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def scan_of(plan: str, table: str) -> str:
    lines = [line for line in plan.splitlines() if f"/{table}.parquet" in line and "FileScan" in line]
    assert lines, f"no scan of {table}"
    return lines[0]


def test_order_totals_scan_reads_only_needed_columns(spark):
    scan = scan_of(physical_plan(jobs.order_totals(spark, data_dir("sf0.001"))), "order_lines")
    schema = scan.split("ReadSchema: ")[1]
    # Totals per order need the key, quantity, price and discount, not the product.
    assert "product_id" not in schema, schema
    assert "unit_price" in schema and "quantity" in schema


def test_filter_reaches_the_scan(spark):
    orders = read_table(spark, data_dir("sf0.001"), "sales_orders")
    df = orders.where(F.col("ship_country") == "Sweden").select("order_id")
    scan = scan_of(physical_plan(df), "sales_orders")
    assert "EqualTo(ship_country,Sweden)" in scan.split("PushedFilters: ")[1]
    assert "ReadSchema: struct<order_id:bigint,ship_country:string>" in scan
