"""The report batch, the least-bought matrix and the source load."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.plans.category import lines_at_ends
from ledgerspark.sources.load import load_sources
from ledgerspark.sources.outputs import newest_output
from ledgerspark.sources.schemas import SOURCE_TABLES
from ledgerspark.sources.tables import SourceTables
from tests.conftest import data_dir, rows_of_spark


def _namesake_free(spark, folder):
    """The tables of ``folder`` with every company name made unique per customer."""
    tables = SourceTables(spark, folder)
    customers = tables.customers.withColumn(
        "company_name", F.concat_ws(" #", "company_name", "customer_id")
    )
    return SourceTables(spark, folder, overrides={"customers": customers})


def test_least_bought_matrix_fails_on_namesakes(spark):
    with pytest.raises(Exception, match="two products in one region"):
        jobs.least_bought_matrix(spark, data_dir("sf0.001")).collect()


def test_least_bought_matrix_cells_follow_long_form(spark):
    tables = _namesake_free(spark, data_dir("sf0.001"))
    matrix = jobs.least_bought_matrix(spark, tables)
    long_form = jobs.least_bought_by_customer_region(spark, tables).collect()
    regions = [c for c in matrix.columns if c != "company_name"]
    want = {}
    for r in long_form:
        cell = f"{r.product_name} - " + ", ".join(str(y) for y in r.years)
        want.setdefault(r.company_name, {})[r.region_name] = cell
    got = {}
    for row in matrix.collect():
        got[row.company_name] = {c: row[c] for c in regions if row[c] != "null"}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unique_name_matrix_has_one_row_per_customer(spark, folder):
    source = data_dir(folder)
    matrix = jobs.least_bought_matrix_unique_names(spark, source)
    long_form = jobs.least_bought_by_customer_region(spark, source).collect()
    holders = {}
    for r in long_form:
        if r.company_name is not None:
            holders.setdefault(r.company_name, set()).add(r.customer_id)
    want = {}
    for r in long_form:
        if r.company_name is None:
            label = f"[{r.customer_id}]"
        elif len(holders[r.company_name]) > 1:
            label = f"{r.company_name} [{r.customer_id}]"
        else:
            label = r.company_name
        row = want.setdefault(label, {})
        if r.product_name is not None:
            # As in the report, a null product name leaves the cell empty.
            row[r.region_name] = f"{r.product_name} - " + ", ".join(str(y) for y in r.years)
    rows = matrix.collect()
    regions = [c for c in matrix.columns if c != "company_label"]
    got = {row.company_label: {c: row[c] for c in regions if row[c] != "null"} for row in rows}
    assert len(rows) == len(got)
    assert got == want


def test_source_load_copies_tables_and_flags_drift(spark, scratch_dir):
    source = data_dir("sf0.001")
    # A copy of the orders table with freight stored as double: a drifted source.
    drifted = os.path.join(scratch_dir, "drifted")
    for name in SOURCE_TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "sales_orders":
            df = df.withColumn("freight", F.col("freight").cast("double"))
        df.write.parquet(os.path.join(drifted, f"{name}.parquet"))
    target = os.path.join(scratch_dir, "loaded")
    status = {r.table_name: (r.rows_loaded, r.status) for r in load_sources(spark, target, drifted).collect()}
    assert status["sales_orders"] == (0, "schema_mismatch")
    for name in SOURCE_TABLES:
        if name == "sales_orders":
            continue
        original = SourceTables(spark, source)[name]
        assert status[name] == (original.count(), "ok")
        copy = spark.read.parquet(newest_output(spark, os.path.join(target, name)))
        assert rows_of_spark(copy) == rows_of_spark(original)


def test_only_lines_at_ends_are_looked_up_again(spark):
    top = spark.createDataFrame([(1, 9, 2), (2, 9, 4)], "product_id long, top_total int, lo int")
    lines = [(1, 1, 9, 1), (2, 1, 5, 1), (3, 1, 1, 2), (4, 2, 2, 1), (5, 2, 4, 1), (6, 3, 9, 1), (7, 1, None, 1)]
    lines = spark.createDataFrame(lines, "order_id long, product_id long, unit_price int, quantity int")
    assert sorted(r.order_id for r in lines_at_ends(lines, top).collect()) == [1, 3, 5]
