"""The four reports and their stages on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark import jobs
from ledgerspark.sources.outputs import newest_output
from ledgerspark.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from ledgerspark.sources.tables import SourceTables
from tests.conftest import data_dir

BOOKS = {
    "authors (au_id, au_fname, au_lname)": [
        ("a1", "Ana", "Ruiz"), ("a2", "Bo", "Li"), ("a3", "Cy", "Oz"), ("a4", "Di", "Paz"), ("a5", "Ed", "Sol"),
    ],
    "titles (title_id, title, price)": [
        (1, "One", 10), (2, "Two", 20), (3, "Three", 5), (4, "Four", 8), (5, "Five", 4), (6, "Six", None),
    ],
    "title_authors (au_id, title_id, royaltyper)": [
        ("a1", 1, 50), ("a2", 1, 25), ("a3", 2, 100), ("a3", 3, 100), ("a4", 5, None), ("a5", 6, 100),
    ],
    "title_sales (title_id, qty)": [(1, 4), (1, 6), (2, 1), (3, 2), (4, 5), (5, 3), (6, 7)],
}


def day(text):
    return dt.datetime.fromisoformat(text)


ORDERS = {
    "regions (region_id, region_name)": [(1, "East"), (2, "West")],
    "territories (territory_id, region_id)": [(1, 1), (2, 1), (3, 2)],
    "employee_territories (employee_id, territory_id)": [(1, 1), (1, 2), (2, 3), (3, 1), (3, 3)],
    "customers (customer_id, company_name)": [("A", "Alfa"), ("B", "Beta"), ("C", "Coro")],
    "categories (category_id, category_name)": [(1, "Drinks"), (2, "Grains")],
    "products (product_id, product_name, category_id)": [(1, "Tea", 1), (2, "Coffee", 1), (3, "Rice", 2)],
    "sales_orders (order_id, customer_id, employee_id, order_date)": [
        (1, "A", 1, day("1997-03-01")), (2, "B", 1, day("1997-06-01")), (3, "A", 1, day("1998-02-01")),
        (4, "C", 3, day("1998-05-01")), (5, "B", 2, day("1996-07-01")), (6, "B", 4, day("1998-09-01")),
        (7, "A", 2, day("1997-01-01")), (8, "B", 2, day("1995-01-01")), (9, "A", 1, None),
    ],
    "order_lines (order_id, product_id, unit_price, quantity)": [
        (1, 1, 10, 2), (1, 3, 8, 10), (2, 1, 10, 10), (3, 1, 10, 2), (4, 2, 12.5, 4), (5, 3, 8.5, 3),
        (6, 1, 10, 5), (8, 2, 12.5, 2), (9, 1, 10, 99),
    ],
}


def tables(spark, given, **more):
    """Source tables with the given columns; others are null, other tables empty."""
    frames = {name: spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in SOURCE_TABLES}
    for head, rows in given.items():
        name, _, columns = head.rstrip(")").partition(" (")
        columns = columns.split(", ")
        rows = [*rows, *more.get(name, [])]
        full = []
        for row in rows:
            cells = dict(zip(columns, row))
            if name == "sales_orders":
                cells["updated_at"] = day("1999-01-01")
            for money in {"price", "unit_price"} & cells.keys():
                cells[money] = None if cells[money] is None else Decimal(str(cells[money]))
            full.append(tuple(cells.get(f.name) for f in SOURCE_SCHEMAS[name].fields))
        frames[name] = spark.createDataFrame(full, SOURCE_SCHEMAS[name])
    return SourceTables(spark, overrides=frames)


def earnings(spark, source):
    return {author: float(total) for author, total in jobs.author_earnings(spark, source).collect()}


def matrix(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_author_earnings(spark):
    source = tables(spark, BOOKS)
    want = {"Ana Ruiz": 50, "Bo Li": 25, "Cy Oz": 60, "Di Paz": 12, "Ed Sol": 0, "restante": 90}
    assert earnings(spark, source) == want
    assert float(jobs.author_earnings_total(spark, source).first()[0]) == 237


def test_author_earnings_of_odd_rows(spark):
    # Namesakes share a row; a nameless author's part goes to the remainder.
    source = tables(spark, BOOKS, authors=[("a6", "Ana", "Ruiz"), ("a7", None, "Low")],
                    titles=[(7, "Seven", 2), (8, "Eight", 3), (9, "Nine", 1)],
                    title_authors=[("a6", 7, 100), ("a7", 8, 100), ("a1", 9, 80), ("a2", 9, 80)],
                    title_sales=[(7, 10), (8, 10)])
    found = earnings(spark, source)
    assert found["Ana Ruiz"] == 70 and found["restante"] == 120
    # Shares over 100 percent are paid in full and leave no negative remainder.
    one = {"authors (au_id, au_fname, au_lname)": [("a", "A", "A"), ("b", "B", "B")],
           "titles (title_id, title, price)": [(1, "One", 10)],
           "title_authors (au_id, title_id, royaltyper)": [("a", 1, 80), ("b", 1, 80)],
           "title_sales (title_id, qty)": [(1, 1)]}
    assert earnings(spark, tables(spark, one)) == {"A A": 8, "B B": 8}


def test_top_customers(spark):
    found = matrix(jobs.top_customers_matrix(spark, tables(spark, ORDERS)))
    want = {1995: ("", "Beta"), 1996: ("", "Beta"), 1997: ("Alfa, Beta", "Alfa"), 1998: ("Coro", "Coro")}
    assert found == want


def test_least_bought(spark):
    found = matrix(jobs.least_bought_matrix(spark, tables(spark, ORDERS)))
    assert found == {
        "Alfa": ("Tea - 1997, 1998", "null"),
        "Beta": ("Tea - 1997", "Coffee - 1995"),
        "Coro": ("Coffee - 1998", "Coffee - 1998"),
    }


def test_least_bought_tie_takes_the_earliest_year_then_the_lowest_product(spark):
    source = tables(spark, ORDERS, order_lines=[(1, 2, 10, 2), (3, 3, 20, 1)])
    found = matrix(jobs.least_bought_matrix(spark, source))
    assert found["Alfa"][0] == "Tea - 1997, 1998"


def test_category_extremes(spark):
    source = tables(spark, ORDERS)
    found = jobs.category_extremes_report(spark, source)
    assert found.columns == ["category_name", "AÑO1 (1998)", "AÑO2 (1997)", "AÑO3 (1996)"]
    want = {
        "Drinks": ("Tea Beta-50.0, Tea Coro-50.0, Tea Alfa-20.0", "Tea Beta-100.0, Tea Alfa-20.0", ""),
        "Grains": ("", "Rice Alfa-80.0", "Rice Beta-25.5"),
    }
    assert matrix(found) == want == matrix(jobs.category_extremes_matrix(spark, source))


def test_validated_rows_are_stored(spark, scratch_dir):
    source, output = data_dir("odd"), f"{scratch_dir}/lines"
    accepted = jobs.order_lines_accepted(spark, source, output).count()
    rejected = jobs.order_lines_quarantine(spark, source, output).count()  # the newest output now
    stored = spark.read.parquet(newest_output(spark, output)).groupBy("status").count()
    assert dict(map(tuple, stored.collect())) == {"accepted": accepted, "quarantine": rejected}
    assert accepted + rejected == SourceTables(spark, source).order_lines.count()


def test_lag_does_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, jobs.late_order_versions(spark, data_dir("sf0.001")).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == found[2]
