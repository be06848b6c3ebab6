"""The category extremes report, kept right as order versions arrive.

The report needs little of a product's lines in a year: those with the largest and the
smallest total, its ends.  So three tables are kept:

* the order versions, to learn what a batch changed;
* the lines that came or went, with product, year, buyer and total, dealt by product;
* the ends of each product and year.

A new line that lies between the ends alters nothing, and one beyond them takes their
place.  Only where a correction takes a line away from an end are the product's lines
read again to find the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.calendar import year_of
from ledgerspark.plans import category, facts
from ledgerspark.session import materialize
from ledgerspark.sources.batch_log import BATCH, BatchLog
from ledgerspark.sources.tables import SourceTables
from ledgerspark.streaming import orders as order_streams

GROUP = ["product_id", "order_year"]
LINE = [*GROUP, "customer_id", "line_total"]
ENDS = "product_id bigint, order_year int, customer_id string, line_total decimal(30,4)"
LINES = f"{ENDS}, lines bigint"


def line_changes(changes: DataFrame, order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines that came or went, by product, year, buyer and total.

    ``changes`` comes from ``order_changes``.  ``lines`` is 1 for a line that came and -1
    for one that went; equal lines of several orders are rows of their own.  Lines without
    a year, a total, a product or a known buyer are not in the report.
    """
    versions = changes.select(
        "order_id", "customer_id", year_of("order_date").alias("order_year"), "sign"
    ).where("order_year is not null")
    known = versions.join(customers.select("customer_id"), "customer_id", "left_semi")
    # A new version with the same buyer and year leaves its order's lines as they are.
    moved = materialize(
        known.groupBy("order_id", "customer_id", "order_year")
        .agg(F.sum("sign").alias("lines"))
        .where("lines <> 0"),
        "moved-orders",
    )
    lines = facts.line_totals(order_lines).where("line_total is not null and product_id is not null")
    return moved.join(lines.select("order_id", "product_id", "line_total"), "order_id").select(
        *LINE, "lines"
    )


def _present(changes: DataFrame) -> DataFrame:
    """The lines that are there after all ``changes``."""
    return changes.groupBy(*LINE).agg(F.sum("lines").alias("lines")).where("lines > 0").select(*LINE)


def _ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(F.max("line_total").alias("hi"), F.min("line_total").alias("lo"))


def _at_ends(rows: DataFrame) -> DataFrame:
    """The distinct lines with their group's largest or smallest total."""
    found = rows.join(_ranges(rows), GROUP).where("line_total = hi or line_total = lo")
    return found.select(*LINE).distinct()


def current_ends(ends: DataFrame) -> DataFrame:
    """Each group's rows from the last batch that wrote it, with the batch's number.

    A group that has lost all its lines has one row without a total.
    """
    last = ends.groupBy(*GROUP).agg(F.max(BATCH).alias(BATCH))
    return ends.join(last, [*GROUP, BATCH], "left_semi")


def changed_ends(lines: BatchLog, ends: BatchLog, number: int) -> DataFrame:
    """New ends of the groups whose ends batch ``number`` of ``lines`` alters.

    Of the lines that came, only those at the ends of their own batch can be new ends.
    """
    new = lines.read(after=number - 1, before=number + 1)
    stored = current_ends(ends.read(before=number, keys=new)).where("line_total is not null")
    ranges = _ranges(stored)

    def reaching(rows: DataFrame) -> DataFrame:
        beside = rows.join(ranges, GROUP, "left")
        return beside.where("hi is null or line_total >= hi or line_total <= lo")

    refilled = materialize(
        reaching(new.where("lines < 0")).select(*GROUP).distinct(), "groups-to-refill"
    )
    came = materialize(
        reaching(_at_ends(new.where("lines > 0"))).select(*LINE).join(refilled, GROUP, "left_anti"),
        "reaching-lines",
    )
    every = lines.read(before=number + 1, keys=refilled).join(refilled, GROUP, "left_semi")
    candidates = materialize(
        _present(every)
        .unionAll(stored.join(came, GROUP, "left_semi").select(*LINE))
        .unionAll(came)
        .distinct(),
        "end-candidates",
    )
    emptied = refilled.join(candidates, GROUP, "left_anti")
    return _at_ends(candidates).unionByName(emptied, allowMissingColumns=True)


def extremes_of_ends(ends: DataFrame, tables: SourceTables) -> DataFrame:
    """The report from the ends of each product and year."""
    fact = (
        ends.join(tables.customers.select("customer_id", "company_name"), "customer_id")
        .join(tables.products.select("product_id", "product_name", "category_id"), "product_id")
        .join(F.broadcast(tables.categories.select("category_id", "category_name")), "category_id")
    )
    top = category.top_line_products(category.product_line_range(fact))
    return category.category_extremes_by_year(category.extreme_buyer_rows(fact, top))


def update_category_extremes(
    spark: SparkSession,
    orders_path: str,
    state: str,
    tables: SourceTables,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all new order versions; returns the largest and smallest buyers of each
    category's top products per year.

    ``tables`` supplies order lines, customers, products and categories, which must stay
    the same for as long as ``state`` is used.
    """
    log = order_streams.order_log(spark, state)
    lines = BatchLog(spark, f"{state}/product_lines", LINES, "product_id")
    ends = BatchLog(spark, f"{state}/ends", ENDS, "product_id")

    def handle(batch: DataFrame, number: int) -> None:
        order_streams.add_order_versions(log, batch, number)
        changes = order_streams.order_changes(log, number)
        lines.write(line_changes(changes, tables.order_lines, tables.customers), number)
        ends.write(changed_ends(lines, ends, number), number)
        if number % order_streams.COMPACT_EVERY == order_streams.COMPACT_EVERY - 1:
            left = lines.read(before=number + 1).groupBy(*LINE)
            sums = left.agg(F.sum("lines").alias("lines"), F.max(BATCH).alias(BATCH))
            lines.compact(sums.where("lines <> 0"), number)
            ends.compact(current_ends(ends.read(before=number + 1)), number)

    stream = order_streams.read_stream(spark, orders_path, "sales_orders", max_files_per_trigger)
    order_streams.run_available(stream, handle, state)
    return extremes_of_ends(current_ends(ends.read()).where("line_total is not null"), tables)
