"""Query entry points: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is the folder holding the source tables as ``<name>.parquet``, or
a ``SourceTables`` already opened (for example over tables loaded from a
database).
The functions only wire tables into the plans; all logic lives in
``ledgerspark.plans``.  Reduced intermediates that feed several branches of a
report are written once below the shared checkpoint folder
(``session.materialize``); everything else stays lazy until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import (
    baskets,
    books,
    category,
    coauthors,
    demand,
    drivers,
    estimates,
    facts,
    names,
    orders,
    outliers,
    quality,
    regional,
    restatements,
    royalties,
    stock,
)
from ledgerspark.session import materialize, new_run_dir
from ledgerspark.sources.export import write_table
from ledgerspark.sources.load import SPLIT_KEYS, load_sources
from ledgerspark.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from ledgerspark.sources.split_plan import split_plan
from ledgerspark.sources.tables import SourceTables
from ledgerspark.streaming import category_extremes, order_audit
from ledgerspark.streaming import orders as order_streams


def _tables(spark: SparkSession, source: str | SourceTables) -> SourceTables:
    """The tables at a folder, or the given tables themselves.

    Passing one ``SourceTables`` to several queries makes them read the same
    snapshot: each table's file list is fixed when its DataFrame is first
    built and is reused by every query after that.
    """
    return source if isinstance(source, SourceTables) else SourceTables(spark, source)


def _bridge(t: SourceTables) -> DataFrame:
    return facts.employee_region_bridge(t.employee_territories, t.territories, t.regions)


# --- shared facts ---------------------------------------------------------


def employee_region_bridge(spark: SparkSession, source: str) -> DataFrame:
    return _bridge(_tables(spark, source))


def regional_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return facts.regional_sales_fact(
        t.sales_orders, t.order_lines, t.customers, t.products, _bridge(t)
    )


def category_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return facts.category_sales_fact(
        t.sales_orders, t.order_lines, t.customers, t.products, t.categories
    )


def royalty_sales_fact(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return facts.royalty_sales_fact(t.title_sales, t.titles, t.title_authors, t.authors)


# --- top customers per seller region and year ------------------------------


def customer_region_year_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return regional.customer_region_year_totals(
        t.sales_orders, t.order_lines, t.customers, _bridge(t)
    )


def top_customers_by_region_year(spark: SparkSession, source: str) -> DataFrame:
    totals = materialize(customer_region_year_totals(spark, source), "region-year-totals")
    return regional.top_customers_by_region_year(totals)


def top_customers_matrix(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    leaders = top_customers_by_region_year(spark, source)
    return regional.top_customers_matrix(leaders, regional.region_names(t.regions))


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return restatements.revenue_restatements(t.sales_orders, t.order_lines, _bridge(t))


def order_backlog_by_month(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return restatements.order_backlog_by_month(t.sales_orders, t.order_lines)


def suspect_order_lines(spark: SparkSession, source: str) -> DataFrame:
    return outliers.suspect_order_lines(_tables(spark, source).order_lines)


# --- least-bought product per customer and region ---------------------------


def customer_product_year_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return regional.customer_product_year_totals(
        t.sales_orders, t.order_lines, t.customers, t.products, _bridge(t)
    )


def _least_bought(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    totals = materialize(customer_product_year_totals(spark, source), "product-year-totals")
    least = materialize(regional.least_spend_rows(totals), "least-spend")
    choice = regional.least_bought_choice(least)
    return choice, regional.least_bought_years(least, choice)


def least_bought_years(spark: SparkSession, source: str) -> DataFrame:
    return _least_bought(spark, source)[1]


def least_bought_by_customer_region(spark: SparkSession, source: str) -> DataFrame:
    choice, years = _least_bought(spark, source)
    return regional.least_bought_by_customer_region(choice, years)


def least_bought_matrix(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return regional.least_bought_matrix(
        least_bought_by_customer_region(spark, source), regional.region_names(t.regions)
    )


def least_bought_matrix_unique_names(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return regional.least_bought_matrix_unique_names(
        least_bought_by_customer_region(spark, source), regional.region_names(t.regions)
    )


# --- category extremes -------------------------------------------------------


def _top_products(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    fact = category_sales_fact(spark, source)
    line_range = materialize(category.product_line_range(fact), "line-range")
    return fact, category.top_line_products(line_range)


def top_line_products(spark: SparkSession, source: str) -> DataFrame:
    return _top_products(spark, source)[1].drop("lo")


def top_product_buyers(spark: SparkSession, source: str) -> DataFrame:
    fact, top = _top_products(spark, source)
    return category.top_product_buyers(fact, top)


def _extremes(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    top = materialize(_top_products(spark, t)[1], "top-products")
    # Few lines can be extremes, so only those meet their orders a second time.
    lines = category.lines_at_ends(t.order_lines, top)
    fact = facts.category_sales_fact(t.sales_orders, lines, t.customers, t.products, t.categories)
    return materialize(category.extreme_buyer_rows(fact, top), "extreme-buyers")


def extreme_buyers(spark: SparkSession, source: str) -> DataFrame:
    return category.extreme_buyers(_extremes(spark, source))


def category_extremes_by_year(spark: SparkSession, source: str) -> DataFrame:
    return category.category_extremes_by_year(_extremes(spark, source))


def buyer_summary(spark: SparkSession, source: str) -> DataFrame:
    return category.buyer_summary(_extremes(spark, source))


def recent_category_sales(spark: SparkSession, source: str) -> DataFrame:
    from ledgerspark.operators.selection import trailing_years

    return trailing_years(category_sales_fact(spark, source), "order_year", 3)


def category_extremes_matrix(spark: SparkSession, source: str) -> DataFrame:
    return category.category_extremes_matrix(_extremes(spark, source))


def category_extremes_report(spark: SparkSession, source: str) -> DataFrame:
    """The category extremes matrix with its year columns named after their years."""
    extremes = _extremes(spark, source)
    titles = category.year_headers(extremes, "AÑO{slot} ({year})")
    return category.category_extremes_matrix(extremes).toDF("category_name", *titles)


# --- author earnings -----------------------------------------------------------


def author_rollup(spark: SparkSession, source: str) -> DataFrame:
    return royalties.author_rollup(royalty_sales_fact(spark, source))


def unallocated_share(spark: SparkSession, source: str) -> DataFrame:
    return royalties.unallocated_share(author_rollup(spark, source))


def author_earnings(spark: SparkSession, source: str) -> DataFrame:
    rollup = materialize(author_rollup(spark, source), "author-rollup")
    return royalties.author_earnings(rollup, royalties.unallocated_share(rollup))


def author_earnings_total(spark: SparkSession, source: str) -> DataFrame:
    return royalties.author_earnings_total(author_earnings(spark, source))


def title_revenue_split(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return royalties.title_revenue_split(t.title_sales, t.titles, t.title_authors)


def royalty_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return royalties.royalty_reconciliation(
        t.title_sales, t.titles, author_earnings_total(spark, source)
    )


def author_royalty_statements(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return royalties.author_royalty_statements(t.title_sales, t.titles, t.title_authors, t.authors)


# --- order analytics ---------------------------------------------------------


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.order_totals(t.sales_orders, t.order_lines)


def revenue_by_category_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.revenue_by_category_year(t.sales_orders, t.order_lines, t.products, t.categories)


def category_revenue_yoy(spark: SparkSession, source: str) -> DataFrame:
    return orders.category_revenue_yoy(revenue_by_category_year(spark, source))


def category_revenue_pivot(spark: SparkSession, source: str) -> DataFrame:
    return orders.category_revenue_pivot(revenue_by_category_year(spark, source))


def top_products_per_category_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.top_products_per_category_year(
        t.sales_orders, t.order_lines, t.products, t.categories
    )


def customer_category_spend(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_category_spend(t.sales_orders, t.order_lines, t.products, t.categories)


def product_sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.product_sales_by_year(t.sales_orders, t.order_lines, t.products)


def stock_allocation(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return stock.stock_allocation(t.sales_orders, t.order_lines, t.products)


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return drivers.revenue_change_drivers(t.sales_orders, t.order_lines, t.products, t.categories)


def product_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return demand.product_demand_forecast(t.sales_orders, t.order_lines, t.products)


def revenue_by_region_month(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.revenue_by_region_month(t.sales_orders, t.order_lines, _bridge(t)).select(
        "region_id", "region_name", "month", "revenue", "orders"
    )


def employee_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.employee_sales_ranking(t.sales_orders, t.order_lines, _bridge(t))


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_order_summary(t.sales_orders, t.order_lines, t.customers)


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_rfm_scores(customer_order_summary(spark, source), t.sales_orders)


def customer_running_spend(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_running_spend(t.sales_orders, t.order_lines)


def customer_top_orders(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_top_orders(t.sales_orders, t.order_lines)


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.customer_cohort_retention(t.sales_orders).select(
        "cohort_month", "months_since", "active", "cohort_size"
    )


def shipping_delay_by_carrier_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.shipping_delay_by_carrier_year(t.sales_orders)


def order_version_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the history table as the newest output of its folder, and read it back."""
    history = orders.order_version_history(_tables(spark, source).sales_orders)
    path = write_table(history, output or new_run_dir(spark, "order-history"))
    return spark.read.schema(history.schema).parquet(path)


def late_order_versions(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return orders.late_order_versions(t.sales_orders)


# --- names -----------------------------------------------------------------------


def product_name_variants(spark: SparkSession, source: str) -> DataFrame:
    return names.product_name_variants(_tables(spark, source).products)


def customer_namesakes(spark: SparkSession, source: str) -> DataFrame:
    return names.customer_namesakes(_tables(spark, source).customers)


def company_name_near_matches(spark: SparkSession, source: str) -> DataFrame:
    return names.company_name_near_matches(_tables(spark, source).customers)


# --- book sales ------------------------------------------------------------------


def author_sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return books.author_sales_by_year(t.title_sales, t.titles, t.title_authors, t.authors)


def publisher_sales_by_year(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return books.publisher_sales_by_year(t.title_sales, t.titles)


def store_top_titles(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return books.store_top_titles(t.title_sales, t.titles)


def payterms_summary(spark: SparkSession, source: str) -> DataFrame:
    return books.payterms_summary(_tables(spark, source).title_sales)


def coauthor_groups(spark: SparkSession, source: str) -> DataFrame:
    return coauthors.coauthor_groups(_tables(spark, source).title_authors)


# --- baskets ----------------------------------------------------------------------


def product_pair_counts(spark: SparkSession, source: str) -> DataFrame:
    return baskets.product_pair_counts(_tables(spark, source).order_lines)


def frequent_product_sets(spark: SparkSession, source: str) -> DataFrame:
    return baskets.frequent_product_sets(_tables(spark, source).order_lines)


# --- data quality ------------------------------------------------------------------


# Each validation writes accepted and rejected rows in one pass, to the folder named
# by ``output`` or to a fresh one, and returns the table asked for.


def _validated_lines(spark: SparkSession, source: str, output: str | None) -> tuple[str, str]:
    t = _tables(spark, source)
    classified = quality.classify_order_lines(t.order_lines, t.sales_orders, t.products)
    return quality.write_validated(classified, output or new_run_dir(spark, "order-lines"))


def order_lines_accepted(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    accepted, _ = _validated_lines(spark, source, output)
    return spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(accepted)


def order_lines_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    _, rejected = _validated_lines(spark, source, output)
    schema = quality.with_reason(SOURCE_SCHEMAS["order_lines"])
    return spark.read.schema(schema).parquet(rejected)


def title_sales_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    t = _tables(spark, source)
    classified = quality.classify_title_sales(t.title_sales, t.titles)
    _, rejected = quality.write_validated(classified, output or new_run_dir(spark, "title-sales"))
    return spark.read.schema(quality.with_reason(SOURCE_SCHEMAS["title_sales"])).parquet(rejected)


def source_schema_check(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    found = {name: t.raw(name) for name in SOURCE_TABLES}
    return spark.createDataFrame(quality.source_schema_check(found), quality.SCHEMA_CHECK_COLUMNS)


def orphan_key_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_key_report(_tables(spark, source))


def duplicate_row_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_row_report(_tables(spark, source))


# --- estimates -----------------------------------------------------------------------


def approx_customers_by_region_month(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return estimates.approx_customers_by_region_month(t.sales_orders, _bridge(t))


def line_total_quantiles_by_category(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return estimates.line_total_quantiles_by_category(t.order_lines, t.products, t.categories)


def heavy_hitter_products(spark: SparkSession, source: str) -> DataFrame:
    return estimates.heavy_hitter_products(_tables(spark, source).order_lines)


def sampled_revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return estimates.sampled_revenue_by_category(t.order_lines, t.products, t.categories)


# --- current orders and streams --------------------------------------------------


def _orders_path(source: str) -> str:
    return f"{source.rstrip('/')}/sales_orders.parquet"


def _lines_path(source: str) -> str:
    return f"{source.rstrip('/')}/order_lines.parquet"


# Each job below keeps its tables and its progress in ``state``, a folder on shared
# storage.  Called again with the same folder it takes in only what is new; without
# one it starts afresh in a folder of its own.


def sales_orders_latest(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    """Merge all order versions into a current-orders table and read it back."""
    log = order_streams.order_log(spark, state or new_run_dir(spark, "current-orders"))
    number = max([-1, *log.numbers()]) + 1
    order_streams.add_order_versions(log, _tables(spark, source).sales_orders, number)
    return order_streams.current_orders(log)


def sales_orders_stream_upsert(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "order-stream")
    return order_streams.update_orders(spark, _orders_path(source), state)


def daily_orders_stream(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "daily-orders")
    return order_streams.update_daily_orders(spark, _orders_path(source), state)


def order_change_log(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    state = state or new_run_dir(spark, "order-audit")
    return order_audit.update_order_audit(spark, _orders_path(source), state)


def top_customers_stream(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "top-customers")
    return order_streams.update_top_customers(
        spark, _orders_path(source), state, _tables(spark, source)
    )


def category_extremes_stream(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "category-extremes")
    return category_extremes.update_category_extremes(
        spark, _orders_path(source), state, _tables(spark, source)
    )


def incremental_regional_fact(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "regional-fact")
    return order_streams.update_regional_fact(
        spark, _orders_path(source), _lines_path(source), state, _tables(spark, source)
    )


def order_lines_stream_dedup(
    spark: SparkSession, source: str, state: str | None = None
) -> DataFrame:
    state = state or new_run_dir(spark, "line-dedup")
    return order_streams.run_line_dedup(
        spark, _lines_path(source), f"{state}/lines", f"{state}/checkpoint"
    )


# --- batch runs ------------------------------------------------------------------------


def sales_reports_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the four reports from one snapshot, in place of earlier ones; their statuses."""
    from ledgerspark.reports import run_sales_reports

    return run_sales_reports(spark, source, output or new_run_dir(spark, "reports"))


def written_report_cells(spark: SparkSession, source: str) -> DataFrame:
    """Write the four reports and read their files back, one row per cell."""
    from ledgerspark.reports import run_sales_reports, written_cells

    output = new_run_dir(spark, "reports")
    return written_cells(spark, output, run_sales_reports(spark, source, output))


def sales_source_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the twelve tables with declared schemas, in place of earlier copies; their row counts."""
    return load_sources(spark, target or new_run_dir(spark, "sources"), location=source)


def database_split_plan(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return split_plan({name: t[name] for name in SOURCE_TABLES}, SPLIT_KEYS)
