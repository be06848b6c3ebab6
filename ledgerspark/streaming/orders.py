"""Streaming jobs over arriving order versions and order lines.

Order versions arrive as Parquet files in any order, late ones included; none is
dropped for lateness.  Each micro-batch is added to a log of order versions (see
``sources.batch_log``), and the newest version of an order is its current one.
Derived tables are kept as logs as well:

* daily orders and freight, and spend per customer, seller region and year, hold
  what each batch changed: the new version of an order counts up and the version
  that it replaces counts down.  Readers add the changes up.
* the regional sales fact holds, for each refresh, all rows of the orders that got
  a new version or a new line.  Readers take an order's rows from its last refresh.

A batch looks at earlier batches only, so running it again after a stop writes the
same rows to the same folder.  Which files were read is kept in the stream's
checkpoint below the job's state folder; a later run reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.calendar import year_of
from ledgerspark.operators.versions import latest_version
from ledgerspark.plans import facts, regional
from ledgerspark.sources.batch_log import BATCH, BatchLog
from ledgerspark.sources.outputs import is_directory
from ledgerspark.sources.schemas import SOURCE_SCHEMAS
from ledgerspark.sources.tables import SourceTables

ORDER_KEY = "order_id"
ORDER_VERSION = "updated_at"
FREIGHT_TYPE = "decimal(29,4)"
SPEND_TYPE = regional.SPEND_TYPE
#: The log of order versions gets a new base after so many batches.
COMPACT_EVERY = 50

ORDERS = SOURCE_SCHEMAS["sales_orders"]
DAILY = (
    "order_day date, ship_country string, orders bigint, freight decimal(29,4), "
    "freight_values bigint"
)
SPEND = (
    "customer_id string, region_id int, region_name string, order_year int, "
    "spend decimal(38,4), orders bigint"
)
FACT = (
    "order_id bigint, order_customer_id string, customer_id string, company_name string, "
    "order_year int, product_id bigint, product_name string, unit_price decimal(19,4), "
    "quantity int, line_total decimal(30,4), region_id int, region_name string"
)
#: What the regional sales fact takes from an order version.
FACT_ORDER = ("order_id", "customer_id", "employee_id", "order_date", "updated_at")
ORDER_IDS = "order_id bigint"
REFRESHED = "order_batch bigint, line_batch bigint"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table`` at ``path``.

    ``path`` is a folder that new files land in, or a single file (then its
    folder is watched for files of that name only).  The declared schema is
    used, so files are never sampled to infer one.  ``max_files_per_trigger``
    caps the files per micro-batch (None: all new files in one batch).
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], state: str) -> None:
    """Give every batch of new files to ``handle``, keep progress in ``state``, and return."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- order versions ------------------------------------------------------------


def order_log(
    spark: SparkSession, state: str, columns: Sequence[str] = ORDERS.fieldNames()
) -> BatchLog:
    """The log of order versions, with those ``columns`` that its job needs."""
    fields = T.StructType([ORDERS[name] for name in columns])
    return BatchLog(spark, f"{state}/orders", fields, ORDER_KEY)


def add_order_versions(log: BatchLog, versions: DataFrame, number: int) -> None:
    """Add the newest version of each order in ``versions`` as one batch."""
    versions = versions.select(*log.columns)
    log.write(latest_version(versions, ORDER_KEY, ORDER_VERSION), number)
    if number % COMPACT_EVERY == COMPACT_EVERY - 1:
        log.compact(latest_version(log.read(before=number + 1), ORDER_KEY, ORDER_VERSION), number)


def current_orders(log: BatchLog) -> DataFrame:
    """The newest version of every order."""
    return latest_version(log.read(), ORDER_KEY, ORDER_VERSION).select(*log.columns)


def order_changes(log: BatchLog, number: int) -> DataFrame:
    """What batch ``number`` changed: ``sign`` 1 for an order's new version and -1 for
    the one that it replaces.

    A version that is not newer than those of earlier batches changes nothing.  Of
    those only the parts with the batch's orders are read.
    """
    incoming = log.read(after=number - 1, before=number + 1)
    earlier = log.read(before=number, keys=incoming)
    stored = latest_version(earlier, ORDER_KEY, ORDER_VERSION)
    incoming, stored = incoming.drop(BATCH), stored.drop(BATCH)
    other = f"_{ORDER_VERSION}"

    def beside(rows: DataFrame) -> DataFrame:
        return rows.select(ORDER_KEY, F.col(ORDER_VERSION).alias(other))

    new = incoming.join(beside(stored), ORDER_KEY, "left").where(
        F.col(other).isNull() | (F.col(ORDER_VERSION) > F.col(other))
    )
    old = stored.join(beside(incoming), ORDER_KEY).where(F.col(ORDER_VERSION) < F.col(other))
    columns = log.columns
    return new.select(*columns, F.lit(1).alias("sign")).unionAll(
        old.select(*columns, F.lit(-1).alias("sign"))
    )


# --- totals from changes ---------------------------------------------------------


def daily_changes(changes: DataFrame) -> DataFrame:
    """Change in orders and freight per day and country."""
    sign = F.col("sign")
    return (
        changes.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "ship_country")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(F.coalesce(F.col("freight"), F.lit(0)) * sign).alias("freight"),
            F.sum(F.col("freight").isNotNull().cast("int") * sign).alias("freight_values"),
        )
    )


def daily_totals(changes: DataFrame) -> DataFrame:
    """Orders and freight per day and country; freight is null where no order has one."""
    freight = F.when(F.sum("freight_values") > 0, F.sum("freight")).cast(FREIGHT_TYPE)
    return (
        changes.groupBy("order_day", "ship_country")
        .agg(F.sum("orders").cast("long").alias("orders"), freight.alias("freight"))
        .where(F.col("orders") > 0)
    )


def spend_changes(changes: DataFrame, order_lines: DataFrame, bridge: DataFrame) -> DataFrame:
    """Change in spend per customer, region and year.

    Only the lines of changed orders are read; they are summed per order before
    joining back, and orders fan out to their seller regions through the
    broadcast bridge.
    """
    versions = changes.select(
        ORDER_KEY, "customer_id", "employee_id", year_of("order_date").alias("order_year"), "sign"
    ).where(F.col("customer_id").isNotNull() & F.col("order_year").isNotNull())
    lines = order_lines.join(versions.select(ORDER_KEY), ORDER_KEY, "left_semi")
    totals = facts.per_order_lines(lines).select(ORDER_KEY, "order_total")
    spend: Column = F.sum(F.coalesce(F.col("order_total"), F.lit(0)) * F.col("sign"))
    return (
        versions.join(totals, ORDER_KEY, "left")
        .join(F.broadcast(bridge), "employee_id")
        .groupBy("customer_id", "region_id", "region_name", "order_year")
        .agg(spend.alias("spend"), F.sum("sign").alias("orders"))
    )


def spend_totals(changes: DataFrame) -> DataFrame:
    """Spend per customer, region and year with at least one order."""
    return (
        changes.groupBy("customer_id", "region_id", "region_name", "order_year")
        .agg(F.sum("spend").cast(SPEND_TYPE).alias("spend"), F.sum("orders").alias("orders"))
        .where(F.col("orders") > 0)
    )


# --- jobs --------------------------------------------------------------------------


def _bridge(tables: SourceTables) -> DataFrame:
    return facts.employee_region_bridge(
        tables.employee_territories, tables.territories, tables.regions
    )


def update_orders(
    spark: SparkSession, orders_path: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all new order versions; returns the current orders."""
    log = order_log(spark, state)
    _add_new_versions(log, orders_path, state, max_files_per_trigger)
    return current_orders(log)


def _add_new_versions(log, orders_path, state, max_files_per_trigger) -> None:
    stream = read_stream(log.spark, orders_path, "sales_orders", max_files_per_trigger)
    run_available(stream, lambda batch, number: add_order_versions(log, batch, number), state)


def _keep_totals(spark, orders_path, state, max_files_per_trigger, totals, change) -> None:
    log = order_log(spark, state)

    def handle(batch: DataFrame, number: int) -> None:
        add_order_versions(log, batch, number)
        totals.write(change(order_changes(log, number)), number)

    stream = read_stream(spark, orders_path, "sales_orders", max_files_per_trigger)
    run_available(stream, handle, state)


def update_daily_orders(
    spark: SparkSession, orders_path: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all new order versions; returns orders and freight per day and country."""
    totals = BatchLog(spark, f"{state}/daily", DAILY)
    _keep_totals(spark, orders_path, state, max_files_per_trigger, totals, daily_changes)
    return daily_totals(totals.read())


def update_top_customers(
    spark: SparkSession,
    orders_path: str,
    state: str,
    tables: SourceTables,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all new order versions; returns the top customers per region and year."""
    totals = BatchLog(spark, f"{state}/spend", SPEND)

    def change(changes: DataFrame) -> DataFrame:
        return spend_changes(changes, tables.order_lines, _bridge(tables))

    _keep_totals(spark, orders_path, state, max_files_per_trigger, totals, change)
    names = tables.customers.select("customer_id", "company_name")
    return regional.top_customers_by_region_year(
        spend_totals(totals.read()).join(names, "customer_id", "left")
    )


def update_regional_fact(
    spark: SparkSession,
    orders_path: str,
    lines_path: str,
    state: str,
    tables: SourceTables,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all new order versions and order lines; returns the regional sales fact.

    Orders with a new version or a new line get new rows; all others keep theirs.
    ``tables`` supplies customers, products and seller regions.
    """
    orders = order_log(spark, state, FACT_ORDER)
    _add_new_versions(orders, orders_path, state, max_files_per_trigger)
    new_lines = BatchLog(spark, f"{state}/lines", ORDER_IDS)
    run_available(
        read_stream(spark, lines_path, "order_lines", max_files_per_trigger),
        lambda batch, number: new_lines.write(batch.select(ORDER_KEY).distinct(), number),
        f"{state}/lines",
    )
    touched = BatchLog(spark, f"{state}/fact_orders", ORDER_IDS)
    fact = BatchLog(spark, f"{state}/fact", FACT)
    refreshed = BatchLog(spark, f"{state}/refreshed", REFRESHED)  # complete refreshes
    done = refreshed.read().orderBy(F.desc(BATCH)).first()
    orders_done, lines_done = (done.order_batch, done.line_batch) if done else (-1, -1)
    order_batch, line_batch = (max([-1, *log.numbers()]) for log in (orders, new_lines))
    number = done[BATCH] + 1 if done else 0
    if (order_batch, line_batch) != (orders_done, lines_done):
        since = [
            log.read(after=last).select(ORDER_KEY)
            for log, last in ((orders, orders_done), (new_lines, lines_done))
        ]
        touched.write(since[0].unionAll(since[1]).distinct(), number)
        ids = touched.read(after=number - 1, before=number + 1).select(ORDER_KEY)
        # Opened only now, so it has every line that the stream has seen.
        lines = spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(lines_path)
        rows = facts.regional_sales_fact(
            current_orders(orders).join(ids, ORDER_KEY, "left_semi"),
            lines.join(ids, ORDER_KEY, "left_semi"),
            tables.customers,
            tables.products,
            _bridge(tables),
        )
        fact.write(rows, number)
        progress = spark.createDataFrame([(order_batch, line_batch)], REFRESHED)
        refreshed.write(progress, number)
    rows = fact.read(before=number + 1)
    first = min([number, *touched.numbers()])
    if first < number:
        # Only what came after the first refresh can replace rows, so that is all that
        # they meet.
        last = touched.read(after=first, before=number + 1).groupBy(F.col(ORDER_KEY).alias("_id"))
        replaced = (F.col(ORDER_KEY) == F.col("_id")) & (F.col(BATCH) < F.col("_last"))
        rows = rows.join(last.agg(F.max(BATCH).alias("_last")), replaced, "left_anti")
    return rows.select(*fact.columns)


def run_line_dedup(
    spark: SparkSession,
    lines_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct order line once to ``output`` as lines arrive.

    Streaming deduplication over all five columns (nulls equal to nulls): the
    state store remembers every row already emitted, partitioned by the row's
    hash across the shuffle partitions, so its size is spread over the
    cluster.  The file sink's commit log makes the output exactly-once across
    restarts.  Returns the output table.
    """
    query = (
        read_stream(spark, lines_path, "order_lines", max_files_per_trigger)
        .dropDuplicates()
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SOURCE_SCHEMAS["order_lines"]).parquet(output)
