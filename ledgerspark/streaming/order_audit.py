"""An audit log of what each correction of an order changed.

Order versions arrive in any order.  All of them are kept in a log dealt by order, so a
batch reads back only the parts with its own orders.  Their changes are worked out anew
from all their versions, since a version that arrives late also alters what the next one
changed.  Readers take an order's changes from the last batch that had it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators.versions import latest_version
from ledgerspark.sources.batch_log import BATCH, BatchLog
from ledgerspark.streaming.orders import (
    ORDER_IDS,
    ORDER_KEY,
    ORDER_VERSION,
    ORDERS,
    read_stream,
    run_available,
)

CHANGES = (
    "order_id bigint, updated_at timestamp_ntz, previous_at timestamp_ntz, column_name string, "
    "old_value string, new_value string"
)


def version_changes(versions: DataFrame) -> DataFrame:
    """One row per order version and column that differs from the version before.

    Null equals null and differs from any value; text compares exactly.  Values are
    given as text.  Repeated versions count once.
    """
    before = Window.partitionBy(ORDER_KEY).orderBy(ORDER_VERSION)
    columns = [c for c in ORDERS.fieldNames() if c not in (ORDER_KEY, ORDER_VERSION)]
    pairs = latest_version(versions, [ORDER_KEY, ORDER_VERSION], ORDER_VERSION).select(
        ORDER_KEY,
        ORDER_VERSION,
        F.struct(*columns).alias("new"),
        F.lag(ORDER_VERSION).over(before).alias("previous_at"),
        F.lag(F.struct(*columns)).over(before).alias("old"),
    )

    def change(name: str) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.when(
            ~old.eqNullSafe(new),
            F.struct(
                F.lit(name).alias("column_name"),
                old.cast("string").alias("old_value"),
                new.cast("string").alias("new_value"),
            ),
        )

    changed = F.filter(F.array(*map(change, columns)), lambda c: c.isNotNull())
    return pairs.where("previous_at is not null").select(
        ORDER_KEY, ORDER_VERSION, "previous_at", F.inline(changed)
    )


def update_order_audit(
    spark: SparkSession, orders_path: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in all new order versions; returns all changes of all orders."""
    versions = BatchLog(spark, f"{state}/versions", ORDERS, ORDER_KEY)
    touched = BatchLog(spark, f"{state}/touched", ORDER_IDS)
    changes = BatchLog(spark, f"{state}/changes", CHANGES)

    def handle(batch: DataFrame, number: int) -> None:
        versions.write(latest_version(batch, [ORDER_KEY, ORDER_VERSION], ORDER_VERSION), number)
        ids = versions.read(after=number - 1, before=number + 1).select(ORDER_KEY).distinct()
        changes.write(version_changes(versions.read(before=number + 1, keys=ids)), number)
        touched.write(ids, number)

    stream = read_stream(spark, orders_path, "sales_orders", max_files_per_trigger)
    run_available(stream, handle, state)
    last = touched.read().groupBy(ORDER_KEY).agg(F.max(BATCH).alias(BATCH))
    return changes.read().join(last, [ORDER_KEY, BATCH], "left_semi").select(*changes.columns)
