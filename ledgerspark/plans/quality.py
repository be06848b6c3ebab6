"""Data-quality jobs: rule-based validation with quarantine, schema checks,
orphan keys and repeated rows.

Validation classifies every input row exactly once: the first rule it breaks
becomes its ``reason``, and rows without a reason are accepted.  Accepted and
rejected rows are written by one job into two folders, so the classification
runs once however large the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.outputs import is_directory, new_output
from ledgerspark.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

# Rules for order lines and title sales, in the order they are checked.
ORDER_LINE_RULES = (
    "unknown_order",
    "null_product",
    "unknown_product",
    "null_price",
    "negative_price",
    "null_quantity",
    "non_positive_quantity",
)
TITLE_SALE_RULES = (
    "null_title",
    "unknown_title",
    "null_date",
    "null_quantity",
    "non_positive_quantity",
)


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, or null when none does."""
    reason = None
    for name, broken in reversed(rules):
        reason = F.when(broken, F.lit(name)).otherwise(reason if reason is not None else F.lit(None))
    return reason.cast("string")


def _key_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def classify_order_lines(
    order_lines: DataFrame, sales_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Every order line with ``reason``: the first rule it breaks, null if none."""
    known_orders = _key_flag(sales_orders, "order_id", "_order_known")
    known_products = _key_flag(products, "product_id", "_product_known")
    flagged = order_lines.join(known_orders, "order_id", "left").join(
        known_products, "product_id", "left"
    )
    reason = first_broken_rule(
        [
            ("unknown_order", F.col("_order_known").isNull()),
            ("null_product", F.col("product_id").isNull()),
            ("unknown_product", F.col("_product_known").isNull()),
            ("null_price", F.col("unit_price").isNull()),
            ("negative_price", F.col("unit_price") < 0),
            ("null_quantity", F.col("quantity").isNull()),
            ("non_positive_quantity", F.col("quantity") <= 0),
        ]
    )
    return flagged.select(*order_lines.columns, reason.alias("reason"))


def classify_title_sales(title_sales: DataFrame, titles: DataFrame) -> DataFrame:
    """Every title sale with ``reason``: the first rule it breaks, null if none."""
    known = _key_flag(titles, "title_id", "_title_known")
    flagged = title_sales.join(known, "title_id", "left")
    reason = first_broken_rule(
        [
            ("null_title", F.col("title_id").isNull()),
            ("unknown_title", F.col("_title_known").isNull()),
            ("null_date", F.col("ord_date").isNull()),
            ("null_quantity", F.col("qty").isNull()),
            ("non_positive_quantity", F.col("qty") <= 0),
        ]
    )
    return flagged.select(*title_sales.columns, reason.alias("reason"))


def with_reason(schema: T.StructType) -> T.StructType:
    """The schema of a table's rejected rows."""
    return T.StructType([*schema.fields, T.StructField("reason", T.StringType())])


def write_validated(classified: DataFrame, path: str) -> tuple[str, str]:
    """Write accepted and rejected rows in one pass, as the newest output of ``path``.

    Returns the two folders: ``status=accepted`` holds the passing rows unchanged,
    ``status=quarantine`` the failing rows with their reason.
    """
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    spark = classified.sparkSession
    output = new_output(spark, path)
    classified.withColumn("status", status).write.partitionBy("status").parquet(output)
    folders = f"{output}/status=accepted", f"{output}/status=quarantine"
    for folder in folders:
        if not is_directory(spark, folder):  # no such row: an empty table
            classified.limit(0).write.parquet(folder)
    return folders


def source_schema_check(found: dict[str, DataFrame]) -> list[tuple[str, str, str | None, str | None, str]]:
    """Compare each table's stored schema with its declared schema.

    ``found`` maps table names to DataFrames read without a declared schema
    (only the Parquet footers are read).  Returns one row per table and
    column in the union of both sides with status 'ok', 'missing',
    'unexpected' or 'type_mismatch'.
    """
    rows = []
    for table in SOURCE_TABLES:
        declared = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS[table].fields}
        stored = (
            {f.name: f.dataType.simpleString() for f in found[table].schema.fields}
            if table in found
            else {}
        )
        for column in list(declared) + [c for c in stored if c not in declared]:
            d, s = declared.get(column), stored.get(column)
            if d is None:
                status = "unexpected"
            elif s is None:
                status = "missing"
            elif d != s:
                status = "type_mismatch"
            else:
                status = "ok"
            rows.append((table, column, d, s, status))
    return rows


SCHEMA_CHECK_COLUMNS = "table_name string, column_name string, declared_type string, found_type string, status string"


def require_schemas_ok(check: list[tuple]) -> None:
    """Raise when any row of ``source_schema_check`` is not 'ok'."""
    bad = [row for row in check if row[-1] != "ok"]
    if bad:
        listed = ", ".join(f"{table}.{column}: {status}" for table, column, *_, status in bad)
        raise ValueError(f"source schemas differ from the declared ones: {listed}")


# Foreign keys checked by the orphan report: (table, column, target table, target column).
REFERENCES = (
    ("order_lines", "order_id", "sales_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "employee_id", "employee_territories", "employee_id"),
    ("products", "category_id", "categories", "category_id"),
    ("territories", "region_id", "regions", "region_id"),
    ("employee_territories", "territory_id", "territories", "territory_id"),
    ("title_sales", "title_id", "titles", "title_id"),
    ("title_authors", "title_id", "titles", "title_id"),
    ("title_authors", "au_id", "authors", "au_id"),
)


def orphan_key_report(tables) -> DataFrame:
    """Per reference: all rows, rows with a null key, rows whose key has no target.

    Each reference is one left join of the key column against the target's
    distinct keys, aggregated to a single row; Spark runs the ten branches as
    one job.
    """
    parts = []
    for table, column, target, target_column in REFERENCES:
        child = tables[table].select(F.col(column).alias("_key"))
        keys = (
            tables[target]
            .select(F.col(target_column).alias("_key"))
            .where(F.col("_key").isNotNull())
            .distinct()
            .withColumn("_found", F.lit(True))
        )
        parts.append(
            child.join(keys, "_key", "left").agg(
                F.lit(f"{table}.{column}").alias("reference"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("_key").isNull(), 1)).alias("null_rows"),
                F.count(F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), 1)).alias(
                    "orphan_rows"
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report(tables) -> DataFrame:
    """Per table: rows, rows after removing exact repeats, and first-column
    values occurring on more than one row (nulls ignored)."""
    parts = []
    for table in SOURCE_TABLES:
        df = tables[table]
        key = df.columns[0]
        totals = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        repeated = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("repeated_keys"))
        )
        parts.append(
            totals.select(
                F.lit(table).alias("table_name"),
                "rows",
                distinct.scalar().alias("distinct_rows"),
                repeated.scalar().alias("repeated_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
