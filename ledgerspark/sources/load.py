"""Loading the twelve source tables into columnar tables.

Each table is read whole with its declared schema, from Parquet files or from
a database over JDBC (split on its key column), and
written as Parquet under the target folder, as the newest copy.  A
table whose stored columns or types differ from the declared ones is not
loaded: its row says 'schema_mismatch' and the other tables still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources import jdbc
from ledgerspark.sources.export import write_table
from ledgerspark.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from ledgerspark.sources.tables import SourceTables

# Key columns the tables are split on for parallel JDBC reads.  Sales are
# split by store: one title alone has many of them.
SPLIT_KEYS = {
    "sales_orders": "order_id",
    "order_lines": "order_id",
    "products": "product_id",
    "titles": "title_id",
    "title_sales": "stor_id",
    "customers": "customer_id",
    "authors": "au_id",
    "title_authors": "au_id",
    "employee_territories": "employee_id",
    "regions": "region_id",
    "categories": "category_id",
    "territories": "territory_id",
}

LOAD_COLUMNS = "table_name string, rows_loaded bigint, status string"


def _matches(found: DataFrame, table: str) -> bool:
    declared = [(f.name, f.dataType.simpleString()) for f in SOURCE_SCHEMAS[table].fields]
    stored = [(f.name, f.dataType.simpleString()) for f in found.schema.fields]
    return sorted(declared) == sorted(stored)


def _stored_from_files(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def _stored_from_jdbc(spark: SparkSession, url: str, table: str, props: dict) -> DataFrame:
    # Only the database's column list is fetched here (WHERE 1=0 returns no rows).
    return spark.read.option("preferTimestampNTZ", "true").jdbc(
        url, f"(SELECT * FROM {table} WHERE 1=0) probe", properties=props
    )


def load_sources(
    spark: SparkSession,
    target: str,
    location: str | None = None,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    splits: int = jdbc.DEFAULT_SPLITS,
    tables=SOURCE_TABLES,
) -> DataFrame:
    """Copy each source table to a new folder below ``<target>/<table>``; one status row
    per table.

    Give ``location`` (a folder of ``<table>.parquet``) or a JDBC ``url``.  Rows
    are copied unchanged, repeats and nulls kept; ``rows_loaded`` is counted
    from the written copy.
    """
    if (location is None) == (url is None):
        raise ValueError("give exactly one of location and url")
    props = properties or {}
    results = []
    for table in tables:
        schema = SOURCE_SCHEMAS[table]
        if location is not None:
            stored = _stored_from_files(spark, location, table)
        else:
            stored = _stored_from_jdbc(spark, url, table, props)
        if not _matches(stored, table):
            results.append((table, 0, "schema_mismatch"))
            continue
        if location is not None:
            data = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}.parquet")
        else:
            data = jdbc.read_split(spark, url, table, schema, SPLIT_KEYS.get(table), splits, props)
        out = write_table(data.select(*schema.fieldNames()), f"{target.rstrip('/')}/{table}")
        results.append((table, spark.read.schema(schema).parquet(out).count(), "ok"))
    return spark.createDataFrame(results, LOAD_COLUMNS)


def database_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    splits: int = jdbc.DEFAULT_SPLITS,
) -> SourceTables:
    """The twelve source tables read straight from a database, split on their keys.

    Every query in ``ledgerspark.jobs`` accepts the result in place of a
    folder.  The key bounds are fetched now (one small query per table); the
    rows are read when a query first uses them.
    """
    frames = {
        table: jdbc.read_split(
            spark, url, table, SOURCE_SCHEMAS[table], SPLIT_KEYS.get(table), splits, properties
        )
        for table in SOURCE_TABLES
    }
    return SourceTables(spark, overrides=frames)
