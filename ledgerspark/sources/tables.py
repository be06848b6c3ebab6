"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.schemas import SOURCE_SCHEMAS


def read_table(
    spark: SparkSession, location: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read ``<location>/<name>.<fmt>`` with the declared schema of ``name``.

    Columns are pruned and filters pushed into the Parquet scan by Catalyst, so
    callers select only what they use.
    """
    path = f"{location.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(SOURCE_SCHEMAS[name]).format(fmt).load(path)


class SourceTables:
    """Lazy access to the twelve source tables of one location.

    Each attribute (``tables.sales_orders``) is a DataFrame over the stored
    table; nothing is read until an action runs.  ``overrides`` lets callers
    substitute any table, for example one already loaded from a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        fmt: str = "parquet",
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source table {name!r}")
        if name not in self._frames:
            if self.location is None:
                raise KeyError(f"no location given and no frame for {name!r}")
            self._frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def raw(self, name: str) -> DataFrame:
        """The table as stored, with its own schema, for schema checks."""
        path = f"{self.location.rstrip('/')}/{name}.{self.fmt}"
        return self.spark.read.format(self.fmt).load(path)
