"""Writing finished reports and tables.

Each is written to a new folder below the one given, see ``ledgerspark.sources.outputs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.outputs import new_output, newest_output

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    single_file: bool = False,
) -> str:
    """Write a report with a header row as the newest output of ``path``; returns its folder.

    CSV keeps empty strings and nulls apart (an empty cell is written as
    ``""``, a null as nothing) and doubles quotes, so ``read_report`` returns the
    text as it was.  Spark's commit protocol publishes files only
    when the whole job succeeds, so a report that fails while it is computed
    leaves no partial files.  ``single_file`` funnels the write through one
    task; use it only for reports bounded by reference data (a year x region
    matrix), never for one that grows with the customers.
    """
    out = df.coalesce(1) if single_file else df
    writer, folder = out.write, new_output(df.sparkSession, path)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, emptyValue='""')
    writer.format(fmt).save(folder)
    return folder


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest CSV report written to ``path``, with every cell as text."""
    # With another sign for null, only cells without quotes are null.
    options = CSV_OPTIONS | {"nullValue": "\0", "multiLine": True}
    return spark.read.options(**options).csv(newest_output(spark, path) or path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a table as the newest output of ``path``; returns its folder."""
    folder = new_output(df.sparkSession, path)
    df.write.format(fmt).save(folder)
    return folder
