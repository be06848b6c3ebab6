"""Even key ranges for parallel reads of a database, planned from exact counts.

Ranges between a key's smallest and largest value are uneven where keys are.  Here rows
are counted for each key and added up in key order, and a range ends where its share is
full.  A key with more rows than a share gets a range of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ranking import in_sections, running_totals

SHARE_ROWS = 100_000


def range_condition(key: str, lower: str, upper: str, is_text: str, quote: str = "`") -> Column:
    """SQL for ``lower <= key < upper``; rows without a key belong to the first range.

    The arguments name columns that hold the key's name, the limits and whether it is text.
    Text is compared by its UTF-8 bytes, whatever the column's character set and collation.
    """
    lower, upper, text = F.col(lower), F.col(upper), F.col(is_text)
    name = F.concat(F.lit(quote), F.col(key), F.lit(quote))
    by_bytes = F.concat(F.lit("CAST(CONVERT("), name, F.lit(" USING utf8mb4) AS BINARY)"))
    place = F.when(text, by_bytes).otherwise(name)

    def value(bound: Column) -> Column:
        in_hex = F.concat(F.lit("X'"), F.hex(F.encode(bound, "UTF-8")), F.lit("'"))
        return F.when(text, in_hex).otherwise(bound)

    below = F.concat(place, F.lit(" < "), value(upper))
    above = F.concat(place, F.lit(" >= "), value(lower))
    return (
        F.when(lower.isNull() & upper.isNull(), F.lit("1 = 1"))
        .when(lower.isNull(), F.concat(below, F.lit(" OR "), name, F.lit(" IS NULL")))
        .when(upper.isNull(), above)
        .otherwise(F.concat(above, F.lit(" AND "), below))
    )


def split_plan(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    share_rows: int = SHARE_ROWS,
    quote: str = "`",
) -> DataFrame:
    """The ranges in which to read each of ``tables`` by its column in ``keys``.

    One row for each ``table_name`` and ``split_no`` (from 1, in key order), with
    ``key_column``, the limits ``lower`` (included) and ``upper`` as text (null: none), the
    exact ``row_count``, and the range as the SQL condition ``predicate`` for
    ``jdbc.read_split``.  Keys are whole numbers, or text in the order of its bytes.

    No range holds twice ``share_rows`` rows, unless all of them have one key, and n rows
    make at most 1 + 2n / ``share_rows`` ranges.  An empty table has one range.
    """

    def has_text_key(table: str) -> bool:
        return tables[table].schema[keys[table]].dataType.typeName() == "string"

    def counted(table: str) -> DataFrame:
        key, is_text = F.col(keys[table]), has_text_key(table)
        return tables[table].select(
            F.lit(table).alias("table_name"),
            (F.lit(None) if is_text else key).cast("long").alias("number"),
            (key if is_text else F.lit(None)).cast("string").alias("text"),
        )

    order = ["number", "text"]
    counts = (
        reduce(DataFrame.unionAll, map(counted, tables))
        .groupBy("table_name", *order)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sections = in_sections(counts, ["table_name"], order)
    placed = running_totals(sections, ["table_name"], order, {"so_far": F.col("n")})
    share = F.floor((F.col("so_far") - F.col("n")) / share_rows)
    # The keys after a large one lie in a later share, so it never parts a share in two.
    large = F.col("n") >= share_rows
    ranges = placed.groupBy("table_name", share.alias("share"), large.alias("large")).agg(
        F.min("number").alias("number"), F.min("text").alias("text"), F.sum("n").alias("row_count")
    )
    in_order = Window.partitionBy("table_name").orderBy("share", "large")
    first_key = F.coalesce(F.col("number").cast("string"), "text")
    number = F.row_number().over(in_order)
    limits = ranges.select(
        "table_name",
        number.alias("split_no"),
        F.when(number > 1, first_key).alias("lower"),
        F.lead(first_key).over(in_order).alias("upper"),
        "row_count",
    )
    listed = [(table, keys[table], has_text_key(table)) for table in tables]
    return (
        counts.sparkSession.createDataFrame(listed, "table_name string, key_column string, is_text boolean")
        .join(limits, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("split_no", F.lit(1)).alias("split_no"),
            "key_column",
            "lower",
            "upper",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            range_condition("key_column", "lower", "upper", "is_text", quote).alias("predicate"),
        )
    )
