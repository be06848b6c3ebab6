"""Spelling variants of product and company names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import fold_key
from ledgerspark.session import materialize


def product_name_variants(products: DataFrame) -> DataFrame:
    """Folded product names spelled in two or more distinct ways.

    name_key trims, collapses inner white space and lower-cases the name;
    spellings lists the distinct raw names in sorted order; products counts
    the product ids sharing the key.
    """
    keyed = products.where(F.col("product_name").isNotNull()).select(
        "product_id", "product_name", fold_key("product_name").alias("name_key")
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.array_sort(F.collect_set("product_name")).alias("spellings"),
            F.countDistinct("product_id").alias("products"),
        )
        .where(F.size("spellings") >= 2)
    )


def customer_namesakes(customers: DataFrame) -> DataFrame:
    """Company names (trimmed, case folded) held by two or more customer ids."""
    keyed = customers.where(F.col("company_name").isNotNull()).select(
        "customer_id", fold_key("company_name", collapse_inner=False).alias("name_key")
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("customers"))
        .withColumn("customer_count", F.size("customers").cast("bigint"))
        .where(F.col("customer_count") >= 2)
        .select("name_key", "customer_count", "customers")
    )


def company_name_near_matches(customers: DataFrame) -> DataFrame:
    """Pairs of folded company names that differ by one character put in, left out or
    replaced, with the number of customers of each.

    Two names of one length are such a pair if they are equal once the character at one
    place is left out of both; of two others, the longer one equals the shorter one with
    a character left out.  So each name is looked up by what is left of it without each
    of its characters.  Names that meet there are pairs, not mere candidates, so however
    many names begin or end alike, no more rows are joined than there are pairs.
    """
    folded = customers.select(fold_key("company_name").alias("name")).where("name <> ''")
    counted = folded.groupBy("name").agg(F.count(F.lit(1)).alias("customers"))
    names = materialize(counted.withColumn("id", F.md5("name")), "names")
    length = F.length("name")
    without_one = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.xxhash64(
            F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, length))
        ),
    )
    # Rows of their own hold digests only, as a long name has many of them.
    shortened = materialize(names.select("id", F.posexplode(without_one).alias("place", "rest")), "names")
    others = shortened.withColumnRenamed("id", "other")
    replaced = shortened.join(others, ["place", "rest"]).where("id < other").select("id", "other")
    whole = names.select(F.col("id").alias("other"), F.xxhash64("name").alias("rest"))
    put_in = shortened.join(whole, "rest").select("id", "other")

    first = names.select("id", F.col("name").alias("first"), F.col("customers").alias("of_first"))
    second = names.select(
        F.col("id").alias("other"), F.col("name").alias("second"), F.col("customers").alias("of_second")
    )
    in_order = F.col("first") < F.col("second")
    return (
        replaced.unionAll(put_in)
        .distinct()
        .join(first, "id")
        .join(second, "other")
        .where(F.levenshtein("first", "second", 1) == 1)
        .select(
            F.least("first", "second").alias("name_a"),
            F.greatest("first", "second").alias("name_b"),
            F.when(in_order, F.col("of_first")).otherwise(F.col("of_second")).alias("customers_a"),
            F.when(in_order, F.col("of_second")).otherwise(F.col("of_first")).alias("customers_b"),
        )
    )
