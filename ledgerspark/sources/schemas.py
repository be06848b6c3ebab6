"""Declared schemas of the twelve source tables.

Reports read every table with these schemas instead of inferring types, so a
source that drifts (a renamed column, a price stored as double) is caught by
``check_schema`` before any report runs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "regions": _schema(("region_id", T.IntegerType()), ("region_name", T.StringType())),
    "categories": _schema(
        ("category_id", T.IntegerType()),
        ("category_name", T.StringType()),
        ("description", T.StringType()),
    ),
    "territories": _schema(
        ("territory_id", T.IntegerType()),
        ("territory_name", T.StringType()),
        ("region_id", T.IntegerType()),
    ),
    "employee_territories": _schema(
        ("employee_id", T.LongType()), ("territory_id", T.IntegerType())
    ),
    "customers": _schema(
        ("customer_id", T.StringType()),
        ("company_name", T.StringType()),
        ("contact_name", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("phone", T.StringType()),
    ),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("supplier_id", T.LongType()),
        ("category_id", T.IntegerType()),
        ("quantity_per_unit", T.StringType()),
        ("unit_price", MONEY),
        ("units_in_stock", T.IntegerType()),
        ("discontinued", T.BooleanType()),
    ),
    "sales_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("employee_id", T.LongType()),
        ("order_date", TS),
        ("required_date", TS),
        ("shipped_date", TS),
        ("ship_via", T.IntegerType()),
        ("freight", MONEY),
        ("ship_name", T.StringType()),
        ("ship_city", T.StringType()),
        ("ship_country", T.StringType()),
        ("updated_at", TS),
    ),
    "order_lines": _schema(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("unit_price", MONEY),
        ("quantity", T.IntegerType()),
        ("discount", T.FloatType()),
    ),
    "authors": _schema(
        ("au_id", T.StringType()),
        ("au_lname", T.StringType()),
        ("au_fname", T.StringType()),
        ("phone", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("contract", T.BooleanType()),
    ),
    "titles": _schema(
        ("title_id", T.LongType()),
        ("title", T.StringType()),
        ("type", T.StringType()),
        ("pub_id", T.StringType()),
        ("price", MONEY),
        ("advance", MONEY),
        ("royalty", T.IntegerType()),
        ("notes", T.StringType()),
        ("pubdate", TS),
    ),
    "title_authors": _schema(
        ("au_id", T.StringType()),
        ("title_id", T.LongType()),
        ("au_ord", T.IntegerType()),
        ("royaltyper", T.IntegerType()),
    ),
    "title_sales": _schema(
        ("stor_id", T.StringType()),
        ("ord_num", T.StringType()),
        ("ord_date", TS),
        ("qty", T.IntegerType()),
        ("payterms", T.StringType()),
        ("title_id", T.LongType()),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables of a fixed size at every scale.  Only these are broadcast by hint;
# every other join leaves the choice to Spark's size check.
FIXED_SIZE_TABLES = frozenset({"regions", "categories", "territories", "employee_territories"})
