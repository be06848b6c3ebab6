"""Exact money arithmetic.

Amounts stay decimals end to end.  Ties between totals decide which customers a
report names, and float sums would make those ties depend on how rows were
partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(price: str | Column = "unit_price", quantity: str | Column = "quantity") -> Column:
    """Unit price times quantity: decimal(19,4) x int gives decimal(30,4).

    Null when either side is null; no discount or tax is applied.
    """
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity


def share_amount(price: Column, quantity: Column, percent: Column) -> Column:
    """price x quantity x percent / 100 as decimal(38,6); a null operand counts 0.

    Multiplying by 0.01 keeps the division exact (six decimal places).
    """
    amount = price * quantity * percent * F.lit(0.01).cast("decimal(2,2)")
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,6)")


def scaled_amount(amount: Column, part: Column, whole: Column) -> Column:
    """amount x part / whole to four decimals, halves away from zero.

    ``part`` and ``whole`` are positive whole numbers.  Rounding happens once: all
    steps before it are exact, on ten-thousandths.
    """
    units = (F.abs(amount) * 10_000).cast("decimal(38,0)")
    top = units * part * 2 + whole
    rounded = (top - top % (whole * 2)) / (whole * 2)
    exact = rounded.cast("decimal(34,0)") * F.lit("0.0001").cast("decimal(4,4)")
    return F.when(amount < 0, -exact).otherwise(exact)


def sum_or_zero(column: str | Column, dtype: str = "decimal(38,4)") -> Column:
    """Sum that skips nulls and gives 0 for a group of nulls only."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(column), F.lit(0)).cast(dtype)


def render_amount(amount: Column) -> Column:
    """Plain decimal text with at least one and no trailing fractional zeros.

    50.0000 -> '50.0', 25.5000 -> '25.5', 7.1250 -> '7.125'; never an exponent.
    Null renders as 'nan', the way a missing float prints.
    """
    text = amount.cast("string")
    text = F.when(F.instr(text, ".") == 0, F.concat(text, F.lit(".0"))).otherwise(text)
    trimmed = F.regexp_replace(text, r"(\.\d*?[0-9])0+$", "$1")
    return F.coalesce(trimmed, F.lit("nan"))
