"""Column expressions used across the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from ledgerspark.functions.calendar import month_start, year_of
from ledgerspark.functions.money import (
    line_total,
    render_amount,
    scaled_amount,
    share_amount,
    sum_or_zero,
)

__all__ = [
    "line_total",
    "month_start",
    "render_amount",
    "scaled_amount",
    "share_amount",
    "sum_or_zero",
    "year_of",
]
