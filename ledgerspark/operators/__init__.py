"""Reusable DataFrame operators the reports are composed of."""
from ledgerspark.operators.selection import (
    extreme_rows,
    group_leaders,
    lowest_per_group,
    top_n_with_ties,
    trailing_years,
)
from ledgerspark.operators.versions import latest_version, version_history

__all__ = [
    "extreme_rows",
    "group_leaders",
    "latest_version",
    "lowest_per_group",
    "top_n_with_ties",
    "trailing_years",
    "version_history",
]
