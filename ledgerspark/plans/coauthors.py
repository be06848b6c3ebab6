"""Co-author groups: connected components of the author-title graph.

Authors and titles form a bipartite graph with one edge per (au_id, title_id)
of title_authors.  Two authors are in one group when a path of shared titles
joins them.  Authors are never paired with each other: each author of a title is
linked to the title's smallest au_id, a grouped minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.components import connected_components


def coauthor_groups(title_authors: DataFrame) -> DataFrame:
    """One row per au_id with ``group_id`` (smallest au_id of its group) and ``group_size``."""
    edges = title_authors.select("au_id", "title_id").where(
        F.col("au_id").isNotNull() & F.col("title_id").isNotNull()
    )
    first = edges.groupBy("title_id").agg(F.min("au_id").alias("_first"))
    components = connected_components(edges.join(first, "title_id"), "au_id", "_first")
    labels = (
        edges.select("au_id")
        .distinct()
        .join(components, F.col("au_id") == F.col("node"), "left")
        .select("au_id", F.coalesce("component", "au_id").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("au_id", "group_id", "group_size")
