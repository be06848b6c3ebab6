"""Shared openings of conversations, as a prefix trie with totals per subtree.

A node stands for a sequence of turns that at least one conversation begins with.
It is known by its smallest member conversation and its depth.  Prefixes are told
apart by a running hash, so no conversation is gathered in one place.

The totals come from tree contraction.  Each round first rakes: nodes without
children hand what they hold to their parent and leave.  Then it compresses: in a
chain of nodes with one child each, a node takes over the ones below it, which
leave too, and what lies above them in the chain is noted.  So the number of rounds
follows the logarithm of the tree's size, not its depth.  Once the tree is gone, the
rounds are undone in reverse: a node that was taken over has the total of the node
that took it, less what was noted.

A node keeps the exclusive-or of its children's ids.  Once it has one child left,
that is the child's id, so children are found without joining them to their parent,
which may have a third of all nodes as its children.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ranking import in_sections, running_totals
from ledgerspark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Chains are compressed in stretches of 2**6 turns, of 2**12 in the next round, and so on.
_STRETCH_BITS = 6
_IDS_PER_CHUNK_BITS = 16


def turn_prefixes(
    turns: DataFrame, conversation: str, order: list[str], role: str, text: str
) -> DataFrame:
    """Per turn ``conv``, ``depth`` (from 1), ``prefix`` and ``before`` (128-bit hashes
    of the turns up to it, with and without itself) and ``words`` of its text."""
    role_or_empty, text_or_empty = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"),
        *[F.col(name).alias(f"by_{i}") for i, name in enumerate(order)],
        F.md5(F.concat(F.length(role_or_empty), F.lit(":"), role_or_empty, text_or_empty)).alias(
            "turn"
        ),
        F.regexp_count(text_or_empty, F.lit(WORD)).cast("long").alias("words"),
    )
    # Turns that tie in the given order follow their hash, so the result is the same each time.
    along = [*(f"by_{i}" for i in range(len(order))), "turn"]
    sections = in_sections(rows, ["conv"], along)
    placed = running_totals(sections, ["conv"], along, {"depth": F.lit(1).cast("long")})
    placed = placed.withColumns(
        {f"hash_{i}": F.xxhash64(F.lit(i), "turn", "depth") for i in (1, 2)}
    )
    summed = running_totals(
        placed,
        ["conv"],
        ["depth"],
        {"prefix_1": F.col("hash_1"), "prefix_2": F.col("hash_2")},
        total=F.bit_xor,
        add=lambda a, b: a.bitwiseXOR(b),
    )
    without_last = [F.col(f"prefix_{i}").bitwiseXOR(F.col(f"hash_{i}")) for i in (1, 2)]
    return summed.select(
        "conv",
        "depth",
        F.struct("prefix_1", "prefix_2").alias("prefix"),
        F.struct(*[c.alias(f"prefix_{i}") for i, c in enumerate(without_last, 1)]).alias("before"),
        "words",
    )


def id_list_digests(ids: DataFrame) -> DataFrame:
    """Per ``depth`` and ``prefix`` the SHA-256 of its ``conv`` ids, ascending, joined by commas.

    Ids are joined in chunks of a bounded range first; the digest then reads one
    chunk after the other, so a node where very many conversations end takes no
    more memory than any other.
    """
    chunks = (
        ids.groupBy("depth", "prefix", F.shiftright("conv", _IDS_PER_CHUNK_BITS).alias("chunk"))
        .agg(F.array_sort(F.collect_set("conv")).alias("ids"))
        .select(
            "depth",
            "prefix.*",
            "chunk",
            F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"),
        )
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, found = None, None, []
        for batch in batches:
            for depth, first, second, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (depth, first, second) == node:
                    running.update(b",")
                else:
                    if node is not None:
                        found.append((*node, running.hexdigest()))
                    node, running = (depth, first, second), sha256()
                running.update(ids.encode())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
                found = []
        if node is not None:
            found.append((*node, running.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    names = ["depth", "prefix_1", "prefix_2", "ends_sha256"]
    node_columns = names[:3]
    return (
        chunks.repartition(*node_columns)
        .sortWithinPartitions(*node_columns, "chunk")
        .select(*node_columns, "ids")
        .mapInArrow(digest, "depth long, prefix_1 long, prefix_2 long, ends_sha256 string")
        .select("depth", F.struct("prefix_1", "prefix_2").alias("prefix"), "ends_sha256")
    )


def _xor(column: str) -> Column:
    return F.bit_xor(column).alias(column)


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Per node of a forest the sums of ``values`` over its subtree, itself included.

    ``nodes`` hold a node's id in ``conv_id`` and ``depth`` and its parent's in
    ``parent_conv_id`` and ``parent_depth`` (null for a root).  Nodes with one
    ``conv_id`` must form one path down the tree.  ``values`` must be whole numbers.
    """
    spark = nodes.sparkSession
    kids = (
        nodes.where("parent_conv_id is not null")
        .groupBy(F.col("parent_conv_id").alias("_conv"), F.col("parent_depth").alias("_depth"))
        .agg(
            F.count(F.lit(1)).alias("kids"),
            F.bit_xor("conv_id").alias("kid_conv"),
            F.bit_xor("depth").alias("kid_depth"),
        )
    )
    here = (F.col("conv_id") == F.col("_conv")) & (F.col("depth") == F.col("_depth"))
    state = materialize(
        nodes.select("conv_id", "depth", "parent_conv_id", "parent_depth", *values)
        .join(kids, here, "left")
        .drop("_conv", "_depth")
        .fillna(0, ["kids"]),
        "trie",
    )

    raked, compressed = [], []
    while not state.isEmpty():
        leaves = state.where("kids = 0")
        raked.append(leaves.select("conv_id", "depth", *values))
        gains = (
            leaves.where("parent_conv_id is not null")
            .groupBy(F.col("parent_conv_id").alias("_conv"), F.col("parent_depth").alias("_depth"))
            .agg(
                F.count(F.lit(1)).alias("_kids"),
                F.bit_xor("conv_id").alias("_kid_conv"),
                F.bit_xor("depth").alias("_kid_depth"),
                *[F.sum(name).alias(f"_{name}") for name in values],
            )
        )
        none = F.lit(0).cast("long")
        left = (
            state.where("kids > 0")
            .join(gains, here, "left")
            .withColumns(
                {
                    "kids": F.col("kids") - F.coalesce("_kids", none),
                    "kid_conv": F.col("kid_conv").bitwiseXOR(F.coalesce("_kid_conv", none)),
                    "kid_depth": F.col("kid_depth").bitwiseXOR(F.coalesce("_kid_depth", none)),
                    **{name: F.col(name) + F.coalesce(f"_{name}", none) for name in values},
                }
            )
            .select(*state.columns)
        )

        # A run: neighbours on one path, each with one child left.  Its top takes over the rest.
        bits = min(_STRETCH_BITS * (len(raked)), 62)
        stretch = Window.partitionBy("conv_id", "_stretch").orderBy("depth")
        run = Window.partitionBy("conv_id", "_stretch", "top").orderBy("depth")
        begins = (F.col("kids") != 1) | (F.coalesce(F.lag("kids").over(stretch), none) != 1)
        runs = materialize(
            left.withColumn("_stretch", F.shiftright("depth", bits))
            .withColumn("_begins", F.when(begins, F.col("depth")))
            .withColumn("top", F.last("_begins", ignorenulls=True).over(stretch))
            .withColumns({f"{name}_above": F.sum(name).over(run) - F.col(name) for name in values})
            .drop("_stretch", "_begins"),
            "trie-runs",
        )
        compressed.append(runs.where("depth <> top"))
        tops = runs.groupBy("conv_id", F.col("top").alias("depth")).agg(
            F.min_by(F.struct("parent_conv_id", "parent_depth"), runs.depth).alias("_parent"),
            F.max_by(F.struct("kids", "kid_conv", "kid_depth"), runs.depth).alias("_kids"),
            F.max(runs.depth).alias("_last"),
            *[F.sum(name).alias(name) for name in values],
        )
        tops = tops.select("conv_id", "depth", "_parent.*", *values, "_kids.*", "_last")
        # The child below a run gets the run's top as its parent.
        moved = tops.where("_last <> depth").select(
            F.col("kid_conv").alias("_conv"), F.col("kid_depth").alias("_depth"),
            F.col("depth").alias("_top"),
        )
        state = materialize(
            tops.join(moved, here, "left")
            .withColumn("parent_depth", F.coalesce("_top", "parent_depth"))
            .select(*state.columns),
            "trie",
        )

    known = raked[0] if raked else nodes.select("conv_id", "depth", *values)
    for leaves in raked[1:]:
        known = known.unionAll(leaves)
    for taken in reversed(compressed):
        above = taken.select(
            F.col("conv_id").alias("_conv"), F.col("top").alias("_depth"),
            F.col("depth").alias("_own"), *[F.col(f"{name}_above").alias(f"_{name}") for name in values],
        )
        if above.isEmpty():
            continue
        undone = known.join(above, here).select(
            "conv_id",
            F.col("_own").alias("depth"),
            *[(F.col(name) - F.col(f"_{name}")).alias(name) for name in values],
        )
        known = known.unionAll(materialize(undone, "trie-totals"))
    return known


def conversation_trie(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: list[str] | None = None,
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    A conversation's turns follow ``order`` (``turn`` by default), nulls first, and
    where they tie, a hash of role and text.  Conversation ids are whole numbers; a
    row without one takes no part.  A null role or text counts as empty.
    ``conversations`` may list further ids, of conversations without turns.
    Without any conversation there is no node.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (number of turns; 0 is the root), ``parent_conv_id``, ``n_convs`` (how many
    begin so), ``n_children``, ``n_leaves`` (nodes of the subtree that nothing
    follows), ``saved_tokens`` (words of the subtree that need no second reading when
    each node's text is kept once) and ``ends_sha256`` (digest of the ids of those
    that end here, see ``id_list_digests``).
    """
    prefixes = materialize(turn_prefixes(turns, conversation, order or ["turn"], role, text), "turns")
    listed = prefixes.select("conv")
    if conversations is not None:
        ids = conversations.select(F.col(conversation).cast("long").alias("conv"))
        listed = listed.unionAll(ids.where("conv is not null"))
    top = F.struct(*[F.lit(0).cast("long").alias(f"prefix_{i}") for i in (1, 2)])
    root = listed.agg(
        F.min("conv").alias("conv_id"), F.count_distinct("conv").alias("n_convs")
    ).where("n_convs > 0")
    nodes = prefixes.groupBy("depth", "prefix").agg(
        F.min("before").alias("before"),
        F.min("conv").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("words").alias("words"),
    )
    nodes = nodes.unionByName(
        root.withColumns(
            {
                "depth": F.lit(0).cast("long"),
                "prefix": top,
                "before": F.lit(None).cast("struct<prefix_1:long,prefix_2:long>"),
                "words": F.lit(0).cast("long"),
            }
        )
    )
    # Stored, so that the join below can split a parent with very many children.
    nodes = materialize(nodes, "trie-nodes")

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("prefix").alias("before"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("before").alias("prefix")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    ends = listed.distinct().join(
        prefixes.groupBy("conv").agg(F.max(F.struct("depth", "prefix")).alias("last")), "conv", "left"
    )
    ends = ends.select(
        "conv",
        F.coalesce("last.depth", F.lit(0).cast("long")).alias("depth"),
        F.coalesce("last.prefix", top).alias("prefix"),
    )
    tree = materialize(
        nodes.join(parents, ["depth", "before"], "left")
        .join(children, ["depth", "prefix"], "left")
        .join(id_list_digests(ends), ["depth", "prefix"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            F.when(F.col("depth") > 0, F.col("depth") - 1).alias("parent_depth"),
            "n_convs",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        ),
        "trie-tree",
    )
    totals = subtree_sums(tree, ["n_leaves", "saved_tokens"])
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(totals, ["conv_id", "depth"])
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", "ends_sha256",
        )
    )
