"""Conversations rebuilt from messages that quote each other.

Mail and forum messages repeat what they answer, each line led by one ``>`` for
every level of quoting.  The quoted passages say what a message answers: a
passage's normalised text is looked up among the passages that messages wrote
themselves.  Linked messages form a conversation, in which every message has a
turn and only its own text.

Only built-in functions are used, so the work stays in Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.ranking import in_sections, running_totals
from ledgerspark.session import materialize

_QUOTE = r"^(?:[ \t]*>)+[ \t]?"


def normalised(text: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """The passages of ``messages`` (``id``, ``text``) as ``id``, ``place``, ``level``
    and ``passage``.

    A passage is a run of lines of one quote level without an empty line; level 0
    is the message's own text.
    """
    lines = F.transform(
        F.split("text", "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, _QUOTE, "").alias("line"),
        ),
    )
    packed = messages.where("text is not null").select("id", lines.alias("lines"))
    ends = F.filter(
        F.sequence(F.lit(0), F.size("lines")),
        lambda i: (i == 0)
        | (i == F.size("lines"))
        | (F.trim(F.get("lines", i)["line"]) == "")
        | (F.get("lines", i)["level"] != F.get("lines", i - 1)["level"]),
    )
    starts = packed.withColumn("starts", F.array_distinct(ends))
    runs = F.zip_with(
        "starts",
        F.slice("starts", F.lit(2), F.size("starts")),
        lambda a, b: F.struct(
            a.alias("place"),
            F.get("lines", a)["level"].alias("level"),
            F.btrim(
                F.array_join(F.transform(F.slice("lines", a + 1, b - a), lambda x: x["line"]), "\n"),
                F.lit(" \t\n"),
            ).alias("passage"),
        ),
    )
    return starts.select("id", F.inline(F.filter(runs, lambda r: r["passage"] != "")))


def _quoted_levels(hashed: DataFrame) -> DataFrame:
    """``id``, ``levels`` (each quote level with its longest passage's digest) and
    ``nearest`` (digests of all first-level passages) of the messages that quote."""
    longest = F.max_by("digest", F.struct(F.length("said"), -F.col("place")))
    return (
        hashed.where("level > 0")
        .groupBy("id", "level")
        .agg(longest.alias("longest"), F.collect_set("digest").alias("all"))
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_list(F.struct("level", "longest"))).alias("levels"),
            F.flatten(F.collect_list(F.when(F.col("level") == 1, F.col("all")))).alias("nearest"),
        )
    )


def _level_names(start: Column) -> Column:
    """What a message quotes above level ``start``, one name for each level."""
    levels = F.coalesce("levels", F.array().cast("array<struct<level:int,longest:string>>"))
    return F.transform(
        F.filter(levels, lambda x: x["level"] > start),
        lambda x: F.concat_ws(":", x["level"] - start, x["longest"]),
    )


def _nearest_authors(asked: DataFrame, authors: DataFrame) -> DataFrame:
    """``asked`` (``id``, ``level``, ``fit``, ``key``) with ``parent``, the greatest id below
    the row's own among the ``authors`` (``id``, ``key``) of its key.

    Both are put in one order and each row takes the last author before it.  The order is
    cut into even sections, so a key with very many rows needs no task that holds it whole.
    """
    rows = asked.withColumn("author", F.lit(None).cast("long")).unionByName(
        authors.select("id", "key", F.col("id").alias("author")), allowMissingColumns=True
    )
    # A message never answers itself: of one id, the row that asks comes first (null).
    order = ["id", "author"]
    sections = in_sections(rows, ["key"], order)
    last = {"parent": F.col("author")}
    found = running_totals(sections, ["key"], order, last, total=F.max, add=F.greatest)
    return found.where("author is null and parent is not null").select("id", "level", "parent", "fit")


def _authors_of_shared_texts(shared: DataFrame, hashed: DataFrame) -> DataFrame:
    """``id``, ``level``, ``parent`` and ``fit`` for quotes of a text with several authors.

    ``shared`` has ``id``, ``level`` and ``digest`` of such quotes.  What a message
    quotes above a passage, the passage's author quoted too.  So a quote is looked up by
    its text with all levels above it (``fit`` 3 if the author quoted no more, else 2),
    with the next one alone (1), and by its text alone (0).
    """
    levels = materialize(_quoted_levels(hashed), "quoted")
    texts = shared.select(F.col("digest").alias("_digest")).distinct()
    authors = (
        hashed.where("level = 0")
        .join(texts, F.col("digest") == F.col("_digest"), "left_semi")
        .select("id", "digest")
        .distinct()
        .join(levels, "id", "left")
        .withColumn("names", _level_names(F.lit(0)))
    )
    upwards = F.transform("names", lambda _, i: F.array_join(F.slice("names", F.lit(1), i + 1), " "))
    whole = F.array_join("names", " ")
    nearest = F.transform(F.coalesce("nearest", F.array().cast("array<string>")), lambda x: F.concat(F.lit("1:"), x))
    contexts = F.array_union(F.concat(F.array(F.lit(""), F.concat(whole, F.lit(" end"))), upwards), nearest)
    key = F.md5(F.concat_ws("/", "digest", "context")).alias("key")
    offered = authors.select("id", "digest", F.explode(contexts).alias("context")).select("id", key)

    def look_up(fit: int, context: Column) -> Column:
        return F.struct(F.lit(fit).alias("fit"), context.alias("context"))

    ways = F.array(
        look_up(3, F.concat(whole, F.lit(" end"))),
        look_up(2, whole),
        look_up(1, F.get("names", F.lit(0))),
        look_up(0, F.lit("")),
    )
    asked = (
        shared.join(levels, "id")
        .withColumn("names", _level_names(F.col("level")))
        .select("id", "level", "digest", F.inline(ways))
        .where("context is not null")
        .select("id", "level", "fit", key)
    )
    return _nearest_authors(asked, offered)


def answered_messages(found: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of each message that quotes an earlier one.

    ``found`` has the columns of ``passages``.  A message answers the one that wrote
    its first-level quote.  If that one is missing, the nearest level with a known
    author counts.  In a level, a passage with one author goes before those with
    several, then the longest, then the first.

    Of several authors of a text, the one that quoted the same as the message does
    above that passage is the parent.  If there is none, a higher level decides.
    Of authors that nothing tells apart, the last one before the message counts.
    """
    hashed = found.withColumn("said", normalised(F.col("passage"))).withColumn(
        "digest", F.md5("said")
    )
    originals = (
        hashed.where("level = 0")
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("id").alias("parent"), (F.min("id") == F.max("id")).alias("alone"))
    )
    best = F.max_by(
        F.struct("parent", "alone", "digest"),
        F.struct("alone", F.length("said"), -F.col("place")),
    )
    known = materialize(
        hashed.where("level > 0")
        .join(originals, F.col("digest") == F.col("_digest"))
        .where("parent < id")
        .groupBy("id", "level")
        .agg(best.alias("best"))
        .select("id", "level", "best.*"),
        "quotes",
    )
    choices = known.where("alone").select("id", "level", "parent", F.lit(1).alias("fit")).unionAll(
        _authors_of_shared_texts(known.where("not alone").select("id", "level", "digest"), hashed)
    )
    order = F.struct(F.col("fit") > 0, -F.col("level"), "fit")
    return choices.groupBy("id").agg(F.max_by("parent", order).alias("parent"))


def _positions(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """``id``, ``top`` (first message of the conversation) and ``turn`` (answers down
    from it).

    Each pass doubles how far a message looks up, and takes only those that have not
    reached the top yet.  A parent's id is smaller than its answer's, so there are
    no circles.
    """
    start = messages.select("id").join(parents, "id", "left")
    step = materialize(
        start.select(
            "id",
            F.coalesce("parent", "id").alias("top"),
            F.col("parent").isNotNull().cast("int").alias("turn"),
            F.col("parent").isNotNull().alias("open"),
        ),
        "replies",
    )
    placed = step.where("not open")
    while not step.where("open").isEmpty():
        current = step.where("open")
        above = placed.unionAll(current).toDF("_id", "_top", "_turn", "_open")
        step = materialize(
            current.join(above, F.col("top") == F.col("_id")).select(
                "id",
                F.col("_top").alias("top"),
                (F.col("turn") + F.col("_turn")).alias("turn"),
                F.col("_open").alias("open"),
            ),
            "replies",
        )
        placed = placed.unionAll(step.where("not open"))
    return placed.drop("open")


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Each message with its place in a conversation and without quotes.

    Returns ``conversation_id`` (id of its first message), ``turn`` (0 for that
    message, one more for each answer), ``key``, ``parent_id`` (null at turn 0) and
    ``text``, the message's own passages with an empty line between them.

    Ids must be whole numbers that grow with time: a message answers earlier ones
    only.  One that quotes nothing known starts a conversation, also if it has no
    text at all.  Rows that share an id are one message, with the greatest of
    their texts; rows with a null id are left out, as nothing can answer them.
    """
    rows = materialize(
        messages.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        .where("id is not null")
        .groupBy("id")
        .agg(F.max("text").alias("text")),
        "messages",
    )
    found = materialize(passages(rows), "passages")
    parents = materialize(answered_messages(found), "parents")
    own = found.where("level = 0").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("place", "passage"))).alias("own")
    )
    return (
        _positions(rows, parents)
        .join(parents, "id", "left")
        .join(own, "id", "left")
        .select(
            F.col("top").alias("conversation_id"),
            "turn",
            F.col("id").alias(key),
            F.col("parent").alias("parent_id"),
            F.coalesce(F.array_join("own.passage", "\n\n"), F.lit("")).alias(text),
        )
    )
