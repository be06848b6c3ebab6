"""Learned operators by held-out accuracy, linking operators on small made-up rows."""

from __future__ import annotations

import contextlib
import io
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ledgerspark.llm import simhash
from ledgerspark.llm.decontaminate import benchmark_matches, tile
from ledgerspark.llm.language_id import identify_language, language_profiles
from ledgerspark.llm.quality import fit_quality_model, score_quality
from ledgerspark.llm.quotes import link_quotations
from ledgerspark.session import materialize

SYLLABLES = {"en": "th ing er on wh ly ed".split(), "de": "sch ung ei pf keit ü z".split(), "el": "τι και μο ρα θη ς ν".split()}


def prose(rng, lang, count):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(count))


def test_language(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randrange(8, 200)), lang) for i in range(240) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "en"), (901, "", None), (902, "12 .. !?", "de"), (903, prose(rng, "de", 9000), None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score", "lang as `_x`")
    profiles = language_profiles(frame.where("doc_id % 4 <> 2"), size=100)
    assert set(profiles) == set(SYLLABLES) and max(map(len, profiles.values())) <= 100
    found = {r.doc_id: r for r in identify_language(frame, profiles, size=100).collect()}
    assert len(found) == len(rows)
    held = [r for r in found.values() if r.doc_id < 900 and r.doc_id % 4 == 2]
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert found[903].lang_pred == "de"
    assert [r.lang_pred for r in identify_language(frame.limit(2), {}).collect()] == ["und", "und"]


def test_quality(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        text, good = prose(rng, "en", rng.randrange(20, 120)), int(rng.random() < 0.7)
        rows.append((i, text if good else " ".join(w + rng.choice(["###", "***"]) for w in text.split())))
        labels.append((i, good))
    rows += [(900, None), (901, ""), (0, rows[0][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score")
    known = spark.createDataFrame([*labels, (901, None), (5000, 1)], "doc_id long, quality int")
    model = fit_quality_model(frame, known.where("doc_id % 5 <> 0"))
    found = score_quality(frame, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found}
    held = [(scores[i], good) for i, good in labels if i % 5 == 0]
    assert np.mean([(score > 0.5) == good for score, good in held]) > 0.95
    assert fit_quality_model(frame, known.where("quality = 1")) is None
    assert {r.score for r in score_quality(frame, None).collect()} == {0.5}


def plain_tiles(item, text, least):
    """Greedy tiling as defined: the longest unmarked common run, again and again."""
    free_item, free_text, total = [True] * len(item), [True] * len(text), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while (a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n]
                       and free_item[a + n] and free_text[b + n]):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return total
        free_item[a : a + n] = free_text[b : b + n] = [False] * n
        total.append(n)


def test_tiles_match_the_definition():
    rng = random.Random(3)
    for _ in range(60):
        item = [rng.randrange(1, 4) for _ in range(rng.randrange(0, 25))]
        text = [rng.randrange(1, 4) for _ in range(rng.randrange(0, 40))]
        found = tile(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        for a, b, n in found:
            assert item[a : a + n] == text[b : b + n]
        places = [i for a, _, n in found for i in range(a, a + n)]
        assert len(places) == len(set(places))
        assert max([n for *_, n in found], default=0) == max(plain_tiles(item, text, 3), default=0)


def test_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, "en", 30)) for i in range(6)] + [(7, "too short"), (8, None), (9, "")]
    words = items[1][1].split()
    moved = " ".join(words[15:] + ["between"] + words[:15])
    own = prose(rng, "de", 400)
    texts = [own, own + " " + items[0][1].upper() + ". " + own, moved, " ".join(words[:12]), None, "",
             items[2][1] + "\n" + items[3][1], "too short", own * 20 + " " + items[4][1]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as `key`")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {(1, 0), (2, 1), (6, 2), (6, 3), (7, 7), (8, 4)}
    for size in (10_000, 200):  # in one pass and in several
        found = benchmark_matches(frame, bench, group_chars=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        assert all(0.8 <= r.coverage <= 1 for r in found)
    assert next(r.tiles for r in found if r.doc_id == 2) == 2
    assert benchmark_matches(frame, bench.limit(0)).count() == 0


def test_short_items_and_moved_short_sentences_are_found(spark):
    rng = random.Random(9)
    own = prose(rng, "de", 300)
    item = "a1 a2 a3 a4 a5. b1 b2 b3. c1 c2 c3 c4. d1 d2 d3"
    moved = "c1 c2 c3 c4, a1 a2 a3 a4 a5, d1 d2 d3, b1 b2 b3"
    texts = [
        f"{own} {moved} {own}",
        f"a1 a2 a3 a4 a5 {own} c1 c2 c3 c4 {own} b1 b2 b3 {own} d1 d2 d3",  # too far apart
        f"{own} Who, then? {own}",
        f"who {own} then",
        "who",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(0, item), (1, "who then"), (2, "?"), (1, "then who then")], "item_id long, text string")
    found = sorted(map(tuple, benchmark_matches(frame, bench).collect()))
    assert found == [(0, 0, 1.0, 4), (2, 1, 1.0, 1)]


def test_coverage_equals_plain_tiling(spark):
    """Documents no longer than the items, so all their words are near each other."""
    rng = random.Random(10)

    def some(least, most):
        return [rng.choice("abcd") for _ in range(rng.randrange(least, most))]

    items, texts = [some(5, 16) for _ in range(20)], [some(0, 12) for _ in range(60)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(frame, bench, coverage=0.6).collect()}
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            tiles = plain_tiles(item, text, 3)
            if max(tiles, default=0) >= 5 and sum(tiles) / len(item) >= 0.6:
                expected.add((d, i))
    assert expected and found == expected


def test_quoted_mail_becomes_conversations(spark):
    # Invented messages.
    rows = [
        (1, "Shall we meet?\n\nAt noon perhaps."),
        (2, "Yes, noon is fine.\n\n> Shall we meet?\n>\n> At   noon perhaps."),
        (3, "> > At noon perhaps.\n> Yes, noon is fine.\nBring the maps."),
        (4, "> Shall we meet?\nNot me."),
        (5, "Unrelated, with 5 > 3 in it."),
        (6, "> nobody wrote this\nHello?"),
        (7, None), (8, ""), (None, "lost"), (5, "Unrelated"),
        (9, "> Not me.\r\n\r\n>> Shall we meet?\r\nA pity."),
    ]
    frame = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "1 as id", "2 as level")
    found = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in link_quotations(frame).collect()}
    assert found == {
        1: (1, 0, None, "Shall we meet?\n\nAt noon perhaps."),
        2: (1, 1, 1, "Yes, noon is fine."),
        3: (1, 2, 2, "Bring the maps."),
        4: (1, 1, 1, "Not me."),
        5: (5, 0, None, "Unrelated, with 5 > 3 in it."),
        6: (6, 0, None, "Hello?"),
        7: (7, 0, None, ""),
        8: (8, 0, None, ""),
        9: (1, 2, 4, "A pity."),
    }
    assert link_quotations(frame.limit(0)).count() == 0


def parents(spark, rows):
    frame = spark.createDataFrame(rows, "message_id long, text string")
    return {r.message_id: (r.conversation_id, r.parent_id) for r in link_quotations(frame).collect()}


def test_answers_to_a_common_text_stay_in_their_conversation(spark):
    # Invented messages.
    rows = []
    for start in (10, 20, 30):
        rows += [
            (start, f"Parcel {start} is here."),
            (start + 1, f"Thanks.\n\n> Parcel {start} is here."),
            (start + 2, f"Welcome.\n\n> Thanks.\n\n> > Parcel {start} is here."),
            (start + 3, f"Bye.\n\n> Welcome.\n\n> > Thanks.\n\n> > > Parcel {start} is here."),
        ]
    rows += [(40, "Thanks."), (41, "What for?\n\n> Thanks.")]
    expected = {n: (n - n % 10, n - 1 if n % 10 else None) for n, _ in rows}
    assert parents(spark, rows) == expected


def test_deeper_quotes_link_where_the_answered_message_is_missing(spark):
    # Invented messages.
    rows = [
        (1, "Where is the key?"),
        (3, "Found it.\n\n> Under the mat.\n\n> > Where is the key?"),
        (4, "Who has the map?"),
        (5, "Thanks.\n\n> Who has the map?"),
        (6, "Thanks.\n\n> nobody wrote this"),
        (7, "Sure.\n\n> Thanks.\n\n> > Where is the key?"),
    ]
    assert parents(spark, rows) == {
        1: (1, None), 3: (1, 1), 4: (4, None), 5: (4, 4), 6: (6, None), 7: (1, 1),
    }


def test_conversations_with_equal_texts_stay_apart(spark):
    """A third of all conversations open alike, and most answers were given before."""
    rng = random.Random(8)
    rows, expected = [], {}
    for conversation in range(60):  # invented messages
        said = ["Hello." if conversation % 3 == 0 else f"About parcel {rng.randrange(9)}."]
        said += rng.choices(["Yes.", "No.", "Why?", "Thanks."], k=rng.randrange(6))
        first = 10 * conversation
        for turn in range(len(said)):
            quoted = [f"{'> ' * back}{said[turn - back]}" for back in range(1, turn + 1)]
            rows.append((first + turn, "\n\n".join([said[turn], *quoted])))
            expected[first + turn] = (first, first + turn - 1 if turn else None)
    assert parents(spark, rows) == expected


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with copies, near copies, a benchmark item and empty texts."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    texts = ["\n".join(prose(rng, lang, 40) for _ in range(3)) for lang in ("en", "de", "el") * 20]
    item = prose(rng, "en", 30)
    texts += [texts[0], texts[1].replace(" ", "  ", 3), f"{prose(rng, 'en', 50)} {item}", None, "", "123 456"]
    langs = ["en", "de", "el"] * 20 + [None] * 6
    rows = [(i, t, lang, "s", len(t or "")) for i, (t, lang) in enumerate(zip(texts, langs))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_keeps_clean_documents_only(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in found.collect()) == list(range(60))
    assert min(r.n_tokens for r in found.collect()) > 0


def test_documents_without_a_language_get_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, folder).collect()}
    assert [found[i] for i in range(63)] == ["en", "de", "el"] * 20 + ["en", "de", "en"]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1])
def test_stages_take_odd_and_no_rows(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "a b", None, None, None)] * 2, docs.schema)
    for rows in (docs.limit(0), odd):
        assert stage[1](spark, rows, folder).columns == docs.columns
        assert stage[1](spark, rows, folder).count() <= rows.count()


def test_stages_tell_rows_with_one_id_apart(spark, folder):
    """An id that two texts share, or that is missing, never decides about another row."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    (item,) = spark.read.parquet(f"{folder}/benchmark.parquet").select("text").first()
    rng = random.Random(7)
    first, second, third = (prose(rng, "en", 60) for _ in range(3))
    rows = [(3, first), (5, first), (5, second), (5, second), (None, third), (5, item), (None, item)]
    rows = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], docs.schema)
    stages = dict(corpus_pipeline.STAGES)

    def left(name):
        found = stages[name](spark, rows, folder).select("doc_id", "text").collect()
        return sorted(map(tuple, found), key=str)

    kept = [(3, first), (5, second), (None, third)]
    assert left("near-duplicates") == sorted([*kept, (None, item)], key=str)
    assert left("benchmark decontamination") == sorted([*kept, (5, first), (5, second)], key=str)


def test_near_duplicates_shuffle_each_text_once(spark, folder, monkeypatch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plans = []

    def shuffles_of_text(frame):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            frame.explain("formatted")
        # A grouping holds the texts that it keeps in columns named "first".
        return len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\b(?:text|first)#", plan.getvalue()))

    def noted(frame, purpose):
        plans.append(shuffles_of_text(frame))
        return materialize(frame, purpose)

    monkeypatch.setattr(simhash, "materialize", noted)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too large to broadcast
    try:
        plans.append(shuffles_of_text(corpus_pipeline.one_of_near_duplicates(spark, docs, folder)))
    finally:
        spark.conf.set(threshold, before)
    assert len(plans) > 2 and sum(plans) == 1
