"""Reusable operators and column expressions, each checked on small rows the
test builds (nulls, ties and repeats included) against a plain-Python answer."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.money import line_total, render_amount, share_amount, sum_or_zero
from ledgerspark.operators.joins import join_null_safe, join_with_suffixes
from ledgerspark.operators.ranking import count_strictly_below, in_sections, running_totals
from ledgerspark.operators.selection import (
    extreme_rows,
    group_leaders,
    lowest_per_group,
    top_n_with_ties,
    trailing_years,
)
from ledgerspark.operators.versions import latest_version, version_history


def random_rows(n, groups, seed, null_every=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(groups)
        m = None if null_every and i % null_every == 0 else rnd.randint(0, 5)
        rows.append((i, g, m))
    return rows


@pytest.mark.parametrize("bounded", [False, True])
def test_group_leaders_keep_ties_and_skip_null_measures(spark, bounded):
    rows = random_rows(300, ["p", "q", "r", None], seed=1) + [(1000, "all_null", None)]
    df = spark.createDataFrame(rows, "id int, g string, m int")
    got = sorted(r["id"] for r in group_leaders(df, ["g"], "m", bounded_groups=bounded).collect())
    best = {}
    for _, g, m in rows:
        if m is not None and g is not None:
            best[g] = max(best.get(g, m), m)
    want = sorted(i for i, g, m in rows if g is not None and m is not None and m == best[g])
    assert got == want


def test_top_n_with_ties_keeps_ties_at_the_cut(spark):
    rows = [(i, "g", v) for i, v in enumerate([9, 8, 8, 7, 7, 7, 1])] + [(100, "h", 3)]
    df = spark.createDataFrame(rows, "id int, g string, m int")
    got = sorted(
        (r["id"], r["rank"]) for r in top_n_with_ties(df, ["g"], [F.col("m").desc()], 2).collect()
    )
    assert got == [(0, 1), (1, 2), (2, 2), (100, 1)]
    got4 = sorted(r["id"] for r in top_n_with_ties(df, ["g"], [F.col("m").desc()], 4).collect())
    assert got4 == [0, 1, 2, 3, 4, 5, 100]


def test_lowest_per_group_takes_one_row_with_tie_break(spark):
    rows = random_rows(400, ["p", "q", "r"], seed=2, null_every=0)
    df = spark.createDataFrame(rows, "id int, g string, m int")
    got = {r["g"]: (r["m"], r["id"]) for r in lowest_per_group(df, ["g"], ["m", "id"]).collect()}
    want = {}
    for i, g, m in rows:
        want[g] = min(want.get(g, (m, i)), (m, i))
    assert got == want


def test_extreme_rows_mark_both_ends_once(spark):
    rows = [(1, "g", 5), (2, "g", 1), (3, "g", 5), (4, "g", 3), (5, "g", None), (6, "h", 2), (7, "n", None)]
    df = spark.createDataFrame(rows, "id int, g string, m int")
    got = sorted((r["id"], r["is_min"], r["is_max"]) for r in extreme_rows(df, ["g"], "m").collect())
    assert got == [(1, False, True), (2, True, False), (3, False, True), (6, True, True)]


def test_trailing_years_cut_at_latest_year_of_whole_frame(spark):
    rows = [(1, 2015), (2, 2018), (3, 2020), (4, 2021), (5, None), (6, 2019), (7, 2021)]
    df = spark.createDataFrame(rows, "id int, y int")
    assert sorted(r["id"] for r in trailing_years(df, "y", 3).collect()) == [3, 4, 6, 7]
    assert sorted(r["id"] for r in trailing_years(df, "y", 1).collect()) == [4, 7]


def test_trailing_years_of_only_nulls_is_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, y int")
    assert trailing_years(df, "y", 3).count() == 0


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None, "l1"), (1, "a", "l2"), (2, "b", "l3")], "k1 int, k2 string, lv string")
    right = spark.createDataFrame([(1, None, "r1"), (1, "a", "r2"), (3, "c", "r3")], "k1 int, k2 string, rv string")
    got = sorted((tuple(r) for r in join_null_safe(left, right, ["k1", "k2"], "left").collect()), key=repr)
    assert got == sorted([(1, None, "l1", "r1"), (1, "a", "l2", "r2"), (2, "b", "l3", None)], key=repr)
    assert join_null_safe(left, right, ["k1", "k2"]).columns == ["k1", "k2", "lv", "rv"]


def test_join_with_suffixes_renames_clashing_columns(spark):
    left = spark.createDataFrame([(1, "a", 10), (1, "b", 11)], "k int, name string, x int")
    right = spark.createDataFrame([(1, "c", 20), (1, "d", 21)], "k int, name string, y int")
    joined = join_with_suffixes(left, right, ["k"])
    assert sorted(joined.columns) == ["k", "name_x", "name_y", "x", "y"]
    assert joined.count() == 4


def test_latest_version_and_history(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (1, 3, "c"), (2, 5, "x"), (3, None, "n")]
    df = spark.createDataFrame(rows, "k int, v int, payload string")
    latest = sorted((r["k"], r["v"], r["payload"]) for r in latest_version(df, "k", "v").collect())
    assert latest == [(1, 3, "c"), (2, 5, "x"), (3, None, "n")]
    hist = sorted(
        (r["k"], r["version_number"], r["valid_from"], r["valid_to"], r["is_current"])
        for r in version_history(df.where("v is not null"), "k", "v").collect()
    )
    assert hist == [(1, 1, 1, 2, False), (1, 2, 2, 3, False), (1, 3, 3, None, True), (2, 1, 5, None, True)]


def test_count_strictly_below_is_exact_rank(spark):
    rnd = random.Random(3)
    values = [rnd.choice([None, *range(40)]) for _ in range(2000)] + [7] * 700
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_strictly_below(df, "v").collect()}
    present = [v for v in values if v is not None]
    want = {i: (None if v is None else sum(1 for w in present if w < v)) for i, v in enumerate(values)}
    assert got == want


def test_money_expressions_stay_exact(spark):
    rows = [(Decimal("19.9900"), 3, 40), (Decimal("0.1000"), 7, None), (None, 2, 50), (Decimal("7.1250"), 1, 100)]
    df = spark.createDataFrame(rows, "price decimal(19,4), qty int, pct int")
    got = df.select(
        line_total("price", "qty").alias("t"),
        share_amount(F.col("price"), F.col("qty"), F.col("pct")).alias("s"),
        render_amount(line_total("price", "qty")).alias("r"),
    ).collect()
    assert [r["t"] for r in got] == [Decimal("59.9700"), Decimal("0.7000"), None, Decimal("7.1250")]
    assert [r["s"] for r in got] == [Decimal("23.988000"), Decimal("0"), Decimal("0"), Decimal("7.125000")]
    assert [r["r"] for r in got] == ["59.97", "0.7", "nan", "7.125"]
    whole = spark.createDataFrame([(Decimal("50.0000"),)], "a decimal(19,4)")
    assert whole.select(render_amount(F.col("a"))).first()[0] == "50.0"


def test_sum_or_zero_on_all_null_group(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", Decimal("1.5"))], "g string, x decimal(19,4)")
    got = {r["g"]: r["s"] for r in df.groupBy("g").agg(sum_or_zero("x").alias("s")).collect()}
    assert got == {"a": Decimal("0"), "b": Decimal("1.5")}


def test_group_leaders_on_a_hot_group(spark):
    # One group holds a third of the rows; the result must still be exact.
    rnd = random.Random(4)
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 50}", rnd.randint(0, 1000)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, g string, m int").repartition(8)
    got = sorted(r["id"] for r in group_leaders(df, ["g"], "m").collect())
    best = defaultdict(int)
    for _, g, m in rows:
        best[g] = max(best[g], m)
    assert got == sorted(i for i, g, m in rows if m == best[g])


def test_running_totals_across_sections(spark):
    # One group holds most rows, so it spans several sections; one has no name.
    rows = [("hot" if i % 5 else None if i % 2 else "few", i, i % 7 - 3) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(3)
    sections = in_sections(df, ["g"], ["i"])
    assert sections.where("g = 'hot'").select("_section").distinct().count() > 1
    got = running_totals(sections, ["g"], ["i"], {"place": F.lit(1), "so_far": F.col("n")})
    seen = defaultdict(list)
    for g, _, n in rows:
        seen[g].append(n)
    expected = {
        (g, place, sum(ns[:place])) for g, ns in seen.items() for place in range(1, len(ns) + 1)
    }
    assert {(r["g"], r["place"], r["so_far"]) for r in got.collect()} == expected
