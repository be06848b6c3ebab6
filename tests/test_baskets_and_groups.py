"""Frequent product sets and co-author groups against brute force on small rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

from ledgerspark.plans import baskets, coauthors


def _brute_force_sets(lines, share):
    by_order = {}
    for order_id, product_id in lines:
        if order_id is None:
            continue
        by_order.setdefault(order_id, set())
        if product_id is not None:
            by_order[order_id].add(product_id)
    need = max(math.ceil(share * len(by_order)), 1)
    counts = {}
    for items in by_order.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
    return sorted((list(k), len(k), v) for k, v in counts.items() if v >= need)


def test_frequent_sets_match_brute_force(spark):
    # Small baskets with repeated lines, null products and an order with no product.
    lines = [
        (1, 10), (1, 11), (1, 12), (1, 10),
        (2, 10), (2, 11),
        (3, 10), (3, 11), (3, 12),
        (4, 12), (4, None),
        (5, None),
        (6, 11), (6, 12), (6, 13),
        (None, 10),
    ]
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    for share in (0.3, 0.5, 0.01):
        got = sorted(
            (list(r["items"]), r["size"], r["orders"])
            for r in baskets.frequent_product_sets(df, share).collect()
        )
        assert got == _brute_force_sets(lines, share)


def test_pairs_keep_threshold(spark):
    lines = [(o, p) for o in range(1, 4) for p in (1, 2, 3)] + [(9, 1), (9, 2)]
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    got = {(r.product_a, r.product_b): r.orders for r in baskets.product_pair_counts(df, 3).collect()}
    assert got == {(1, 2): 4, (1, 3): 3, (2, 3): 3}


def test_pairs_match_brute_force_with_a_hot_product(spark):
    # Product 0 is on a third of the orders; repeated and null products are ignored.
    rnd = random.Random(5)
    lines = []
    for o in range(600):
        if o % 3 == 0:
            lines.append((o, 0))
        for _ in range(rnd.randint(0, 5)):
            lines.append((o, rnd.choice([None, *range(1, 12)])))
        if o % 7 == 0 and lines:
            lines.append(lines[-1])
    lines.append((None, 1))
    df = spark.createDataFrame(lines, "order_id bigint, product_id bigint").repartition(4)
    sets = defaultdict(set)
    for o, p in lines:
        if o is not None and p is not None:
            sets[o].add(p)
    counts = defaultdict(int)
    for items in sets.values():
        for a in items:
            for b in items:
                if a < b:
                    counts[(a, b)] += 1
    for floor in (1, 20, 45):
        got = {(r.product_a, r.product_b): r.orders for r in baskets.product_pair_counts(df, floor).collect()}
        assert got == {k: v for k, v in counts.items() if v >= floor}


def test_coauthor_chain_and_singletons(spark):
    # A chain a-b-c-d through four titles, a separate pair, and a solo author.
    rows = [
        ("d", 1, 1), ("c", 2, 1),
        ("c", 1, 3), ("b", 2, 3),
        ("b", 1, 4), ("a", 2, 4),
        ("x", 1, 5), ("y", 2, 5),
        ("z", 1, 6), ("z", 1, 6),
    ]
    df = spark.createDataFrame(rows, "au_id string, au_ord int, title_id bigint")
    got = {r.au_id: (r.group_id, r.group_size) for r in coauthors.coauthor_groups(df).collect()}
    assert got == {
        "a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
        "x": ("x", 2), "y": ("x", 2), "z": ("z", 1),
    }


def test_pairs_of_large_standing_orders(spark):
    """Twenty equal orders of 30 products hold 435 pairs, and a billion larger sets."""
    rows = [(order, product) for order in range(20) for product in range(30)]
    rows += [(99, 1), (99, None), (None, 1)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    found = baskets.product_pair_counts(lines).collect()
    assert len(found) == 435
    assert {r.orders for r in found} == {20} and all(r.product_a < r.product_b for r in found)


def test_long_chain_of_coauthors(spark):
    rows = [(f"A{(i * 7919) % 2000:04d}", i) for i in range(2000)]
    rows += [(f"A{((i + 1) * 7919) % 2000:04d}", i) for i in range(1999)] + [("Z", 5000), (None, 1)]
    authors = spark.createDataFrame(rows, "au_id string, title_id bigint")
    found = {r.au_id: (r.group_id, r.group_size) for r in coauthors.coauthor_groups(authors).collect()}
    assert found.pop("Z") == ("Z", 1)
    assert len(found) == 2000 and set(found.values()) == {("A0000", 2000)}
