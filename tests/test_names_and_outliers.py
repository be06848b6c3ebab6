"""Near company names and suspect order lines against plain versions on small rows.

All names and lines are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerspark import jobs
from ledgerspark.plans.names import company_name_near_matches
from ledgerspark.plans.outliers import suspect_order_lines
from tests.conftest import data_dir


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1 :] == b[same + 1 :]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1 :]


def plain_pairs(names):
    held = Counter(key for n in names if (key := " ".join((n or "").split()).lower()))
    keys = sorted(held, key=lambda k: k.encode())
    return {
        (a, b, held[a], held[b])
        for i, a in enumerate(keys)
        for b in keys[i + 1 :]
        if one_edit_apart(a, b)
    }


def test_near_names(spark):
    rng = random.Random(9)
    names = [None, "", "  ", "A", "b", "ab", "Ab ", "aab", "aaab", "日本", "日本語", "Été", "ete", "ÉTÉ  Oak"]
    names += ["".join(rng.choice("xyz ") for _ in range(rng.randrange(1, 7))) for _ in range(300)]
    # Many names that begin and end alike, and very long ones.
    names += [f"Trading company {i:03} of the north" for i in range(150)]
    names += ["long " * 400, "long " * 399 + "lonk", "long " * 399 + "lon"]
    frame = spark.createDataFrame([(n,) for n in names], "company_name string")
    found = company_name_near_matches(frame).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_pairs(names)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_names_of_customers(spark, folder):
    customers = spark.read.parquet(f"{data_dir(folder)}/customers.parquet")
    names = [r.company_name for r in customers.select("company_name").collect()]
    found = jobs.company_name_near_matches(spark, data_dir(folder)).collect()
    assert set(map(tuple, found)) == plain_pairs(names)


def test_suspect_lines_with_a_product_on_half_of_all_lines(spark):
    rng = random.Random(10)
    rows = []
    for i in range(2_000):
        product = 1 if i % 2 else rng.choice([None, 2, 3, i])
        price = rng.choice([None, 5000, rng.randrange(1, 90), rng.randrange(1, 90)])
        rows.append((i, product, price and Decimal(price), rng.choice([1, 2, -40, None, 3]), 0.0))
    rows += rows[:20]
    schema = "order_id long, product_id long, unit_price decimal(19,4), quantity int, discount float"
    found = suspect_order_lines(spark.createDataFrame(rows, schema).repartition(4)).collect()
    totals = {}
    judged = [r for r in rows if None not in r[1:4]]
    for row in judged:
        totals.setdefault(row[1], []).append(row[2] * row[3])
    expected = Counter()
    for row in judged:
        of_product = sorted(totals[row[1]])
        q1, q3 = (of_product[-(-len(of_product) * k // 4) - 1] for k in (1, 3))
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        if not low <= row[2] * row[3] <= high:
            expected[(*row, row[2] * row[3], low, high)] += 1
    assert expected
    assert Counter(map(tuple, found)) == expected
