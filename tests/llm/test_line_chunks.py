"""Repeated passages of lines against a plain loop over all places.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

from ledgerspark.llm.line_chunks import remove_repeated_lines


def plain_removal(texts):
    """Each text without the neighbouring lines that an earlier place has, too."""
    seen, left = set(), {}
    for key, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        gone = set()
        for first, last in zip(filled, filled[1:]):
            if (lines[first], lines[last]) in seen:
                gone.update(range(first, last + 1))
            seen.add((lines[first], lines[last]))
        left[key] = text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_equals_plain_loop(spark):
    rng = random.Random(4)
    passages = [[f"shared {n} {i}" for i in range(n % 4 + 2)] for n in range(30)]
    texts = {}
    for key in range(400):
        lines = [f"own {key} {i}" for i in range(rng.randrange(4))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(lines) + 1)
            lines[at:at] = rng.choice(passages)
        for _ in range(rng.randrange(3)):
            lines.insert(rng.randrange(len(lines) + 1), rng.choice(["", " ", "Menu"]))
        texts[key] = "\n".join(lines)
    texts |= {400: None, 401: "", 402: "\n\n", 403: "one line"}
    rows = [(key, text, "x", 1) for key, text in texts.items()]
    # A third of all places have one pair of lines.
    rows += [(key, f"Home\nSearch\n{key}", "x", 1) for key in range(1_000, 1_400)]
    texts |= {row[0]: row[1] for row in rows[len(texts) :]}
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest string, _lines int")
    found = remove_repeated_lines(frame.withColumnRenamed("_lines", "version"))
    assert found.columns == ["doc_id", "text", "digest", "version", "lines_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == plain_removal(texts)
