"""Operators with one right answer, against plain versions on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerspark.llm.bpe_chunks import cut_chunks, encode_and_decode
from ledgerspark.llm.line_chunks import remove_repeated_lines
from ledgerspark.llm.simhash import linked_fingerprints, near_duplicates
from ledgerspark.llm.substring_dedup import remove_repeated_passages
from ledgerspark.llm.token_files import read_token_files, sequence, write_token_files
from ledgerspark.llm.topk import quantized, top_matches
from ledgerspark.operators.components import connected_components

WORDS = ["oak", "Elm,", "été", "fir.", "yew's", "2024", "###", "Asche", "日本語", "a-b"]


def prose(rng, count):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(count))


def documents(spark, texts):
    """With a clashing column and a nameless one beside the usual ones."""
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, `key` string, version long")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    shared = [prose(rng, 60), prose(rng, 36), prose(rng, 34)]
    texts = [None, "", " \n ", "one", prose(rng, 2), prose(rng, 3), "De " * 80]
    for _ in range(30):
        parts = [prose(rng, rng.randrange(5, 50)) for _ in range(3)]
        parts.insert(rng.randrange(3), rng.choice(shared))
        texts.append(rng.choice(["\n", " ", "  "]).join(parts))
    for text in texts[7:12]:
        texts += [text, text.replace("oak", "Oak", 1), text + " end"]
    texts.append(prose(rng, 4_000))
    return texts


def test_repeated_passages(spark, corpus):
    length = 12
    words = [[w.decode() for w in (t or "").encode().split()] for t in corpus]
    runs = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    expected = {}
    for number, text in enumerate(words):
        gone = set()
        for i in range(len(text) - length + 1):
            if runs[tuple(text[i : i + length])] > 1:
                gone.update(range(i, i + length))
        left = " ".join(w for i, w in enumerate(text) if i not in gone)
        expected[number] = (len(text), len(gone), left)
    found = remove_repeated_passages(documents(spark, corpus), length=length, anchor_words=4)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == expected


def test_repeated_rows_lose_their_passages(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (2, text + " x"), (None, "y"), (1, "other text")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((str(r.doc_id), r.n_removed, r.kept_text) for r in found.collect())
    assert kept == [("1", 0, "other text"), ("1", 40, ""), ("1", 40, ""), ("2", 40, "x"), ("None", 0, "y")]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    shingles = [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, corpus):
    prints = [plain_fingerprint(t) for t in corpus]
    group = list(range(len(prints)))
    for _ in prints:
        group = [
            min(group[j] for j, other in enumerate(prints) if (one ^ other).bit_count() <= 2)
            for one in prints
        ]
    found = near_duplicates(documents(spark, corpus)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))
    }


def test_chains_of_close_fingerprints(spark):
    rng = random.Random(11)
    prints = []
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):  # each two bits from the one before
            prints.append(value)
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    mask = (1 << 64) - 1
    group = {p: p for p in prints}
    changed = True
    while changed:
        best = {
            p: min(group[q] for q in prints if ((p ^ q) & mask).bit_count() <= 2) for p in prints
        }
        changed, group = best != group, best
    links = linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {p: found.get(p, p) for p in prints} == group


def test_top_matches(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.4, 6).round(1).tolist() for i in range(300)}
    vectors.update({i: vectors[7] for i in range(300, 420)})  # a large group of ties
    odd = {500: None, 501: [0.1, None], 502: [float("nan")] * 6, 503: [1.5], 504: [0.25] * 6}
    frame = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, vector array<float>")
    frame = frame.withColumn("vector", quantized("vector"))
    asked = frame.where("vec_id % 20 = 0 or vec_id > 499")
    usable = {**vectors, 503: [1.5, 0, 0, 0, 0, 0], 504: odd[504]}
    whole = {
        i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in usable.items()
    }
    expected = set()
    for query in whole:
        if query % 20 == 0 or query > 499:
            scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)
            expected |= {(query, r, i, -s) for r, (s, i) in enumerate(scores[:15], 1)}
    assert {tuple(r) for r in top_matches(frame, asked, 15, "vec_id").collect()} == expected


def test_top_matches_with_few_or_no_candidates(spark):
    frame = spark.createDataFrame([(1, [2.0]), (2, [3.0]), (3, [-1.0])], "id long, vector array<double>")
    found = top_matches(frame, frame.where("id = 1"), 5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 6), (1, 2, 3, -2)]
    assert top_matches(frame.limit(0), frame.limit(0), 5).count() == 0


def test_few_candidates_with_large_scores(spark):
    frame = spark.createDataFrame([(1, [90.0]), (2, [80.0]), (3, [-70.0])], "id long, vector array<double>")
    found = top_matches(frame, frame.where("id = 1"), 5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 7200), (1, 2, 3, -6300)]


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


SPECIAL = ["a <|endoftext|> b", "x\t\ty  z", "don't  STOP\n\n now ", "été İx", "\x1c a \x85 b"]


def test_token_files(spark, corpus, scratch_dir):
    path, plain = tokenizer("byte_bpe_50k.json")
    texts = corpus + SPECIAL
    folder = f"{scratch_dir}/tokens"
    write_token_files(documents(spark, texts).repartition(5), folder, path, 2, sequence_length=64)
    found = read_token_files(spark, folder).orderBy("key").collect()
    start = 0
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.token_ids == np.array(ids, "<u4").tobytes()
        assert zlib.crc32(row.token_ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shard = spark.read.parquet(f"{folder}/shards").orderBy("shard").first()
    ids, mask = sequence(shard.path, 0)
    stream = b"".join(r.token_ids for r in found)
    count = min(64, shard.n_tokens)
    assert mask.tolist() == [i < count for i in range(64)]
    assert ids[:count].tolist() == np.frombuffer(stream, "<u4")[:count].tolist()


def test_rows_without_a_key_fill_several_shards(spark, scratch_dir):
    path, _ = tokenizer("byte_bpe_50k.json")
    rows = spark.range(400).selectExpr("cast(null as long) as doc_id", "concat(id, ' oak') as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(rows, f"{scratch_dir}/keyless", path, 2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(f"{scratch_dir}/keyless/shards").count() > 1
    assert read_token_files(spark, f"{scratch_dir}/keyless").count() == 400


def test_token_files_of_nothing(spark, scratch_dir):
    path, _ = tokenizer("byte_bpe_50k.json")
    write_token_files(documents(spark, ["a"]).limit(0), f"{scratch_dir}/none", path, 2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_chunked_encoding(spark, corpus):
    path, plain = tokenizer("word_bpe_49k.json")
    texts = corpus + SPECIAL
    found = encode_and_decode(documents(spark, texts), path).collect()
    assert [r.key for r in found] == ["x"] * len(texts)
    for row in found:
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_chunks_survive_a_shift():
    rng = random.Random(8)
    text = prose(rng, 3_000)
    chunks, moved = cut_chunks(text), cut_chunks("new words before " + text)
    assert "".join(chunks) == text and len(chunks) > 20
    assert set(chunks[1:]) <= set(moved)


def test_repeated_lines(spark):
    rng = random.Random(4)
    lines = [prose(rng, 5) + f" {i}" for i in range(400)]
    block = "\n".join(lines[:40])
    texts = [
        block,
        "\n".join([*lines[50:60], block, *lines[60:70]]),
        None,
        "",
        "same line",
        "same line",
        "\n".join(lines[100:130]),
        block,
    ]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for unchanged in (0, 2, 3, 4, 5, 6):
        assert found[unchanged].text == texts[unchanged]
        assert found[unchanged].lines_removed == 0
    # Own lines stay in order; of the shared block only what touches its ends may.
    left = found[1].text.split("\n")
    own = lines[50:70]
    assert [line for line in left if line in own] == own
    assert found[1].lines_removed >= 20
    assert set(left) <= {*own, *lines[:40]}
    kept_lines = {line for r in (found[0], found[1], found[7]) for line in r.text.split("\n")}
    assert set(lines[:40]) <= kept_lines
    assert len(found[7].text.split("\n")) < 20


def test_repeated_lines_in_repeated_rows(spark):
    text = "\n".join(f"line {i}" for i in range(60))
    rows = [(1, text), (1, text), (None, "x\ny"), (2, text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.lines_removed) for r in remove_repeated_lines(frame).collect()]
    assert found.count((1, 0)) == 2 and (None, 0) in found
    assert next(n for key, n in found if key == 2) > 30
    assert remove_repeated_lines(frame.limit(0)).count() == 0


def test_short_repeated_passages_inside_long_texts(spark):
    """Each of many two-line passages is found, whatever lines surround it."""
    own = iter(range(10_000))

    def around(passage):
        return "\n".join([*(f"own {next(own)}" for _ in range(5)), *passage, f"own {next(own)}"])

    passages = [[f"shared {i}", f"too {i}"] for i in range(60)]
    texts = [around(p) for p in passages * 2]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i].text for i in range(60)] == texts[:60]
    assert [found[i].lines_removed for i in range(60, 120)] == [2] * 60
    assert not any("shared" in found[i].text or "too" in found[i].text for i in range(60, 120))


def test_single_repeated_lines_stay(spark):
    texts = ["a\n\nThanks.\n\n\nb", "c\n\nThanks.\n\n\nd", "e\nThanks.\n\nb\nf", "\n\n\n"]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "e\nf", 3: texts[3]}


def test_texts_with_one_short_hash_are_told_apart(spark):
    """Texts without an id keep what is theirs, also if their 32-bit hashes are equal."""
    shared = " ".join(map(str, range(40)))
    numbers = spark.range(200_000).selectExpr(f"concat('{shared} ', id) as long", "concat('own ', id) as own")
    pair = (
        numbers.selectExpr("hash(long) as h", "long")
        .join(numbers.selectExpr("hash(own) as h", "own"), "h")
        .orderBy("long", "own")
        .first()
    )
    rows = [(None, pair.long), (None, pair.own), (1, shared)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((str(r.doc_id), r.kept_text) for r in found.collect())
    assert kept == sorted([("1", ""), ("None", pair.long.split()[-1]), ("None", pair.own)])
