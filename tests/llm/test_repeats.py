"""Repeated bytes and passages against walks over all windows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_passages
from marketlayers.llm import super_windows, word_repeats
from marketlayers.llm.byte_repeats import previous_factors, remove_repeated_bytes
from marketlayers.llm.super_windows import NO_ID, shard_column, shard_of, version
from marketlayers.llm.word_repeats import remove_repeated_passages, window_ranks, word_codes

SCHEMA = "doc_id long, text string, kept string"


def made_up_rows(seed: int) -> list[tuple]:
    """Invented texts that share passages, with odd rows among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(15, 60))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(0, 6)):
            parts.append(rng.choice(passages) if rng.random() < 0.4
                         else " ".join(rng.choice(words) for _ in range(rng.randint(1, 50))))
        rows.append((i, rng.choice([" ", "\n", "  \t"]).join(parts), "x"))
    rows += [(100, None, None), (101, "", "x"), (102, "a " * 300, "x"), (103, "a" * 700, "x"),
             (104, " \n ", "x"), (105, rows[7][1], "x"), (105, rows[7][1], "x"), (None, rows[8][1], "x")]
    return rows


def brute(units_of: list[tuple[int, list]], length: int) -> list[list]:
    """Units left in each text when windows seen before are dropped; texts are in order."""
    seen, left = {}, []
    for order, units in units_of:
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            window = tuple(units[i:i + length])
            if seen.setdefault(window, (order, i)) != (order, i):
                gone[i:i + length] = [True] * length
        left.append([u for u, g in zip(units, gone) if not g])
    return left


@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_windows(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    inputs = sorted(rows, key=lambda r: 10**9 if r[0] is None else r[0])
    order = [10**9 if r[0] is None else r[0] for r in inputs]
    data = [(r[1] or "").encode() for r in inputs]
    for run, length, cut, glue in (
            (remove_repeated_bytes, 100, list, bytes),
            (remove_repeated_passages, 20, bytes.split, b" ".join)):
        want = [(o, glue(x), len(cut(d)), len(cut(d)) - len(x))
                for o, d, x in zip(order, data, brute([(o, cut(d)) for o, d in zip(order, data)], length))]
        got = [(10**9 if r.id is None else r.id, bytes(r.kept), r.n_units, r.n_removed) for r in
               run(docs, length).select(F.col("row.doc_id").alias("id"), "kept", "n_units", "n_removed").collect()]
        assert sorted(got) == sorted(want)


def test_the_corpus_keeps_its_line_breaks(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"One\n\n  two\t{passage}\n", "x"), (2, f" Three\n{passage}\n\n\tfour é ", "x"), (3, passage, "x")]
    got = drop_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: " Three\n\n\n\tfour é "}


def test_null_and_regular_ids_spread_over_the_groups(spark):
    rows = [(None if i % 2 else 1000 * i, f"text {i} é", "x") for i in range(2000)] + [(7, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", shard_column("doc_id", "text", 40).alias("shard")).collect()
    ids = np.array([NO_ID if r.doc_id is None else r.doc_id for r in docs])
    versions = np.array([version((r.text or "").encode()) for r in docs])
    assert shard_of(ids, versions, 40).tolist() == [r.shard for r in docs]
    for some in (ids == NO_ID, ids != NO_ID):
        sizes = np.bincount(np.array([r.shard for r in docs])[some], minlength=40)
        assert sizes.min() > 0 and sizes.max() < 60  # 25 on average


def test_very_many_null_ids_are_told_apart(spark):
    passage = " ".join(f"again{k}" for k in range(20))
    rows = [(None, " ".join([f"own{i}x{k}" for k in range(5)] + [passage]), "x") for i in range(10_000)]
    left = [bytes(r.kept).decode() for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sum(passage in x for x in left) == 1
    assert sorted(x.split(" again0")[0].strip() for x in left) == sorted(t.split(" again0")[0] for _, t, _ in rows)


def test_strings_are_cut_out_and_settled_in_parts(monkeypatch):
    """Packed strings take several times the texts, so only some of them may be in memory at once."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(2000)) for _ in range(100)]  # invented words
    texts += [text.replace("w1", "v1") for text in texts]
    docs = pa.table({"shard": pa.array([0] * 200, pa.int32()), "text": texts, "row": [{"doc_id": i} for i in range(200)]})
    windows = super_windows.Windows(20, word_repeats.GRAM, word_repeats.cut_words, word_repeats._repeats(20))
    word_repeats.cut_words(b"a")  # makes its table of powers

    def run(step, *tables):
        tracemalloc.start()
        out = step(*tables)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return out, peak / sum(map(len, texts))

    monkeypatch.setattr(super_windows, "BLOCK", 1 << 13)
    monkeypatch.setattr(super_windows, "GROUP_BYTES", 1 << 17)
    tags = super_windows._ask(windows, 40, "doc_id")(docs)
    _, sending = run(super_windows._send(windows, 40, "doc_id"), docs, tags)
    one = super_windows._send(windows, 1, "doc_id")(docs, super_windows._ask(windows, 1, "doc_id")(docs))
    spans, settling = run(super_windows._settle(windows, 1), one)
    found = np.frombuffer(spans.column("spans")[0].as_py(), super_windows.SPAN)
    assert sending < 7 and settling < 6.5  # times the texts
    assert set(found["id"]) == set(range(100, 200))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_previous_factors_and_ranks():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 3, 300).astype(np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, 11)

    def common(i, j):
        return next((n for n in range(11) if text[i + n] != text[j + n]), 11)

    want = np.array([max([common(i, j) for j in range(i)], default=0) for i in range(290)])
    assert previous_factors(suffixes, np.arange(290)).tolist() == want.tolist()
    assert previous_factors(suffixes, np.arange(290), 6).tolist() == np.where(want < 6, 0, want).tolist()
    ranks = window_ranks(text, 5)
    windows = [tuple(text[i:i + 5]) for i in range(296)]
    assert len(ranks) == 296
    assert len(set(zip(ranks.tolist(), windows))) == len(set(windows)) == len(set(ranks.tolist()))


def test_a_word_has_the_same_code_everywhere():
    data = np.frombuffer(b"one two one  two", np.uint8)
    codes = word_codes(data, np.array([0, 4, 8, 13]), np.array([3, 7, 11, 16]))
    assert codes[0] == codes[2] != codes[1] == codes[3]


def test_every_byte_of_a_long_word_counts():
    size = (1 << 20) + 5
    words = [b"a" * size, b"a" * (size - 1) + b"b", b"a" * (size + 1), b"x", b"a" * size]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    codes = word_codes(np.frombuffer(b" ".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert codes[0] == codes[4] and len(set(codes.tolist())) == 4
