"""Aligned tokens against the tokenizers' own libraries and a walk over byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlayers.llm import token_alignment
from marketlayers.llm.queries import BYTE_VOCABULARY, PIECE_MODEL


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (BYTE_VOCABULARY, PIECE_MODEL)]


def _spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(x) for x in pieces]).tolist()
    return list(zip([0, *ends], ends))


def _plain(texts: list[str | None], files: list[str]) -> list[tuple]:
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters, known, every = token_alignment.byte_letters(), [], Counter()
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        pieces = ([bytes(letters[c] for c in a.id_to_token(k)) for k in ids[0]],
                  [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in ids[1]])
        if not text or any(b"".join(x) != b" " + text.encode() for x in pieces):
            known.append(None)
            continue
        spans = [_spans(x) for x in pieces]
        links = [(x, y) for x, (s, e) in zip(ids[0], spans[0]) for y, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[",".join(str(k) for k, (_, e) in zip(i, s) if low < e <= high) for i, s in zip(ids, spans)]
                  for low, high in zip([0, *shared], shared)]
        known.append((ids, links, groups))
        every.update(links)
    best = Counter()
    for (_, y), n in every.items():
        best[y] = max(best[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (len(x[0][0]), len(x[0][1]), len(x[2]), len(x[1]), sum(every[p] == best[p[1]] for p in x[1]),
             sum(every[p] for p in x[1]), ";".join("|".join(g) for g in x[2])) for x in known]


def test_equals_a_walk_over_byte_ranges(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 300)
    monkeypatch.setattr(token_alignment, "PIECE_CHARS", 40)
    texts = ["The quick brown fox jumps over the lazy dog, twice.", "the the the theatre", None, "", " ", "  two  spaces \n\tand tabs  ",
             "naïve café — 日本語 🙂 Ünïcödé", "<|endoftext|> and </s> <s> are text", "holds ▁ itself", "ananananananas bananas",
             "def f(x):\n    return x ** 2  # 12345678", "　wide　space x", "a" * 300, "repeated row", "repeated row",
             " ".join(f"word{k} longer text, with signs; number {k * 37}" for k in range(60))]
    rows = [(k, x, k) for k, x in enumerate(texts)] + [(None, "repeated row", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long").repartition(3)
    found = token_alignment.align_tokens(docs, *files).collect()
    found = [(r.row.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found]
    wanted = [(row[0], *x) for row, x in zip(rows, _plain([x for _, x, _ in rows], files))]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
