"""Rearranged texts against a plain split into units."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlayers.llm import infill

UNIT = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t\n]*[ \t\n]|[^ \t\n]+"}
TEXTS = ["", None, "one", "\n", "\n\n\n", "a\nb", "a\nb\n", "é\n日本\n\n🙂 x\n", " ", "a  b \n c", "holds <P> itself\nand more",
         "x" * 200 + "\n" + "long line " * 3000, "\n".join(f"line {k} ü" for k in range(5000))]


def _plain(key, text: str | None, unit: str, rate: int = 100) -> tuple:
    text, digest = text or "", hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall(UNIT[unit], text)
    if not text or any(x in text for x in infill.MARKS) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    a, b, c = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    spm = h[3] % 100 < 50
    return len(units), "spm" if spm else "psm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}" if spm else f"<P>{a}<S>{c}<M>{b}"


@pytest.mark.parametrize("unit, rate", [("line", 100), ("word", 100), ("line", 40)])
def test_equals_a_plain_split_and_gives_the_text_back(spark, unit, rate, monkeypatch):
    monkeypatch.setattr(infill, "STEP", 5000)  # several matrices for one batch
    rows = [(k, text, "extra") for k, text in enumerate(TEXTS * 8)] + [(None, "a\nb\nc", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").coalesce(1)
    made = infill.fill_in_middle(docs, unit, rate)
    made = made.withColumn("again", infill.restored(F.col("output"), F.col("form")))
    found = sorted(((r.row.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made.collect()), key=str)
    assert found == sorted(((k, *_plain(k, text, unit, rate)) for k, text, _ in rows), key=str)
    texts = {k: text or "" for k, text, _ in rows}
    assert all(r.again == texts[r.row.doc_id] for r in made.collect())
    assert infill.fill_in_middle(docs.limit(0), unit).count() == 0


def test_matrix_counts_like_a_scan():
    kinds = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = infill.WaveletMatrix(kinds), np.arange(1001)
    for kind in range(4):
        assert (matrix.rank(kind, at) == np.concatenate([[0], np.cumsum(kinds == kind)])).all()
