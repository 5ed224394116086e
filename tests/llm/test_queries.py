"""The queries on a folder of tables, and the stages of the corpus, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from marketlayers.llm import queries as q
from marketlayers.llm.byte_pairs import encoding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def made_up() -> dict[int, tuple[str | None, str | None]]:
    """Invented documents (source and text): plain ones, and one of each kind that a stage acts on."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeimnorst") for _ in range(rng.randint(2, 9))) for _ in range(4000)]

    def lines(count: int) -> str:
        return "\n".join(" ".join(rng.choice(words) for _ in range(15)) for _ in range(count))

    docs = {i: (rng.choice("abcd") if i % 9 else None, lines(rng.randint(6, 20))) for i in range(1, 60)}
    shared = lines(4)
    docs |= {70: ("a", lines(5) + "\n" + shared), 71: ("b", shared + "\n" + lines(9)),  # a passage of 60 words again
             72: ("b", docs[5][1]), 73: ("c", docs[5][1] + " more"),  # copies of 5
             74: ("d", "too short"), 75: (None, None), 76: ("a", ""), 77: ("a", "One\ttwo  <|endoftext|> é\n")}
    return docs


@pytest.fixture(scope="module")
def folder(spark, made_up, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, source, "en", text, len(text or "")) for i, (source, text) in made_up.items()]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars long").repartition(3).write.parquet(
        f"{root}/documents.parquet")
    return root


def test_digests_of_tokens_and_of_what_repeats(spark, folder, made_up):
    codec = encoding(q.rank_file())
    seen: dict[str, set] = {"bytes": set(), "words": set()}
    expected = {}
    for i, (_, text) in sorted(made_up.items()):
        data, words = (text or "").encode(), WORD.findall(text or "")
        ids = codec.encode_ordinary(text or "")
        left = []
        for name, units, size in (("bytes", data, 100), ("words", tuple(words), 20)):
            gone = np.zeros(len(units), bool)
            for at in range(len(units) - size + 1):
                if units[at:at + size] in seen[name]:
                    gone[at:at + size] = True
                seen[name].add(units[at:at + size])
            kept = [x for x, out in zip(units, gone) if not out]
            left += [len(units), int(gone.sum()), digest(bytes(kept) if name == "bytes" else " ".join(kept).encode())]
        expected[i] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(data), *left)
    tokens = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in q.token_ids(spark, folder).collect()}
    of_bytes = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in q.repeated_bytes(spark, folder).collect()}
    of_words = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in q.repeated_passages(spark, folder).collect()}
    assert {i: (*tokens[i], *of_bytes[i], *of_words[i]) for i in tokens} == expected
    assert of_words[71][1] == 60


def test_targets_are_shared_by_weight(spark, folder, made_up):
    sizes: dict[str | None, int] = collections.Counter()
    for source, text in made_up.values():
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        share = {s: rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        above = {s for s in share if share[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    assert full
    rows = q.source_mix(spark, folder).collect()
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(share.get(row.source, 2 * sizes[row.source]))
        assert 0 <= row.taken <= 2 * row.size
    assert len(rows) == len(made_up)


def test_stages_of_the_corpus(spark, folder, made_up):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    prose = stages["quality_rules"](spark, docs, folder)
    plain = set(range(1, 60)) | {70, 71}
    assert {r.doc_id for r in prose.collect()} == plain | {72, 73}
    first = stages["near_duplicates"](spark, prose, folder)
    assert {r.doc_id for r in first.collect()} == plain
    unique = stages["repeated_passages"](spark, first, folder)
    texts = {r.doc_id: r.text for r in unique.collect()}
    assert texts.keys() == plain and all(texts[i] == made_up[i][1] for i in plain - {71})
    assert WORD.findall(texts[71]) == WORD.findall(made_up[71][1])[60:]
    mixed = stages["source_mix"](spark, unique, folder)
    assert prose.columns == first.columns == unique.columns == mixed.columns == docs.columns
    result = corpus_pipeline.run(spark, folder).collect()
    assert all(r.decodes for r in result)
    assert collections.Counter(r.doc_id for r in result) == collections.Counter(r.doc_id for r in mixed.collect())
