"""Operators for training data against plain Python, on small tables with odd rows."""

from __future__ import annotations

import base64
import collections
import math
import random
import time
import tracemalloc
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlayers.llm import mixing, near_text
from marketlayers.llm import near_vectors as near_vector_module
from marketlayers.llm import quality_rules as quality
from marketlayers.llm.byte_pairs import _encoded, decode_texts, encode, encode_texts, encoding, pieces, round_trip
from marketlayers.llm.columns import stored
from marketlayers.llm.mixing import mix_sources, take_mix
from marketlayers.llm.near_text import KEPT, Codes, codes_of, near_duplicates
from marketlayers.llm.near_vectors import in_block_pairs, near_vectors
from marketlayers.llm.page_text import blocks, main_text, suffix_ranks
from marketlayers.llm.queries import URL_RULES
from marketlayers.llm.recurrent_lm import score_texts
from marketlayers.llm.url_rules import TOPICS, judge_urls, place_rule, topic_rule

DOCS = "doc_id long, text string, source string, row string, kept string"


def made_up_docs(seed: int = 0, count: int = 80) -> list[tuple]:
    """Invented documents: copies, near copies, repeated lines, symbols, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8))) for _ in range(500)]
    rows = []
    for i in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(1, 150))]
        kind = rng.random()
        if rows and kind < 0.3:
            text = (rng.choice(rows)[1] or "x").split()
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
        elif kind < 0.4:
            text = text[:12] * 6
        elif kind < 0.5:
            text = [w + "#$" for w in text]
        joined = "".join(w + rng.choice([" ", " ", " ", "\n", " \t"]) for w in text)
        rows.append((i, joined.upper() if rng.random() < 0.1 else joined, rng.choice(["a", "b", "é", None]), "r", "k"))
    return rows + [(1000, None, "a", "r", "k"), (1001, "", None, "r", "k"), (1002, " \n\t", "z", "r", "k"),
                   (1003, "one", "a", "r", "k"), (1004, "One ", "a", "r", "k"), (1005, "w " * 3000, "a", None, None)]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements(spark):
    rows = made_up_docs()
    ledger = quality.rule_ledger(spark.createDataFrame(rows, DOCS)).cache()
    got = {r.row.doc_id: r for r in ledger.collect()}
    for doc_id, text, *_ in rows:
        words, row = split(text), got[doc_id]
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(again)
        assert bool(row.failures & 1) == (len(words) < 20)
    policy = quality.POLICIES["prose-1"]
    for row in quality.ablation(ledger, policy).collect():
        bit = quality.mask_of([row.rule])
        assert row.n_failed == sum(bool(r.failures & bit) for r in got.values())
        assert row.n_kept_without == sum(r.failures == bit for r in got.values())
    assert quality.rule_ledger(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates(spark):
    rows = made_up_docs(1, 120)
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.lower() for w in split(text)]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_short_codes_miss_no_similar_set():
    rng = np.random.default_rng(3)

    def drawn(count):
        return rng.integers(0, 1 << 64, count, np.uint64)

    for size in (1, 4, 60, KEPT, KEPT + 100, 20_000):
        base = drawn(size)
        sets = [np.sort(np.append(base[int(size * cut):], drawn(int(size * new))))
                for cut, new in ((0, 0), (0.1, 0.1), (0, 0.33), (0.25, 0), (0.5, 0.5), (0.9, 0), (0, 12))]
        real = [len(np.intersect1d(sets[0], x)) / len(np.union1d(sets[0], x)) for x in sets]
        like = Codes([codes_of(x) for x in sets]).likeness(0, np.arange(len(sets)), 75)
        assert all(x >= 0 for x, y in zip(like, real) if y >= 0.75)
        assert all(x < 0 for x, y in zip(like, real) if y < 0.6)


def test_comparing_with_many_copies_takes_little_memory():
    own = codes_of(np.sort(np.random.default_rng(4).integers(0, 1 << 64, KEPT, np.uint64)))
    codes = Codes([own] * 8000)
    tracemalloc.start()
    like = codes.likeness(0, np.arange(8000), 75)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (like == 1).all() and most < 32 << 20


def test_texts_are_encoded_a_few_at_a_time(tmp_path):
    file = tmp_path / "ranks"
    file.write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    rows = pa.RecordBatch.from_pydict({"row": list(range(1000)), "text": ["a b"] * 1000})
    sizes = [len(x) for x in _encoded(iter([rows]), str(file))]
    assert sum(sizes) == 1000 and max(sizes) <= 256


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame(made_up_docs(2, 400), DOCS)
    mix = mix_sources(docs)
    rows = mix.collect()
    assert {(r.id, r.copies) for r in rows} == {(r.id, r.copies) for r in mix_sources(docs.repartition(5)).collect()}
    by_source = collections.defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert len(rows) == 406 and sum(r[0].target for r in by_source.values()) == pytest.approx(
        1.5 * sum(r.size for r in rows))
    for own in by_source.values():
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
        assert max(r.copies for r in own) <= 2
    taken = take_mix(docs, mix)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in rows)
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_without_ids_are_rounded_in_small_groups(spark, monkeypatch):
    groups = []

    def watched(df, name):
        kept = stored(df, name)
        if name == "mix-level":
            groups.append(kept.agg(F.max(F.size("docs"))).first()[0])
        return kept

    monkeypatch.setattr(mixing, "stored", watched)
    rows = [(None if k % 3 else k % 7, "w " * (1 + k % 9 if k % 2 else 5), "a" if k % 4 else None, "r", "k") for k in range(6000)]
    mix = mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert len(mix) == 6000 and max(groups) < 3 * mixing.FAN
    for source in ("a", None):
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 5
        # Documents of every size are taken about as often as their source is.
        for size in range(1, 10):
            copies = [r.copies for r in own if r.size == size]
            assert not copies or abs(sum(copies) / len(copies) - own[0].target / own[0].source_size) < 0.15


def test_url_rules(spark):
    places = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    rules = [*(place_rule(*p) for p in places), *(topic_rule("block", *t) for t in TOPICS)]
    cases = {  # url: rule, verdict
        "http://A.example.COM/en/1": ("example.com/en/", "block"), "http://www.example.com/en/1?x=/": ("www.example.com/en/", "allow"),
        "http://example.com/EN/": ("com/", "allow"), "http://example.com": (None, "allow"), "https://x.net/es/#a": ("net/es/", "block"),
        "https://xnet/es/": (None, "allow"), "http://cheap-pills.example.org/": (None, "block"), "example.com/en/": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "h") for u in cases for _ in range(2)], "url string, host string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases)
    assert {r.row.url: (r.rule, r.verdict) for r in got} == cases


def test_hosts_of_unwanted_topics_are_blocked(spark):
    cases = {  # invented hosts
        "porn.example.org": "block", "my-adult-site.example.org": "block", "link-farm.example.net": "block", "x.spam.example.org": "block",
        "ads.example.org": "block", "click-track.example.net": "block", "royal-casino.example.org:80": "block", "poker.example.net": "block",
        "viagra.example.org": "block", "online-pharmacy.example.net": "block", "adult-education.example.org": "allow",
        "spam-filter.example.net": "allow", "pharmacy.example.org": "allow", "roads.example.org": "allow", "x.example.org/casino/": "allow"}
    pages = spark.createDataFrame([(f"https://{host}",) for host in cases], "url string")
    assert {r.row.url[8:]: r.verdict for r in judge_urls(pages, URL_RULES).collect()} == cases


def test_byte_pairs_round_trip(spark, tmp_path):
    merges = [bytes([i]) for i in range(256)] + [b"ab", b" a", b"abc", b"  ", "é".encode()]
    file = tmp_path / "ranks"
    file.write_bytes(b"".join(base64.b64encode(m) + b" %d\n" % i for i, m in enumerate(merges)))
    rows = made_up_docs(3)
    docs = spark.createDataFrame(rows, DOCS)
    got = decode_texts(encode_texts(docs, str(file)), str(file)).collect()
    assert sorted(got, key=lambda r: r.row.doc_id) == sorted(round_trip(docs, str(file)).collect(), key=lambda r: r.row.doc_id)
    assert round_trip(docs.limit(0), str(file)).count() == 0
    assert {r.row.doc_id: bytes(r.decoded).decode() for r in got} == {r[0]: r[1] or "" for r in rows}
    codec = encoding(str(file))
    for text in ("abc  é\n\n abc " * 40_000, " " * 100_000 + "a", "é" * 90_000):
        assert "".join(pieces(text, 1000)) == text
        assert np.frombuffer(encode(text, codec), "<u4").tolist() == codec.encode_ordinary(text)


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate((base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:5], 3 * base[:3]))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, []), (905, [None] * 16)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in unit:
        group = np.array([group[row].min() for row in linked])
    want = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(unit))} | {i: (0, i) for i, _ in odd}
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert {r.id: (r.n_links, r.component) for r in got} == want


def test_near_vectors_in_many_leaves(spark, monkeypatch):
    for name, value in (("SAMPLE", 300), ("LEAF", 20), ("PART", 100)):
        monkeypatch.setattr(near_vector_module, name, value)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((3000, 16))
    close = base[:400] + 0.05 * rng.standard_normal((400, 16))
    crowd = base[0] + 0.01 * rng.standard_normal((150, 16))  # no split divides it
    vectors = np.concatenate((base, close, close[:100] + 0.05 * rng.standard_normal((100, 16)), crowd))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    sizes = []
    split = near_vector_module.split_large

    def watched(placed):
        after = split(placed)
        for rows in (placed, after):
            sizes.append(sorted(r["count"] for r in rows.groupBy("leaf").count().collect()))
        return after

    monkeypatch.setattr(near_vector_module, "split_large", watched)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.id: r for r in near_vectors(frame).collect()}
    before, after = sizes
    assert before[len(before) // 2] > 200 and after[len(after) // 2] <= 100 and len(after) > 100
    links = np.array([got[i].n_links for i in range(len(unit))])
    want = linked.sum(axis=1) - 1
    assert (links <= want).all() and links.sum() >= 0.99 * want.sum()
    group = np.arange(len(unit))
    for _ in range(20):
        group = np.array([group[row].min() for row in linked])
    assert np.mean([got[i].component == group[i] for i in range(len(unit))]) > 0.99


def test_tasks_hold_two_blocks_of_a_large_group(spark, monkeypatch):
    for module in (near_text, near_vector_module):
        monkeypatch.setattr(module, "PART", 20)
    test_near_vectors(spark)
    test_near_duplicates(spark)
    leaf = spark.range(400).withColumn("leaf", F.lit(1))
    assert in_block_pairs(leaf).groupBy("leaf", "low", "high").count().agg(F.max("count")).first()[0] < 90

    def sizes(table):  # the largest group, in place of the pairs
        most = max(collections.Counter(table.column("key").to_pylist()).values())
        return pa.table({"hub": pa.array([most], pa.int64()), "id": pa.array([0], pa.int64())})

    members, sketches = spark.range(400).withColumn("key", F.lit(1)), spark.range(400).selectExpr("id", "X'' AS marks", "X'' AS codes")
    groups = spark.createDataFrame([], "id long, component long")
    assert near_text._untried(members, groups, sketches, sizes).agg(F.max("hub")).first()[0] < 90


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy"
            "</div><article><header><h1>Head &amp;\n line</h1></header><p>One <b>two</b><br>three<p>Four"
            "<div class='comments'><p>Nice!</p></div><form>Send</form></article><footer>&copy; x</footer></body></html>")
    assert blocks(page)[0] == ["Head & line", "One two three", "Four"]
    notice = "<div>please read our very long terms of use before you go on</div>"
    rows = [(i, "http://h.org/x", f"{notice}<p>text {i} of its own</p>", "t") for i in range(3)]
    rows += [(7, "http://h.org/y", page, "t"), (8, None, None, None), (9, "", "", "t")]
    got = {r.row.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: f"text {i} of its own" for i in range(3)} | {7: "Head & line\nOne two three\nFour", 8: "", 9: ""}


def test_names_of_wrappers_and_open_elements_hide_no_text():
    def text(html):
        article, elsewhere, marked = blocks(html)
        return article if marked else [x for x, free in elsewhere if free]

    assert text('<article class="post has-sidebar"><p>One</article>') == ["One"]
    assert text('<body class="has-sidebar"><p>One') == text('<body class="sidebar"><p>One') == ["One"]
    assert text('<main id="related"><article class="social"><p>One<div class="x related">No</div></article></main>') == ["One"]
    assert text('<article><p class="notice">No<p>One</p><p>Two</p></article>') == ["One", "Two"]
    assert text('<article><ul><li class="ad">No<ul><li>No<li>No</ul><li>One</ul><p>Two</article>') == ["One", "Two"]
    assert text('<article><ul><li class="ad">No</ul><p>One</article>') == ["One"]


def test_articles_stay_whole_and_other_pages_lose_what_their_host_repeats(spark):
    plea = "<p>if you like what you read here please tell all of your friends</p>"
    rows = [(i, f"http://h{i // 5000}.org/", f"<div><p>story {i} is told once</p>{plea if i % 2500 == 0 else ''}</div>")
            for i in range(5001)]
    rows += [(9000 + i, "http://copy.org/", "<p>two copies of one page do not empty each other</p>") for i in range(2)]
    rows += [(9100 + i, "http://h0.org/", f"<article><h1>One headline</h1>{plea}<p>version {i}</p></article>") for i in range(2)]
    pages = spark.createDataFrame([(*x, {"a": 1}) for x in rows], "page_id long, url string, html string, extra map<string,int>")
    got = {r.row.page_id: r.text for r in main_text(pages).collect()}
    assert len(got) == len(rows) and got[9000] == got[9001] == "two copies of one page do not empty each other"
    assert got[0] == "story 0 is told once" and got[2500] == "story 2500 is told once"
    assert got[5000].count("\n") == 1  # the only page of its host
    assert all(got[9100 + i] == f"One headline\n{plea[3:-4]}\nversion {i}" for i in range(2))
    articles = main_text(pages.where("page_id >= 9100"))
    assert {r.row.page_id: r.text for r in articles.collect()} == {k: got[k] for k in (9100, 9101)}
    assert main_text(pages.limit(0)).count() == 0


def test_articles_are_searched_for_what_their_host_repeats(spark):
    notice = "<p>sign up today and get our weekly letter free of charge</p>"
    lead = "<p>the lead of this story tells in ten words what happened</p>"
    rows = [(i, "http://h.org/", f"<article><h1>Story {i}</h1>{notice}<p>told once {i}</p></article>") for i in range(3)]
    rows += [(3, "http://h.org/", f"<article><h1>Last</h1><p>told</p></article><div>{notice}</div><div><h2>News</h2>{lead}</div>")]
    rows += [(4 + i, "http://h.org/", f"<article><h1>News</h1>{lead}<p>version {i}</p></article>") for i in range(2)]
    rows += [(6 + i, "http://other.org/", f"<article><h1>Story {i}</h1>{notice}</article>") for i in range(2)]
    got = {r.row.page_id: (r.text, r.n_repeated) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: (f"Story {i}\n{notice[3:-4]}\ntold once {i}", 1) for i in range(3)} | {3: ("Last\ntold", 0)}
    want |= {4 + i: (f"News\n{lead[3:-4]}\nversion {i}", 0) for i in range(2)}
    want |= {6 + i: (f"Story {i}\n{notice[3:-4]}", 0) for i in range(2)}  # a host without it elsewhere
    assert got == want


def test_suffix_ranks():
    words = np.random.default_rng(1).integers(0, 3, 400)
    ranks, prefixes = suffix_ranks(words, 8), [tuple(words[i:i + 8]) for i in range(400)]
    places = {x: k for k, x in enumerate(sorted(set(prefixes)))}
    assert ranks.tolist() == [places[x] for x in prefixes]


def test_careless_markup():
    assert blocks("<article><p title=don't>One</p><p class='a' title=\"x > y\">Two</p><p>Isn't it</article>")[0] == ["One", "Two", "Isn't it"]
    began = time.monotonic()
    for part in ("<a ", "<script ", "<!", "<p class=\"", "<p class=", "='"):
        blocks(f"<article>{part * 100_000}")
    assert time.monotonic() - began < 20


def test_the_language_model_beats_word_counts(spark):
    rng = random.Random(4)
    tongues = [[f"{k}{i}" for i in range(40)] for k in "ab"]  # two invented languages
    rows = [(i, " ".join(rng.choice(tongues[i % 2]) for _ in range(60))) for i in range(600)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    counts = collections.Counter(w for i, t in rows if i % 10 for w in [*(t or "").split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in got:
        words = [*(dict(rows)[row.id] or "").split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
