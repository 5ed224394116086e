"""The main text of HTML pages, from their markup and from what repeats on their host.

Long runs of words that different pages of a host have are found in its suffix order: the suffixes of
all its texts, sorted, so that equal runs are neighbours. Every part of every page takes part, and what
a run tells depends on where it stands:

* On pages that mark no article (``article``, ``main``), text may stand anywhere. What different pages have
  outside of articles is boilerplate there, and what stays is what one page alone has.
* Inside a marked article, a block may be a notice if it is made of runs that the host also has outside of
  articles, and in articles with other headlines. But headlines and common phrases are like that too, so
  the markup has the last word: such blocks are counted, and stay.

Pages are searched in groups of bounded size, whatever their host. The suffix order is cut by minimisers
(see ``super_windows``): stretches of words that share one meet in one bucket, which sorts their suffixes.
The groups first tell only their minimisers, then send the stretches that can matter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.super_windows import (
    GROUP_BYTES, TAG_SCHEMA, among, packed_runs, tag_table, tags_of, text_bytes, told_tags)
from marketlayers.llm.url_rules import host_of
from marketlayers.llm.word_repeats import cut_words

#: Words in a run that make it long (a power of two), and in the grams that minimisers come from.
RUN, GRAM = 8, 4
#: Parts of pages: a marked article, what stands outside of it, and a page that marks none.
INSIDE, OUTSIDE, UNMARKED = range(3)
STRETCH = np.dtype([("page", "<i8"), ("part", "<i4"), ("size", "<i4")])
STRETCH_SCHEMA = "bucket int, shard int, stretches binary, words binary"
RUN_SCHEMA = "shard int, repeated binary, notices binary"
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Attributes. A quote opens a value only after a sign of equality. An element never closed ends at the next one,
#: and nothing is read again, so the time grows with the page alone.
MORE = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b{MORE}>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^<>]*+>"
    rf"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<more>{MORE})>",
    re.S | re.I)
#: Elements that are never part of the text. A header may be one: inside an article it has the title.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
ARTICLE = {"article", "main"}
#: Elements that may stand inside a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "img", "picture", "source"}
EMPTY = {"br", "hr", "img", "input", "link", "meta", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
LISTS = {"ul", "ol", "menu"}
#: Elements whose start or end closes a paragraph left open.
ENDS_P = LISTS | ARTICLE | {
    "p", "address", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "nav", "pre", "search",
    "section", "table", "td", "th", "tr"}
#: Elements that hold the article whatever their names; so does an article that is in no other.
HOLDERS = {"html", "body", "main"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Whole names (class, id or role) of parts that are no text.
NO_TEXT = frozenset("""
    ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle sponsored promo
    banner cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent notice popup modal newsletter
    newsletter-signup subscribe sidebar left-sidebar right-sidebar sidebar-left sidebar-right menu main-menu nav-menu nav navbar
    navigation site-navigation post-navigation breadcrumb breadcrumbs footer site-footer page-footer share sharing share-buttons
    sharedaddy social social-icons social-links social-media social-share related related-articles related-content related-links
    related-posts comment comments comment-body comment-form comment-list comments-area comments-section respond disqus
    disqus_thread complementary contentinfo""".split())


def no_text(attributes: str) -> bool:
    """Whether an element is named as a part that is no text."""
    return any(not NO_TEXT.isdisjoint("".join(x).lower().split()) for x in NAMES.findall(attributes))


def blocks(html: str) -> tuple[list[str], list[tuple[str, bool]], bool]:
    """Blocks of the article, blocks elsewhere (text, whether unmarked), and whether there is an article.

    White space in a block is one space; a line break counts as white space.
    """
    article: list[str] = []
    elsewhere: list[tuple[str, bool]] = []
    inside: list[str] = []  # the articles that are open
    depth = lists = at = 0
    skipped: str | None = None
    marked = False
    text: list[str] = []

    def close() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            article.append(block) if inside and not skipped else elsewhere.append((block, not (inside or skipped)))

    for tag in TAG.finditer(html):
        if tag.start() > at:
            text.append(html[at:tag.start()])
        at = tag.end()
        if not tag["name"]:
            continue
        name, end = tag["name"].lower(), bool(tag["end"])
        if name == "br":
            text.append(" ")
            continue
        if name not in INLINE:
            close()
        if skipped == "li" and (name == "li" or name in LISTS):
            if name == "li" and lists:
                continue  # an item of a list inside
            lists += 0 if name == "li" else -1 if end else 1
            if lists < 0 or name == "li" and not end:
                skipped = None  # the next item or the end of the list closes it
        elif skipped == "p" and name in ENDS_P and not (end and name == "p"):
            skipped = None
        if skipped:
            if name == skipped:
                depth += -1 if end else 1
                if depth == 0:
                    close()
                    skipped = None
            elif not end and name in ARTICLE and not inside and not no_text(tag["more"]):
                skipped = None  # an element left open before the article
                inside.append(name)
                marked = True
            elif end and name in ARTICLE and inside:
                skipped = None  # an element left open inside the article
                inside.pop()
        elif end:
            if name in ARTICLE and inside:
                inside.pop()
        elif name not in EMPTY and (name in ASIDE or name == "header" and not inside or no_text(tag["more"]) and not (
                name in HOLDERS or name == "article" and name not in inside)):
            close()
            skipped, depth, lists = name, 1, 0
        elif name in ARTICLE:
            inside.append(name)
            marked = True
    text.append(html[at:])
    close()
    return article, elsewhere, marked


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each page: its article and what stands outside of it, or all blocks if it marks none.

    What stands outside only shows what repeats. An article is known by its headline (its first block), any
    other part by all its blocks.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        found = []  # place in the batch, part, blocks, whether each may be text
        for i, html in enumerate(batch.column("html")):
            article, elsewhere, marked = blocks(html.as_py() or "")
            if marked:
                found.append((i, INSIDE, article, [True] * len(article)))
            if elsewhere or not marked:
                found.append((i, OUTSIDE if marked else UNMARKED, [x for x, _ in elsewhere], [x for _, x in elsewhere]))
        at, part, texts, free = zip(*found) if found else [()] * 4
        page = [hashlib.blake2b("\n".join(x[:1] if k == INSIDE else x).encode(), digest_size=8).digest() for k, x in zip(part, texts)]
        rows = pa.array([None if k == OUTSIDE else i for i, k in zip(at, part)], pa.int64())
        at = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("shard").take(at), batch.column("row").take(rows), pa.array(part, pa.int32()), batch.column("site").take(at),
             pa.array(np.frombuffer(b"".join(page), np.int64)), pa.array([pack("\n".join(x).encode()) for x in texts], pa.binary()),
             pa.array(free, pa.list_(pa.bool_()))],
            names=["shard", "row", "part", "site", "page", "blocks", "free"])


def _codes(text: bytes, site: int) -> np.ndarray:
    """Hashes of the words of a text that differ from site to site."""
    h = (cut_words(text).codes ^ np.uint64(site % (1 << 64))) * _MIX
    return ((h ^ (h >> np.uint64(32))) * _MIX >> np.uint64(32)).astype(np.uint32)


def run_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of RUN words."""
    count = max(len(codes) - RUN + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(RUN if count else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
    return (total ^ (total >> np.uint64(29))) * _MIX


def _stretches(table: pa.Table, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Page, part and words of each text, and its stretches of runs with one minimiser: first run, number, tag.

    The lowest bit of a tag is free.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    for site, page, part, packed in zip(*(table.column(c).to_pylist() for c in ("site", "page", "part", "blocks"))):
        codes = _codes(unpack(packed), site)
        if len(codes) >= RUN:
            first, count, value = packed_runs(codes, GRAM, RUN)
            yield page, part, codes, first, count, tags_of(value, buckets) & ~np.uint64(1)


def _ask(buckets: int):
    """The minimisers of a group of pages, for their buckets. The lowest bit tells those outside of articles."""
    def ask(table: pa.Table) -> pa.Table:
        found = [np.unique(tags) | np.uint64(part != INSIDE) for _, part, _, _, _, tags in _stretches(table, buckets)]
        return tag_table(table.column("shard")[0].as_py(), np.unique(np.concatenate([np.empty(0, np.uint64), *found])))
    return ask


def _shared(table: pa.Table) -> pa.Table:
    """For each group of pages, those of its minimisers that occur again and somewhere outside of articles."""
    tags = [np.frombuffer(x, "<u4") for x in table.column("tags").to_pylist()]
    value, often = np.unique(np.concatenate(tags) >> 1, return_counts=True)
    outside = np.unique(np.concatenate([x[x & 1 > 0] for x in tags]) >> 1)
    again = np.intersect1d(value[often > 1], outside, assume_unique=True)
    shared = [(np.intersect1d(x >> 1, again) << 1).astype("<u4").tobytes() for x in tags]
    return pa.table({"bucket": table.column("bucket"), "shard": table.column("shard"), "tags": pa.array(shared, pa.binary())})


def _send(buckets: int):
    """The stretches of a group of pages whose minimisers are shared, for their buckets.

    Of equal stretches in one kind of part, two from different pages tell all.
    """
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = list(_stretches(table, buckets))
        every = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.unique(x[5]) for x in found if x[1] != INSIDE)]))
        shared = np.union1d(told_tags(answers), every[1:][every[1:] == every[:-1]])
        pages: dict[tuple[int, int, bytes], list[int]] = {}
        for page, part, codes, first, count, tags in found:
            own = among(tags, shared)
            for at, n, tag in zip(first[own].tolist(), count[own].tolist(), tags[own].tolist()):
                known = pages.setdefault((tag >> 32, part, codes[at:at + n + RUN - 1].tobytes()), [])
                if len(known) < 2 and page not in known:
                    known.append(page)
        parts: dict[int, tuple[list[tuple[int, int, int]], list[bytes]]] = {}
        for (bucket, part, words), owners in pages.items():
            stretches, texts = parts.setdefault(bucket, ([], []))
            stretches += [(page, part, len(words) // 4) for page in owners]
            texts += [words] * len(owners)
        return pa.table({"bucket": pa.array(list(parts), pa.int32()),
                         "shard": pa.array([table.column("shard")[0].as_py()] * len(parts), pa.int32()),
                         "stretches": pa.array([np.array(x, STRETCH).tobytes() for x, _ in parts.values()], pa.binary()),
                         "words": pa.array([b"".join(x) for _, x in parts.values()], pa.binary())})
    return send


def suffix_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """The place of each suffix in suffix order, by prefix doubling.

    Suffixes that agree in their first ``length`` words (a power of two) share a place.
    """
    rank, step = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while step < length:
        after = np.zeros_like(rank)  # a suffix that ends comes first
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1].astype(np.int64)
        step *= 2
    return rank


def _several(rank: np.ndarray, page: np.ndarray) -> np.ndarray:
    """The ranks that different pages have."""
    order = np.lexsort((page, rank))
    rank, page = rank[order], page[order]
    return np.unique(rank[1:][(rank[1:] == rank[:-1]) & (page[1:] != page[:-1])])


def _repeated(table: pa.Table) -> pa.Table:
    """For each group of pages, those of its runs that are boilerplate on unmarked pages, and those that may be notices in articles."""
    rows = [np.frombuffer(x, STRETCH) for x in table.column("stretches").to_pylist()]
    stretches, words = np.concatenate(rows), np.frombuffer(b"".join(table.column("words").to_pylist()), "<u4")
    size = stretches["size"].astype(np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    # A run lies within its stretch.
    starts = np.flatnonzero(np.arange(len(words)) + RUN <= np.cumsum(size)[owner])
    rank, owner, runs = suffix_ranks(words, RUN)[starts], owner[starts], run_hashes(words)[starts]
    part, page = stretches["part"][owner], stretches["page"][owner]
    inside = part == INSIDE
    repeated = ~inside & np.isin(rank, _several(rank[~inside], page[~inside]))
    notices = inside & np.isin(rank, np.intersect1d(_several(rank[inside], page[inside]), rank[part == OUTSIDE]))
    cuts = np.searchsorted(owner, np.cumsum([0, *map(len, rows)]))
    found = [[np.unique(runs[a:b][x[a:b]]).tobytes() for a, b in zip(cuts, cuts[1:])] for x in (repeated & (part == UNMARKED), notices)]
    return pa.table({"shard": table.column("shard"), "repeated": pa.array(found[0], pa.binary()), "notices": pa.array(found[1], pa.binary())})


def _unique(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The text of each page, and how many of its blocks are made of repeated runs alone. Only a marked article keeps these.

    A run may end a few words into the next block, so a block with words of its own stays whole.
    """
    table = table.filter(pc.not_equal(table.column("part"), OUTSIDE))
    known = {part: np.unique(np.frombuffer(b"".join(answers.column(c).to_pylist()), np.uint64))
             for part, c in ((UNMARKED, "repeated"), (INSIDE, "notices"))}
    unpack = zstandard.ZstdDecompressor().decompress
    texts, repeated = [], []
    for site, part, packed, free in zip(*(table.column(c).to_pylist() for c in ("site", "part", "blocks", "free"))):
        text = unpack(packed)
        starts = codes = np.empty(0, np.int64)
        if len(known[part]):
            codes = _codes(text, site)
            starts = np.flatnonzero(among(run_hashes(codes), known[part]))
        if all(free) and not len(starts):
            texts.append(text.decode())
            repeated.append(0)
            continue
        change = np.bincount(starts, minlength=len(codes) + 1) - np.bincount(starts + RUN, minlength=len(codes) + 1)
        again, at, left, count = (np.cumsum(change) > 0).tolist(), 0, [], 0
        for block, may_stay in zip(text.decode().split("\n"), free):
            size = block.count(" ") + 1
            found = len(starts) > 0 and all(again[at:at + size])
            count += found
            if may_stay and (part == INSIDE or not found):
                left.append(block)
            at += size
        texts.append("\n".join(left))
        repeated.append(count)
    return pa.table({"row": table.column("row"), "text": pa.array(texts, pa.string()), "n_repeated": pa.array(repeated, pa.int64())})


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page as ``row`` (its other columns), ``text`` and ``n_repeated``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup
    and comments, on pages that mark no article also blocks that repeat on the host. ``n_repeated`` counts the
    blocks that repeat (see above); those of a marked article are in its text. Character references are
    decoded, white space in a block is one space, blocks are joined by line breaks. A null page has an empty
    text. Pages with a null URL or none are on one host. Repeated rows stay; pages with the same blocks count
    as one page, so copies do not empty each other. An empty table gives an empty one.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != html_col)).alias("row")
    html = F.col(html_col).cast("string").alias("html")
    groups = max(2 * pages.sparkSession.sparkContext.defaultParallelism, text_bytes(pages, html_col) // GROUP_BYTES + 1)
    plain = [F.col(f"row.`{c}`") for c, kind in pages.dtypes if c != html_col and "map<" not in kind and "variant" not in kind]
    rows = pages.select(others, html, F.xxhash64(F.coalesce(host_of(F.col(url_col)), F.lit(""))).alias("site"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(*plain, F.substring("html", 1, 1000)), F.lit(groups)).cast("int"))
    kind = rows.schema["row"].dataType.simpleString()
    by_shard = rows.mapInArrow(
        _parsed, f"shard int, row {kind}, part int, site bigint, page bigint, blocks binary, free array<boolean>").groupBy("shard")
    answers = by_shard.applyInArrow(_ask(groups), TAG_SCHEMA).groupBy("bucket").applyInArrow(_shared, TAG_SCHEMA)
    repeated = (by_shard.cogroup(answers.groupBy("shard")).applyInArrow(_send(groups), STRETCH_SCHEMA)
                .groupBy("bucket").applyInArrow(_repeated, RUN_SCHEMA))
    return by_shard.cogroup(repeated.groupBy("shard")).applyInArrow(_unique, f"row {kind}, text string, n_repeated bigint")
