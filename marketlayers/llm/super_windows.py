"""Finding repeated windows of texts: partition them by minimiser, settle each bucket by itself.

A window is a fixed number of consecutive units (bytes or words) of one text. Its minimiser is the
smallest hash of the short grams inside it, so equal windows always have equal minimisers, and
neighbouring windows mostly share one. Neighbours that share the same occurrence of a minimiser
travel together as one packed string to the bucket of that minimiser. All copies of a window thus
meet in one bucket, at about three times the text instead of a hundred.

Three facts keep buckets small however much text there is and however often a passage occurs:

* Two windows of one packed string always differ, so a string whose minimiser occurs nowhere else
  repeats nothing. The groups of documents first tell the buckets only their minimisers, four bytes
  for each string, and then send the strings whose minimisers occur again.
* A packed string that occurs several times in one group of documents is sent once, for its earliest
  place; the later places are known to be repeats already.
* Of equal strings from different groups, a bucket compares one.

"Earlier" is the order of (id, start). Rows that agree in id and text are one text. A null id comes
after all others. Null texts are empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Window starts that get minimisers at once.
BLOCK = 1 << 18
#: Low bits of a packed minimum that hold the place of the gram.
PLACE_BITS = 20
#: Text bytes for each group of documents and for each bucket.
GROUP_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max

PLACE = np.dtype([("id", "<i8"), ("version", "<i8"), ("start", "<i4")])
SPAN_SCHEMA = "shard int, spans binary"
TAG_SCHEMA = "bucket int, shard int, tags binary"
PIECE_SCHEMA = "bucket int, places binary, sizes binary, counts binary, tags binary, text binary, settled binary"
SPAN = np.dtype([("id", "<i8"), ("version", "<i8"), ("start", "<i4"), ("end", "<i4")])
#: A packed string: its minimiser, text and windows, and its bytes in the text.
RUN = np.dtype([("tag", "<u8"), ("text", "<i4"), ("first", "<i4"), ("count", "<i4"), ("begin", "<i4"), ("end", "<i4")])


@dataclass(frozen=True)
class Units:
    """One text cut into units: ``data[starts[i]:ends[i]]`` is unit i, ``codes`` hash the units."""

    data: bytes
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Length of a window and of the grams that minimisers come from (a power of two), in units.

    ``cut`` turns UTF-8 bytes into ``Units``. ``repeats`` gets the packed strings that share
    minimisers, their places and window counts, and tells for every window, string after string,
    whether an equal one has an earlier place.
    """

    length: int
    gram: int
    cut: Callable[[bytes], Units]
    repeats: Callable[[list[bytes], np.ndarray, np.ndarray], np.ndarray]


def version(data: bytes) -> int:
    """Tells apart different texts under one id."""
    mark = xxhash.xxh64_intdigest(data, 42)  # as Spark's function of that name
    return mark - (mark >> 63 << 64)


def minimisers(codes: np.ndarray, gram: int, length: int) -> np.ndarray:
    """For each window of ``length`` codes: hash and place of its first smallest gram, packed.

    At most 2**PLACE_BITS codes, so that places fit.
    """
    h = codes.astype(np.uint64)
    step = 1
    while step < gram:
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + h[step:]
        step *= 2
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h <<= np.uint64(PLACE_BITS)
    h |= np.arange(len(h), dtype=np.uint64)
    width, step = length - gram + 1, 1
    while 2 * step <= width:
        h = np.minimum(h[:-step], h[step:])
        step *= 2
    rest = width - step
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def packed_runs(codes: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run of windows to be packed."""
    total = len(codes) - length + 1
    firsts, values = [], []
    for at in range(0, total, BLOCK):
        part = minimisers(codes[at:min(at + BLOCK, total) + length - 1], gram, length)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        firsts.append(first + at)
        values.append(part[first] >> np.uint64(PLACE_BITS))
    first = np.concatenate(firsts)
    return first, np.diff(np.append(first, total)), np.concatenate(values)


def _texts(table: pa.Table, id_col: str) -> Iterator[tuple[int, bytes]]:
    """Id and UTF-8 bytes of each row."""
    ids = (x for c in table.column("row").chunks for x in c.field(id_col).to_pylist())
    texts = (x for c in table.column("text").chunks for x in c)
    for key, text in zip(ids, texts):
        yield NO_ID if key is None else key, text.as_buffer().to_pybytes() if text.is_valid else b""


def tags_of(values: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket (high half) and tag (low half) of each minimiser."""
    n = np.uint64(buckets)
    return (values % n) << np.uint64(32) | (values // n) & np.uint64(0xFFFFFFFF)


def by_high_half(tags: np.ndarray) -> list[np.ndarray]:
    """Sorted tags, cut where the high half changes."""
    high = tags >> np.uint64(32)
    return np.split(tags, np.flatnonzero(high[1:] != high[:-1]) + 1) if len(tags) else []


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def tag_table(shard: int, tags: np.ndarray) -> pa.Table:
    """The sorted tags of a group of documents, a row for each bucket."""
    parts = by_high_half(tags)
    return pa.table({"bucket": pa.array([int(p[0] >> np.uint64(32)) for p in parts], pa.int32()),
                     "shard": pa.array([shard] * len(parts), pa.int32()),
                     "tags": pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary())})


def told_tags(answers: pa.Table) -> np.ndarray:
    """The sorted tags that the buckets sent back to a group of documents."""
    return np.sort(np.concatenate([np.empty(0, np.uint64), *(
        np.frombuffer(tags, "<u4").astype(np.uint64) | np.uint64(bucket << 32)
        for bucket, tags in zip(answers.column("bucket").to_pylist(), answers.column("tags").to_pylist()))]))


def _ask(windows: Windows, buckets: int, id_col: str) -> Callable[[pa.Table], pa.Table]:
    """The minimisers of a group of documents, for their buckets."""
    def ask(table: pa.Table) -> pa.Table:
        found = [np.empty(0, np.uint64)]
        for _, data in _texts(table, id_col):
            codes = windows.cut(data).codes
            if len(codes) >= windows.length:
                found.append(np.unique(tags_of(packed_runs(codes, windows.gram, windows.length)[2], buckets)))
        return tag_table(table.column("shard")[0].as_py(), np.unique(np.concatenate(found)))
    return ask


def shared_tags(table: pa.Table) -> pa.Table:
    """For each group of documents, those of its tags that other groups have too."""
    tags = [np.frombuffer(x, "<u4") for x in table.column("tags").to_pylist()]
    every = np.sort(np.concatenate(tags))
    again = np.unique(every[1:][every[1:] == every[:-1]])
    shared = [np.intersect1d(x, again, assume_unique=True).tobytes() for x in tags]
    return pa.table({"bucket": table.column("bucket"), "shard": table.column("shard"), "tags": pa.array(shared, pa.binary())})


def _send(windows: Windows, buckets: int, id_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The packed strings of a group of documents whose minimisers occur again."""
    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts = sorted((key, version(data), data) for key, data in _texts(docs, id_col))
        places = np.array([text[:2] for text in texts], [("id", "<i8"), ("version", "<i8")])
        data = [text[2] for text in texts]
        del texts
        runs = [np.empty(0, RUN)]
        for k, text in enumerate(data):
            units = windows.cut(text)
            data[k] = units.data
            if len(units.codes) >= windows.length:
                first, count, value = packed_runs(units.codes, windows.gram, windows.length)
                own = np.empty(len(first), RUN)
                own["tag"], own["text"], own["first"], own["count"] = tags_of(value, buckets), k, first, count
                own["begin"], own["end"] = units.starts[first], units.ends[first + count + windows.length - 2]
                runs.append(own)
        found = np.concatenate(runs)
        del runs
        tags = np.sort(found["tag"])  # some minimisers occur again in this very group
        shared = np.union1d(told_tags(answers), tags[1:][tags[1:] == tags[:-1]])
        sent = np.flatnonzero(among(found["tag"], shared))
        sent = sent[np.argsort(found["tag"][sent], kind="stable")]
        bucket = (found["tag"][sent] >> np.uint64(32)).astype(np.int64)
        # Strings are cut out for one bucket after the other, as all of them take several times the texts.
        parts = np.split(sent, np.flatnonzero(np.diff(bucket)) + 1) if len(sent) else []
        rows = [_piece(found[part], places, data, windows.length) for part in parts]
        names = ["places", "sizes", "counts", "tags", "text", "settled"]
        return pa.table({"bucket": pa.array([int(found["tag"][p[0]] >> np.uint64(32)) for p in parts], pa.int32()),
                         **{name: pa.array([row.pop(name) for row in rows], pa.binary()) for name in names}})
    return send


def _piece(runs: np.ndarray, texts: np.ndarray, data: list[bytes], length: int) -> dict[str, bytes]:
    """What one bucket gets from a group of documents: each string once, and the spans of its later places."""
    seen: dict[bytes, int] = {}
    known = np.array([seen.setdefault(data[k][a:b], i) for i, (k, a, b) in enumerate(
        zip(runs["text"].tolist(), runs["begin"].tolist(), runs["end"].tolist()))], np.int64)
    places = np.empty(len(runs), PLACE)
    places["id"], places["version"], places["start"] = texts["id"][runs["text"]], texts["version"][runs["text"]], runs["first"]
    fresh = known == np.arange(len(runs))
    later = np.flatnonzero(~fresh & (places[known] != places))  # the same place again is no repeat
    pack = zstandard.ZstdCompressor(level=1).compress
    kinds = {"places": places, "sizes": (runs["end"] - runs["begin"]).astype(np.int32), "counts": runs["count"],
             "tags": runs["tag"].astype(np.uint32)}
    return {name: pack(_planes(values[fresh])) for name, values in kinds.items()} | {
        "text": pack(b"".join(seen)), "settled": _spans(places[later], 0, runs["count"][later] + length - 1).tobytes()}


def _planes(values: np.ndarray) -> bytes:
    """The bytes of an array, first bytes of all items first: slowly changing ones compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _items(data: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def _settle(windows: Windows, shards: int) -> Callable[[pa.Table], pa.Table]:
    def settle(table: pa.Table) -> pa.Table:
        unzip = zstandard.ZstdDecompressor().decompress
        column = {name: table.column(name).to_pylist() for name in table.column_names}
        spans = [np.frombuffer(x, SPAN) for x in column["settled"]]
        kinds = {"places": PLACE, "sizes": "<i4", "counts": "<i4", "tags": "<u4"}
        pieces = {name: [_items(unzip(x), np.dtype(kind)) for x in column[name]] for name, kind in kinds.items()}
        first = np.cumsum([0, *map(len, pieces["sizes"])])
        places, sizes, counts, tags = (np.concatenate(pieces.pop(name)) for name in kinds)
        # Only strings that share a minimiser are compared, so they are unpacked and settled in parts.
        for part in _by_minimiser(_shared(np.arange(len(tags)), tags), tags, sizes, GROUP_BYTES):
            part = np.sort(part)
            spans += _settled(windows, _unpacked(column["text"], first, sizes, part), places[part], counts[part], tags[part])
        found = np.concatenate(spans)
        shard = shard_of(found["id"], found["version"], shards)
        order = np.argsort(shard, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []
        return pa.table({"shard": pa.array([int(shard[p[0]]) for p in parts], pa.int32()),
                         "spans": pa.array([found[p].tobytes() for p in parts], pa.binary())})
    return settle


def _shared(strings: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Those strings whose minimiser another one has too; the others repeat nothing."""
    _, inverse, often = np.unique(tags[strings], return_inverse=True, return_counts=True)
    return strings[often[inverse] > 1]


def _unpacked(texts: list[bytes], first: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> list[bytes]:
    """The wanted strings, in order; ``first`` has the number of the first string of each packed text."""
    unzip = zstandard.ZstdDecompressor().decompress
    strings: list[bytes] = []
    cuts = np.searchsorted(wanted, first)
    for k, packed in enumerate(texts):
        own = wanted[cuts[k]:cuts[k + 1]] - first[k]
        if len(own):
            text, ends = unzip(packed), np.cumsum(sizes[first[k]:first[k + 1]], dtype=np.int64)
            strings += [text[a:b] for a, b in zip((ends[own] - sizes[first[k] + own]).tolist(), ends[own].tolist())]
    return strings


def _settled(windows: Windows, strings: list[bytes], places: np.ndarray, counts: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Spans of all windows of some packed strings that have an earlier place among them."""
    # Equal strings: the first place stays for comparison, the others are repeats as a whole.
    order = np.lexsort((places["start"], places["version"], places["id"]))
    first: dict[bytes, int] = {}
    known = np.empty(len(order), np.int64)
    for i in order.tolist():
        known[i] = first.setdefault(strings[i], i)
    copies = np.flatnonzero((known != np.arange(len(known))) & (places[known] != places))
    spans = [_spans(places[copies], 0, counts[copies] + windows.length - 1)]
    for part in _by_minimiser(_shared(np.array([*first.values()], np.int64), tags), tags, counts, BLOCK):
        own = counts[part]
        owner = np.repeat(np.arange(len(part)), own)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(own) - own, own)
        again = windows.repeats([strings[i] for i in part.tolist()], places[part], own)
        # Runs of repeated windows of one string become one span each.
        begins = again & ~np.concatenate(([False], again[:-1] & (owner[1:] == owner[:-1])))
        finish = again & ~np.concatenate((again[1:] & (owner[1:] == owner[:-1]), [False]))
        a, b = np.flatnonzero(begins), np.flatnonzero(finish)
        spans.append(_spans(places[part[owner[a]]], offset[a], offset[b] - offset[a] + windows.length))
    return spans


def _by_minimiser(strings: np.ndarray, tags: np.ndarray, sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """The strings in parts of about ``most`` in size that keep those of one minimiser together."""
    if not len(strings):
        return []
    strings = strings[np.argsort(tags[strings], kind="stable")]
    own, filled = tags[strings], np.cumsum(sizes[strings], dtype=np.int64) // most
    last = np.flatnonzero(np.append(own[1:] != own[:-1], True))  # of each minimiser
    cuts = last[:-1][np.diff(filled[last]) > 0] + 1
    return np.split(strings, cuts)


def _spans(places: np.ndarray, offset: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    spans = np.empty(len(places), SPAN)
    spans["id"], spans["version"] = places["id"], places["version"]
    spans["start"] = places["start"] + offset
    spans["end"] = spans["start"] + length
    return spans


def shard_of(ids: np.ndarray, versions: np.ndarray, shards: int) -> np.ndarray:
    """The group of documents of each text, as ``shard_column`` computes it.

    It follows from a hash of id and version: regular ids and null ids spread over all groups.
    """
    texts = np.empty(len(ids), [("id", "<i8"), ("version", "<i8")])
    texts["id"], texts["version"] = ids, versions
    own, inverse = np.unique(texts, return_inverse=True)
    return np.array([zlib.crc32(b"%d:%d" % x) % shards for x in own.tolist()], np.int32)[inverse]


def shard_column(id_col: str, text_col: str, shards: int) -> Column:
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).cast("string")
    mark = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).cast("string")
    return F.pmod(F.crc32(F.concat_ws(":", key, mark).cast("binary")), F.lit(shards)).cast("int")


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as disjoint spans in order; touching spans become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1]


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """UTF-8 bytes in all texts."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def without_repeats(docs: DataFrame, windows: Windows, id_col: str, text_col: str,
                    drop: Callable[[bytes, np.ndarray, np.ndarray], tuple[bytes, int]]) -> DataFrame:
    """Every row of ``docs`` with the part of its text that repeats no earlier window.

    Returns ``row`` (the other columns of ``docs`` as a struct), ``kept`` (binary), and the counts
    ``n_units``, ``n_removed`` and ``n_spans`` (maximal removed runs). ``drop(data, starts, ends)``
    returns what is left of a text without the given spans of units, and its number of units.
    """
    size = text_bytes(docs, text_col)
    groups = max(2 * docs.sparkSession.sparkContext.defaultParallelism, size // GROUP_BYTES + 1)
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(shard_column(id_col, text_col, groups).alias("shard"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"))
    by_shard = rows.groupBy("shard")
    answers = (by_shard.applyInArrow(_ask(windows, groups, id_col), TAG_SCHEMA)
               .groupBy("bucket").applyInArrow(shared_tags, TAG_SCHEMA))
    spans = (by_shard.cogroup(answers.groupBy("shard")).applyInArrow(_send(windows, groups, id_col), PIECE_SCHEMA)
             .groupBy("bucket").applyInArrow(_settle(windows, groups), SPAN_SCHEMA))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, kept binary, n_units bigint, n_removed bigint, n_spans bigint"

    def assemble(left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.concatenate([np.empty(0, SPAN), *(np.frombuffer(x, SPAN) for x in right.column("spans").to_pylist())])
        found = found[np.lexsort((found["version"], found["id"]))]
        out: dict[str, list] = {"kept": [], "n_units": [], "n_removed": [], "n_spans": []}
        for key, data in _texts(left, id_col):
            own = found[np.searchsorted(found["id"], key):np.searchsorted(found["id"], key, "right")]
            own = own[own["version"] == version(data)] if len(own) else own
            starts, ends = merged(own["start"], own["end"]) if len(own) else (own["start"], own["end"])
            kept, units = drop(data, starts, ends)
            for name, value in zip(out, (kept, units, int((ends - starts).sum()), len(starts))):
                out[name].append(value)
        return pa.table({"row": left.column("row"), "kept": pa.array(out["kept"], pa.binary()),
                         **{k: pa.array(v, pa.int64()) for k, v in out.items() if k != "kept"}})

    return by_shard.cogroup(spans.groupBy("shard")).applyInArrow(assemble, schema)
