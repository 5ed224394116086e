"""Near-duplicate documents by one-permutation MinHash.

One hash of every shingle sketches a document: the high bits choose a bin, each bin keeps its
minimum, and each empty bin copies a filled one that a fixed random sequence of its own points to
(optimal densification). Bands of bins are bucket keys. A bucket only proposes links from its
members to the one that meets most others, a star, so the pairs grow with the members and not with their square.

Proposed pairs are compared on their full sets of shingles. Where a bucket then still holds
documents of several components, these are held against each other by their sketches, then by short
codes of their shingles. Up to KEPT shingles, the codes miss no link and leave hardly a near miss;
longer documents are judged by a sample of codes. What passes is compared in full too. Documents with
equal sets are one document in all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import stored
from marketlayers.llm.components import connected
from marketlayers.llm.word_repeats import word_codes

#: Bins of a sketch; one in four goes into bands, and is enough for a first look.
BINS, BANDS, NTH = 512, 32, 4
#: Documents that are compared with one other in one group.
MEMBERS = 512
#: Members in a block of a bucket, about; two blocks are held against each other at once.
PART = 8192
#: How far the share of equal bins at a first look may fall below the similarity asked for.
DOUBT = 0.2
#: Codes kept of a document; of one with more shingles, a sample. Standard deviations granted to samples.
KEPT, SIGMAS = 1024, 5
#: Texts that are sketched, or compared by their codes, at once.
STEP = 256
EMPTY = np.uint64(2**64 - 1)
_DETOURS = np.random.default_rng(1).integers(0, BINS, (2048, BINS))
_MIX = np.uint64(0xD6E8FEB86659FD93)
SKETCH_SCHEMA = "id bigint, n_shingles bigint, class binary, bands array<bigint>, marks binary, codes binary"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = len(codes) - size + 1
    total = np.full(max(count, 0), size, np.uint64)
    for i in range(size if len(total) else 0):
        total = _mixed(total + codes[i:i + count])
    return total


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text, sorted hashes of its distinct runs of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    joined = [b" ".join(text.lower().split()) for text in texts]
    raw = np.frombuffer(b" ".join(filter(None, joined)), np.uint8)
    if not len(raw):
        return [np.empty(0, np.uint64)] * len(texts)
    gaps = np.flatnonzero(raw == 32)
    codes = word_codes(raw, np.append(0, gaps + 1), np.append(gaps, len(raw)))
    runs, sets, at = _runs(codes, size), [], 0
    for text in joined:
        words = text.count(b" ") + 1 if text else 0
        own = runs[at:at + words - size + 1] if words >= size else _runs(codes[at:at + words], words)[:words]
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
        at += words
    return sets


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bins for each set: the minimum of each bin, empty bins filled from others."""
    h = _mixed(np.concatenate(sets) + np.uint64(1))
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    bins = np.full(len(sets) * BINS, EMPTY)
    np.minimum.at(bins, owner * BINS + (h >> np.uint64(55)).astype(np.int64), h)
    bins = bins.reshape(-1, BINS)
    filled = bins != EMPTY
    row, column = np.nonzero(~filled)
    source = filled.argmax(axis=1)[row]  # for a sequence that meets no filled bin
    open_ = np.arange(len(row))
    for detour in _DETOURS:
        if not len(open_):
            break
        to = detour[column[open_]]
        hit = filled[row[open_], to]
        source[open_[hit]] = to[hit]
        open_ = open_[~hit]
    out = bins.copy()
    out[row, column] = bins[row, source]
    return out


def band_keys(bins: np.ndarray) -> np.ndarray:
    """For each row of bins, one key for each band."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bins), 1))
    for column in np.moveaxis(bins[:, ::NTH].reshape(len(bins), BANDS, -1), 2, 0):
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def codes_of(own: np.ndarray) -> bytes:
    """A level, then a code of 16 bits for each hash of a sorted set that begins with as many zero bits.

    The level is the lowest that leaves at most KEPT hashes; the codes are the bits that follow it.
    """
    level = 0
    while len(own) > KEPT:
        level += 1
        own = own[:np.searchsorted(own, np.uint64(1 << (64 - level)))]
    return np.append(np.uint16(level), (own >> np.uint64(48 - level)).astype(np.uint16)).tobytes()


class Codes:
    """The codes of some documents, to see how much one of them shares with others."""

    def __init__(self, rows: list[bytes]):
        self.all = np.frombuffer(b"".join(rows), np.uint16)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 2
        self.start, self.size = np.cumsum(sizes) - sizes + 1, sizes - 1
        self.level = self.all[self.start - 1].astype(np.int64)
        self.known = np.zeros(1 << 16, np.bool_)

    def likeness(self, row: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Similarity to each of the others, or -1 where it is surely below ``percent``."""
        if len(others) > STEP:  # the codes of all of them at once would take hundreds of MB
            return np.concatenate([self.likeness(row, others[at:at + STEP], percent) for at in range(0, len(others), STEP)])
        out = np.full(len(others), -1.0)
        for level in np.unique(self.level[others]):
            at = np.flatnonzero(self.level[others] == level)
            up, down = max(int(level - self.level[row]), 0), max(int(self.level[row] - level), 0)
            size = self.size[others[at]]
            first = np.cumsum(size) - size
            at, size, first = at[size > 0], size[size > 0], first[size > 0]
            if up + down > 3 or not len(at):  # one has several times the shingles of the other
                continue
            theirs = self.all[np.repeat(self.start[others[at]] - first, size) + np.arange(size.sum())]
            mine = self.all[self.start[row]:self.start[row] + self.size[row]]
            mine, valid = mine[mine < 1 << (16 - up)] >> down, theirs < 1 << (16 - down)
            self.known[mine] = True
            both = np.add.reduceat(self.known[theirs >> up] & valid, first, dtype=np.int64)
            self.known[mine] = False
            union = len(mine) + np.add.reduceat(valid, first, dtype=np.int64) - both
            p = percent / 100
            grant = SIGMAS * np.sqrt(p * (1 - p) * union) if level or self.level[row] else 1e-6
            near = both + grant >= p * union
            out[at[near]] = both[near] / np.maximum(union[near], 1)
        return out


def _total(h: np.ndarray) -> bytes:
    return int(h.sum(dtype=np.uint64)).to_bytes(8, "little")


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, STEP) for at in range(0, len(batch), STEP)):
                sets = shingle_sets([x.as_buffer().to_pybytes() if x.is_valid else b"" for x in part.column(1)], size)
                full = [x for x in sets if len(x)]
                bins = sketches(full) if full else np.empty((0, BINS), np.uint64)
                bands, marks = iter(band_keys(bins)), iter(bins[:, ::NTH].astype(np.uint8))
                # Two sums of its hashes tell a set apart as well as the hashes themselves.
                classes = [_total(_mixed(x)) + _total(_mixed(x ^ _MIX)) if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(classes, pa.binary()),
                     pa.array([next(bands) if len(x) else None for x in sets], pa.list_(pa.int64())),
                     pa.array([next(marks).tobytes() if len(x) else None for x in sets], pa.binary()),
                     pa.array([codes_of(x) if len(x) else None for x in sets], pa.binary())],
                    names=["id", "n_shingles", "class", "bands", "marks", "codes"])
    return run


def _compare(size: int, percent: int):
    def run(members: pa.Table, hubs: pa.Table) -> pa.Table:
        text = {k: t for k, t in zip(hubs.column("hub").to_pylist(), (x for c in hubs.column("hub_text").chunks for x in c))}
        linked, known, theirs = [], None, np.empty(0, np.uint64)
        members = members.sort_by("hub")
        owned = (x for c in members.column("text").chunks for x in c)
        for hub, own in zip(members.column("hub").to_pylist(), owned):
            if hub != known:
                known, theirs = hub, shingle_sets([text[hub].as_buffer().to_pybytes()], size)[0]
            mine = shingle_sets([own.as_buffer().to_pybytes()], size)[0]
            both = len(np.intersect1d(mine, theirs, assume_unique=True))
            linked.append(100 * both >= percent * (len(mine) + len(theirs) - both))
        keep = pa.array(linked, pa.bool_())
        return members.select(["hub", "id"]).filter(keep)
    return run


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (hub, id) whose sets of shingles are similar enough.

    ``texts`` has ``id`` and ``text``. Each group compares up to about MEMBERS documents with their
    hub, so a hub with very many members is spread over many groups.
    """
    spread = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS).alias("parts"))
    total = pairs.count()
    groups = max(2 * pairs.sparkSession.sparkContext.defaultParallelism, total // MEMBERS + 1)
    dealt = stored(pairs.join(spread, "hub").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).select(
        F.pmod(F.xxhash64("hub", "part"), F.lit(groups)).alias("shard"), "hub", "id"), "dealt-pairs")
    members = dealt.join(texts, "id").select("shard", "hub", "id", "text")
    hubs = dealt.select("shard", F.col("hub").alias("id")).distinct().join(texts, "id").select(
        F.col("shard").alias("group"), F.col("id").alias("hub"), F.col("text").alias("hub_text"))
    return members.groupBy("shard").cogroup(hubs.groupBy("group")).applyInArrow(
        _compare(size, percent), "hub bigint, id bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of near duplicates: ``id``, ``n_shingles``, ``component``.

    Documents are linked if 100 * shared >= ``percent`` * all of their distinct shingles of ``size``
    words. ``component`` is the smallest id reachable by links. Documents that differ only in case,
    white space or repeated shingles are linked. Null texts and texts without words have no
    shingles and no links. Ids should be unique; where they are not, each row follows its own text. A
    null id links nothing, but its row follows an equal set under another id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_sketches(size), SKETCH_SCHEMA), "sketches")
    known = rows.where("id IS NOT NULL AND class IS NOT NULL")
    first = known.groupBy("class").agg(F.min("id").alias("first"))
    distinct = known.join(first, "class").where("id = first").dropDuplicates(["class"])
    members = distinct.select("id", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "key"), "bucket-members")
    # The original of many copies meets more documents than any copy does.
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    members = stored(members.select("id", "key").join(met, "id"), "buckets")

    hubs = members.groupBy("key").agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("hub"))
    # Each document first tries the hub that it shares most buckets with.
    often = members.join(hubs, "key").where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    best = F.max_by("hub", F.struct("n", -F.col("hub")))
    tried = stored(often.groupBy("id").agg(best.alias("hub")).select("hub", "id"), "pairs")
    found = stored(confirmed(tried, texts, size, percent), "found")
    groups = connected(found)
    # First the best match of each document left out, which settles most; then all that remain.
    for best_only in (True, False):
        left = stored(_untried(members, groups, distinct, _proposed(best_only, percent))
                      .join(tried, ["hub", "id"], "left_anti"), "pairs")
        if left.isEmpty():
            continue
        found = stored(found.union(confirmed(left, texts, size, percent)), "found")
        groups, tried = connected(found), tried.union(left)
    return (rows.join(first, "class", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component")))


def _proposed(best_only: bool, percent: int):
    """Pairs of different components in one bucket that look similar enough.

    With ``best_only``, just the most similar one for each document that asks.
    """
    def pairs_of(table: pa.Table) -> Iterator[np.ndarray]:
        key, component, ids = (table.column(c).to_numpy() for c in ("key", "component", "id"))
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, BINS // NTH)
        codes = Codes(table.column("codes").to_pylist())
        asks, answers = (table.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "answers"))
        cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)).tolist()
        agree = max(int((percent / 100 - DOUBT) * marks.shape[1]), 1)
        for a, b in zip(cuts, cuts[1:]):
            rows, others = np.flatnonzero(asks[a:b]) + a, np.flatnonzero(answers[a:b]) + a
            columns = np.ascontiguousarray(marks[others].T)
            for own in (rows[at:at + MEMBERS] for at in range(0, len(rows), MEMBERS)):
                same = np.zeros((len(own), len(others)), np.uint8)
                for mark, column in zip(marks[own].T, columns):
                    same += mark[:, None] == column
                same[component[own][:, None] == component[others]] = 0
                for row, equal in zip(own.tolist(), same):
                    near = others[equal >= agree]
                    if len(near):
                        like = codes.likeness(row, near, percent)
                        near = near[[like.argmax()]] if best_only and like.max() >= 0 else near[like >= 0]
                        yield np.sort(np.stack((np.full(len(near), ids[row]), ids[near])), axis=0)

    def propose(table: pa.Table) -> pa.Table:
        # A few buckets at a time, so that only their sketches are copied.
        table = table.combine_chunks()
        key = table.column("key").to_numpy()
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[:len(key)])
        cuts = np.append(starts[np.flatnonzero(np.append(True, np.diff(starts // MEMBERS) != 0)[:len(starts)])], len(key)).tolist()
        pairs = [np.empty((2, 0), np.int64)]
        for a, b in zip(cuts, cuts[1:]):
            pairs += pairs_of(table.take(pa.array(order[a:b])))
        hub, other = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return pa.table({"hub": hub, "id": other})
    return propose


def _untried(members: DataFrame, groups: DataFrame, distinct: DataFrame, propose) -> DataFrame:
    """Pairs of documents that share a bucket but no component yet, and look alike by their sketches.

    In each bucket, all members outside its largest component are held against all members. This
    happens inside the tasks: only pairs that look alike come out. Both sides are dealt into blocks, and
    each pair of blocks is a group of its own.
    """
    placed = members.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    shares = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                      F.sum("n").alias("all"), F.max("n").alias("most"), F.count("*").alias("kinds")).where("kinds > 1")
    mixed = stored(mixed.select("key", "largest", F.ceil((F.col("all") - F.col("most")) / PART).cast("int").alias("asking"),
                                F.ceil(F.col("all") / PART).cast("int").alias("answering"), "all", "most"), "mixed-buckets")
    total = mixed.agg(F.sum(F.expr("(all - most) * answering + all * asking"))).first()[0] or 0
    spread = max(2 * members.sparkSession.sparkContext.defaultParallelism, total // PART)
    # A member that asks meets every answering block, and as one that answers every asking block.
    places = F.expr("""concat(
        if(asks, transform(sequence(0, answering - 1), j -> struct(mine AS i, j AS j, true AS asks, j = own AS answers)), array()),
        transform(filter(sequence(0, asking - 1), i -> NOT asks OR i <> mine), i -> struct(i AS i, own AS j, false AS asks, true AS answers)))""")
    dealt = (placed.join(mixed, "key").withColumn("asks", F.col("component") != F.col("largest"))
             .withColumn("own", F.pmod(F.xxhash64("id"), "answering").cast("int"))
             .withColumn("mine", F.pmod(F.xxhash64("id"), "asking").cast("int"))
             .select("key", "id", "component", F.explode(places).alias("at"))
             .select(F.xxhash64("key", "at.i", "at.j").alias("key"), "id", "component", "at.asks", "at.answers")
             .join(distinct.select("id", "marks", "codes"), "id"))
    return dealt.select(
        F.pmod("key", F.lit(spread)).alias("shard"), "key", "id", "component", "marks", "codes", "asks", "answers"
    ).groupBy("shard").applyInArrow(propose, "hub bigint, id bigint").distinct()
