"""Two tokenizers over one text: which of their tokens cover the same bytes, and how often.

A is a byte-level BPE read from its JSON file, B a sentence-piece model. Token ends cut a text into
stretches, and each stretch is one link of the A and the B token that cover it. Most links join tokens
of equal bytes. An array from A ids to such B ids is known before, so these links are counted in one
vector as long as the vocabulary. Only the others are shuffled by pair, once for each block of texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.byte_pairs import SPLIT_PATTERN
from marketlayers.llm.columns import stored

#: Characters of texts in a block, about, and characters that are encoded at once.
BLOCK, PIECE_CHARS = 1 << 22, 1 << 16
#: Where no token of A or B reaches across.
BOUNDARY = re.compile(r"(?<=\S)(?= )")
SPACE = "▁"


class Vocabularies(NamedTuple):
    """Both tokenizers, the bytes of their tokens, and the B id with the bytes of each A id (or -1)."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    a_size: np.ndarray
    b_size: np.ndarray
    b_bytes: list[bytes]
    same: np.ndarray
    apart: bool  # no token of B has a space after another character
    kind: str  # how ids are packed


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones are themselves, the
    others follow in order from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}


@lru_cache(maxsize=2)
def vocabularies(byte_vocab: str, piece_model: str) -> Vocabularies:
    """Loads both tokenizers, once in each process."""
    with open(byte_vocab, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = byte_letters(), {x["content"] for x in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    merges = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
    order = [spec["model"]["vocab"]["".join(x)] for x in merges]
    if order != sorted(order):
        raise ValueError(f"ids of {byte_vocab} are not in the order of its merges")
    b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    pieces = [b.id_to_piece(k) for k in range(b.get_piece_size())]
    b_bytes = [bytes([int(x[3:5], 16)]) if b.is_byte(k) else x.replace(SPACE, " ").encode() for k, x in enumerate(pieces)]
    ids = {x: k for k, x in reversed(list(enumerate(b_bytes))) if not (b.is_control(k) or b.is_unknown(k) or b.is_byte(k))}
    a_size, same = np.zeros(max(ranks.values()) + 1, np.int64), np.full(max(ranks.values()) + 1, -1, np.int64)
    for token, k in ranks.items():
        a_size[k], same[k] = len(token), ids.get(token, -1)
    return Vocabularies(
        tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), b,
        a_size, np.array([len(x) for x in b_bytes]), b_bytes, same, not any(SPACE in x.lstrip(SPACE) for x in pieces),
        "<u2" if max(len(a_size), len(pieces)) <= 1 << 16 else "<u4")


def encode(text: str, known: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """Ids of A for a space and the text, and of B, which adds the space itself; none if B loses bytes."""
    a, b, at = [], [], 0
    while text:
        end = BOUNDARY.search(text, at + PIECE_CHARS) if known.apart and len(text) - at > PIECE_CHARS else None
        piece = text[at:end.start()] if end else text[at:]
        a.append(known.a.encode_to_numpy(" " + piece, disallowed_special=()))
        ids = known.b.encode(piece)
        if b"".join(map(known.b_bytes.__getitem__, ids)) != b" " + piece.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        b.append(np.array(ids, np.int64))
        if not end:
            break
        at = end.start() + 1  # both tokenizers get the space at the boundary anew
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Links(NamedTuple):
    """The links of texts in a row: the places of their tokens among all of A and of B, and whether
    both tokens end with the link."""

    a: np.ndarray
    b: np.ndarray
    closed: np.ndarray


def links(a: np.ndarray, b: np.ndarray, known: Vocabularies) -> Links:
    """One link for each stretch between two neighbouring ends of tokens."""
    ends = [np.cumsum(size[ids]) for size, ids in ((known.a_size, a), (known.b_size, b))]
    marks = np.zeros((2, int(ends[0][-1]) + 1 if len(a) else 0), bool)
    for mark, end in zip(marks, ends):
        mark[end] = True
    in_a, in_b = marks[:, marks.any(axis=0)]
    return Links(np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b, in_a & in_b)


def _ids(column: pa.ChunkedArray | pa.Array, known: Vocabularies) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows one after the other, and where those of each row end."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(x) if x else b"", known.kind) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64), np.cumsum([len(x) for x in rows], dtype=np.int64)


@lru_cache(maxsize=2)
def _written(a: int, b: int) -> list[str]:
    """Ids of A before a comma and a bar, then ids of B before a comma and a semicolon."""
    return [f"{k}{mark}" for n, marks in ((a, ",|"), (b, ",;")) for mark in marks for k in range(n)]


def groups_of(a: np.ndarray, b: np.ndarray, rows: np.ndarray, found: Links, known: Vocabularies) -> list[str]:
    """The groups of each row as text; ``rows`` tells where the tokens of a row end, A and B together."""
    n_a, n_b = len(known.a_size), len(known.b_size)
    a_through, b_through = found.a[found.closed] + 1, found.b[found.closed] + 1
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[a_through - 1] = b_last[b_through - 1] = True
    codes = np.empty(len(a) + len(b), np.int64)  # the tokens of A of a group, then those of B
    codes[np.arange(len(a)) + np.concatenate([[0], b_through])[np.cumsum(a_last) - a_last]] = a + n_a * a_last
    codes[np.arange(len(b)) + np.append(a_through, 0)[np.cumsum(b_last) - b_last]] = b + 2 * n_a + n_b * b_last
    table, edges = _written(n_a, n_b), [0, *rows.tolist()]
    return ["".join(map(table.__getitem__, codes[x:y].tolist()))[:-1] for x, y in zip(edges, edges[1:])]


def align_tokens(docs: DataFrame, byte_vocab: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` (its other columns), with its tokens and how they are linked.

    ``groups`` holds the ids of A and B in the smallest runs of tokens that end at the same byte, as
    ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts. The count of a pair of ids is how many links of all documents have it:
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links whose pair is the most
    frequent one of its B id, ties included.

    Null and empty texts, and those that B does not give back byte for byte, have no tokens: zeros and
    an empty ``groups``. Repeated rows count as often as they occur; an empty table gives an empty one.
    Both files must exist under their paths on every machine.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pack = vocabularies(byte_vocab, piece_model), zstandard.ZstdCompressor(level=1).compress
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            a, b, start = [], [], 0
            for k, text in enumerate((x.as_py() or "" for x in batch.column(1)), 1):
                for out, ids in zip((a, b), encode(text, known), strict=True):
                    out.append(pack(ids.astype(known.kind).tobytes()) if len(ids) else b"")
                filled += len(text)
                if filled >= BLOCK or k == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, k - start), pa.array(a, pa.binary()), pa.array(b, pa.binary()),
                         pa.array([block] * (k - start), pa.int64())], names=["row", "a_ids", "b_ids", "block"])
                    a, b, start = [], [], k
                if filled >= BLOCK:
                    block, filled = block + 1, 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(byte_vocab, piece_model)
        plain = np.zeros(len(known.same), np.int64)

        def packed(block: int | None, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block] * len(a), pa.int64()), pa.array(a), pa.array(b), pa.array(n)],
                                              names=["block", "a", "b", "n"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, stop in zip(edges, edges[1:]):
                part = batch.slice(start, stop - start)
                a, b = (_ids(part.column(k), known)[0] for k in (1, 2))
                found = links(a, b, known)
                a, b = a[found.a], b[found.b]
                equal = known.same[a] == b
                plain += np.bincount(a[equal], minlength=len(plain))
                pairs, n = np.unique(a[~equal] << 32 | b[~equal], return_counts=True)
                if len(n):
                    yield packed(int(blocks[start]), pairs >> 32, pairs & 0xFFFFFFFF, n.astype(np.int64))
        seen = np.flatnonzero(plain)
        yield packed(None, seen, known.same[seen], plain[seen])

    tokens = stored(rows.mapInArrow(tokenize, f"row {kind}, a_ids binary, b_ids binary, block bigint"), "tokens")
    counted = stored(tokens.select("block", "a_ids", "b_ids").mapInArrow(count, "block bigint, a bigint, b bigint, n bigint"), "token-pairs")
    totals = counted.where("block is not null").groupBy("a", "b").agg(F.sum("n").alias("total"))
    # As many numbers as the vocabularies have tokens, however long the corpus.
    plain = {r.a: r.n for r in counted.where("block is null").groupBy("a").agg(F.sum("n").alias("n")).collect()}
    best = {r.b: r.n for r in totals.groupBy("b").agg(F.max("total").alias("n")).collect()}

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        known = vocabularies(byte_vocab, piece_model)
        equal, most = np.zeros(len(known.same), np.int64), np.zeros(len(known.b_size), np.int64)
        equal[list(plain)], most[list(best)] = list(plain.values()), list(best.values())
        np.maximum.at(most, known.same[known.same >= 0], equal[known.same >= 0])
        (a, a_rows), (b, b_rows) = _ids(left["a_ids"], known), _ids(left["b_ids"], known)
        found = links(a, b, known)
        groups = groups_of(a, b, a_rows + b_rows, found, known)
        last = np.searchsorted(found.a, a_rows)  # links before the end of each row
        a, b = a[found.a], b[found.b]
        pairs = right["a"].to_numpy() << 32 | right["b"].to_numpy()
        order = np.argsort(pairs)
        odd, counts = known.same[a] != b, equal[a]
        counts[odd] = right["total"].to_numpy()[order][np.searchsorted(pairs[order], a[odd] << 32 | b[odd])]
        sums = [np.concatenate([[0], np.cumsum(x)])[last] for x in (found.closed, counts == most[b], counts)]
        numbers = [np.diff(x, prepend=0) for x in (a_rows, b_rows, sums[0], last, *sums[1:])]
        return pa.table([left["row"], *(pa.array(x, pa.int64()) for x in numbers), pa.array(groups, pa.string())],
                        names=["row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    asked = counted.where("block is not null").select("block", "a", "b").distinct().join(totals, ["a", "b"])
    return tokens.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        finish, f"row {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                "count_sum bigint, groups string")
