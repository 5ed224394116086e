"""Byte-level BPE encoding and decoding with a rank file.

Texts are encoded whole by the tiktoken library. It takes its time and memory by the call, so long
texts go to it in pieces that end where no match of the split pattern can reach across: after a
character that is no white space and before one that is. The ids are the same as for the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is encoded separately: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters in a piece, at least, before the next safe boundary ends it.
PIECE_CHARS = 1 << 16
#: Texts whose ids and bytes are held at once.
STEP = 256
BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")


@lru_cache(maxsize=4)
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (lines of base64 bytes and rank), loaded once in each process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("rank-file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of at least ``size`` characters that end at safe boundaries."""
    at = 0
    while len(text) - at > size:
        cut = BOUNDARY.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, codec: tiktoken.Encoding) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return b"".join(codec.encode_to_numpy(x, disallowed_special=()).astype("<u4").tobytes() for x in pieces(text))


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """``row`` and ``text`` to ``row``, ``ids`` and ``n_tokens``."""
    codec = encoding(rank_file)
    for batch in (whole.slice(at, STEP) for whole in batches for at in range(0, len(whole), STEP)):
        ids = [encode(text.as_py() or "", codec) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
            names=["row", "ids", "n_tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``decoded``, the bytes of their ``ids``."""
    codec = encoding(rank_file)
    for batch in batches:
        ids = batch.column(batch.schema.get_field_index("ids"))
        texts = [codec.decode_bytes(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in ids]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names, "decoded"])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _rows(docs: DataFrame, text_col: str) -> DataFrame:
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    return docs.select(F.struct(*others).alias("row"), F.col(text_col).cast("string").alias("text"))


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` (its other columns), ``ids`` and ``n_tokens``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. Special tokens are ordinary text. A
    null text is empty and has no ids. Repeated rows each have their own result; an empty table gives
    an empty one. ``rank_file`` must exist under that path on every machine.
    """
    rows = _rows(docs, text_col)
    return rows.mapInArrow(lambda batches: _encoded(batches, rank_file), f"{_fields(rows.select('row'))}, ids binary, n_tokens bigint")


def decode_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``ids``. They need not be valid UTF-8."""
    return encoded.mapInArrow(lambda batches: _decoded(batches, rank_file), f"{_fields(encoded)}, decoded binary")


def round_trip(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``decode_texts`` of ``encode_texts``, in one Python process a task, which holds the ranks once."""
    rows = _rows(docs, text_col)
    return rows.mapInArrow(lambda batches: _decoded(_encoded(batches, rank_file), rank_file),
                           f"{_fields(rows.select('row'))}, ids binary, n_tokens bigint, decoded binary")
