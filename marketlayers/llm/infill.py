"""Fill-in-the-middle: documents rearranged so that a model learns to write what is missing.

Two cuts at unit boundaries part a text into prefix, middle and suffix, and the middle moves to the
end. The bytes of many texts at a time are held as classes of characters in a wavelet matrix. It
counts the bytes of a class before any position, so the units before a position are a sum of such
counts, bisection on that sum finds where a unit ends, and the bytes that begin no character tell
lengths in characters. No text is split into a list of its units.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of UTF-8 bytes: later bytes of a character, blanks, line feeds, and all others.
OTHER, INNER, BLANK, FEED = range(4)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[0x80:0xC0] = INNER
CLASSES[[0x20, 0x09]] = BLANK
CLASSES[0x0A] = FEED
#: What ends a unit. What follows the last such character is a unit too.
UNITS = {"line": (FEED,), "word": (BLANK, FEED)}
#: What marks prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text in one matrix, at least, where there are as many.
STEP = 1 << 22


class Ones:
    """Bits that tell how many ones precede a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """A sequence of the four classes as two rows of bits, each ordered by the bit before it."""

    def __init__(self, kinds: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = (kinds >> bit & 1).astype(bool)
            self.levels.append((bit, Ones(ones), len(kinds) - int(ones.sum())))
            kinds = np.concatenate([kinds[~ones], kinds[ones]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` elements are of a class."""
        start, end = np.zeros(1, np.int64), at
        for bit, ones, zeros in self.levels:
            if kind >> bit & 1:
                start, end = zeros + ones.rank(start), zeros + ones.rank(end)
            else:
                start, end = start - ones.rank(start), end - ones.rank(end)
        return end - start


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str = "line"):
    """Where to cut texts that lie in ``data`` (bytes) from ``starts`` to ``ends``.

    ``draws`` has two whole numbers for each text; their remainders by the number of units plus one
    say how many units precede each cut. Returns the number of units, both cuts as positions in
    ``data``, and the characters in the prefix and in the middle.
    """
    matrix = WaveletMatrix(CLASSES[data])

    def ended(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(kind, at) for kind in UNITS[unit])

    closed = np.isin(CLASSES[data[np.maximum(ends - 1, 0)]], UNITS[unit]) if len(data) else np.zeros(len(ends), bool)
    first = ended(starts)
    units = ended(ends) - first + ((ends > starts) & ~closed)
    wanted = first[:, None] + np.sort(draws % (units[:, None] + 1), axis=1)
    low, high = (np.repeat(x[:, None], 2, axis=1) for x in (starts, ends))
    while (low < high).any():
        middle = (low + high) >> 1
        enough = ended(middle) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    edges = np.column_stack([starts, low])
    chars = np.diff(edges - matrix.rank(INNER, edges), axis=1)
    return units, low, chars


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with STEP bytes or more together."""
    at = filled = 0
    for k, size in enumerate(sizes.tolist(), 1):
        filled += size
        if filled >= STEP or k == len(sizes):
            yield at, k
            at, filled = k, 0


def fill_in_middle(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7,
                   marks: tuple[str, str, str] = MARKS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document as ``row`` (its other columns), ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first`` of
    100) or ``plain``: the text unchanged, for 100 - ``rate`` of 100, for texts that hold a mark and
    for empty ones; a null text is empty. ``n`` counts the units of the text. Cuts and form depend on
    seed and id only, so rows with the same id and text come out alike, and null ids count as one id.
    Texts without a line feed are one unit however long. An empty table gives an empty one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*others).alias("row"), text.alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (draws[2] % 100 >= rate), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    rows = rows.select("row", "text", draws[0].alias("one"), draws[1].alias("two"), form.alias("form"))
    p, s, m = (x.encode() for x in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.asarray(pc.binary_length(whole.column(1)).to_numpy(zero_copy_only=False), np.int64)
            for start, stop in _groups(sizes):
                batch = whole.slice(start, stop - start)
                texts = [x.as_py() for x in batch.column(1).cast(pa.binary())]
                ends = np.cumsum(sizes[start:stop])
                draw = np.column_stack([batch.column(k).to_numpy() for k in (2, 3)])
                units, cuts, chars = cut(np.frombuffer(b"".join(texts), np.uint8), ends - sizes[start:stop], ends, draw, unit)
                cuts -= (ends - sizes[start:stop])[:, None]
                forms = batch.column(4).to_pylist()
                out = [x if f == "plain" else p + x[:a] + s + x[b:] + m + x[a:b] if f == "psm" else s + x[b:] + p + x[:a] + m + x[a:b]
                       for x, f, (a, b) in zip(texts, forms, cuts.tolist(), strict=True)]
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(units, pa.int64()), batch.column(4), pa.array(chars[:, 0], pa.int64(), mask=plain),
                     pa.array(chars[:, 1], pa.int64(), mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                    names=["row", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n bigint, form string, "
                                "prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(re.sub(r"(\W)", r"\\\1", x) for x in marks))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
