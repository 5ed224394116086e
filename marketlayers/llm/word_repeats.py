"""Removing passages that repeat word for word, by super-k-mer partitioning.

Consecutive windows of words that share a minimiser travel as one packed string to the bucket of
that minimiser (see ``super_windows``). There the windows are sorted by their words, which counts
each distinct window exactly; all but its first occurrence are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from marketlayers.llm.super_windows import Units, Windows, without_repeats

#: Words in the grams that minimisers come from.
GRAM = 4


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base, size = 0x100000001B3, 1 << 20
    factors = [np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64))]
    for x in factors:
        x[0] = 1
    return tuple(np.cumprod(x, dtype=np.uint64) for x in factors)


_POWERS: list[np.ndarray] = []


def _long_code(word: np.ndarray, up: np.ndarray) -> int:
    """A hash of a word longer than the powers reach, from the hashes of its blocks."""
    total = len(word)
    for at in range(0, len(word), len(up)):
        part = word[at:at + len(up)].astype(np.uint64) + np.uint64(1)
        total = (total ^ total >> 31) * 0x9E3779B97F4A7C15 + int((part * up[:len(part)]).sum(dtype=np.uint64)) & (1 << 64) - 1
    return total


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, the same wherever the word stands."""
    if not _POWERS:
        _POWERS.extend(_powers())
    up, down = _POWERS
    codes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # as many words at once as the powers reach
        base = int(starts[at])
        if ends[at] - base > len(up):
            codes[at] = _long_code(data[base:ends[at]], up)
            at += 1
            continue
        until = int(np.searchsorted(ends, base + len(up), "right"))
        part = data[base:int(ends[until - 1])].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)))
        first = starts[at:until] - base
        codes[at:until] = (sums[ends[at:until] - base] - sums[first]) * down[first]
        at = until
    codes ^= codes >> np.uint64(29)
    return codes * np.uint64(0xBF58476D1CE4E5B9)


def cut_words(data: bytes) -> Units:
    joined = b" ".join(data.split())  # splits at the ASCII white space 20 and 09-0D only
    raw = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(raw == 32)
    starts = np.concatenate(([0], gaps + 1)) if joined else gaps
    ends = np.concatenate((gaps, [len(raw)])) if joined else gaps
    return Units(joined, word_codes(raw, starts, ends), starts, ends)


def window_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """Equal numbers for equal windows of ``length`` words: sorts ever longer pairs of parts."""
    ranks, size, total = words.astype(np.int64), 1, None
    left = length
    at = 0
    while True:
        if left & size:  # this part belongs to the binary form of the length
            part = ranks[at:len(words) - length + at + 1]
            total = part if total is None else _sorted_pairs(total, part[:len(total)])
            at += size
        if 2 * size > left:
            return total
        ranks = _sorted_pairs(ranks[:-size], ranks[size:])
        size *= 2


def _sorted_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True)[1]


def _repeats(length: int):
    def repeats(strings: list[bytes], places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        numbers: dict[bytes, int] = {}
        words = np.array([numbers.setdefault(w, len(numbers)) for s in strings for w in s.split(b" ")], np.int64)
        sizes = counts + length - 1
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ranks = window_ranks(words, length)[np.repeat(np.cumsum(sizes) - sizes, counts) + offset]
        order = np.lexsort((np.repeat(places["start"], counts) + offset, np.repeat(places["version"], counts),
                            np.repeat(places["id"], counts), ranks))
        again = np.zeros(len(ranks), bool)
        again[order[1:]] = ranks[order[1:]] == ranks[order[:-1]]
        return again
    return repeats


def _drop(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    words = data.split()
    edges = [0, *(x for pair in zip(starts.tolist(), ends.tolist()) for x in pair), len(words)]
    return b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]), len(words)


def _cut_out(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """Like ``_drop``, with all white space before, between and after the words left."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate(([0], (raw != 32) & ((raw < 9) | (raw > 13)), [0])).astype(np.int8))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    edges = [0, *(x for pair in zip(first[starts].tolist(), last[ends - 1].tolist()) for x in pair), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(first)


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                             text_col: str = "text", keep_space: bool = False) -> DataFrame:
    """Each document without the words covered by a window of ``length`` words that starts earlier.

    Words are what stands between ASCII white space, unchanged. Earlier means under a smaller id, or
    in the same document at a smaller offset. Windows are judged on the input, not on what is left,
    and never cross documents. Returns ``row`` (the other columns), ``kept`` (the words left, joined by
    single spaces, as UTF-8), ``n_units`` (words), ``n_removed`` and ``n_spans``. With ``keep_space``,
    ``kept`` is the text itself without its removed passages, line breaks and indentation included.

    Null texts and texts without words give empty results. Rows that agree in id and text count as
    one document; of different texts under one id, either may keep the copy. A null id comes last.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    return without_repeats(docs, Windows(length, GRAM, cut_words, _repeats(length)), id_col, text_col,
                           _cut_out if keep_space else _drop)
