"""Removing repeated strings of bytes with longest-previous-factor arrays.

The longest previous factor of a place in a text is the longest string there that also starts at an
earlier place. In suffix order, the best earlier match of a place is its nearest neighbour, before
or after it, that is earlier in the text. A byte is removed if it lies in a string of ``length``
bytes whose start has a previous factor at least that long; the first copy always stays.

Texts are compared across all documents: strings that share a minimiser meet in one bucket (see
``super_windows``), and each bucket gets its own suffix order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from marketlayers.llm.super_windows import Units, Windows, without_repeats

#: Length of the grams that minimisers come from.
GRAM = 32


def previous_factors(suffixes: np.ndarray, age: np.ndarray, least: int = 1) -> np.ndarray:
    """Length of the longest common prefix of each row of ``suffixes`` with a row of lower ``age``.

    ``suffixes`` has the first bytes of each suffix as a row; matches end with the row. Matches
    shorter than ``least`` count as 0, which spares the suffixes that have no longer ones.
    """
    found = np.zeros(len(suffixes), np.int64)
    if len(suffixes) < 2:
        return found
    width = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").reshape(-1), kind="stable")
    ranked = suffixes[order]
    unequal = ranked[1:] != ranked[:-1]
    common = np.where(unequal.any(axis=1), unequal.argmax(axis=1), width)
    common[common < least] = 0
    near = np.flatnonzero(np.append(common, 0) + np.append(0, common))  # have a neighbour that matches
    order, common = order[near], np.append(common, 0)[near].tolist()
    # Take suffixes away from the latest to the earliest: the neighbours left are the nearest
    # earlier ones on either side, and ``common`` stays the common prefix with the next one left.
    before, after = list(range(-1, len(order) - 1)), list(range(1, len(order) + 1))
    best = [0] * len(order)
    for i in np.argsort(-age[order], kind="stable").tolist():
        p, n = before[i], after[i]
        down, up = common[p] if p >= 0 else 0, common[i]
        best[i] = down if down > up else up
        if p >= 0:
            after[p] = n
            common[p] = up if down > up else down
        if n < len(order):
            before[n] = p
    found[order] = best
    return found


def _cut(data: bytes) -> Units:
    places = np.arange(len(data) + 1)
    return Units(data, np.frombuffer(data, np.uint8), places[:-1], places[1:])


def _repeats(length: int):
    def repeats(strings: list[bytes], places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(strings), np.uint8)
        sizes = counts + length - 1
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
        age = np.empty(len(starts), np.int64)
        age[np.lexsort((np.repeat(places["start"], counts) + offset, np.repeat(places["version"], counts),
                        np.repeat(places["id"], counts)))] = np.arange(len(starts))
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
        return previous_factors(suffixes, age, length) >= length
    return repeats


def _drop(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    edges = [0, *(x for pair in zip(starts.tolist(), ends.tolist()) for x in pair), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(data)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each document without the bytes covered by a string of ``length`` bytes that starts earlier.

    Earlier means under a smaller id, or in the same document at a smaller offset; overlapping
    copies count. Strings are judged on the input, not on what is left, and never cross documents.
    Returns ``row`` (the other columns), ``kept`` (binary: a character may lose some of its bytes),
    ``n_units`` (bytes), ``n_removed`` and ``n_spans``.

    Null or empty texts give empty results. Rows that agree in id and text count as one document;
    of different texts under one id, either may keep the copy. A null id comes last.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    return without_repeats(docs, Windows(length, GRAM, _cut, _repeats(length)), id_col, text_col, _drop)
