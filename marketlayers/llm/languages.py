"""The language of texts by compression.

One zstandard compressor for each language has a piece of that language as its dictionary. A text is
written with each of them, and the one that needs the fewest bytes names its language. When another
needs hardly more, the text is left undecided.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is no letter. Only letters tell a language; capitals would hide words from the dictionaries.
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Texts of a language that its dictionary is drawn from, about; characters of each; bytes of a dictionary.
TEXTS, EXCERPT, SIZE = 96, 512, 1 << 15
#: Bytes that are compressed at once, so that a long text has the dictionary before it all along.
BLOCK = 1 << 12
LEVEL = 6
#: By what share the second best language must need more bytes than the best.
MARGIN = 0.01
UNKNOWN = "und"


def letters(text: str) -> bytes:
    """Lower-case words between single spaces; empty if there is no letter."""
    words = NO_LETTERS.sub(" ", text.lower()).strip()
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def learn(labelled: DataFrame, texts: int = TEXTS, size: int = SIZE) -> dict[str, bytes]:
    """A dictionary for each language, the most frequent first. ``labelled`` has ``text`` and ``lang``.

    The dictionaries are drawn from about ``texts`` rows of a language, each giving an excerpt from a
    random place, and have ``size`` bytes at most. Rows without text or language teach nothing.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    drawn = labelled.sampleBy("lang", {k: min(1.0, texts / n) for k, n in counts.items()}, seed=1)
    found: dict[str, list[bytes]] = {k: [] for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for lang, text in set(map(tuple, drawn.select("lang", F.substring("text", place, F.lit(EXCERPT))).collect())):
        found[lang].append(letters(text))
    joined = {k: b"".join(sorted(x, key=zlib.crc32))[:size] for k, x in found.items()}
    return {k: x for k, x in joined.items() if x}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        options = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=BLOCK, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        out.append(zstandard.ZstdCompressor(dict_data=known, compression_params=options))
    return out


def sizes(text: bytes, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """The bytes that a whole text takes with each dictionary."""
    blocks = [text[k:k + BLOCK] for k in range(0, len(text), BLOCK)]
    return np.array([sum(len(c.compress(x)) for x in blocks) for c in _compressors(dictionaries)])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN, text_col: str = "text") -> DataFrame:
    """Each document as ``row`` (its other columns), ``lang``, ``nearest`` and ``score``.

    ``nearest`` is the language whose dictionary serves the whole text best, the more frequent one if
    two serve it equally; ``score`` (0 to 1) halves with each byte by which another comes closer.
    ``lang`` is the same, or ``und`` where the next language needs less than ``margin`` more bytes. A
    text that is null or has no letter is ``und`` in both, with score 0, as is any without dictionaries.
    Repeated rows get equal results, and an empty table gives an empty one.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    names, contents = tuple(dictionaries), tuple(dictionaries.values())

    def judge(text: str | None) -> tuple[str, str, float]:
        if not names or not text or not (cleaned := letters(text)):
            return UNKNOWN, UNKNOWN, 0.0
        needed = sizes(cleaned, contents)
        best = int(needed.argmin())
        clear = len(names) == 1 or np.partition(needed, 1)[1] - needed[best] >= margin * needed[best]
        return names[best] if clear else UNKNOWN, names[best], float(1 / np.exp2(np.maximum(needed[best] - needed, -1000.0)).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", "lang", "nearest", "score"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang string, nearest string, score double")
