"""Quality rules as a ledger of bits.

Every rule is evaluated once. The ledger keeps the measurements and one bit for each rule that a
document fails. Policies are named, versioned sets of rules; applying one, or asking what each of
its rules contributes, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import WORD, let, words_of

#: Words in the windows that count as repeated.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` is SQL over the measurements. A rule keeps its bit for good; new rules get new bits."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("too_few_words", 0, "n_words < 20"),
    Rule("repeated_windows", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    Rule("stuttering", 4, "3 * n_doubled_words > n_words"),
)

#: Policies by name and version.
POLICIES = {
    "base-1": ("too_few_words", "repeated_windows"),
    "prose-1": tuple(rule.name for rule in RULES),
}


def _repeated_words(words: Column, window: int) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(places: Column) -> Column:
        begin = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(places, begin, lambda done, at: F.struct(
            at.alias("last"), (done["total"] + F.least(at - done["last"], F.lit(window))).alias("total")))["total"]

    def places(ranked: Column) -> Column:
        same = F.filter(F.transform(ranked, lambda x, i: F.when(
            (x["h"] == F.get(ranked, i - 1)["h"]) | (x["h"] == F.get(ranked, i + 1)["h"]), x["at"])),
            lambda at: at.isNotNull())
        return F.array_sort(same)

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      covered(let(ranked, places))).otherwise(0)

    return F.when(F.size(words) >= window, let(hashes, count)).otherwise(0)


def _measurements(text: Column) -> Column:
    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct"))

    def of_words(words: Column) -> Column:
        n = F.size(words)
        lines = let(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), of_lines)
        after = F.slice(words, 2, F.greatest(n - 1, F.lit(0)))
        doubled = F.filter(F.zip_with(words, after, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x)
        return F.struct(
            n.alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"), lines.alias("lines"),
            F.size(doubled).alias("n_doubled_words"), _repeated_words(words, WINDOW).alias("n_repeat_words"))

    return let(words_of(text), of_words)


def rule_ledger(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row for each document: ``row`` (the input row), its measurements and ``failures``.

    Measurements: ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one),
    ``n_doubled_words`` (words equal to the one before) and ``n_repeat_words`` (words in 8-word
    windows that the text holds at least twice). ``failures`` has the bit of every failed rule. A
    null text has no words. No row is dropped, repeated rows stay.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    measured = docs.select(F.struct("*").alias("row"), _measurements(text).alias("m"))
    counts = {"n_words": "m.n_words", "word_chars": "m.word_chars", "n_symbols": "m.n_symbols",
              "n_lines": "m.lines.n", "n_dup_lines": "m.lines.n - m.lines.distinct",
              "n_doubled_words": "m.n_doubled_words", "n_repeat_words": "m.n_repeat_words"}
    table = measured.select("row", *(F.expr(x).cast("long").alias(name) for name, x in counts.items()))
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(0).cast("long"))
    return table.withColumn("failures", bits)


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(names))


def passes(mask: int) -> Column:
    """Whether a row of the ledger fails none of the rules in ``mask``."""
    return F.col("failures").bitwiseAND(F.lit(mask).cast("long")) == 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would be kept without it.

    One pass over the bits, combined before the shuffle. An empty ledger gives zeros.
    """
    mask = mask_of(policy, rules)
    parts = []
    for rule in (r for r in rules if r.name in policy):
        parts.append(F.struct(
            F.lit(rule.name).alias("rule"), F.count_if(~passes(1 << rule.bit)).alias("n_failed"),
            F.count_if(passes(mask & ~(1 << rule.bit)) & ~passes(mask)).alias("n_kept_without")))
    return ledger.agg(F.array(*parts).alias("parts")).select(F.inline("parts"))
