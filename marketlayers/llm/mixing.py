"""Mixing sources to target weights by pivotal rounding.

A source whose target is p times its size should take every document p times. The whole part of p is
certain; the rest is a fractional copy, which must become 0 or 1 so that the words taken still add
up. Pivotal rounding takes two fractional copies and moves words from one to the other until one of
them is settled; a coin weighted by the two possible moves picks the direction, so that each
document keeps its expected share. The copy still open meets the next one.

Groups of documents do this side by side. What each leaves open goes to the next level of a tree
until a source has one open copy, whose size is all that the source can miss its target by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.llm.columns import WORD, stored

#: Documents that one step of the tree rounds together.
FAN = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target of each source: ``source``, ``source_size``, ``n_docs``, ``target``.

    The sources, in code point order with null last, weigh ``weights`` in turn and divide ``share``
    of all sizes. A target stops at ``most`` times its source's size; the others take the excess by
    weight, until none is above. One row for each source, so the windows see no documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), ((place - 1) % len(weights) + 1).cast("int")))
    # Sources reach their limit in this order. If all before one are at their limit, the others get
    # ``level`` for each unit of weight; the highest level that its own source can take holds.
    limit = F.col("source_size") * F.lit(float(most))
    everyone = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(float(share)) * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", rest / weight)
    fits = F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))
    level = F.coalesce(F.max(fits).over(everyone), F.lit(float("inf")))
    return levels.select("source", "source_size", "n_docs", F.least(limit, level * F.col("weight")).alias("target"))


def _coin(a: Column, b: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends only on the two marks."""
    return F.pmod(F.xxhash64(a, b, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _pair(open_: Column, next_: Column, seed: int) -> Column:
    """The two copies after the move: ``settled`` and ``open``. ``mass`` is the words taken so far."""
    a, b = open_["size"].cast("double"), next_["size"].cast("double")
    u, v = open_["mass"], next_["mass"]
    there, back = F.least(u, b - v), F.least(v, a - u)
    forth = _coin(open_["mark"], next_["mark"], seed) * (there + back) <= back
    first = F.when(forth, F.when(u <= b - v, F.lit(0.0)).otherwise(u - (b - v))).otherwise(
        F.when(v <= a - u, u + v).otherwise(a))
    second = F.when(forth, F.when(u <= b - v, u + v).otherwise(b)).otherwise(
        F.when(v <= a - u, F.lit(0.0)).otherwise(v - (a - u)))
    one, two = open_.withField("mass", first), next_.withField("mass", second)
    first_settled = (first <= 0) | (first >= a)
    return F.struct(F.when(first_settled, one).otherwise(two).alias("settled"),
                    F.when(first_settled, two).otherwise(one).alias("open"))


def _round_group(group: Column, seed: int) -> Column:
    """Settles all but one of a group's copies; the last element stays open."""
    def step(done: Column, next_: Column) -> Column:
        pair = F.transform(F.array(F.struct(F.element_at(done, -1).alias("o"), next_.alias("n"))),
                           lambda p: _pair(p["o"], p["n"], seed))
        return F.concat(F.slice(done, 1, F.size(done) - 1),
                        F.flatten(F.transform(pair, lambda p: F.array(p["settled"], p["open"]))))
    return F.aggregate(F.slice(group, 2, F.size(group)), F.slice(group, 1, 1), step)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    Size is the number of words; a null text has none. See ``source_targets`` for the targets. A
    source misses its target by half the size of one document at most. No document has more than
    ``most`` copies, rounded up. Documents without words get the whole part of their expected
    copies, or one where their whole source has no words. The outcome depends on ids, texts and
    ``seed`` alone, so reruns agree. Repeated rows, and rows with a null or repeated id, are
    documents of their own. An empty table gives an empty mix.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(text).alias("text"))
    # Equal rows get a number each, so that every document has a mark of its own, whatever its id.
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n")).withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    sizes = stored(counted.select("id", "source", "size", F.xxhash64("id", "text", "n").alias("mark")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.least(F.floor(expected), F.lit(int(most)))
    joined = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("whole", whole).withColumn("mass", (expected - whole) * F.col("size")))
    document = F.struct("id", "mark", "size", "source_size", "target", "whole", "mass")
    groups = F.ceil(F.col("n_docs") / FAN)
    level = joined.select("source", F.pmod(F.xxhash64("mark", F.lit(seed)), groups).alias("part"), document.alias("doc"))
    most_groups = (targets.agg(F.max("n_docs")).first()[0] or 0) // FAN + 1
    done: DataFrame | None = None
    while True:
        rounded = stored(level.groupBy("source", "part").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
                         .select("source", "part", _round_group(F.col("docs"), seed).alias("docs")), "mix-level")
        last = most_groups == 1
        settled = rounded.select("source", F.explode(
            F.col("docs") if last else F.slice("docs", 1, F.size("docs") - 1)).alias("doc"))
        done = settled if done is None else done.unionByName(settled)
        if last:
            break
        level = rounded.select("source", F.floor(F.col("part") / FAN).alias("part"), F.element_at("docs", -1).alias("doc"))
        most_groups = (most_groups - 1) // FAN + 1
    mass, size = F.col("doc.mass"), F.col("doc.size")
    extra = (size > 0) & (2 * mass >= size)  # an open copy goes to the nearer side
    return done.select("doc.id", "source", "doc.size", "doc.source_size", "doc.target",
                       (F.col("doc.whole") + extra.cast("int")).cast("long").alias("copies"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, each as often as it is taken. Ids must be unique."""
    copies = mix.where("copies > 0").select(F.col("id").alias("__mixed_id"), F.sequence(F.lit(1), "copies").alias("__copies"))
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["__mixed_id"]))
    return joined.withColumn("__copy", F.explode("__copies")).select(*(docs[c] for c in docs.columns))
