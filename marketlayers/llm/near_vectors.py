"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors within a margin of the
split go to both sides, so that close ones are seldom parted, and other trees catch the rest. Only
vectors that share a leaf are compared, on their exact cosine.

The trees are fitted on a bounded sample and applied to every vector. Leaves that are still large then
get trees of their own, fitted on a sample of each, so that leaves do not grow with the table.

Pairs are never written out: a
pair that shares several leaves is counted in the first one only, and a leaf reports a number of
links for each vector and its smallest linked relative, which joins the leaves' groups together.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import stored
from marketlayers.llm.components import connected

#: Vectors that the trees, and those of a large leaf, are fitted on, about; below that many, all.
SAMPLE = 20_000
TREES = 4
#: Vectors aimed at in a leaf, and half the width of the overlap of two sides, for unit vectors.
LEAF, MARGIN = 500, 0.03
#: Vectors in a block of a leaf (a task compares two blocks), about, and rows of one multiplication.
PART, STEP = 8192, 1024


@dataclass(frozen=True)
class Node:
    """A split, or a leaf with its number where there is no direction."""

    direction: np.ndarray | None
    at: float
    sides: tuple[Node, Node] | None
    leaf: int


def grow(vectors: np.ndarray, leaf: float, numbers: Iterator[int], rng: np.random.Generator) -> Node:
    """A tree over unit vectors. Of some random splits near the middle, the one with least overlap."""
    best = None
    if len(vectors) > max(leaf, 32):
        for direction in rng.standard_normal((6, vectors.shape[1])):
            direction /= np.linalg.norm(direction)
            along = np.sort(vectors @ direction)
            places = np.quantile(along, np.linspace(0.3, 0.7, 9))
            shared = np.searchsorted(along, places + MARGIN) - np.searchsorted(along, places - MARGIN)
            k = int(shared.argmin())
            if best is None or shared[k] < best[0]:
                best = (shared[k], direction, places[k])
    if best is None or best[0] > 0.6 * len(vectors):
        return Node(None, 0.0, None, next(numbers))
    along = vectors @ best[1]
    sides = [grow(vectors[x], leaf, numbers, rng) for x in (along <= best[2] + MARGIN, along > best[2] - MARGIN)]
    return Node(best[1], float(best[2]), (sides[0], sides[1]), -1)


def leaves_of(node: Node, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that vectors fall into, each with their rows."""
    if not len(rows):
        return
    if node.sides is None:
        yield node.leaf, rows
        return
    along = vectors[rows] @ node.direction
    yield from leaves_of(node.sides[0], vectors, rows[along <= node.at + MARGIN])
    yield from leaves_of(node.sides[1], vectors, rows[along > node.at - MARGIN])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, whatever their size."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _place(forest: list[Node]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = unit(_matrix(batch.column(2)))
            found = [x for tree in forest for x in leaves_of(tree, vectors, np.arange(len(vectors)))]
            rows = np.concatenate([x for _, x in found])
            leaf = np.repeat([n for n, _ in found], [len(x) for _, x in found])
            order = np.lexsort((leaf, rows))
            own = np.split(leaf[order], np.flatnonzero(np.diff(rows[order])) + 1)
            leaves = pa.array([x.tolist() for x in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf, pa.int64()), *(c.take(pa.array(rows)) for c in batch.columns), leaves.take(pa.array(rows))],
                names=["leaf", *batch.schema.names, "leaves"])
    return place


def _fit(leaf_size: int) -> Callable[[pa.Table], pa.Table]:
    def fit(table: pa.Table) -> pa.Table:
        vectors, leaf, size = unit(_matrix(table.column("vector"))), *(table.column(c)[0].as_py() for c in ("leaf", "size"))
        tree = grow(vectors, leaf_size * len(vectors) / size, iter(range(1 << 30)), np.random.default_rng(abs(leaf)))
        return pa.table({"of": [leaf], "size": [size], "tree": [pickle.dumps(tree)]})
    return fit


def _place_again(rows: pa.Table, trees: pa.Table) -> pa.Table:
    if not len(rows) or not len(trees):
        return rows.select(["leaf", "id", "copies", "vector"]).append_column("branch", pa.array([-1] * len(rows), pa.int64()))
    tree = pickle.loads(trees.column("tree")[0].as_py())
    found = list(leaves_of(tree, unit(_matrix(rows.column("vector"))), np.arange(len(rows))))
    branch = np.repeat([-1 if tree.sides is None else n for n, _ in found], [len(x) for _, x in found])
    placed = rows.select(["leaf", "id", "copies", "vector"]).take(pa.array(np.concatenate([x for _, x in found])))
    return placed.append_column("branch", pa.array(branch, pa.int64()))


def split_large(placed: DataFrame) -> DataFrame:
    """``placed`` with every leaf of more than ``PART`` vectors split again, but for those that no split divides.

    A leaf's tree is fitted in one task on about ``SAMPLE`` of its vectors, and applied in as many tasks
    as the leaf has blocks.
    """
    kind = dict(placed.dtypes)["vector"]
    rows, settled = placed.drop("leaves"), []
    while True:
        large = stored(rows.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") > PART), "large")
        if large.isEmpty():
            break
        settled.append(rows.join(large, "leaf", "left_anti"))
        members = rows.join(large, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / PART)))
        drawn = F.pmod(F.xxhash64("id", "leaf"), F.lit(1 << 30)) < F.least(F.lit(1.0), SAMPLE / F.col("size")) * (1 << 30)
        trees = stored(members.where(drawn).groupBy("leaf").applyInArrow(_fit(LEAF), "of bigint, size bigint, tree binary"), "trees")
        dealt = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("size") / PART) - 1)))
        split = stored(members.groupBy("leaf", "part").cogroup(dealt.groupBy("of", "block")).applyInArrow(
            _place_again, f"leaf bigint, id bigint, copies bigint, vector {kind}, branch bigint"), "split")
        settled.append(split.where("branch < 0").drop("branch"))
        rows = split.where("branch >= 0").withColumn("leaf", F.xxhash64("leaf", "branch")).drop("branch")
    if not settled:
        return placed
    for part in settled:
        rows = rows.unionByName(part)
    rows = stored(rows, "leaves")
    return rows.join(rows.groupBy("id").agg(F.collect_set("leaf").alias("leaves")), "id")


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Parents after linking each a with its b; every node's parent is the first of its group."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        leaf, low, high = (table.column(c)[0].as_py() for c in ("leaf", "low", "high"))
        ids, weight = table.column("id").to_numpy(), table.column("copies").to_numpy().astype(np.float64)
        vectors = unit(_matrix(table.column("vector")))
        sides = [np.flatnonzero(table.column("own").to_numpy() == block) for block in (low, high)]
        # Which earlier leaves each vector is in: a pair that shares one was counted there.
        lists = table.column("leaves").combine_chunks()
        before, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        names, column = np.unique(before[before < leaf], return_inverse=True)
        member = np.zeros((len(ids), len(names)), np.float32)
        member[row[before < leaf], column] = 1
        parent, links = np.arange(len(ids)), np.zeros(len(ids))
        for mine, theirs in [sides] if low == high else [sides, sides[::-1]]:
            facing, marks, copies = vectors[theirs].T, member[theirs].T, weight[theirs]
            for at in range(0, len(mine), STEP):
                rows = mine[at:at + STEP]
                linked = vectors[rows] @ facing >= least
                if low == high:
                    linked[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
                some = linked.any(axis=1)
                rows, linked = rows[some], linked[some]
                a, b = np.nonzero(linked)
                parent = _joined(parent, rows[a], theirs[b])
                links[rows] += (linked & (member[rows] @ marks == 0)) @ copies
        away = np.flatnonzero((parent != np.arange(len(ids))) | (links > 0))
        return pa.table({"id": ids[away], "n_links": links[away].astype(np.int64), "relative": ids[parent[away]]})
    return compare


def in_block_pairs(placed: DataFrame) -> DataFrame:
    """Leaves dealt into blocks (``own``), each row once for every pair of blocks (``low``, ``high``) it is in."""
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    return (placed.join(parts, "leaf").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def near_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                 trees: int = TREES) -> DataFrame:
    """Links between vectors of cosine ``least`` or more: ``id``, ``n_links``, ``component``.

    ``n_links`` counts the other vectors linked directly, ``component`` is the smallest id
    reachable. Equal vectors are linked and compared once for all. Nothing links vectors that are
    null, empty or zero, that hold null or non-finite components, or that have another length than
    most. Rows with a null id have no links. Repeated ids count as vectors of their own.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    sound = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0)).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    length = sound.groupBy(F.size("vector").alias("n")).count().agg(F.max_by("n", F.struct("count", "n"))).first()[0]
    if length is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    classes = stored(sound.where(F.size("vector") == length).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"), "vectors")
    total = classes.count()
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, SAMPLE / total) * (1 << 30))
    sample = unit(np.array([r.vector for r in classes.where(share).select("vector").toLocalIterator()] or [[1.0] * length]))
    rng, numbers = np.random.default_rng(0), iter(range(1 << 30))
    forest = [grow(sample, LEAF * len(sample) / total, numbers, rng) for _ in range(trees)]

    kind = dict(classes.dtypes)["vector"]
    placed = stored(classes.mapInArrow(
        _place(forest), f"leaf bigint, id bigint, copies bigint, vector {kind}, leaves array<bigint>"), "leaves")
    found = stored(in_block_pairs(split_large(placed)).groupBy("leaf", "low", "high").applyInArrow(
        _compare(least), "id bigint, n_links bigint, relative bigint"), "links")
    groups = connected(found.select("id", "relative")).withColumnRenamed("id", "first")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("others"))
    known = classes.select("vector", F.col("id").alias("first"), "copies").join(links, "first", "left").join(groups, "first", "left")
    return rows.join(known, "vector", "left").select(
        "id", F.when(F.col("id").isNull(), 0).otherwise(
            F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component"))
