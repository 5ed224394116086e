"""Connected components of a graph of links, by alternating stars.

Each step relinks every node's neighbours to the smallest of them, first those above the node, then
those below, until every node hangs on the smallest id of its component. The work of a step is one
minimum for each node, combined before the shuffle, and one join that Spark may split where a node
has very many links. Links stay in shared tables; only two sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.llm.columns import stored


def _relink(links: DataFrame, above: bool) -> DataFrame:
    """``links`` (u, v) with u > v, each neighbour linked to the least one instead."""
    around = links.union(links.select("v", "u")) if above else links
    least = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("low", "u").alias("low"))
    near = around.join(least, "u")
    if above:
        moved = near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = near.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select("u", F.col("low").alias("v")))
    return moved.distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link.

    ``links`` has two columns of ids, in any order; self-links and repeats do no harm.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        pairs = stored(_relink(_relink(pairs, True), False), "links")
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)
