"""Tickers whose daily returns move together.

Every pair of tickers counts, so the work grows with the square of their number. Tickers are dealt
into blocks of a fixed size, a task correlates two blocks by matrix products, and only the closest
peers of each ticker leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.session import materialize

#: Tickers in a block, about.
BLOCK = 512


def _correlations(have: np.ndarray, moves: np.ndarray, a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of rows ``a`` with rows ``b``; -inf where a pair does not count."""
    squares = moves * moves
    n, product = have[a] @ have[b].T, moves[a] @ moves[b].T
    sums, square_sums = (moves[a] @ have[b].T, have[a] @ moves[b].T), (squares[a] @ have[b].T, have[a] @ squares[b].T)
    spread = [n * s2 - s * s for s, s2 in zip(sums, square_sums)]
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * product - sums[0] * sums[1]) / np.sqrt(spread[0] * spread[1])
    # Where the spread is lost in rounding, the days themselves tell whether there is one.
    lost = (spread[0] <= 1e-6 * n * square_sums[0]) | (spread[1] <= 1e-6 * n * square_sums[1])
    for i, j in zip(*np.nonzero(lost & (n >= least))):
        both = (have[a[i]] * have[b[j]]) > 0
        x, y = moves[a[i]][both], moves[b[j]][both]
        x, y = (v - v.mean() if v.min() < v.max() else None for v in (x, y))
        found[i, j] = -np.inf if x is None or y is None else x @ y / np.sqrt((x @ x) * (y @ y))
    found[n < least] = -np.inf
    return np.where(np.isfinite(found), np.clip(np.round(found, 12), -1, 1), -np.inf), n


def _closest(most: int, least: int) -> Callable[[pa.Table], pa.Table]:
    def closest(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticker")
        low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
        lists = table.column("days").combine_chunks()
        day, move = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        days, column = np.unique(day, return_inverse=True)
        row = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
        have, moves = np.zeros((len(table), len(days))), np.zeros((len(table), len(days)))
        have[row, column] = 1
        moves[row, column] = move - (np.bincount(row, move) / np.bincount(row))[row]
        a, b = (np.flatnonzero(table.column("own").to_numpy() == block) for block in (low, high))
        found, common = _correlations(have, moves, a, b, least)
        if low == high:
            found = np.minimum(found, found.T)
            np.fill_diagonal(found, -np.inf)

        def best() -> Iterator[tuple[np.ndarray, ...]]:
            for mine, theirs, r, n in [(a, b, found, common)] + [(b, a, found.T, common.T)] * (low != high):
                order = np.argsort(-r, axis=1, kind="stable")[:, :most]
                i = np.repeat(np.arange(len(mine)), order.shape[1])
                j = order.ravel()
                counts = r[i, j] > -np.inf
                i, j = i[counts], j[counts]
                yield mine[i], theirs[j], r[i, j], n[i, j]

        ticker, peer, r, n = (np.concatenate(x) for x in zip(*best()))
        names = table.column("ticker")
        return pa.table({"ticker": names.take(pa.array(ticker)), "peer": names.take(pa.array(peer)),
                         "correlation": pa.array(r), "common": pa.array(n.astype(np.int64))})
    return closest


def closest_peers(gold: DataFrame, most: int = 10, least: int = 250) -> DataFrame:
    """For each ticker, the ``most`` others whose one-day returns correlate best with its own.

    A pair needs ``least`` days on which both have a return, and returns that vary on them.
    Correlations are rounded to 12 places; equal ones go by peer.
    """
    day = F.struct(F.unix_date("dt").alias("day"), F.col("ret_1d").alias("move"))
    series = materialize(gold.where("ret_1d IS NOT NULL").groupBy("ticker").agg(
        F.collect_list(day).alias("days"), F.min("ret_1d").alias("low"), F.max("ret_1d").alias("high"))
        .where((F.size("days") >= least) & (F.col("low") < F.col("high"))).select("ticker", "days"))
    blocks = -(-series.count() // BLOCK) or 1
    pairs = (series.withColumn("own", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other"))
    found = pairs.groupBy("low", "high").applyInArrow(
        _closest(most, least), "ticker string, peer string, correlation double, common bigint")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most).select(
        "ticker", "position", "peer", "correlation", "common")
