"""Join and shuffle helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a side may have to be broadcast. Request lists, ticker lists and per-ticker
#: start dates are of this kind; their rows are a few dozen bytes each.
BROADCAST_ROW_LIMIT = 2_000_000
#: Rows that a task gets, about, where it sorts narrow rows. Such rows pack so well that partitions
#: merged by their size in bytes would hold many millions.
TASK_ROWS = 250_000
#: Up to so many partitions, a task that deals out rows writes them at once instead of holding them
#: (the default of ``spark.shuffle.sort.bypassMergeThreshold``).
DIRECT_PARTS = 200


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default :data:`BROADCAST_ROW_LIMIT`).

    Counts at most ``max_rows + 1`` rows.
    """
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small, else unchanged.

    Beyond the limit the join falls back to a shuffle join, which adaptive execution may still
    turn into a broadcast from measured sizes, and whose skewed partitions it may split.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks for ``rows`` rows of about :data:`TASK_ROWS` each, and at least one for every core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)


def by_ticker(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with each ticker in one task and as many tasks as the rows need."""
    return df.repartition(task_count(df, rows), "ticker")


def by_key(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with each key in one task.

    For aggregates of rows whose keys hardly repeat. Spark would sort them before the shuffle as well, where
    a task has all rows of its part of a file, and well packed files have many millions in a part.
    """
    return df.repartition(min(task_count(df, rows), DIRECT_PARTS), *key)
