"""Features of the newest bars, from no more history than they need.

A gold row depends on its own bar and the ``lookback`` bars before. Queries for the newest rows first
find out which these are, then compute features over the last bars of their tickers alone. A ranking
filter picks those bars, which Spark applies before the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.operators.bars import KEY
from marketlayers.operators.cleaning import clean_bars
from marketlayers.operators.features import DEFAULT_SPEC, build_features
from marketlayers.operators.signals import latest, latest_per_ticker


def last_bars(silver: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest clean bars of each ticker."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("dt"))
    return silver.withColumn("_back", F.row_number().over(newest_first)).where(F.col("_back") <= n).drop("_back")


def newest_features(silver: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest gold rows across all tickers, by date descending then ticker."""
    # At most n tickers, so they are broadcast.
    tickers = F.broadcast(latest(silver.select(*KEY), n).select("ticker").distinct())
    bars = last_bars(silver.join(tickers, "ticker", "left_semi"), n + DEFAULT_SPEC.lookback)
    return latest(build_features(bars), n)


def newest_per_ticker(silver: DataFrame) -> DataFrame:
    """Each ticker's newest gold row."""
    return latest_per_ticker(build_features(last_bars(silver, 1 + DEFAULT_SPEC.lookback)))


def live_features(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Gold rows of the bars that today's quotes would make, with ``ts``, when they were captured.

    ``quotes`` has one row for each ticker (ticker, price, volume, ts). A quote is a provisional bar of
    its day if its volume is not negative, the ticker has a clean bar, and none of its raw ``bars`` is
    dated that day or later. Nothing is stored.
    """
    last = bars.groupBy("ticker").agg(F.max("dt").alias("last_dt"))
    day = F.to_date("ts")
    live = quotes.where("volume >= 0").join(last, "ticker").where(day > F.col("last_dt")).select(
        "ticker", day.alias("dt"), F.col("price").alias("close"), "volume", "ts")
    clean = clean_bars(bars).select(*KEY, "close", "volume")
    before = last_bars(clean, DEFAULT_SPEC.lookback).join(live.select("ticker"), "ticker", "left_semi")
    known = before.select("ticker").distinct()
    every = before.unionByName(live.join(known, "ticker", "left_semi"), allowMissingColumns=True)
    return build_features(every, carry=("ts",)).where("ts IS NOT NULL")
