"""Trading-calendar checks of the raw bar table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Month-day pairs on which the exchange is closed every year (New Year, Independence Day,
#: Christmas), besides weekends.
CLOSED_DAYS = ("01-01", "07-04", "12-25")


def is_trading_day(day: Column, closed_days: tuple[str, ...] = CLOSED_DAYS) -> Column:
    """Whether the exchange is open on a day."""
    return ~F.dayofweek(day).isin(1, 7) & ~F.date_format(day, "MM-dd").isin(list(closed_days))


def expected_days(stored: DataFrame, closed_days: tuple[str, ...] = CLOSED_DAYS) -> DataFrame:
    """Per ticker, every trading day from its first to its last stored bar: ticker, dt, day_no.

    ``day_no`` numbers the trading days of each ticker from 1. A ticker's calendar is bounded by
    its own span, so the generated rows grow with tickers times years, not beyond.
    """
    span = stored.groupBy("ticker").agg(F.min("dt").alias("_first"), F.max("dt").alias("_last"))
    days = span.select("ticker", F.explode(F.sequence("_first", "_last")).alias("dt"))
    trading = days.where(is_trading_day(F.col("dt"), closed_days))
    w = Window.partitionBy("ticker").orderBy("dt")
    return trading.withColumn("day_no", F.row_number().over(w))


def trading_gaps(stored: DataFrame, closed_days: tuple[str, ...] = CLOSED_DAYS) -> DataFrame:
    """Runs of trading days with no stored bar, per ticker: ticker, gap_start, gap_end,
    missing_days. Any stored row, clean or not, counts as present."""
    present = stored.select("ticker", "dt").distinct()
    missing = expected_days(stored, closed_days).join(present, ["ticker", "dt"], "left_anti")
    w = Window.partitionBy("ticker").orderBy("dt")
    runs = missing.withColumn("_run", F.col("day_no") - F.row_number().over(w))
    return runs.groupBy("ticker", "_run").agg(
        F.min("dt").alias("gap_start"),
        F.max("dt").alias("gap_end"),
        F.count(F.lit(1)).alias("missing_days"),
    ).drop("_run")
