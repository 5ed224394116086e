"""The silver layer: which raw bars are clean, and why the others are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlayers.functions.rules import listed_rules
from marketlayers.schemas import SILVER_COLUMNS

#: SQL condition of a clean bar. Only these three values are checked: zero volume, high below
#: low and prices outside the high-low range all pass.
CLEAN_CONDITION = "close > 0 AND open > 0 AND volume >= 0"


def is_clean() -> Column:
    """Condition of a clean bar: positive close and open, non-negative volume."""
    return (F.col("close") > 0) & (F.col("open") > 0) & (F.col("volume") >= 0)


def clean_bars(bronze: DataFrame) -> DataFrame:
    """Raw bars with positive close and open and non-negative volume, without ``loaded_at``.

    The filter is pushed into the Parquet scan; a failing row is dropped whole.
    """
    return bronze.where(is_clean()).select(*SILVER_COLUMNS)


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Raw bars the clean layer drops, with ``reasons`` in the order close, open, volume."""
    reasons = listed_rules(
        [
            ("close_not_positive", F.col("close") <= 0),
            ("open_not_positive", F.col("open") <= 0),
            ("volume_negative", F.col("volume") < 0),
        ]
    )
    return bronze.where(~is_clean()).select(
        "ticker", "dt", "open", "close", "volume", reasons.alias("reasons")
    )


def bar_sanity(bronze: DataFrame) -> DataFrame:
    """Clean bars with inconsistent prices or zero volume, with ``issues`` in a fixed order."""
    lo, hi = F.col("low"), F.col("high")
    issues = listed_rules(
        [
            ("high_below_low", hi < lo),
            ("open_outside", (F.col("open") < lo) | (F.col("open") > hi)),
            ("close_outside", (F.col("close") < lo) | (F.col("close") > hi)),
            ("zero_volume", F.col("volume") == 0),
        ]
    )
    return (
        clean_bars(bronze)
        .select(*SILVER_COLUMNS, issues.alias("issues"))
        .where(F.size("issues") > 0)
    )
