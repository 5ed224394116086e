"""Coercion of vendor bar fields to the raw bar table's types, and the bar contract.

Prices are rounded half away from zero to decimal(12,4) (Spark's decimal cast rounds that way) and
volume is truncated toward zero to a 64-bit integer. ``try_cast`` gives NULL where the value does
not fit, which is how the size rules are detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlayers.functions.rules import failed_rules
from marketlayers.schemas import PRICE, TICKER_MAX_LEN

PRICE_FIELDS = ("open", "high", "low", "close")


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def coerced_price(x: Column) -> Column:
    """A vendor price as decimal(12,4), rounded half away from zero; NULL for NaN or overflow."""
    return F.when(~F.isnan(x), x.try_cast(PRICE))


def coerced_volume(x: Column) -> Column:
    """A vendor volume truncated toward zero to bigint; NULL for NaN or outside 64 bits.

    The cast alone would let 2**63 through: the largest bigint rounds up to it as a double.
    """
    return F.when(~F.isnan(x) & (x < F.lit(2.0**63)), x.try_cast("bigint"))


def bar_rules(raw: dict[str, Column], ticker: Column) -> dict[str, Column]:
    """The bar contract over raw double fields ``raw[open|high|low|close|volume]``.

    Zero, negative or inconsistent prices and negative volumes are not violations.
    """
    prices = [raw[f] for f in PRICE_FIELDS]
    any_missing = F.lit(False)
    any_large = F.lit(False)
    for p in prices:
        any_missing = any_missing | _missing(p)
        any_large = any_large | (~_missing(p) & coerced_price(p).isNull())
    vol = raw["volume"]
    return {
        "price_missing": any_missing,
        "price_too_large": any_large,
        "volume_missing": _missing(vol),
        "volume_too_large": ~_missing(vol) & coerced_volume(vol).isNull(),
        "ticker_too_long": F.char_length(ticker) > TICKER_MAX_LEN,
    }


def bar_failures(raw: dict[str, Column], ticker: Column) -> Column:
    """Sorted names of the bar rules a vendor row fails; empty for a valid bar."""
    return failed_rules(bar_rules(raw, ticker))


def bar_rule_names() -> list[str]:
    """Names of all bar rules, in ascending order."""
    raw = {f: F.col(f) for f in (*PRICE_FIELDS, "volume")}
    return sorted(bar_rules(raw, F.col("ticker")))
