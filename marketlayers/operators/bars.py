"""Bars: request selection, coercion, the bar contract and the insert-if-absent load.

The raw bar table is unique on (ticker, dt) and the first write of a key wins for good: a later
delivery, even a correction of a bad bar or a re-adjustment after a split, never replaces it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlayers.functions.bars import bar_failures, coerced_price, coerced_volume
from marketlayers.operators.joins import bounded_broadcast
from marketlayers.operators.quotes import with_load_stamp
from marketlayers.schemas import BAR_COLUMNS

KEY = ["ticker", "dt"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def select_requested(vendor: DataFrame, requests: DataFrame) -> DataFrame:
    """Vendor rows some request asks for: same ticker (exact text), start <= date < end.

    A left semi join, so a row matched by several requests is kept once. The request list is
    broadcast when its size is proven small; the vendor side is then never shuffled.
    """
    r = requests.select(
        F.col("ticker").alias("_req_ticker"), F.col("start_date"), F.col("end_date")
    )
    r = bounded_broadcast(r)
    d = F.to_date(vendor["Date"])
    cond = (vendor["ticker"] == r["_req_ticker"]) & (r["start_date"] <= d) & (d < r["end_date"])
    return vendor.join(r, cond, "left_semi")


def _raw_fields() -> dict[str, F.Column]:
    return {
        "open": F.col("Open"),
        "high": F.col("High"),
        "low": F.col("Low"),
        "close": F.col("Close"),
        "volume": F.col("Volume"),
    }


RAW_FIELDS = ["Date", "Open", "High", "Low", "Close", "Volume"]


def coerce_bars(raw: DataFrame, order: str = "seq", keep_raw: bool = False) -> DataFrame:
    """Vendor fields to raw-table types, with the names of the bar rules each row fails.

    Input columns: ``order`` (arrival order), ticker, Date, Open, High, Low, Close, Volume.
    Output: order, ticker, dt, open, high, low, close, volume, failed, and with ``keep_raw`` the
    raw fields as well, prefixed ``raw_`` (column names are matched without regard to case).
    Prices are rounded half away from zero to 4 places, volume truncated
    toward zero, the timestamp reduced to its date.
    """
    raw_fields = _raw_fields()
    return raw.select(
        order,
        "ticker",
        *([F.col(c).alias(f"raw_{c}") for c in RAW_FIELDS] if keep_raw else []),
        F.to_date("Date").alias("dt"),
        *[coerced_price(raw_fields[f]).alias(f) for f in ("open", "high", "low", "close")],
        coerced_volume(raw_fields["volume"]).alias("volume"),
        bar_failures(raw_fields, F.col("ticker")).alias("failed"),
    )


def bar_violations(vendor: DataFrame) -> DataFrame:
    """Every vendor row failing the bar contract: seq, ticker, dt, failed."""
    return (
        coerce_bars(vendor)
        .where(F.size("failed") > 0)
        .select("seq", "ticker", "dt", "failed")
    )


def valid_bars(coerced: DataFrame) -> DataFrame:
    """Rows of coerced bars that fail no bar rule."""
    return coerced.where(F.size("failed") == 0)


def first_arrivals(bars: DataFrame, order: str = "seq") -> DataFrame:
    """Per (ticker, dt) the row with the lowest ``order``.

    ``min`` of a struct led by the order column: a partial aggregate that combines map-side, so
    repeated downloads of a key are reduced before the shuffle.
    """
    first = F.min(F.struct(order, *VALUE_COLUMNS)).alias("_first")
    return bars.groupBy(*KEY).agg(first).select(
        *KEY, *[F.col(f"_first.{c}").alias(c) for c in (order, *VALUE_COLUMNS)]
    )


def absent_keys(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``bars`` whose (ticker, dt) is not in ``stored``, even when the stored row is bad.

    Loads pass only those partitions of the bar table that can hold the keys.
    """
    return bars.join(stored.select(*KEY), KEY, "left_anti")


def bars_to_insert(
    coerced: DataFrame, stored: DataFrame, order: str = "seq"
) -> DataFrame:
    """Valid first arrivals of keys not yet stored; keeps ``order`` for reports."""
    return absent_keys(first_arrivals(valid_bars(coerced), order), stored)


def bar_rows(new_bars: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """New bars in raw-table layout, stamped with one load time."""
    return with_load_stamp(new_bars, at).select(*BAR_COLUMNS)
