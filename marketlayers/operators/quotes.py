"""Quotes: from landed replies to quote rows, the quote contract, and the latest quote board."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlayers.functions.payload import quote_failures, quote_volume, with_parsed_payload
from marketlayers.functions.rules import failed_rules
from marketlayers.schemas import QUOTE_COLUMNS, SOURCE_MAX_LEN, TICKER_MAX_LEN

#: Source tag of quotes taken from the quote vendor's replies.
QUOTE_SOURCE = "finnhub"


def normalize_quotes(payloads: DataFrame, source: str = QUOTE_SOURCE) -> DataFrame:
    """One quote row per reply, with the names of the contract rules it fails.

    Columns: msg_id, ticker, captured_at, payload, price, volume, ts, source, failed. ``price``
    is ``c`` rounded half away from zero to 4 places, ``volume`` the rounded ``v`` or 0 when
    absent, ``ts`` the capture time. Repeated replies stay repeated.
    """
    parsed = with_parsed_payload(payloads.select("msg_id", "ticker", "captured_at", "payload"))
    return parsed.select(
        "msg_id",
        "ticker",
        "captured_at",
        "payload",
        F.col("_price").alias("price"),
        quote_volume().alias("volume"),
        F.col("captured_at").alias("ts"),
        F.lit(source).alias("source"),
        quote_failures(F.col("ticker")).alias("failed"),
    )


def quote_violations(payloads: DataFrame) -> DataFrame:
    """Every reply failing the quote contract: msg_id, ticker, captured_at, failed."""
    return (
        normalize_quotes(payloads)
        .where(F.size("failed") > 0)
        .select("msg_id", "ticker", "captured_at", "failed")
    )


def valid_quotes(normalized: DataFrame) -> DataFrame:
    """Rows of normalized replies that fail no quote rule."""
    return normalized.where(F.size("failed") == 0)


def with_load_stamp(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Adds ``loaded_at``: one value for the whole load, taken once on the driver."""
    stamp = at if at is not None else _dt.datetime.now()
    # From text, so the wall-clock value is kept whatever the session time zone.
    text = stamp.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    return df.withColumn("loaded_at", F.lit(text).cast("timestamp_ntz"))


def quote_rows(normalized: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Valid quotes in quote-log layout, stamped with one load time."""
    return with_load_stamp(valid_quotes(normalized), at).select(*QUOTE_COLUMNS)


#: What makes two rows of the quote log the same quote.
QUOTE_KEY = ["ticker", "price", "volume", "ts", "source"]


def log_failures() -> Column:
    """Names of the table rules that a row of the quote log fails: fields present, text lengths."""
    missing = {f"{c}_missing": F.col(c).isNull() for c in QUOTE_KEY}
    return failed_rules(missing | {
        "ticker_too_long": F.char_length("ticker") > TICKER_MAX_LEN,
        "source_too_long": F.char_length("source") > SOURCE_MAX_LEN})


def rebuilt_log(quotes: DataFrame) -> DataFrame:
    """Each valid quote once, with the earliest time at which it was loaded."""
    valid = quotes.where(F.size(log_failures()) == 0)
    return valid.groupBy(*QUOTE_KEY).agg(F.min("loaded_at").alias("loaded_at")).select(*QUOTE_COLUMNS)


def latest_quotes(payloads: DataFrame) -> DataFrame:
    """Each ticker's latest valid quote with a positive price, by capture time then msg_id.

    ``max`` of a struct ordered by (captured_at, msg_id) combines map-side, so a ticker holding a
    large share of the replies costs no more than the others; late and repeated rows change
    nothing.
    """
    q = valid_quotes(normalize_quotes(payloads)).where(F.col("price") > 0)
    best = F.max(F.struct("captured_at", "msg_id", "price", "volume")).alias("q")
    return q.groupBy("ticker").agg(best).select(
        "ticker",
        F.col("q.price").alias("price"),
        F.col("q.volume").alias("volume"),
        F.col("q.captured_at").alias("ts"),
        F.col("q.msg_id").alias("msg_id"),
    )


def _bar_aggregates(time_col: str):
    order = F.struct(time_col, "msg_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.max_by("volume", order).alias("volume"),
        F.count(F.lit(1)).alias("quotes"),
    ]


INTRADAY_COLUMNS = [
    "ticker", "window_start", "window_end", "open", "high", "low", "close", "volume", "quotes",
]


def intraday_bars(payloads: DataFrame, minutes: int = 5) -> DataFrame:
    """Per ticker and ``minutes``-long window of capture time, bars of the valid quotes with a
    positive price: ticker, window_start, window_end, open, high, low, close, volume (the last
    quote's volume so far), quotes. Quotes are ordered by (captured_at, msg_id).
    """
    q = valid_quotes(normalize_quotes(payloads)).where(F.col("price") > 0)
    w = F.window("captured_at", f"{minutes} minutes")
    return q.groupBy("ticker", w.alias("w")).agg(*_bar_aggregates("captured_at")).select(
        "ticker",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *INTRADAY_COLUMNS[3:],
    )


def intraday_bars_streaming(payloads: DataFrame, minutes: int = 5,
                            lateness: str = "1 hour") -> DataFrame:
    """The streaming form of :func:`intraday_bars`, for ``outputMode("update")``.

    Capture time gets a watermark of ``lateness``: a window keeps accepting late replies until
    the watermark passes its end, then its state is dropped. Watermarks need a time-zoned
    timestamp, so capture time is read as UTC for the windowing and given back without a zone.
    """
    q = valid_quotes(normalize_quotes(payloads)).where(F.col("price") > 0)
    q = q.withColumn("_t", F.col("captured_at").cast("timestamp")).withWatermark("_t", lateness)
    w = F.window("_t", f"{minutes} minutes")
    return q.groupBy("ticker", w.alias("w")).agg(*_bar_aggregates("_t")).select(
        "ticker",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        *INTRADAY_COLUMNS[3:],
    )
