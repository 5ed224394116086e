"""Record schemas of the landed inputs and of the three layers.

Every reader passes one of these schemas explicitly; nothing is inferred from the data. Column names
are those of the tables; write by name, since ``dt`` is seventh in bronze and second in silver.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
TICKER_MAX_LEN = 10
SOURCE_MAX_LEN = 20


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


#: Landed quote replies: one JSON document per poll, as captured.
QUOTE_PAYLOADS = _struct(
    ("msg_id", LongType()),
    ("ticker", StringType()),
    ("captured_at", TimestampNTZType()),
    ("payload", StringType()),
)

#: bronze.quotes, the append-only raw quote log.
QUOTES = _struct(
    ("ticker", StringType()),
    ("price", PRICE),
    ("volume", LongType()),
    ("ts", TimestampNTZType()),
    ("source", StringType()),
    ("loaded_at", TimestampNTZType()),
)

#: Landed vendor daily bars in long form; ``seq`` is the arrival order.
VENDOR_BARS = _struct(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("Date", TimestampNTZType()),
    ("Open", DoubleType()),
    ("High", DoubleType()),
    ("Low", DoubleType()),
    ("Close", DoubleType()),
    ("Volume", DoubleType()),
)

#: bronze.ohlcv, the raw bar table, unique on (ticker, dt).
BARS = _struct(
    ("ticker", StringType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
    ("dt", DateType()),
    ("loaded_at", TimestampNTZType()),
)

#: Download requests of a bar load; ``end_date`` is exclusive.
FETCH_REQUESTS = _struct(
    ("request_id", LongType()),
    ("ticker", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("requested_at", TimestampNTZType()),
)

#: silver.ohlcv, the clean bars.
SILVER = _struct(
    ("ticker", StringType()),
    ("dt", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
)

#: gold.features, one row per clean bar.
GOLD = _struct(
    ("ticker", StringType()),
    ("dt", DateType()),
    ("close", PRICE),
    ("volume", LongType()),
    ("ret_1d", DoubleType()),
    ("ret_5d", DoubleType()),
    ("ret_20d", DoubleType()),
    ("vol_20d", DecimalType(20, 6)),
    ("ma_50", PRICE),
    ("ma_200", PRICE),
    ("vwap_10", PRICE),
    ("vol_zscore", DecimalType(8, 4)),
    ("rsi_14", DecimalType(5, 2)),
)

GOLD_COLUMNS = GOLD.fieldNames()
#: Bars exported from another installation, in the order they arrived there.
ARCHIVE_BARS = StructType([StructField("row_id", LongType()), *BARS.fields])

#: Raw bars with the time at which a repair replaced them; null for current ones.
ALL_BARS = StructType([*BARS.fields, StructField("replaced_at", TimestampNTZType())])

BAR_COLUMNS = BARS.fieldNames()
QUOTE_COLUMNS = QUOTES.fieldNames()
SILVER_COLUMNS = SILVER.fieldNames()

#: Fields of a wide vendor download, one column per field and ticker: ``<Field>_<ticker>``.
FRAME_FIELDS = ("Open", "High", "Low", "Close", "Volume")


def bar_frame_schema(tickers: list[str]) -> StructType:
    """Schema of a wide download covering ``tickers``: frame_id, Date, then five fields each."""
    fields = [("frame_id", LongType()), ("Date", TimestampNTZType())]
    for t in tickers:
        fields += [(f"{f}_{t}", DoubleType()) for f in FRAME_FIELDS]
    return _struct(*fields)


SIGNALS = _struct(
    ("ticker", StringType()),
    ("dt", DateType()),
    ("close", PRICE),
    ("volume", LongType()),
    ("rsi_14", DecimalType(5, 2)),
    ("vol_zscore", DecimalType(8, 4)),
    ("overbought", BooleanType()),
    ("volume_anomaly", BooleanType()),
)


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``ticker string, price decimal(12,4)``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


#: Latest valid quote per ticker.
QUOTE_BOARD = _struct(
    ("ticker", StringType()),
    ("price", PRICE),
    ("volume", LongType()),
    ("ts", TimestampNTZType()),
    ("msg_id", LongType()),
)


#: Intraday bars of valid quotes, per ticker and window of capture time.
INTRADAY_BARS = _struct(
    ("ticker", StringType()),
    ("window_start", TimestampNTZType()),
    ("window_end", TimestampNTZType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LongType()),
    ("quotes", LongType()),
)
