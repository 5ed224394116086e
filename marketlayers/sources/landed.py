"""Batch and stream readers for landed files.

Each reader takes a path and a format and applies the record schema of :mod:`marketlayers.schemas`,
so a file with extra, missing or retyped columns cannot change the plan silently. Parquet scans get
column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlayers import schemas


def read(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """Read ``path`` in format ``fmt`` with ``schema``."""
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the files appended to the landing ``folder``, with ``schema``.

    ``file_glob`` restricts the files taken (for a folder shared by several feeds) and
    ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def read_quote_payloads(
    spark: SparkSession, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read landed quote replies with their record schema."""
    return read(spark, path, schemas.QUOTE_PAYLOADS, fmt, **options)


def read_quote_log(
    spark: SparkSession, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read a quote log snapshot with their record schema."""
    return read(spark, path, schemas.QUOTES, fmt, **options)


def read_vendor_bars(
    spark: SparkSession, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read landed vendor bars with their record schema."""
    return read(spark, path, schemas.VENDOR_BARS, fmt, **options)


def read_stored_bars(
    spark: SparkSession, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read a raw bar table snapshot with their record schema."""
    return read(spark, path, schemas.BARS, fmt, **options)


def read_fetch_requests(
    spark: SparkSession, path: str, fmt: str = "parquet", **options
) -> DataFrame:
    """Read download requests with their record schema."""
    return read(spark, path, schemas.FETCH_REQUESTS, fmt, **options)


def read_bars(
    spark: SparkSession,
    path: str,
    tickers: list[str] | None = None,
    start=None,
    end=None,
    fmt: str = "parquet",
) -> DataFrame:
    """Vendor bars of ``tickers`` (exact text) with ``start <= date < end``; bounds are optional.

    Both filters reach the Parquet scan as pushed filters.
    """
    df = read_vendor_bars(spark, path, fmt)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    d = F.to_date("Date")
    if start is not None:
        df = df.where(d >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(d < F.lit(end).cast("date"))
    return df


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when its scan has fewer splits than that.

    For CPU-heavy per-row work (payload parsing) over inputs landed as a few large files. Large
    inputs already scan in many splits and pass through unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
