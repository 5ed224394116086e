"""The three layers as catalog namespaces, their raw tables and their views.

bronze holds the raw quote log and the raw bar table, plus quarantine tables for rejected rows;
silver and gold are views over the raw bar table, recomputed when read, so bars appended later
appear without publishing again. The raw bars and the stored tables that jobs keep current (gold
features, signal board, latest-quote board, intraday bars) are partitioned by ticker bucket and year
and change in one step (see ``versions``).

Bars that a repair has replaced stay beside the current ones with the time of their replacement, so
both change together: ``ohlcv`` shows the current ones, ``ohlcv_replaced`` the others.

All statements are idempotent (``IF NOT EXISTS``, ``CREATE OR REPLACE``), so jobs can be retried.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketlayers import schemas
from marketlayers.operators.features import gold_view_sql, silver_view_sql
from marketlayers.plans.versions import Parts, create, note_written, read_parts, replace

#: Partition column of the raw quote log and the quarantine tables: one value per load or
#: micro-batch, so a retried load replaces its own partition instead of appending twice.
LOAD_ID = "load_id"
#: Partition column of rebuilt quotes, and the properties that name the tables of the quote log.
DAY = "day"
LOADS, DAYS = "marketlayers.loads", "marketlayers.days"

QUOTE_REJECTS = StructType(
    schemas.QUOTE_PAYLOADS.fields + [StructField("failed", ArrayType(StringType()), True)]
)
BAR_REJECTS = StructType(
    [StructField("arrival", LongType(), True)]
    + [f for f in schemas.VENDOR_BARS.fields if f.name != "seq"]
    + [StructField("failed", ArrayType(StringType()), True)]
)
LOG_REJECTS = StructType(schemas.QUOTES.fields + [StructField("failed", ArrayType(StringType()), True)])
ARCHIVE_REJECTS = StructType(schemas.ARCHIVE_BARS.fields + [StructField("failed", ArrayType(StringType()), True)])


@dataclass(frozen=True)
class Layers:
    """Names and data folder of one set of layers.

    ``prefix`` is prepended to the namespaces ``bronze``, ``silver`` and ``gold``; ``root`` is a
    shared folder holding the table data.
    """

    root: str
    prefix: str = ""

    @property
    def bronze(self) -> str:
        return f"{self.prefix}bronze"

    @property
    def silver(self) -> str:
        return f"{self.prefix}silver"

    @property
    def gold(self) -> str:
        return f"{self.prefix}gold"

    @property
    def quotes(self) -> str:
        return f"{self.bronze}.quotes"

    @property
    def bars(self) -> str:
        return f"{self.bronze}.ohlcv"

    @property
    def all_bars(self) -> str:
        """Current and replaced bars."""
        return f"{self.bronze}.ohlcv_all"

    @property
    def replaced_bars(self) -> str:
        return f"{self.bronze}.ohlcv_replaced"

    @property
    def archive_rejects(self) -> str:
        return f"{self.bronze}.archive_rejects"

    @property
    def log_rejects(self) -> str:
        return f"{self.bronze}.quote_log_rejects"

    @property
    def quote_rejects(self) -> str:
        return f"{self.bronze}.quote_rejects"

    @property
    def bar_rejects(self) -> str:
        return f"{self.bronze}.bar_rejects"

    @property
    def silver_bars(self) -> str:
        return f"{self.silver}.ohlcv"

    @property
    def features(self) -> str:
        return f"{self.gold}.features"

    @property
    def gold_table(self) -> str:
        return f"{self.gold}.feature_table"

    @property
    def signals_table(self) -> str:
        return f"{self.gold}.signal_board"

    @property
    def quote_board(self) -> str:
        return f"{self.gold}.quote_board"

    @property
    def intraday_table(self) -> str:
        return f"{self.gold}.intraday_bars"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def folder(self, table: str) -> str:
        """Where the versions of a table lie."""
        return self.path("tables", table.split(".", 1)[1])


def _create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                  partition: str | None = None) -> None:
    cols = schemas.ddl(schema)
    part = ""
    if partition:
        cols += f", `{partition}` string"
        part = f" PARTITIONED BY (`{partition}`)"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{part} LOCATION '{location}'"
    )


def new_loads_table(spark: SparkSession, layers: Layers) -> str:
    """An empty table for quote loads, with a partition for each."""
    name = uuid.uuid4().hex[:12]
    folder = note_written(layers.path("tables", "quotes", f"loads-{name}"))
    _create_table(spark, f"{layers.quotes}_loads_{name}", schemas.QUOTES, folder, LOAD_ID)
    return f"{layers.quotes}_loads_{name}"


def show_quotes(spark: SparkSession, layers: Layers, loads: str, days: str = "") -> None:
    """Let the quote log consist of these tables from now on."""
    columns = ", ".join(schemas.QUOTE_COLUMNS)
    every = " UNION ALL ".join(f"SELECT {columns} FROM {table}" for table in (loads, days) if table)
    spark.sql(f"CREATE OR REPLACE VIEW {layers.quotes} TBLPROPERTIES ('{LOADS}' = '{loads}', '{DAYS}' = '{days}') AS {every}")


def create_layers(spark: SparkSession, layers: Layers) -> Layers:
    """Create the namespaces and the typed raw and quarantine tables if they are missing."""
    for db in (layers.bronze, layers.silver, layers.gold):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{layers.path(db)}'")
    if not spark.catalog.tableExists(layers.quotes):
        show_quotes(spark, layers, new_loads_table(spark, layers))
    create(spark, layers.all_bars, layers.folder(layers.all_bars), schemas.ALL_BARS)
    for view, columns, replaced in ((layers.bars, schemas.BAR_COLUMNS, "NULL"),
                                    (layers.replaced_bars, schemas.ALL_BARS.fieldNames(), "NOT NULL")):
        spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS SELECT {', '.join(columns)} FROM {layers.all_bars} "
                  f"WHERE replaced_at IS {replaced}")
    _create_table(spark, layers.quote_rejects, QUOTE_REJECTS,
                  layers.path("bronze", "quote_rejects"), LOAD_ID)
    _create_table(spark, layers.bar_rejects, BAR_REJECTS,
                  layers.path("bronze", "bar_rejects"), LOAD_ID)
    _create_table(spark, layers.archive_rejects, ARCHIVE_REJECTS,
                  layers.path("bronze", "archive_rejects"), LOAD_ID)
    _create_table(spark, layers.log_rejects, LOG_REJECTS, layers.path("bronze", "quote_log_rejects"), LOAD_ID)
    return layers


def publish_views(spark: SparkSession, layers: Layers) -> DataFrame:
    """Create or replace silver.ohlcv and gold.features over the raw bar table; return gold."""
    spark.sql(f"CREATE OR REPLACE VIEW {layers.silver_bars} AS {silver_view_sql(layers.bars)}")
    spark.sql(f"CREATE OR REPLACE VIEW {layers.features} AS {gold_view_sql(layers.silver_bars)}")
    return spark.table(layers.features)


def quote_log(spark: SparkSession, layers: Layers) -> DataFrame:
    """The raw quote log without its load partition column."""
    return spark.table(layers.quotes).select(*schemas.QUOTE_COLUMNS)


def bar_table(spark: SparkSession, layers: Layers, parts: Column | None = None) -> DataFrame:
    """The raw bar table, in its column order; ``parts`` prunes the scan to some partitions."""
    return read_parts(spark, layers.all_bars, parts).where("replaced_at IS NULL").select(*schemas.BAR_COLUMNS)


# Stored tables of the gold layer ----------------------------------------------------------------


def write_buckets(
    spark: SparkSession,
    layers: Layers,
    table: str,
    df: DataFrame,
    schema: StructType,
    replaced: Parts | None = None,
    buckets: int | None = None,
) -> None:
    """Make ``df`` the content of the partitions ``replaced`` (of the whole table if None), in one step."""
    replace(spark, table, layers.folder(table), df, schema, replaced, buckets)


def read_bucketed(spark: SparkSession, table: str, schema: StructType, only: Parts | None = None) -> DataFrame:
    """Rows of a stored table; ``only`` prunes the scan to those partitions."""
    return read_parts(spark, table, None if only is None else only.column()).select(*schema.fieldNames())


def write_gold_table(spark: SparkSession, layers: Layers, gold: DataFrame) -> DataFrame:
    """Replace the stored gold table with ``gold`` in one step."""
    write_buckets(spark, layers, layers.gold_table, gold, schemas.GOLD)
    return gold_table(spark, layers)


def gold_table(spark: SparkSession, layers: Layers) -> DataFrame:
    """The stored gold table, 13 gold columns."""
    return read_bucketed(spark, layers.gold_table, schemas.GOLD)


def quote_board(spark: SparkSession, layers: Layers) -> DataFrame:
    """The stored latest-quote board."""
    return read_bucketed(spark, layers.quote_board, schemas.QUOTE_BOARD)


def signals_table(spark: SparkSession, layers: Layers) -> DataFrame:
    """The stored signal board."""
    return read_bucketed(spark, layers.signals_table, schemas.SIGNALS)
