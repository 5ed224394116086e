"""Load jobs: landed quotes into the quote log, landed bars into the raw bar table.

Each load parses and checks its input once and writes the result to a staging folder; the
quarantine table and the target table are then filled from that copy, so the input is never
parsed twice and the lineage of the append is a plain scan. One load time is stamped on all new
rows of a load.

Quote loads write a partition of their own (``load_id``) by a static-partition overwrite: a
retried load replaces what an earlier attempt wrote instead of appending it twice. Bar loads
insert only keys not yet stored, so rerunning a load inserts nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlayers import schemas
from marketlayers.operators.bars import (
    KEY,
    RAW_FIELDS,
    VALUE_COLUMNS,
    bar_rows,
    bars_to_insert,
    coerce_bars,
    select_requested,
    valid_bars,
)
from marketlayers.functions.bars import bar_rule_names
from marketlayers.functions.payload import quote_rule_names
from marketlayers.operators.joins import by_key
from marketlayers.operators.quotes import QUOTE_SOURCE, log_failures, normalize_quotes, quote_rows
from marketlayers.plans.catalog import LOAD_ID, LOADS, Layers, bar_table
from marketlayers.plans.versions import append, note_written, table_buckets, table_property, touched
from marketlayers.sources.frames import flatten_frames


@dataclass(frozen=True)
class LoadResult:
    """What one load did: its id and stamp, and the rows it wrote to the target and quarantine.

    ``violations`` counts the input rows that fail each rule, ``rows`` all of them. Both are counted
    while the input is parsed, at no further scan.
    """

    load_id: str
    loaded_at: _dt.datetime
    inserted: DataFrame
    rejected: DataFrame
    rows: int
    violations: dict[str, int]


def _stage(checked: DataFrame, path: str, rules: list[str]) -> tuple[DataFrame, int, dict[str, int]]:
    """Write parsed rows with their ``failed`` rules; also returns how many there are and fail each rule."""
    seen = Observation()
    counts = [F.count_if(F.array_contains("failed", rule)).alias(rule) for rule in rules]
    checked.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.mode("errorifexists").parquet(path)
    found = dict(seen.get)
    return checked.sparkSession.read.parquet(path), found.pop("rows"), {k: n for k, n in found.items() if n}


def new_load_id() -> str:
    """A new load id: its start time and a random suffix."""
    return f"{_dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def staging(layers: Layers, kind: str, load_id: str) -> str:
    """A new staging folder for one attempt at a load; attempts never share one."""
    return note_written(layers.path("staging", kind, f"{load_id}-{uuid.uuid4().hex[:8]}"))


def replace_partition(df: DataFrame, table: str, load_id: str) -> None:
    """Write ``df`` (table columns in order, without ``load_id``) as partition ``load_id``.

    A static-partition INSERT OVERWRITE replaces that one partition and nothing else, so a retried
    load or micro-batch leaves exactly one copy of its rows.
    """
    view = f"_load_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        df.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_ID} = '{load_id}') "
            f"SELECT * FROM {view}"
        )
    finally:
        df.sparkSession.catalog.dropTempView(view)


def load_quotes(
    spark: SparkSession,
    layers: Layers,
    payloads: DataFrame,
    at: _dt.datetime | None = None,
    load_id: str | None = None,
    source: str = QUOTE_SOURCE,
) -> LoadResult:
    """Parse, check and append landed quote replies to the quote log.

    Valid replies become quote rows (repeats kept); invalid ones go to the quarantine table with
    the rules they fail. Earlier rows of the log are kept.
    """
    if not source or len(source) > schemas.SOURCE_MAX_LEN:
        raise ValueError(f"a source has 1 to {schemas.SOURCE_MAX_LEN} characters: {source!r}")
    load_id = load_id or new_load_id()
    at = at or _dt.datetime.now()
    staged_path = staging(layers, "quotes", load_id)
    normalized = normalize_quotes(payloads, source)
    # The raw text is kept for the quarantine only, so valid rows are staged without it.
    normalized = normalized.withColumn(
        "payload", F.when(F.size("failed") > 0, F.col("payload"))
    )
    staged, total, violations = _stage(normalized, staged_path, quote_rule_names())

    rejected = staged.where(F.size("failed") > 0).select(
        *schemas.QUOTE_PAYLOADS.fieldNames(), "failed"
    )
    replace_partition(rejected, layers.quote_rejects, load_id)
    rows = quote_rows(staged, at)
    replace_partition(rows, table_property(spark, layers.quotes, LOADS), load_id)
    return LoadResult(load_id, at, rows, rejected, total, violations)


def _append_bars(spark: SparkSession, layers: Layers, bars: DataFrame) -> None:
    current = bars.withColumn("replaced_at", F.lit(None).cast("timestamp_ntz"))
    append(spark, layers.all_bars, current, schemas.ALL_BARS)


def _load_coerced_bars(
    spark: SparkSession,
    layers: Layers,
    coerced: DataFrame,
    order: str,
    at: _dt.datetime | None,
    load_id: str | None,
) -> LoadResult:
    load_id = load_id or new_load_id()
    at = at or _dt.datetime.now()
    staged_path = staging(layers, "bars", load_id)
    bad = F.size("failed") > 0
    raw = [f"raw_{c}" for c in RAW_FIELDS]
    coerced = coerced.select(
        *[F.when(bad, F.col(c)).alias(c) if c in raw else F.col(c) for c in coerced.columns]
    )
    staged, total, violations = _stage(coerced, staged_path, bar_rule_names())

    rejected = staged.where(F.size("failed") > 0).select(
        F.col(order).alias("arrival"), "ticker",
        *[F.col(f"raw_{c}").alias(c) for c in RAW_FIELDS], "failed",
    )
    replace_partition(rejected, layers.bar_rejects, load_id)

    new_path = staging(layers, "new_bars", load_id)
    # Only the partitions that the batch falls into can hold its keys.
    parts = touched(valid_bars(staged), table_buckets(spark, layers.all_bars))
    stored = bar_table(spark, layers, parts.column())
    new_rows = bar_rows(bars_to_insert(staged, stored, order), at)
    new_rows.write.mode("errorifexists").parquet(new_path)
    new = spark.read.parquet(new_path)
    _append_bars(spark, layers, new)
    return LoadResult(load_id, at, new, rejected, total, violations)


def load_bars(
    spark: SparkSession,
    layers: Layers,
    vendor: DataFrame,
    requests: DataFrame | None = None,
    at: _dt.datetime | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load requested vendor bars into the raw bar table, one row per key.

    Only rows some request asks for are taken (all rows when ``requests`` is None). Invalid rows
    are quarantined; among valid ones the lowest ``seq`` per (ticker, dt) wins, and keys already
    stored are skipped, even when the stored bar is bad.
    """
    selected = vendor if requests is None else select_requested(vendor, requests)
    return _load_coerced_bars(
        spark, layers, coerce_bars(selected, "seq", keep_raw=True), "seq", at, load_id
    )


def frame_bars(wide: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Flat, coerced and checked bars of wide downloads, ordered by ``frame_id``."""
    return coerce_bars(flatten_frames(wide, tickers), "frame_id", keep_raw=True)


def load_frames(
    spark: SparkSession,
    layers: Layers,
    wide: DataFrame,
    tickers: list[str] | None = None,
    at: _dt.datetime | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Load wide multi-ticker downloads: one bar per ticker and date, the lowest frame wins."""
    return _load_coerced_bars(spark, layers, frame_bars(wide, tickers), "frame_id", at, load_id)


def append_quotes(
    spark: SparkSession, layers: Layers, quotes: DataFrame, load_id: str | None = None
) -> str:
    """Append quote rows (quote-log layout) as one load; repeats are kept. Returns the load id.

    A row that breaks a table rule (a missing field, an over-long ticker or source) stops the load, and
    nothing is appended.
    """
    load_id = load_id or new_load_id()
    failed = log_failures()
    broken = F.raise_error(F.concat(F.lit("a quote breaks these rules: "), F.array_join(failed, ", ")))
    rows = quotes.withColumn("ticker", F.when(F.size(failed) == 0, F.col("ticker")).otherwise(broken.cast("string")))
    replace_partition(rows.select(*schemas.QUOTE_COLUMNS), table_property(spark, layers.quotes, LOADS), load_id)
    return load_id


def seed_quote_log(spark: SparkSession, layers: Layers, quotes: DataFrame) -> None:
    """Put existing quote-log rows into the quote log, as its seed partition (idempotent)."""
    replace_partition(quotes.select(*schemas.QUOTE_COLUMNS), table_property(spark, layers.quotes, LOADS), "seed")


def first_loaded(bars: DataFrame) -> DataFrame:
    """Of bars with one key, the first loaded."""
    dealt = by_key(bars, bars.count(), *KEY)
    return dealt.groupBy(*KEY).agg(F.min(F.struct("loaded_at", *VALUE_COLUMNS)).alias("first")).select(*KEY, "first.*")


def seed_bar_table(spark: SparkSession, layers: Layers, bars: DataFrame) -> None:
    """Put existing raw bars into the bar table, skipping keys it already holds (idempotent).

    Of bars with one key, the first loaded stays, as the table has each key once.
    """
    _append_bars(spark, layers, first_loaded(bars).join(bar_table(spark, layers).select(*KEY), KEY, "left_anti"))
