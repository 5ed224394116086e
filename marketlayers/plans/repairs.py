"""Jobs that change what is stored: take over old bars, repair bars, undo loads.

Each writes its results aside and shows them at the end (see ``versions``), so a job that fails has
changed nothing, and each can be run again without harm.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers import schemas
from marketlayers.operators.bars import KEY, VALUE_COLUMNS, absent_keys, coerce_bars, select_requested, valid_bars
from marketlayers.operators.cleaning import clean_bars, is_clean
from marketlayers.operators.history import archive_failures, archive_winners
from marketlayers.operators.quotes import with_load_stamp
from marketlayers.plans.catalog import Layers, bar_table, quote_log
from marketlayers.plans.loads import new_load_id, replace_partition, staging
from marketlayers.plans.quote_log import prepare_log
from marketlayers.plans.refresh import gold_from, refresh_starts
from marketlayers.plans.versions import Parts, prepare, read_parts, replace, table_buckets, touched
from marketlayers.session import materialize


def _current(bars: DataFrame) -> DataFrame:
    return bars.withColumn("replaced_at", F.lit(None).cast("timestamp_ntz"))


def _staged(layers: Layers, rows: DataFrame, kind: str) -> DataFrame:
    path = staging(layers, kind, new_load_id())
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _touched(spark: SparkSession, layers: Layers, rows: DataFrame) -> Parts:
    return touched(rows, table_buckets(spark, layers.all_bars))


def _replace_bars(spark: SparkSession, layers: Layers, rows: DataFrame, parts: Parts) -> None:
    replace(spark, layers.all_bars, layers.folder(layers.all_bars), rows, schemas.ALL_BARS, parts)


def import_history(spark: SparkSession, layers: Layers, archive: DataFrame, load_id: str | None = None) -> DataFrame:
    """Take the bars of an older installation into the raw bar table. Returns the bars that were new.

    Rows with a null field or an over-long ticker go to quarantine with the rules they fail. Of the
    others, the lowest ``row_id`` of each key comes in, with its own load time, unless the key is
    stored. Prices stay as they were traded.
    """
    checked = archive.select(*schemas.ARCHIVE_BARS.fieldNames(), archive_failures().alias("failed"))
    replace_partition(checked.where(F.size("failed") > 0), layers.archive_rejects, load_id or new_load_id())
    winners = archive_winners(archive)
    stored = bar_table(spark, layers, _touched(spark, layers, checked.where(F.size("failed") == 0)).column())
    new = _staged(layers, absent_keys(winners, stored), "imports")
    parts = _touched(spark, layers, new)
    if parts:
        before = read_parts(spark, layers.all_bars, parts.column())
        _replace_bars(spark, layers, before.unionByName(_current(new)), parts)
    return new


def repair_bars(spark: SparkSession, layers: Layers, vendor: DataFrame, requests: DataFrame | None = None,
                at: _dt.datetime | None = None) -> DataFrame:
    """Fill missing bars and replace restated ones from what a vendor delivers now.

    Of the requested, valid and clean vendor bars, the newest of each key (the highest ``seq``) counts.
    A stored bar with other values is replaced; it stays in ``ohlcv_replaced`` with the time of the
    repair. Returns the bars that came in, each with whether it replaced one (``stored``).
    """
    at = at or _dt.datetime.now()
    selected = vendor if requests is None else select_requested(vendor, requests)
    clean = valid_bars(coerce_bars(selected)).where(is_clean())
    newest = clean.groupBy(*KEY).agg(F.max(F.struct("seq", *VALUE_COLUMNS)).alias("new")).select(*KEY, "new.*").drop("seq")
    stored = bar_table(spark, layers, _touched(spark, layers, clean).column())
    old = stored.select(*KEY, F.struct(*VALUE_COLUMNS).alias("old"))
    changed = newest.join(old, KEY, "left").where(~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("old")))
    changes = _staged(layers, changed.select(*KEY, *VALUE_COLUMNS, F.col("old").isNotNull().alias("stored")), "repairs")
    parts = _touched(spark, layers, changes)
    if parts:
        gone = changes.where("stored").select(*KEY, F.lit(True).alias("gone"))
        stamp = with_load_stamp(changes, at)
        before = read_parts(spark, layers.all_bars, parts.column()).join(gone, KEY, "left")
        now = with_load_stamp(before.withColumnRenamed("loaded_at", "first_loaded"), at).withColumn(
            "replaced_at", F.coalesce("replaced_at", F.when(F.col("gone"), F.col("loaded_at"))))
        kept = now.drop("loaded_at", "gone").withColumnRenamed("first_loaded", "loaded_at")
        _replace_bars(spark, layers, kept.unionByName(_current(stamp.drop("stored"))), parts)
    return changes


def undo_loads(spark: SparkSession, layers: Layers, start: _dt.datetime, end: _dt.datetime) -> None:
    """Take out all bars and quotes with ``start <= loaded_at < end`` and bring stored gold up to date.

    Rows without a load time stay. All three tables are written before the first is shown, and a run
    that is stopped between showing two of them is completed by another.
    """
    def text(x: _dt.datetime) -> Column:  # from text, so that no session time zone shifts it
        return F.lit(x.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")

    undone = F.coalesce((F.col("loaded_at") >= text(start)) & (F.col("loaded_at") < text(end)), F.lit(False))
    bars, quotes, show = bar_table(spark, layers), quote_log(spark, layers), []
    parts = _touched(spark, layers, bars.where(undone))
    if parts:
        left = read_parts(spark, layers.all_bars, parts.column()).where(~undone | F.col("replaced_at").isNotNull())
        show.append(prepare(spark, layers.all_bars, layers.folder(layers.all_bars), left, schemas.ALL_BARS, parts))
        starts = materialize(refresh_starts(clean_bars(bars.where(undone))))
        remaining = clean_bars(bar_table(spark, layers, parts.buckets()).where(~undone))
        if not starts.isEmpty():
            # Gold is shown before the bars: until these change, another run finds all that is to be undone.
            show.insert(0, gold_from(spark, layers, starts, remaining))
    if not quotes.where(undone).isEmpty():
        show.append(prepare_log(spark, layers, quotes.where(~undone)))
    for switch in show:
        switch()
