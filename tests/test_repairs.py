"""Imports, repairs, undone loads and the rebuilt quote log: whole results, and what a failure leaves."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import diff, duck, rows_of_duck, rows_of_spark
from marketlayers import schemas
from marketlayers.operators.cleaning import clean_bars
from marketlayers.operators.features import build_features
from marketlayers.operators.quotes import latest_quotes
from marketlayers.plans import queries as q
from marketlayers.plans import versions
from marketlayers.plans.catalog import LOADS, bar_table, gold_table, quote_log
from marketlayers.plans.expected import repaired_bars_sql
from marketlayers.plans.loads import append_quotes, first_loaded, load_bars, load_quotes, seed_bar_table
from marketlayers.plans.quote_log import rebuild_quote_log
from marketlayers.plans.repairs import import_history, repair_bars, undo_loads

AT = dt.datetime(2025, 1, 2, 3, 4, 5)


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def _bars(spark, *rows):
    """Made-up bars: ticker, day of January 2024, close, and optionally the load time."""
    return spark.createDataFrame(
        [(t, *[Decimal(c)] * 4, 100, dt.date(2024, 1, day), at[0] if at else None) for t, day, c, *at in rows], schemas.BARS)


def _vendor(spark, *rows):
    """Made-up deliveries: seq, ticker, day of January 2024, price."""
    return spark.createDataFrame([(s, t, dt.datetime(2024, 1, day), *[float(c)] * 4, 100.0) for s, t, day, c in rows], schemas.VENDOR_BARS)


@pytest.fixture()
def layers(spark):
    return q._layers(spark, "test_repairs")


@pytest.fixture()
def no_switch(monkeypatch):
    """Every job stops where it would show its result."""
    def stop(*_):
        raise RuntimeError("stopped")

    def arm():
        monkeypatch.setattr(versions, "_point", stop)
    yield arm


def test_import_is_all_or_nothing_and_idempotent(spark, layers, no_switch):
    seed_bar_table(spark, layers, _bars(spark, ("A", 2, "1"), ("B", 2, "0")))
    archive = spark.createDataFrame(
        [(k, t, *[c and Decimal(c)] * 4, 7, dt.date(2023, 1, day), None) for k, t, day, c in
         [(5, "C", 1, "9"), (3, "C", 1, "8"), (4, None, 1, "8"), (6, "C", 2, None), (7, "TOOLONGNAME", 1, "1"), (8, "C ", 1, "2")]]
        + [(9, "B", *[Decimal(4)] * 4, 7, dt.date(2024, 1, 2), AT)], schemas.ARCHIVE_BARS)
    import_history(spark, layers, archive)
    after = _rows(bar_table(spark, layers).select("ticker", "dt", "close"))
    assert after == sorted([("A", dt.date(2024, 1, 2), 1), ("B", dt.date(2024, 1, 2), 0), ("C", dt.date(2023, 1, 1), 8),
                            ("C ", dt.date(2023, 1, 1), 2)], key=str)
    rejected = {r.row_id: r.failed for r in spark.table(layers.archive_rejects).collect()}
    assert rejected == {4: ["ticker_missing"], 6: ["close_missing", "high_missing", "low_missing", "open_missing"], 7: ["ticker_too_long"]}
    version = versions.version_of(spark, layers.all_bars)
    assert import_history(spark, layers, archive).count() == 0
    assert versions.version_of(spark, layers.all_bars) == version
    no_switch()
    with pytest.raises(RuntimeError):
        import_history(spark, layers, archive.withColumn("ticker", F.lit("D")))
    assert _rows(bar_table(spark, layers).select("ticker", "dt", "close")) == after


def test_bars_are_dealt_out_before_they_are_sorted(spark, sf001):
    plan = first_loaded(q._stored(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]


def test_repair_keeps_what_it_replaces(spark, layers, no_switch):
    early = dt.datetime(2024, 1, 9)
    seed_bar_table(spark, layers, _bars(spark, ("A", 2, "10", early), ("A", 3, "11", early), ("A", 4, "12", early), ("B", 2, "5", early)))
    vendor = _vendor(spark, (1, "A", 2, 10), (2, "A", 3, 5), (3, "A", 3, 5.5), (4, "A", 5, 6), (5, "A", 4, 0), (6, "B", 3, "nan"))
    changes = repair_bars(spark, layers, vendor, at=AT)
    assert _rows(changes.select("dt", "close", "stored")) == [(dt.date(2024, 1, 3), Decimal("5.5"), True), (dt.date(2024, 1, 5), 6, False)]
    table = {(r.ticker, r.dt.day): (r.close, r.loaded_at) for r in bar_table(spark, layers).collect()}
    assert table == {("A", 2): (10, early), ("A", 3): (Decimal("5.5"), AT), ("A", 4): (12, early), ("A", 5): (6, AT), ("B", 2): (5, early)}
    old = spark.table(layers.replaced_bars).collect()
    assert [(r.dt.day, r.close, r.loaded_at, r.replaced_at) for r in old] == [(3, 11, early, AT)]
    assert repair_bars(spark, layers, vendor).count() == 0
    no_switch()
    with pytest.raises(RuntimeError):
        repair_bars(spark, layers, _vendor(spark, (9, "A", 2, 77)))
    assert {(r.ticker, r.dt.day): (r.close, r.loaded_at) for r in bar_table(spark, layers).collect()} == table
    assert spark.table(layers.replaced_bars).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_equals_its_sql(spark, data_root, folder):
    got = rows_of_spark(q.bar_repair(spark, f"{data_root}/{folder}").drop("loaded_at"))
    assert diff(got, rows_of_duck(duck(f"{data_root}/{folder}"), repaired_bars_sql())) == []


def test_old_versions_go_and_shared_partitions_stay(spark, layers):
    seed_bar_table(spark, layers, _bars(spark, *((f"T{k}", 2, "1") for k in range(20))))
    for price in (2, 3):
        repair_bars(spark, layers, _vendor(spark, (1, "T7", 2, price)))
    before, folder = _rows(bar_table(spark, layers)), layers.folder(layers.all_bars)
    assert versions.drop_old_versions(spark, layers.all_bars, folder) in ([], [f"{folder}/{x}" for x in os.listdir(folder)][:1])
    assert spark.sql(f"SHOW TABLES IN {layers.bronze} LIKE 'ohlcv_all_v*'").count() == 1
    assert _rows(bar_table(spark, layers)) == before and spark.table(layers.replaced_bars).count() == 2


def test_a_load_reads_only_the_partitions_of_its_keys(spark, layers):
    seed_bar_table(spark, layers, _bars(spark, *((f"T{k}", 2, "1") for k in range(40))))
    batch = _vendor(spark, (1, "T7", 3, 2))
    parts = versions.touched(batch.withColumnRenamed("Date", "dt"), versions.table_buckets(spark, layers.all_bars))
    stored = bar_table(spark, layers, parts.column())
    assert len(parts) == 1 and len(stored.inputFiles()) >= 1
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "bucket" in filters and "year" in filters
    assert 0 < stored.count() < 40
    load_bars(spark, layers, batch)
    assert bar_table(spark, layers).count() == 41


def test_undo_takes_loads_out_of_all_tables(spark, layers, sf001):
    seed_bar_table(spark, layers, q._stored(spark, sf001))
    q._stored_gold(spark, layers, bar_table(spark, layers))
    append_quotes(spark, layers, q._quote_log(spark, sf001).where("ticker IS NOT NULL"))
    before = [x.count() for x in (bar_table(spark, layers), quote_log(spark, layers), gold_table(spark, layers))]
    with pytest.MonkeyPatch.context() as broken:
        broken.setattr(versions, "_point", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            undo_loads(spark, layers, *q.UNDONE)
    assert [x.count() for x in (bar_table(spark, layers), quote_log(spark, layers), gold_table(spark, layers))] == before
    for _ in range(2):
        undo_loads(spark, layers, *q.UNDONE)
        kept = q._stored(spark, sf001).where("loaded_at IS NULL OR loaded_at < '2024-09-01' OR loaded_at >= '2024-10-01'")
        assert bar_table(spark, layers).count() == kept.count() < before[0]
        assert quote_log(spark, layers).where("loaded_at >= '2024-09-01' AND loaded_at < '2024-10-01'").count() == 0
        assert gold_table(spark, layers).exceptAll(build_features(clean_bars(kept))).count() == 0
        assert gold_table(spark, layers).count() == clean_bars(kept).count()


def test_rebuilt_log_has_days_instead_of_loads(spark, layers):
    day = dt.datetime(2024, 10, 1, 15)
    rows = [("A", Decimal(1), 5, day, "feed", AT), ("A", Decimal(1), 5, day, "feed", None), ("A", Decimal(1), 5, day, "Feed", None)]
    for k in range(12):
        append_quotes(spark, layers, spark.createDataFrame(rows, schemas.QUOTES), f"load-{k}")
    loads = versions.table_property(spark, layers.quotes, LOADS)
    assert spark.sql(f"SHOW PARTITIONS {loads}").count() == 12
    folder = spark.sql(f"DESCRIBE FORMATTED {loads}").where("col_name = 'Location'").first().data_type.removeprefix("file:")
    other = layers.path("tables", "quotes", "loads-of-another-process")
    os.makedirs(other)
    assert rebuild_quote_log(spark, layers) == []
    want = sorted([(*rows[0][:5], AT), rows[2]], key=str)
    assert _rows(quote_log(spark, layers)) == want
    assert not os.path.exists(folder) and os.path.exists(other)
    tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN {layers.bronze} LIKE 'quotes_*'").collect()]
    assert sorted(x.split("_")[1] for x in tables) == ["days", "loads"]
    append_quotes(spark, layers, spark.createDataFrame(rows[:1], schemas.QUOTES))
    assert quote_log(spark, layers).count() == 3
    rebuild_quote_log(spark, layers)
    assert _rows(quote_log(spark, layers)) == want


def test_appended_quotes_obey_the_table_rules(spark, layers):
    good = ("A", Decimal(1), 5, AT, "feed", None)
    for k, bad in enumerate((None, None, None, None, None)):
        row = [*good[:k], bad, *good[k + 1:]]
        with pytest.raises(PySparkException, match="missing"):
            append_quotes(spark, layers, spark.createDataFrame([good, tuple(row)], schemas.QUOTES))
    for row in (("TOOLONGNAME", *good[1:]), (*good[:4], "s" * 21, None)):
        with pytest.raises(PySparkException, match="too_long"):
            append_quotes(spark, layers, spark.createDataFrame([good, row], schemas.QUOTES))
    assert quote_log(spark, layers).count() == 0
    with pytest.raises(ValueError):
        load_quotes(spark, layers, spark.createDataFrame([], schemas.QUOTE_PAYLOADS), source="s" * 21)


def test_seeding_keeps_one_bar_for_each_key(spark, layers):
    seed_bar_table(spark, layers, _bars(spark, ("A", 2, "2", AT), ("A", 2, "1", dt.datetime(2024, 1, 3)), ("A", 3, "3", AT)))
    seed_bar_table(spark, layers, _bars(spark, ("A", 2, "9", AT)))
    assert _rows(bar_table(spark, layers).select("dt", "close")) == [(dt.date(2024, 1, 2), 1), (dt.date(2024, 1, 3), 3)]


def test_live_features_equal_those_of_the_whole_history(spark, sf001):
    bars = q._stored(spark, sf001).drop("loaded_at").unionByName(q._new_bars(spark, sf001).drop("seq"))
    last = {r.ticker: r.dt for r in bars.groupBy("ticker").agg(F.max("dt").alias("dt")).collect()}
    clean = {r.ticker for r in clean_bars(bars).select("ticker").distinct().collect()}
    live = [(r.ticker, r.ts.date(), *[r.price] * 4, r.volume) for r in latest_quotes(q._payloads(spark, sf001)).collect()
            if r.volume >= 0 and r.ticker in clean and last[r.ticker] < r.ts.date()]
    today = spark.createDataFrame(live, schemas.SILVER)
    want = build_features(clean_bars(bars).unionByName(today)).join(today.select("ticker", "dt"), ["ticker", "dt"], "left_semi")
    got = q.live_features(spark, sf001)
    assert got.columns == [*schemas.GOLD_COLUMNS, "ts"]
    assert len(live) > 3 and diff(rows_of_spark(got.drop("ts")), rows_of_spark(want)) == []
