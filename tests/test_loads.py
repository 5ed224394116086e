"""Bar and quote loads: first write wins, reruns are harmless, quarantine holds the rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlayers import schemas
from marketlayers.functions.bars import coerced_volume
from marketlayers.operators.bars import bars_to_insert, coerce_bars, select_requested
from marketlayers.plans import queries as q
from marketlayers.plans.catalog import Layers, bar_table, create_layers, quote_log
from marketlayers.plans.loads import load_bars, load_quotes, seed_bar_table
from marketlayers.session import new_prefix

D = dt.datetime(2024, 10, 1)


def _layers(spark, scratch):
    return create_layers(spark, Layers(root=scratch, prefix=new_prefix("t")))


def vendor(spark, rows):
    return spark.createDataFrame(rows, schemas.VENDOR_BARS)


def test_lowest_seq_wins_and_stored_keys_are_kept(spark, scratch):
    layers = _layers(spark, scratch)
    stored = spark.createDataFrame(
        [("A", Decimal("0"), Decimal("1"), Decimal("1"), Decimal("0"), 5, D.date(), None)],
        schemas.BARS,
    )
    seed_bar_table(spark, layers, stored)
    rows = [
        (2, "A", D + dt.timedelta(days=1), 1.0, 2.0, 0.5, 1.5, 10.9),
        (1, "A", D + dt.timedelta(days=1), 1.1, 2.1, 0.6, 1.6, 11.0),
        (3, "A", D, 1.0, 1.0, 1.0, 1.00005, 10.0),  # corrects a stored bad bar: ignored
        (4, "A", D + dt.timedelta(days=2), float("nan"), 1.0, 1.0, 1.0, 1.0),
        (5, "A", D + dt.timedelta(days=3, hours=4), 1.00005, 1.0, 1.0, 1.0, -3.7),
    ]
    res = load_bars(spark, layers, vendor(spark, rows))
    got = {r.dt: r for r in bar_table(spark, layers).collect()}
    assert got[D.date()].close == Decimal("0.0000")
    assert got[(D + dt.timedelta(days=1)).date()].close == Decimal("1.6000")
    late = got[(D + dt.timedelta(days=3)).date()]
    assert (late.open, late.volume) == (Decimal("1.0001"), -3)
    assert (D + dt.timedelta(days=2)).date() not in got
    assert [list(r.failed) for r in res.rejected.collect()] == [["price_missing"]]
    assert res.inserted.select("loaded_at").distinct().count() == 1
    # Rerunning the same load inserts nothing.
    load_bars(spark, layers, vendor(spark, rows))
    assert bar_table(spark, layers).count() == 3


def test_request_range_is_half_open(spark):
    rows = [(1, "A", dt.datetime(2024, 8, 1), 1.0, 1.0, 1.0, 1.0, 1.0),
            (2, "A", dt.datetime(2024, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0),
            (3, "a", dt.datetime(2024, 9, 1), 1.0, 1.0, 1.0, 1.0, 1.0)]
    req = spark.createDataFrame(
        [(1, "A", dt.date(2024, 8, 1), dt.date(2024, 12, 31), D),
         (2, "A", dt.date(2024, 8, 1), dt.date(2024, 12, 31), D)],
        schemas.FETCH_REQUESTS,
    )
    got = [r.seq for r in select_requested(vendor(spark, rows), req).collect()]
    assert got == [1]


def test_bar_ingest_equals_pure_computation(spark, sf001):
    table = q.bar_ingest(spark, sf001)
    stored = q._stored(spark, sf001)
    new = bars_to_insert(coerce_bars(select_requested(q._vendor(spark, sf001),
                                                       q._requests(spark, sf001))), stored)
    assert table.count() == stored.count() + new.count()
    assert table.select(*schemas.BAR_COLUMNS[:-1]).exceptAll(
        stored.select(*schemas.BAR_COLUMNS[:-1]).unionByName(new.select(*schemas.BAR_COLUMNS[:-1]))
    ).count() == 0
    assert table.groupBy("ticker", "dt").count().where("count > 1").count() == 0


def test_quote_load_twice_appends_twice(spark, sf0001, scratch):
    layers = _layers(spark, scratch)
    payloads = q._payloads(spark, sf0001)
    first = load_quotes(spark, layers, payloads)
    n = quote_log(spark, layers).count()
    load_quotes(spark, layers, payloads)
    assert quote_log(spark, layers).count() == 2 * n
    # A retried load with the same id replaces its own rows.
    load_quotes(spark, layers, payloads, load_id=first.load_id)
    assert quote_log(spark, layers).count() == 2 * n
    rejects = spark.table(layers.quote_rejects)
    assert rejects.count() == 2 * first.rejected.count()


def test_full_run_twice_keeps_bars_and_doubles_new_quotes(spark, sf0001):
    from marketlayers.plans.run import run_all

    layers = q._seeded(spark, sf0001, "full_run_twice", quotes=True)
    args = (q._payloads(spark, sf0001), q._vendor(spark, sf0001), q._requests(spark, sf0001))
    first = sorted(run_all(spark, layers, *args).collect())
    quotes_once = quote_log(spark, layers).count()
    second = sorted(run_all(spark, layers, *args).collect())
    assert first == second
    seed = q._quote_log(spark, sf0001).count()
    assert quote_log(spark, layers).count() - seed == 2 * (quotes_once - seed)


def test_read_bars_filters_tickers_and_half_open_dates(spark, sf001):
    from marketlayers.sources.landed import read_bars

    path = f"{sf001}/vendor_bars.parquet"
    one = q._vendor(spark, sf001).select("ticker").first().ticker
    got = read_bars(spark, path, [one], "2024-09-01", "2024-10-01")
    rows = got.collect()
    assert rows and all(r.ticker == one for r in rows)
    assert all(dt.date(2024, 9, 1) <= r.Date.date() < dt.date(2024, 10, 1) for r in rows)
    want = q._vendor(spark, sf001).where(
        (F.col("ticker") == one) & (F.to_date("Date") >= dt.date(2024, 9, 1))
        & (F.to_date("Date") < dt.date(2024, 10, 1)))
    assert got.count() == want.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ticker" in plan.split("PushedFilters")[1][:300]


def test_quarantine_keeps_the_raw_reply(spark, sf0001, scratch):
    from brute import check

    layers = _layers(spark, scratch)
    payloads = q._payloads(spark, sf0001)
    load_quotes(spark, layers, payloads)
    want = sorted(
        (r.msg_id, r.payload, tuple(check(r.ticker, r.payload)[0]))
        for r in payloads.collect() if check(r.ticker, r.payload)[0]
    )
    got = sorted(
        (r.msg_id, r.payload, tuple(r.failed))
        for r in spark.table(layers.quote_rejects).collect()
    )
    assert got == want and want


def test_load_stamp_keeps_the_wall_clock_in_any_session_time_zone(spark, sf0001):
    from marketlayers.operators.quotes import with_load_stamp

    at = dt.datetime(2024, 12, 31, 23, 59, 58, 123456)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = with_load_stamp(q._quote_log(spark, sf0001).limit(1), at).first().loaded_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == at


def test_a_volume_of_two_to_the_63_is_too_large(spark):
    values = spark.createDataFrame([(2.0**63,), (2.0**62,), (-2.0**63,)], "v double")
    assert [r[0] for r in values.select(coerced_volume(F.col("v"))).collect()] == [None, 2**62, -2**63]
