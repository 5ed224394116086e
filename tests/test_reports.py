"""Reports without expected SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from brute import check
from marketlayers.plans import queries as q


def test_return_quantiles_rank_error(spark, sf001):
    gold = q.gold_over_stored(spark, sf001)
    values = defaultdict(list)
    for r in gold.select("ticker", "ret_1d").collect():
        if r.ret_1d is not None:
            values[r.ticker].append(r.ret_1d)
    rows = q.return_quantiles_approx(spark, sf001).collect()
    assert {r.ticker for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.ticker])
        n = len(xs)
        assert r.n == n
        picks = [r.p01, r.p05, r.p50, r.p95, r.p99]
        assert picks == sorted(picks)
        for qv, v in zip([0.01, 0.05, 0.50, 0.95, 0.99], picks):
            assert v in xs
            assert sum(x <= v for x in xs) >= (qv - 0.01) * n
            assert sum(x < v for x in xs) <= (qv + 0.01) * n


def test_ticker_variants_group_case_and_space(spark, sf001):
    rows = q.ticker_variants(spark, sf001).collect()
    by = defaultdict(set)
    for r in rows:
        by[r.canonical].add(r.variant)
        assert r.variant.strip().upper() == r.canonical
    assert all(len(v) >= 2 for v in by.values())


def test_silver_splits_the_raw_table(spark, sf001):
    stored = q._stored(spark, sf001).count()
    assert q.silver_clean(spark, sf001).count() + q.silver_rejects_report(spark, sf001).count() \
        == stored


def test_bar_load_report_adds_up(spark, sf001):
    for r in q.bar_load_report(spark, sf001).collect():
        assert r.requested == r.invalid + r.repeats + r.stored + r.inserted
    inserted = sum(r.inserted for r in q.bar_load_report(spark, sf001).collect())
    assert inserted == q._new_bars(spark, sf001).count()


def test_trading_gaps_against_a_calendar_walk(spark, sf001):
    import datetime as dt

    present = defaultdict(set)
    for r in q._stored(spark, sf001).select("ticker", "dt").collect():
        present[r.ticker].add(r.dt)
    want = set()
    for ticker, days in present.items():
        d, last, run = min(days), max(days), []
        while d <= last:
            trading = d.weekday() < 5 and d.strftime("%m-%d") not in ("01-01", "07-04", "12-25")
            if trading and d not in days:
                run.append(d)
            elif trading and run:
                want.add((ticker, run[0], run[-1], len(run)))
                run = []
            d += dt.timedelta(days=1)
    got = {(r.ticker, r.gap_start, r.gap_end, r.missing_days)
           for r in q.trading_gaps(spark, sf001).collect()}
    assert got == want and want


def test_intraday_bars_against_brute_force(spark, sf0001):
    import datetime as dt

    buckets = defaultdict(list)
    for r in q._payloads(spark, sf0001).collect():
        failed, price, volume = check(r.ticker, r.payload)
        if failed or price <= 0:
            continue
        t = r.captured_at
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        buckets[(r.ticker, start)].append(((t, r.msg_id), price, volume))
    want = {}
    for (ticker, start), qs in buckets.items():
        qs.sort()
        prices = [p for _, p, _ in qs]
        want[(ticker, start)] = (start + dt.timedelta(minutes=5), qs[0][1], max(prices),
                                 min(prices), qs[-1][1], qs[-1][2], len(qs))
    got = {(r.ticker, r.window_start): (r.window_end, r.open, r.high, r.low, r.close, r.volume,
                                        r.quotes)
           for r in q.intraday_quote_bars(spark, sf0001).collect()}
    assert got == want
