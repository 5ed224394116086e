"""Drift, peers and forecasts on small bars that the tests build, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlayers.operators import drift, joins, peers
from marketlayers.operators.drift import counted_values, feature_drift
from marketlayers.operators.forecast import AHEAD, volatility_forecast
from marketlayers.operators.history import FEATURES, backfill_requests
from marketlayers.operators.peers import closest_peers
from marketlayers.plans import queries as q

RETURNS = "ticker string, dt date, ret_1d double"


def _distance(month: list[float], earlier: list[float]) -> float | None:
    if not month or not earlier:
        return None
    return max(abs(sum(v <= x for v in month) / len(month) - sum(v <= x for v in earlier) / len(earlier)) for x in month + earlier)


def test_drift_over_many_ranges_of_values(spark, monkeypatch):
    monkeypatch.setattr(drift, "STEP", 7)
    rng = np.random.default_rng(3)
    rows = []
    for k in range(600):
        values = [None if rng.random() < 0.1 else round(float(v), 2) for v in rng.standard_normal(len(FEATURES)) + k / 300]
        values[8] = None if k < 400 else values[8]  # starts late
        values[7] = None
        rows.append((f"T{k % 7}", dt.date(2024, 1, 1) + dt.timedelta(days=k // 4), *values))
    gold = spark.createDataFrame(rows, "ticker string, dt date, " + ", ".join(f"{c} double" for c in FEATURES))
    got = {(r.feature, r.month): tuple(r)[2:] for r in feature_drift(gold).collect()}
    months = sorted({r[1].replace(day=1) for r in rows})
    assert len(got) == len(months) * len(FEATURES)
    for k, feature in enumerate(FEATURES):
        for month in months:
            now = [r[2 + k] for r in rows if r[1].replace(day=1) == month]
            before = [r[2 + k] for r in rows if r[1] < month and r[2 + k] is not None]
            known = [v for v in now if v is not None]
            n, nulls, ref_n, distance = got[feature, month]
            assert (n, nulls, ref_n) == (len(known), len(now) - len(known), len(before))
            assert distance == pytest.approx(_distance(known, before))
    assert feature_drift(gold.limit(0)).count() == 0


def test_ranges_of_values_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    gold = spark.range(2000).select(F.lit("T").alias("ticker"), F.expr("date_add(date '2024-01-01', int(id % 60))").alias("dt"),
                                    *((F.col("id") * k / 7).alias(c) for k, c in enumerate(FEATURES, 1)))
    sizes = [r["count"] for r in counted_values(gold).groupBy("part").count().collect()]
    assert sum(sizes) == 2000 * len(FEATURES) and max(sizes) < 500


def test_requests_are_found_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=k) for k in range(40)]
    stored = [(f"T{t}", d) for t in range(100) for d in days if d.weekday() < 5 and d.day not in (6, 7, 12)]
    again = [("T1", dt.date(2024, 3, 8)), ("T1", dt.date(2024, 3, 8)), ("T2", dt.date(2024, 3, 1))]
    keys = "ticker string, dt date"
    found = backfill_requests(spark.createDataFrame(stored, keys), spark.createDataFrame(again, keys))
    assert f"hashpartitioning(ticker, {len(stored) // 100 + 1})" in re.sub(r"#\d+", "", found._jdf.queryExecution().executedPlan().toString())
    got = {(r.ticker, r.start_date.day, r.end_date.day, r.missing, r.restated) for r in found.where("ticker < 'T3'").collect()
           if r.ticker in ("T1", "T2")}
    assert got == {("T1", 6, 9, 2, 1), ("T1", 12, 13, 1, 0), ("T2", 1, 2, 0, 1), ("T2", 6, 8, 2, 0), ("T2", 12, 13, 1, 0)}


def test_peers_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 5)
    rng = np.random.default_rng(4)
    market, series = rng.standard_normal(60), {}
    for k in range(23):
        move = 0.01 * (market * rng.standard_normal() + rng.standard_normal(60))
        days = [d for d in range(60) if rng.random() < 0.8]
        series[f"t{k}é"] = {d: float(move[d]) for d in days}
    series["copy"] = dict(series["t3é"])
    series["flat"] = dict.fromkeys(range(60), 0.0)
    series["late"] = {d: 0.01 * d for d in range(50, 60)}
    series["still"] = {d: 0.25 if d < 50 else 0.01 * d for d in range(60)}  # does not move while "early" trades
    series["early"] = {d: float(market[d]) for d in range(48)}
    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=d), v) for t, s in series.items() for d, v in s.items()]
    want = {}
    for a, x in series.items():
        found = []
        for b, y in series.items():
            days = sorted(x.keys() & y.keys())
            if a != b and len(days) >= 30 and len({x[d] for d in days}) > 1 and len({y[d] for d in days}) > 1:
                r = np.corrcoef([x[d] for d in days], [y[d] for d in days])[0, 1]
                found.append((-round(float(r), 9), b, len(days)))
        want |= {(a, k + 1): f for k, f in enumerate(sorted(found)[:4])}
    gold = spark.createDataFrame([*rows, ("flat", dt.date(2025, 1, 1), None)], RETURNS)
    got = {(r.ticker, r.position): (-round(r.correlation, 9), r.peer, r.common) for r in closest_peers(gold, 4, 30).collect()}
    assert got == want and ("early", 1) in got and ("flat", 1) not in got
    assert closest_peers(gold.limit(0)).count() == 0


def test_forecasts_know_only_the_past(spark, data_root):
    gold = q._gold(spark, f"{data_root}/sf0.01")
    rows = {(r.ticker, r.dt): r for r in volatility_forecast(gold).collect()}
    series = {}
    for r in gold.orderBy("ticker", "dt").select("ticker", "dt", "vol_20d").collect():
        series.setdefault(r.ticker, []).append(r)
    ends = [b.dt.year for s in series.values() for a, b in zip(s, s[AHEAD:]) if a.vol_20d is not None]
    want = {(a.ticker, a.dt): b and b.vol_20d for s in series.values() for a, b in zip(s, [*s[AHEAD:], *[None] * AHEAD])
            if a.vol_20d is not None and a.dt.year > min(ends)}
    assert {k: r.outcome for k, r in rows.items()} == want
    assert all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows.values())
    known = [r for r in rows.values() if r.outcome is not None]
    assert len(known) > 5000
    error = sum(abs(r.forecast - float(r.outcome)) for r in known)
    assert error <= 0.9 * sum(abs(float(r.vol_20d) - float(r.outcome)) for r in known)

    until = dt.date(2021, 6, 30)
    early = volatility_forecast(gold.where(F.col("dt") <= until)).collect()
    assert len(early) == sum(day <= until for _, day in rows)
    assert all(r.forecast == pytest.approx(rows[r.ticker, r.dt].forecast, rel=1e-9) for r in early)
    assert volatility_forecast(gold.limit(0)).count() == 0
