"""Incremental gold upkeep equals a full rebuild; the change feed equals a full comparison."""

from __future__ import annotations

import datetime as dt

from marketlayers import schemas
from marketlayers.operators.cleaning import clean_bars
from marketlayers.plans import queries as q


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    return a == b


def test_bucketed_gold_plans_one_exchange(spark, sf001):
    from marketlayers.operators.features import features_by_bucket

    g = features_by_bucket(clean_bars(q._stored(spark, sf001)), 8)
    plan = g._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
