"""Landed formats other than Parquet, and plan shapes that keep hot keys cheap."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketlayers.operators.audits import quote_repeats
from marketlayers.operators.bars import coerce_bars, first_arrivals
from marketlayers.operators.quotes import latest_quotes
from marketlayers.plans import queries as q
from marketlayers.sources import landed


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_vendor_bars_read_the_same_from_other_formats(spark, sf0001, scratch, fmt):
    src = q._vendor(spark, sf0001)
    path = f"{scratch}/vendor_bars_{fmt}"
    writer = src.write.format(fmt).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    if fmt == "csv":
        opts["header"] = "true"
    got = landed.read(spark, path, landed.schemas.VENDOR_BARS, fmt, **opts)
    assert got.schema == src.schema
    assert _same(coerce_bars(got), coerce_bars(src))


def test_quote_replies_read_from_json_lines(spark, sf0001, scratch):
    src = q._payloads(spark, sf0001)
    path = f"{scratch}/payloads_json"
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    src.write.option("timestampNTZFormat", micros).json(path)
    got = landed.read(spark, path, landed.schemas.QUOTE_PAYLOADS, "json",
                      timestampNTZFormat=micros)
    assert _same(latest_quotes(got), latest_quotes(src))


def _partial_before_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[exchange:])
    return bool(re.search(r"(Hash|Sort|ObjectHash)Aggregate\(.*partial_", below))


def test_hot_key_aggregates_combine_before_the_shuffle(spark, sf001):
    assert _partial_before_exchange(latest_quotes(q._payloads(spark, sf001)))
    assert _partial_before_exchange(quote_repeats(q._quote_log(spark, sf001)))
    bars = coerce_bars(q._vendor(spark, sf001)).where(F.size("failed") == 0)
    assert _partial_before_exchange(first_arrivals(bars))


def test_top_five_per_ticker_limits_rows_before_the_shuffle(spark, sf001):
    df = q.ingest_preview(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["request_misses", "ingest_preview", "bar_load_report",
                                  "late_bar_report", "bar_ingest"])
def test_shuffle_path_beyond_the_broadcast_limit_gives_the_same_rows(spark, sf001, monkeypatch,
                                                                      name):
    from marketlayers.operators import joins

    fn = getattr(q, name)
    with_broadcast = fn(spark, sf001).collect()
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = fn(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffled = df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in plan or name == "bar_ingest"
    key = [c for c in df.columns if c != "loaded_at"]

    def strip(rows):
        return sorted(tuple(r[c] for c in key) for r in rows)

    assert strip(shuffled) == strip(with_broadcast)
