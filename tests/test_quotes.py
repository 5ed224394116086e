"""Quote parsing and the quote contract against a brute-force Python reading of each reply."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brute import check
from marketlayers.operators.quotes import latest_quotes, normalize_quotes, quote_violations
from marketlayers.plans import queries as q
from marketlayers.schemas import QUOTE_PAYLOADS

T0 = dt.datetime(2024, 10, 1, 15, 0)

# Replies made up for the test, covering each rule and the odd shapes seen in landed data.
CASES = [
    ("AAA", '{"c":90.77,"d":-1.50,"v":1873642}'),
    ("AAA", '{"c": 1.5}'),
    ("AAA", '{"c":1.5,"v":null}'),
    ("AAA", '{"v":3}'),
    ("AAA", '{"c":null,"v":3}'),
    ("AAA", '{"c":"5.89","v":2}'),
    ("AAA", '{"c":true,"v":2}'),
    ("AAA", '{"c":NaN,"v":1}'),
    ("AAA", '{"c":78.34,"'),
    ("AAA", ""),
    ("AAA", None),
    ("AAA", "[1, 2]"),
    ("AAA", '"text"'),
    ("AAA", '{"c":1.00005,"v":1855366.5}'),
    ("AAA", '{"c":-1.00005,"v":-2.5}'),
    ("AAA", '{"c":99999999.99995,"v":1}'),
    ("AAA", '{"c":99999999.99994,"v":1}'),
    ("AAA", '{"c":1e3,"v":3000250699}'),
    ("AAA", '{"c":1,"v":9223372036854775808}'),
    ("AAA", '{"c":1,"v":"12"}'),
    ("AAA", '{"c":0,"d":null,"h":0,"t":0}'),
    ("AAA", ' {"t": 1, "c": 44.44, "v": 2} '),
    ("AAA", '{"c":55.58,"v":2748660,"trades":[{"p":55.56,"s":100}],"note":"prix révisé"}'),
    ("QVX-WHENISSUED", '{"c":12.9,"v":1}'),
    ("AAA", '{"c":1,"c":2}'),
    ("AAA", '{"c":1} {"c":2}'),
    ("AAA", '{"c":1}, {"c":2}'),
    ("AAA", '{"c":1}x}'),
    ("AAA", '{"c":1}]}'),
    ("AAA", '{"c":1}],[{"d":2}'),
    ("AAA", '{"c":1}\n'),
]


def _frame(spark, cases):
    rows = [(i, t, T0 + dt.timedelta(minutes=i), p) for i, (t, p) in enumerate(cases)]
    return spark.createDataFrame(rows, QUOTE_PAYLOADS)


def test_each_reply_against_brute_force(spark):
    got = {r.msg_id: r for r in normalize_quotes(_frame(spark, CASES)).collect()}
    for i, (ticker, payload) in enumerate(CASES):
        failed, price, volume = check(ticker, payload)
        r = got[i]
        assert list(r.failed) == failed, payload
        if not failed:
            assert r.price == price, payload
            assert r.volume == volume, payload


def test_absent_volume_is_zero_and_time_is_capture_time(spark):
    (r,) = normalize_quotes(_frame(spark, [("AAA", '{"c": 1.5}')])).collect()
    assert (r.price, r.volume, r.ts, r.source, list(r.failed)) == (
        Decimal("1.5000"), 0, T0, "finnhub", [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contract_over_landed_replies(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = q._payloads(spark, path).collect()
    want = {}
    for r in raw:
        failed, _, _ = check(r.ticker, r.payload)
        if failed:
            want.setdefault(r.msg_id, []).append(failed)
    got = {}
    for r in quote_violations(q._payloads(spark, path)).collect():
        got.setdefault(r.msg_id, []).append(list(r.failed))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_quote_board(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    best = {}
    for r in q._payloads(spark, path).collect():
        failed, price, volume = check(r.ticker, r.payload)
        if failed or price <= 0:
            continue
        k = (r.captured_at, r.msg_id)
        if r.ticker not in best or k > best[r.ticker][0]:
            best[r.ticker] = (k, price, volume)
    got = {r.ticker: ((r.ts, r.msg_id), r.price, r.volume)
           for r in latest_quotes(q._payloads(spark, path)).collect()}
    assert got == best


def test_quote_ingest_appends_valid_replies(spark, sf001):
    log = q.quote_ingest(spark, sf001)
    before = q._quote_log(spark, sf001)
    new = log.where(F.col("source") == "finnhub")
    valid = sum(1 for r in q._payloads(spark, sf001).collect() if not check(r.ticker, r.payload)[0])
    assert new.count() == valid
    assert new.select("loaded_at").distinct().count() == 1
    assert log.where(F.col("source") != "finnhub").exceptAll(before).count() == 0
    assert log.count() == before.count() + valid
