"""Gold features on worked examples, edge cases and invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlayers.operators.cleaning import clean_bars
from marketlayers.operators.features import assembled_features, build_features
from marketlayers.schemas import BARS, GOLD, GOLD_COLUMNS

START = dt.date(2024, 1, 1)


def bars(spark, series: dict[str, list[tuple]], step_days: int = 1):
    """Raw bars from {ticker: [(close, volume), ...]}, open/high/low equal to close."""
    rows = []
    for ticker, points in series.items():
        for i, (close, volume) in enumerate(points):
            c = Decimal(str(close))
            day = START + dt.timedelta(days=i * step_days)
            rows.append((ticker, c, c, c, c, volume, day, None))
    return spark.createDataFrame(rows, BARS)


def gold_rows(spark, series, **kw):
    g = build_features(clean_bars(bars(spark, series, **kw)))
    return {(r.ticker, r.dt): r for r in g.collect()}


def row(rows, ticker, n):
    return rows[(ticker, START + dt.timedelta(days=n - 1))]


def approx6(x):
    return None if x is None else round(x, 6)


def d(x):
    return None if x is None else Decimal(x)


MIX = [(100, 100), (110, 200), (99, 300), (99, 0), (108.9, 100), (130.68, 5000)]
RAMP = [(100 + i, 1000 + 10 * i) for i in range(1, 206)]
DOWN = [(100, 10), (90, 10), (81, 10)]
FLAT = [(50, 0), (50, 0), (50, 0)]
TIE = [(1.0000, 1), (1.0001, 1)]
EXIT = [(100, 10), (90, 10)] + [(91 + i, 10) for i in range(14)]


@pytest.fixture(scope="module")
def worked(spark):
    return gold_rows(
        spark, {"MIX": MIX, "RAMP": RAMP, "DOWN": DOWN, "FLAT": FLAT, "TIE": TIE, "EXIT": EXIT}
    )


# (series, row, ret_1d, ret_5d, ret_20d, vol_20d, ma_50, ma_200, vwap_10, vol_zscore, rsi_14)
EXPECTED = [
    ("MIX", 1, None, None, None, None, "100.0000", "100.0000", "100.0000", None, None),
    ("MIX", 2, 0.1, None, None, None, "105.0000", "105.0000", "106.6667", "0.7071", None),
    ("MIX", 3, -0.1, None, None, "0.141421", "103.0000", "103.0000", "102.8333", "1.0000", "50.00"),
    ("MIX", 4, 0.0, None, None, "0.100000", "102.0000", "102.0000", "102.8333", "-1.1619", "50.00"),
    ("MIX", 5, 0.1, None, None, "0.095743", "103.3800", "103.3800", "103.7000", "-0.3508", "66.67"),
    ("MIX", 6, 0.2, 0.3068, None, "0.114018", "107.9300", "107.9300", "127.3667", "2.0386", "80.00"),
    ("RAMP", 5, 0.009615, None, None, "0.000123", "103.0000", "103.0000", "103.0194", "1.2649", None),
    ("RAMP", 6, 0.009524, 0.049505, None, "0.000149", "103.5000", "103.5000", "103.5282", "1.3363", None),
    ("RAMP", 10, 0.009174, 0.047619, None, "0.000249", "105.5000", "105.5000", "105.5782", "1.4863", None),
    ("RAMP", 11, 0.009091, 0.04717, None, "0.000272", "106.0000", "106.0000", "106.5775", "1.5076", None),
    ("RAMP", 20, 0.008403, 0.043478, None, "0.000468", "110.5000", "110.5000", "115.5714", "1.6058", None),
    ("RAMP", 21, 0.008333, 0.043103, 0.19802, "0.000487", "111.0000", "111.0000", "116.5708", "1.6058", None),
    ("RAMP", 22, 0.008264, 0.042735, 0.196078, "0.000479", "111.5000", "111.5000", "117.5702", "1.6058", None),
    ("RAMP", 50, 0.006711, 0.034483, 0.153846, "0.000305", "125.5000", "125.5000", "145.5567", "1.6058", None),
    ("RAMP", 51, 0.006667, 0.034247, 0.152672, "0.000301", "126.5000", "126.0000", "146.5563", "1.6058", None),
    ("RAMP", 200, 0.003344, 0.016949, 0.071429, "0.000071", "275.5000", "200.5000", "295.5279", "1.6058", None),
    ("RAMP", 201, 0.003333, 0.016892, 0.071174, "0.000070", "276.5000", "201.5000", "296.5278", "1.6058", None),
    ("RAMP", 205, 0.003289, 0.016667, 0.070175, "0.000068", "280.5000", "205.5000", "300.5275", "1.6058", None),
    ("DOWN", 1, None, None, None, None, "100.0000", "100.0000", "100.0000", None, None),
    ("DOWN", 2, -0.1, None, None, None, "95.0000", "95.0000", "95.0000", None, None),
    ("DOWN", 3, -0.1, None, None, "0.000000", "90.3333", "90.3333", "90.3333", None, None),
    ("FLAT", 1, None, None, None, None, "50.0000", "50.0000", None, None, None),
    ("FLAT", 2, 0.0, None, None, None, "50.0000", "50.0000", None, None, None),
    ("FLAT", 3, 0.0, None, None, "0.000000", "50.0000", "50.0000", None, None, None),
    ("TIE", 1, None, None, None, None, "1.0000", "1.0000", "1.0000", None, None),
    ("TIE", 2, 0.0001, None, None, None, "1.0001", "1.0001", "1.0001", None, None),
    ("EXIT", 3, 0.011111, None, None, "0.078567", "93.6667", "93.6667", "93.6667", None, "10.00"),
    ("EXIT", 15, 0.009804, 0.05102, None, "0.029517", "96.7333", "96.7333", "98.5000", None, "57.56"),
    ("EXIT", 16, 0.009709, 0.050505, None, "0.028504", "97.1875", "97.1875", "99.5000", None, None),
]


@pytest.mark.parametrize("case", EXPECTED, ids=lambda c: f"{c[0]}-{c[1]}")
def test_worked_examples(worked, case):
    ticker, n, r1, r5, r20, vol, ma50, ma200, vwap, z, rsi = case
    r = row(worked, ticker, n)
    assert (approx6(r.ret_1d), approx6(r.ret_5d), approx6(r.ret_20d)) == (r1, r5, r20)
    assert r.vol_20d == d(vol)
    assert (r.ma_50, r.ma_200, r.vwap_10) == (d(ma50), d(ma200), d(vwap))
    assert r.vol_zscore == d(z)
    assert r.rsi_14 == d(rsi)


def test_unclean_bars_are_skipped_by_the_lags(spark):
    rows = gold_rows(spark, {"A": [(100, 1), (0, 1), (110, 1)]})
    assert len(rows) == 2
    assert row(rows, "A", 3).ret_1d == pytest.approx(0.1)


def test_lags_count_bars_not_days(spark):
    rows = gold_rows(spark, {"A": [(100, 1), (110, 1)]}, step_days=30)
    assert rows[("A", START + dt.timedelta(days=30))].ret_1d == pytest.approx(0.1)


def test_vwap_weights_the_close(spark):
    raw = spark.createDataFrame(
        [("A", Decimal("100"), Decimal("130"), Decimal("90"), Decimal("100"), 1, START, None)], BARS
    )
    (r,) = build_features(clean_bars(raw)).collect()
    assert r.vwap_10 == Decimal("100.0000")


def test_vwap_rounds_once(spark):
    rows = gold_rows(spark, {"A": [(1.0000, 501), (1.0001, 499)]})
    assert row(rows, "A", 2).vwap_10 == Decimal("1.0000")


def test_clean_layer_keeps_zero_volume_and_inverted_range(spark):
    raw = spark.createDataFrame(
        [
            ("A", Decimal("10"), Decimal("9"), Decimal("11"), Decimal("10"), 0, START, None),
            ("A", Decimal("0"), Decimal("9"), Decimal("11"), Decimal("10"), 5, START + dt.timedelta(1), None),
            ("A", Decimal("10"), Decimal("9"), Decimal("11"), Decimal("10"), -1, START + dt.timedelta(2), None),
        ],
        BARS,
    )
    assert clean_bars(raw).count() == 1


def test_empty_input_gives_the_full_schema(spark):
    g = build_features(clean_bars(spark.createDataFrame([], BARS)))
    assert g.schema == GOLD
    assert g.count() == 0


def test_order_and_partitioning_do_not_matter(spark, sf001):
    from marketlayers.sources.landed import read_stored_bars

    raw = read_stored_bars(spark, f"{sf001}/stored_bars.parquet")
    a = build_features(clean_bars(raw))
    b = build_features(clean_bars(raw.repartition(5).orderBy(F.rand(7))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_later_bar_never_changes_an_earlier_row(spark, sf001):
    from marketlayers.sources.landed import read_stored_bars

    raw = read_stored_bars(spark, f"{sf001}/stored_bars.parquet")
    cut = dt.date(2023, 6, 30)
    full = build_features(clean_bars(raw)).where(F.col("dt") <= cut)
    early = build_features(clean_bars(raw.where(F.col("dt") <= cut)))
    assert full.exceptAll(early).count() == 0 and early.exceptAll(full).count() == 0


def test_tickers_are_independent(spark, sf001):
    from marketlayers.sources.landed import read_stored_bars

    raw = read_stored_bars(spark, f"{sf001}/stored_bars.parquet")
    one = raw.select("ticker").first().ticker
    alone = build_features(clean_bars(raw.where(F.col("ticker") == one)))
    within = build_features(clean_bars(raw)).where(F.col("ticker") == one)
    assert alone.exceptAll(within).count() == 0 and within.exceptAll(alone).count() == 0


def test_joined_feature_sets_equal_the_windowed_features(spark, sf001):
    from marketlayers.sources.landed import read_stored_bars

    silver = clean_bars(read_stored_bars(spark, f"{sf001}/stored_bars.parquet"))
    a = build_features(silver)
    b = assembled_features(silver).select(*GOLD_COLUMNS)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_plan_has_one_exchange_no_join_and_no_python(spark, sf001):
    from marketlayers.sources.landed import read_stored_bars

    g = build_features(clean_bars(read_stored_bars(spark, f"{sf001}/stored_bars.parquet")))
    plan = g._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Window") == 2


def test_volumes_near_the_64_bit_limit(spark):
    day = dt.date(2024, 1, 2)
    rows = [("BIG", day + dt.timedelta(days=i), Decimal(3), Decimal(4), Decimal(1), Decimal(2 * i + 1), 5 * 10**18)
            for i in range(3)]
    clean = spark.createDataFrame(rows, schema="ticker string, dt date, open decimal(12,4), high decimal(12,4), "
                                  "low decimal(12,4), close decimal(12,4), volume bigint")
    got = build_features(clean).orderBy("dt").collect()
    assert [r.vwap_10 for r in got] == [1, 2, 3]
