"""Property tests: features of random small series against a pure-Python implementation."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import features as brute_features
from marketlayers.operators.cleaning import clean_bars
from marketlayers.operators.features import build_features
from marketlayers.schemas import BARS

SCALES = {"vol_20d": 6, "ma_50": 4, "ma_200": 4, "vwap_10": 4, "vol_zscore": 4, "rsi_14": 2}

prices = st.sampled_from(["1.0000", "1.0001", "2.5000", "10.0000", "99.9999", "0.0001", "0"])
series = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", " A", "BB"]),
        st.integers(0, 60),                      # day offset; repeats make a key collide
        st.one_of(prices, st.decimals("0.0001", "500", places=4).map(str)),
        st.one_of(st.just(0), st.integers(0, 10**6), st.just(3_000_000_000)),
    ),
    min_size=1,
    max_size=60,
)


def _agrees(value, exact, scale):
    if exact is None or value is None:
        return value is None and exact is None
    exact = Decimal(repr(exact)) if isinstance(exact, float) else exact
    step = Decimal(1).scaleb(-scale)
    if value == exact.quantize(step, rounding=ROUND_HALF_UP):
        return True
    # Within 1e-9 of a rounding midpoint either neighbour is right.
    frac = (exact / step) % 1
    return abs(frac - Decimal("0.5")) * step < Decimal("1e-9") and abs(value - exact) <= step


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(series)
def test_features_match_pure_python(spark, rows):
    start = dt.date(2024, 1, 1)
    seen, bars = set(), []
    for t, off, c, v in rows:
        key = (t, off)
        if key in seen:
            continue
        seen.add(key)
        price = Decimal(c)
        bars.append((t, price, price, price, price, v, start + dt.timedelta(days=off), None))
    df = spark.createDataFrame(bars, BARS)
    got = {(r.ticker, r.dt): r for r in build_features(clean_bars(df)).collect()}
    clean = [(b[0], b[6], b[4], b[5]) for b in bars if b[4] > 0 and b[1] > 0 and b[5] >= 0]
    want = brute_features(clean)
    assert set(got) == set(want)
    for key, exp in want.items():
        r = got[key]
        for col in ("ret_1d", "ret_5d", "ret_20d"):
            a, b = r[col], exp[col]
            assert (a is None and b is None) or abs(a - b) <= 1e-12 * max(1.0, abs(b)), col
        for col, scale in SCALES.items():
            assert _agrees(r[col], exp[col], scale), (key, col, r[col], exp[col])
