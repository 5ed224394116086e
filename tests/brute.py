"""Brute-force Python versions of the quote rules, written independently of the Spark code."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

I64 = (-(2**63), 2**63 - 1)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject(token):
    raise ValueError(token)


def parse(payload):
    """The JSON object of a reply, or None when it is not a strict JSON object."""
    if payload is None:
        return None
    try:
        doc = json.loads(payload, parse_float=Decimal, parse_int=int,
                         parse_constant=_reject, object_pairs_hook=_no_duplicates)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def _is_number(x) -> bool:
    return type(x) in (int, Decimal)


def check(ticker: str, payload):
    """(sorted failed rules, price, volume) of one reply, rounding half away from zero."""
    failed = []
    price = volume = None
    if len(ticker) > 10:
        failed.append("ticker_too_long")
    doc = parse(payload)
    if doc is None:
        failed.append("payload_invalid")
        return sorted(failed), None, None
    c = doc.get("c", KeyError)
    if c is KeyError or c is None:
        failed.append("price_missing")
    elif not _is_number(c):
        failed.append("price_not_number")
    else:
        price = Decimal(c).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if abs(price) >= Decimal(10) ** 8:
            failed.append("price_too_large")
            price = None
    if "v" not in doc:
        volume = 0
    else:
        v = doc["v"]
        if v is None:
            failed.append("volume_null")
        elif not _is_number(v):
            failed.append("volume_not_number")
        else:
            volume = int(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP))
            if not I64[0] <= volume <= I64[1]:
                failed.append("volume_too_large")
                volume = None
    return sorted(failed), price, volume


def _stdev(xs):
    n = len(xs)
    if n < 2:
        return None
    m = sum(xs) / n
    return (sum((x - m) ** 2 for x in xs) / (n - 1)) ** 0.5


def features(rows):
    """Gold features of clean bars [(ticker, dt, close Decimal, volume int)], unrounded.

    Returns {(ticker, dt): {column: value}}; decimal columns as exact Decimal or float, before
    rounding, so a caller can tell rounding ties.
    """
    out = {}
    series = {}
    for t, d, c, v in rows:
        series.setdefault(t, []).append((d, c, v))
    for t, bars in series.items():
        bars.sort()
        closes = [c for _, c, _ in bars]
        vols = [v for _, _, v in bars]
        r = [None] + [(float(closes[i]) - float(closes[i - 1])) / float(closes[i - 1])
                      for i in range(1, len(bars))]
        for i, (d, c, v) in enumerate(bars):
            row = {}
            for n in (1, 5, 20):
                row[f"ret_{n}d"] = None if i < n else (
                    (float(c) - float(closes[i - n])) / float(closes[i - n]))
            window_r = [x for x in r[max(0, i - 19): i + 1] if x is not None]
            row["vol_20d"] = _stdev(window_r)
            for n in (50, 200):
                w = closes[max(0, i - n + 1): i + 1]
                row[f"ma_{n}"] = sum(w) / Decimal(len(w))
            wv = list(zip(closes[max(0, i - 9): i + 1], vols[max(0, i - 9): i + 1]))
            total_v = sum(x for _, x in wv)
            row["vwap_10"] = None if total_v == 0 else sum(p * x for p, x in wv) / Decimal(total_v)
            zv = vols[max(0, i - 19): i + 1]
            sd = _stdev([float(x) for x in zv])
            row["vol_zscore"] = None if not sd else (v - sum(zv) / len(zv)) / sd
            g = [max(x or 0.0, 0.0) for x in r[max(0, i - 13): i + 1]]
            lo = [max(-(x or 0.0), 0.0) for x in r[max(0, i - 13): i + 1]]
            gm, lm = sum(g) / len(g), sum(lo) / len(lo)
            row["rsi_14"] = 100 * gm / (gm + lm) if gm > 0 and lm > 0 else None
            out[(t, d)] = row
    return out
