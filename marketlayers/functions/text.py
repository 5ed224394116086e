"""Ticker text helpers. Tickers are exact text everywhere except in the variant report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_ticker(ticker: Column) -> Column:
    """Ticker without leading and trailing white space (spaces, tabs, line breaks), upper-cased."""
    return F.upper(F.regexp_replace(ticker, r"^\s+|\s+$", ""))
