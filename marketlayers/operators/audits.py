"""Audits and reports over the raw tables and a bar load.

All are aggregates or joins on keys; grouped aggregates combine map-side before the shuffle, so a
ticker holding a large share of the rows is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.functions.rules import listed_rules
from marketlayers.functions.text import canonical_ticker
from marketlayers.functions.bars import coerced_price
from marketlayers.operators.bars import KEY, VALUE_COLUMNS, valid_bars
from marketlayers.operators.cleaning import is_clean


def duplicate_keys(df: DataFrame, key: list[str], table_name: str) -> DataFrame:
    """Keys occurring more than once in ``df``: table_name, the key columns and copies."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table_name).alias("table_name"), *key, "copies")
    )


def bar_key_audit(stored: DataFrame, vendor: DataFrame) -> DataFrame:
    """(ticker, dt) keys repeated in the stored bars or in the landed vendor bars."""
    s = duplicate_keys(stored.select("ticker", "dt"), ["ticker", "dt"], "stored_bars")
    v = duplicate_keys(
        vendor.select("ticker", F.to_date("Date").alias("dt")), ["ticker", "dt"], "vendor_bars"
    )
    return s.unionByName(v)


def ingest_preview(requested: DataFrame, n: int = 5) -> DataFrame:
    """Each ticker's first ``n`` requested vendor rows by Date then seq, with its true row count.

    The ranking filter becomes a group limit that keeps ``n`` rows per ticker on each task before
    the shuffle; the counts are a separate map-side combined aggregate.
    """
    w = Window.partitionBy("ticker").orderBy("Date", "seq")
    top = requested.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    counts = requested.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    return top.join(counts, "ticker").select(
        "ticker",
        F.col("position").cast("int").alias("position"),
        "seq", "Date", "Open", "High", "Low", "Close", "Volume", "rows",
    )


def request_misses(requests: DataFrame, vendor: DataFrame) -> DataFrame:
    """Requests selecting no vendor row, with reason 'empty_range' or 'no_data'.

    The vendor rows of a ticker are reduced to its set of days on each task before the shuffle. A set
    grows with the years and not with the rows, and each request is held against one, once.
    """
    days = vendor.groupBy("ticker").agg(F.collect_set(F.to_date("Date")).alias("days"))
    hit = F.exists("days", lambda day: (F.col("start_date") <= day) & (day < F.col("end_date")))
    reason = F.when(F.col("start_date") >= F.col("end_date"), "empty_range").otherwise("no_data")
    return (requests.select("request_id", "ticker", "start_date", "end_date").join(days, "ticker", "left")
            .where(~F.coalesce(hit, F.lit(False)))
            .select("request_id", "ticker", "start_date", "end_date", reason.alias("reason")))


def late_bars(new_bars: DataFrame, stored: DataFrame) -> DataFrame:
    """New bars dated before their ticker's latest stored bar: ticker, dt, seq, stored_last_dt."""
    last = stored.groupBy("ticker").agg(F.max("dt").alias("stored_last_dt"))
    return (
        new_bars.join(last, "ticker")
        .where(F.col("dt") < F.col("stored_last_dt"))
        .select("ticker", "dt", "seq", "stored_last_dt")
    )


def restatements(coerced: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid vendor bars of stored keys whose values differ, with the changed fields listed."""
    v = valid_bars(coerced).select("seq", *KEY, *[F.col(c).alias(f"v_{c}") for c in VALUE_COLUMNS])
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS])
    changed = listed_rules(
        [(c, ~F.col(f"v_{c}").eqNullSafe(F.col(f"s_{c}"))) for c in VALUE_COLUMNS]
    )
    return (
        v.join(s, KEY, "inner")
        .select(
            "seq", *KEY, changed.alias("changed"),
            F.col("s_close").alias("stored_close"), F.col("v_close").alias("vendor_close"),
        )
        .where(F.size("changed") > 0)
    )


def frame_conflicts(flat: DataFrame) -> DataFrame:
    """Ticker-days that different downloads deliver with different rounded closes."""
    closes = flat.where(F.col("Close").isNotNull() & ~F.isnan("Close")).select(
        "ticker", F.to_date("Date").alias("dt"), "frame_id",
        coerced_price(F.col("Close")).alias("close"),
    )
    return (
        closes.groupBy("ticker", "dt")
        .agg(
            F.count_distinct("frame_id").alias("frames"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("min_close") != F.col("max_close"))
    )


def bar_load_report(coerced_requested: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker: requested rows split into invalid, repeats, already stored and inserted.

    Rows are first reduced to one row per (ticker, dt) with counts, then matched to the stored
    keys, so the identity requested = invalid + repeats + stored + inserted holds per key.
    """
    per_key = coerced_requested.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.size("failed") == 0).alias("_valid"),
    )
    keys = stored.select(*KEY).withColumn("_stored", F.lit(True))
    j = per_key.join(keys, KEY, "left")
    has_winner = F.col("_valid") > 0
    in_store = F.coalesce(F.col("_stored"), F.lit(False))
    return j.groupBy("ticker").agg(
        F.sum("_n").alias("requested"),
        F.sum(F.col("_n") - F.col("_valid")).alias("invalid"),
        F.sum(F.greatest(F.col("_valid") - 1, F.lit(0))).alias("repeats"),
        F.count_if(has_winner & in_store).alias("stored"),
        F.count_if(has_winner & ~in_store).alias("inserted"),
    )


def ticker_summary(stored: DataFrame) -> DataFrame:
    """Per ticker: stored and clean row counts, first and last clean dates, last clean close."""
    clean = is_clean()
    return stored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.min(F.when(clean, F.col("dt"))).alias("first_dt"),
        F.max(F.when(clean, F.col("dt"))).alias("last_dt"),
        F.max_by(F.col("close"), F.when(clean, F.col("dt"))).alias("last_close"),
    )


def quote_bar_reconcile(quote_log: DataFrame, stored: DataFrame) -> DataFrame:
    """Each ticker-day's last logged quote price (price > 0) against the stored close."""
    last = (
        quote_log.where(F.col("price") > 0)
        .groupBy("ticker", F.to_date("ts").alias("dt"))
        .agg(F.max(F.struct("ts", "price")).getField("price").alias("last_price"))
    )
    bars = stored.select("ticker", "dt", "close")
    diff = F.col("last_price") - F.col("close")
    rel = F.when(
        F.col("close") != 0, F.col("diff").cast("double") / F.col("close").cast("double")
    )
    return (
        last.join(bars, ["ticker", "dt"], "inner")
        .withColumn("diff", diff)
        .select("ticker", "dt", "last_price", "close", "diff", rel.alias("rel_diff"))
    )


def quote_repeats(quote_log: DataFrame) -> DataFrame:
    """Quotes logged more than once (equal ticker, price, volume, ts, source)."""
    key = ["ticker", "price", "volume", "ts", "source"]
    return (
        quote_log.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def ticker_variants(*ticker_columns: DataFrame) -> DataFrame:
    """Ticker texts that differ only in case or surrounding white space.

    Inputs are single-column frames of tickers; rows are counted per exact text (a map-side
    combined aggregate), so the ranking of variants runs over distinct texts only.
    """
    union = ticker_columns[0]
    for t in ticker_columns[1:]:
        union = union.unionByName(t)
    texts = union.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    texts = texts.select(canonical_ticker(F.col("ticker")).alias("canonical"),
                         F.col("ticker").alias("variant"), "rows")
    w = Window.partitionBy("canonical")
    return (
        texts.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("canonical", "variant", "rows")
    )


def violation_counts(named_failures: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Per (table_name, rule): failing rows and the table's total row count.

    ``named_failures`` holds (table_name, rows with a ``failed`` array, possible rule names). Each
    table is read once: one global aggregate counts all rules side by side, which is then
    unpivoted into rows.
    """
    out = None
    for table_name, rows, rules in named_failures:
        aggs = [F.count(F.lit(1)).alias("total_rows")] + [
            F.count_if(F.array_contains("failed", r)).alias(f"r{i}") for i, r in enumerate(rules)
        ]
        totals = rows.agg(*aggs)
        pairs = ", ".join(f"'{r}', r{i}" for i, r in enumerate(rules))
        long = totals.selectExpr(
            f"'{table_name}' AS table_name",
            f"stack({len(rules)}, {pairs}) AS (rule, rows)",
            "total_rows",
        ).where(F.col("rows") > 0)
        out = long if out is None else out.unionByName(long)
    return out.select("table_name", "rule", "rows", "total_rows")


def return_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: count of one-day returns and approximate 1/5/50/95/99th percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per group, combined map-side; with
    the default accuracy the rank error is at most n/10000.
    """
    qs = [0.01, 0.05, 0.50, 0.95, 0.99]
    r = gold.where(F.col("ret_1d").isNotNull())
    p = F.percentile_approx("ret_1d", qs, accuracy)
    agg = r.groupBy("ticker").agg(F.count("ret_1d").alias("n"), p.alias("_p"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return agg.select("ticker", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


__all__ = [
    "bar_key_audit",
    "bar_load_report",
    "duplicate_keys",
    "frame_conflicts",
    "ingest_preview",
    "late_bars",
    "quote_bar_reconcile",
    "quote_repeats",
    "request_misses",
    "restatements",
    "return_quantiles",
    "ticker_summary",
    "ticker_variants",
    "violation_counts",
]
