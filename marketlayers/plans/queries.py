"""Named queries over a folder of tables.

Each function takes a session and ``root``, a folder holding the landed inputs and raw-table
snapshots as ``<name>.parquet`` (quote_payloads, quote_log, vendor_bars, bar_frames, stored_bars,
fetch_requests), and returns a DataFrame. Queries that load or refresh tables work in a fresh set
of layers under the session's shared folder (``spark.checkpoint.dir``), seeded from the snapshots,
and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers import schemas
from marketlayers.functions.bars import bar_rule_names
from marketlayers.operators import audits, history, recent
from marketlayers.operators.bars import (
    bar_rows,
    bar_violations,
    bars_to_insert,
    coerce_bars,
    select_requested,
)
from marketlayers.operators.calendar import trading_gaps as _trading_gaps
from marketlayers.operators.cleaning import bar_sanity, clean_bars, silver_rejects
from marketlayers.operators.drift import feature_drift as _feature_drift
from marketlayers.operators.features import (
    WIDE_SPEC,
    assembled_features,
    build_features,
    features_by_bucket,
    gain_loss,
    single_feature,
)
from marketlayers.operators.forecast import volatility_forecast as _volatility_forecast
from marketlayers.operators.joins import bounded_broadcast
from marketlayers.operators.peers import closest_peers
from marketlayers.operators.quotes import (
    intraday_bars,
    latest_quotes,
    normalize_quotes,
    quote_rows,
    quote_violations,
    with_load_stamp,
)
from marketlayers.plans.catalog import (
    Layers,
    bar_table,
    create_layers,
    gold_table,
    publish_views,
    quote_log,
    read_bucketed,
    signals_table,
    write_buckets,
    write_gold_table,
)
from marketlayers.plans.loads import (
    append_quotes,
    load_bars,
    load_frames,
    load_quotes,
    seed_bar_table,
    seed_quote_log,
)
from marketlayers.plans.quote_log import rebuild_quote_log
from marketlayers.plans.repairs import import_history, repair_bars, undo_loads
from marketlayers.plans.run import run_all
from marketlayers.plans.versions import default_buckets
from marketlayers.session import materialize, new_prefix, new_work_folder
from marketlayers.sources import landed

#: Date range of the range query: from 2024-01-01 to 2024-09-30, both inclusive.
RANGE_FROM = _dt.date(2024, 1, 1)
RANGE_TO = _dt.date(2024, 9, 30)
#: Loads from the first time on, before the second, are undone.
UNDONE = (_dt.datetime(2024, 9, 1), _dt.datetime(2024, 10, 1))


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _payloads(spark, root):
    return landed.spread(landed.read_quote_payloads(spark, _path(root, "quote_payloads")))


def _quote_log(spark, root):
    return landed.read_quote_log(spark, _path(root, "quote_log"))


def _vendor(spark, root):
    return landed.read_vendor_bars(spark, _path(root, "vendor_bars"))


def _stored(spark, root):
    return landed.read_stored_bars(spark, _path(root, "stored_bars"))


def _requests(spark, root):
    return landed.read_fetch_requests(spark, _path(root, "fetch_requests"))


def _gold(spark, root) -> DataFrame:
    return build_features(clean_bars(_stored(spark, root)))


def _layers(spark: SparkSession, name: str) -> Layers:
    layers = Layers(root=new_work_folder(spark, name), prefix=new_prefix())
    return create_layers(spark, layers)


def _seeded(spark: SparkSession, root: str, name: str, quotes: bool = False) -> Layers:
    layers = _layers(spark, name)
    seed_bar_table(spark, layers, _stored(spark, root))
    if quotes:
        seed_quote_log(spark, layers, _quote_log(spark, root))
    return layers


def _new_bars(spark, root) -> DataFrame:
    """Bars a load of the requested vendor rows would insert, computed once, without loading them."""
    coerced = coerce_bars(select_requested(_vendor(spark, root), _requests(spark, root)))
    return materialize(bars_to_insert(coerced, _stored(spark, root)))


# Loads ----------------------------------------------------------------------------------------


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load landed quote replies into the quote log; returns the log after the load."""
    layers = _layers(spark, "quote_ingest")
    seed_quote_log(spark, layers, _quote_log(spark, root))
    load_quotes(spark, layers, _payloads(spark, root))
    return quote_log(spark, layers)


def bar_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load requested vendor bars into the bar table; returns the table after the load."""
    layers = _seeded(spark, root, "bar_ingest")
    load_bars(spark, layers, _vendor(spark, root), _requests(spark, root))
    return bar_table(spark, layers)


def _stored_gold(spark: SparkSession, layers: Layers, bars: DataFrame) -> DataFrame:
    """Compute gold over ``bars`` and write it as the stored gold table, one file per bucket."""
    gold = features_by_bucket(clean_bars(bars), default_buckets(spark))
    return write_gold_table(spark, layers, gold)


def gold_features(spark: SparkSession, root: str) -> DataFrame:
    """Compute gold over the stored bars and write it as the gold table; returns the table."""
    layers = _layers(spark, "gold_features")
    return _stored_gold(spark, layers, _stored(spark, root))


def full_run(spark: SparkSession, root: str) -> DataFrame:
    """Layers, quote load, bar load and views; returns the gold view after the load."""
    layers = _seeded(spark, root, "full_run", quotes=True)
    return run_all(spark, layers, _payloads(spark, root), _vendor(spark, root),
                   _requests(spark, root))


def layer_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish silver and gold as views over the bar table; returns gold read by name."""
    layers = _seeded(spark, root, "layer_views")
    publish_views(spark, layers)
    return spark.table(layers.features)


def _archive(spark, root) -> DataFrame:
    return landed.read(spark, _path(root, "archive_bars"), schemas.ARCHIVE_BARS)


def bar_history_import(spark: SparkSession, root: str) -> DataFrame:
    """Take over the bars of an older installation; returns the bar table after the import."""
    layers = _seeded(spark, root, "bar_history_import")
    import_history(spark, layers, _archive(spark, root))
    return bar_table(spark, layers)


def bar_repair(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing days and replace restated bars from the landed ones; returns the bar table."""
    layers = _seeded(spark, root, "bar_repair")
    repair_bars(spark, layers, _vendor(spark, root), backfill_requests(spark, root))
    return bar_table(spark, layers)


def load_undo(spark: SparkSession, root: str) -> DataFrame:
    """Undo the loads of September 2024 in all tables; returns the stored gold table."""
    layers = _seeded(spark, root, "load_undo", quotes=True)
    _stored_gold(spark, layers, bar_table(spark, layers))
    undo_loads(spark, layers, *UNDONE)
    return gold_table(spark, layers)


def quote_log_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the quote log by day of capture, each valid quote once; returns the log."""
    layers = _layers(spark, "quote_log_rebuild")
    seed_quote_log(spark, layers, _quote_log(spark, root))
    rebuild_quote_log(spark, layers)
    return quote_log(spark, layers)


# Streams --------------------------------------------------------------------------------------


def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Reads of the raw tables ----------------------------------------------------------------------


def silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars: positive open and close, non-negative volume, without the load stamp."""
    return clean_bars(_stored(spark, root))


def silver_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars the clean layer drops, with the reasons."""
    return silver_rejects(_stored(spark, root))


def bar_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars with inconsistent prices or zero volume."""
    return bar_sanity(_stored(spark, root))


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (ticker, dt) keys in the stored and the landed vendor bars."""
    return audits.bar_key_audit(_stored(spark, root), _vendor(spark, root))


def contract_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Landed quote replies failing the quote contract, with the rules they fail."""
    return quote_violations(_payloads(spark, root))


def contract_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed vendor bars failing the bar contract, with the rules they fail."""
    return bar_violations(_vendor(spark, root))


def ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker coverage of the raw bar table."""
    return audits.ticker_summary(_stored(spark, root))


def ticker_variants(spark: SparkSession, root: str) -> DataFrame:
    """Ticker texts differing only in case or surrounding white space, over four tables."""
    cols = [
        landed.read_quote_payloads(spark, _path(root, "quote_payloads")).select("ticker"),
        _vendor(spark, root).select("ticker"),
        _stored(spark, root).select("ticker"),
        _requests(spark, root).select("ticker"),
    ]
    return audits.ticker_variants(*cols)


# Loads as reports -----------------------------------------------------------------------------


def ingest_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five requested vendor bars of each ticker, with its requested row count."""
    return audits.ingest_preview(select_requested(_vendor(spark, root), _requests(spark, root)))


def request_misses(spark: SparkSession, root: str) -> DataFrame:
    """Download requests returning no vendor bars, with the reason."""
    return audits.request_misses(_requests(spark, root), _vendor(spark, root))


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Bars a load inserts dated before their ticker's latest stored bar."""
    return audits.late_bars(_new_bars(spark, root), _stored(spark, root))


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid vendor re-deliveries of stored bars whose values differ."""
    return audits.restatements(coerce_bars(_vendor(spark, root)), _stored(spark, root))


def bar_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: requested rows split into invalid, repeats, already stored and inserted."""
    coerced = coerce_bars(select_requested(_vendor(spark, root), _requests(spark, root)))
    return audits.bar_load_report(coerced, _stored(spark, root))


# Quotes ---------------------------------------------------------------------------------------


def quote_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's latest valid quote with a positive price."""
    return latest_quotes(_payloads(spark, root))


def quote_bar_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker-day's last logged quote against the stored close."""
    return audits.quote_bar_reconcile(_quote_log(spark, root), _stored(spark, root))


def quote_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quotes present more than once in the quote log."""
    return audits.quote_repeats(_quote_log(spark, root))


# Gold -----------------------------------------------------------------------------------------


def gold_over_stored(spark: SparkSession, root: str) -> DataFrame:
    """Gold features over the stored bars, without writing them."""
    return _gold(spark, root)


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest gold rows across all tickers, by date descending then ticker."""
    return recent.newest_features(clean_bars(_stored(spark, root)), 20)


def latest_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's newest gold row: a snapshot of the current state."""
    return recent.newest_per_ticker(clean_bars(_stored(spark, root)))


def feature_join(spark: SparkSession, root: str) -> DataFrame:
    """Gold assembled from six separately computed feature sets joined on (ticker, dt)."""
    return assembled_features(clean_bars(_stored(spark, root)))


def return_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: count and approximate percentiles of one-day returns."""
    return audits.return_quantiles(_gold(spark, root))


# Single operators over whole tables ------------------------------------------------------------


def quote_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every landed reply as a quote row with the rules it fails (empty list when valid)."""
    return normalize_quotes(_payloads(spark, root)).drop("payload")


def quote_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every valid reply to the quote log (repeats kept); returns the log."""
    layers = _layers(spark, "quote_append")
    seed_quote_log(spark, layers, _quote_log(spark, root))
    rows = quote_rows(normalize_quotes(_payloads(spark, root)))
    append_quotes(spark, layers, rows)
    return quote_log(spark, layers)


def load_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Valid quote rows with one load time stamped on all of them."""
    valid = normalize_quotes(_payloads(spark, root)).where(F.size("failed") == 0)
    return with_load_stamp(valid).select(*schemas.QUOTE_COLUMNS)


def bar_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars each request asks for: its ticker with start_date <= date < end_date."""
    return select_requested(_vendor(spark, root), _requests(spark, root))


def bar_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars in raw-table types with the bar rules each row fails."""
    return coerce_bars(_vendor(spark, root))


def bar_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Insert every landed vendor bar whose key is not stored (lowest seq wins); returns the
    bar table after the load."""
    layers = _seeded(spark, root, "bar_insert_if_absent")
    load_bars(spark, layers, _vendor(spark, root), None)
    return bar_table(spark, layers)


def layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the layers and their typed raw tables, fill the bar table from its snapshot and
    return it scanned by name."""
    layers = _seeded(spark, root, "layer_tables")
    return spark.table(layers.bars)


def _feature(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return single_feature(clean_bars(_stored(spark, root)), name)

    run.__name__ = name
    run.__doc__ = f"ticker, dt and {name} of every clean stored bar, computed on its own."
    return run


ret_1d = _feature("ret_1d")
ret_5d = _feature("ret_5d")
ret_20d = _feature("ret_20d")
vol_20d = _feature("vol_20d")
ma_50 = _feature("ma_50")
ma_200 = _feature("ma_200")
vwap_10 = _feature("vwap_10")
vol_zscore = _feature("vol_zscore")
rsi_14 = _feature("rsi_14")


def avg_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """ticker, dt, avg_gain, avg_loss of every clean stored bar (the inputs of rsi_14)."""
    return gain_loss(clean_bars(_stored(spark, root)))


# Further reports ------------------------------------------------------------------------------


def trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of weekdays (outside fixed holidays) with no stored bar, per ticker."""
    return _trading_gaps(_stored(spark, root))


def split_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Likely unadjusted splits in the stored bars and the history of an older installation."""
    return history.split_candidates(clean_bars(history.with_archive(_archive(spark, root), _stored(spark, root))))


def split_adjusted_features(spark: SparkSession, root: str) -> DataFrame:
    """Gold features over the whole history on each ticker's newest price basis."""
    bars = clean_bars(history.with_archive(_archive(spark, root), _stored(spark, root)))
    return build_features(history.split_adjusted(bars), WIDE_SPEC)


def live_features(spark: SparkSession, root: str) -> DataFrame:
    """Gold features of the bar that each ticker's latest quote would make today."""
    bars = _stored(spark, root).unionByName(bar_rows(_new_bars(spark, root), _dt.datetime(1970, 1, 1)))
    return recent.live_features(latest_quotes(_payloads(spark, root)), bars)


def signal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What prices did 1, 5 and 20 bars after a signal, against all bars."""
    return history.signal_outcomes(_gold(spark, root))


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The fewest fetch requests for the missing and restated days of each ticker."""
    return history.backfill_requests(_stored(spark, root), restatement_report(spark, root))


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Every logged quote with the features known before its day, for tests without look-ahead."""
    return history.features_before(_quote_log(spark, root), _gold(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's values of a month have moved from all earlier ones, and how many are missing."""
    return _feature_drift(_gold(spark, root))


def ticker_peers(spark: SparkSession, root: str) -> DataFrame:
    """The ten tickers whose daily returns correlate most with each ticker's, for hedges and pair trades."""
    return closest_peers(_gold(spark, root))


def volatility_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Volatility forecast over the next 20 bars, by models that know only earlier years, with the outcome."""
    return _volatility_forecast(_gold(spark, root))


def intraday_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute bars per ticker from the valid landed quotes."""
    return intraday_bars(_payloads(spark, root), 5)
