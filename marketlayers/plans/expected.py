"""DuckDB SQL stating what the named queries return, used to test them.

Each statement runs over the same tables registered as views under their names. The SQL pieces
are ``.sql`` files beside the operators that compute the same thing; this module only assembles
them, naming shared pieces (``gold``, ``coerced``, ``requested``, ``new_bars``) in a WITH clause.
Queries whose rows carry a load time, or whose result is approximate, have no entry.
"""

from __future__ import annotations

from pathlib import Path

_OPERATORS = Path(__file__).resolve().parent.parent / "operators"


def sql_file(name: str) -> str:
    """Text of ``operators/<name>.sql``."""
    return (_OPERATORS / f"{name}.sql").read_text()


def _with(body: str, **pieces: str) -> str:
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in pieces.items())
    return f"WITH {ctes}\n{body}"


def _gold_over(bars_sql: str) -> str:
    """Gold features over a bar relation given as SQL, in place of stored_bars."""
    return sql_file("gold_features").replace("FROM stored_bars", f"FROM ({bars_sql}) AS bars")


def repaired_bars_sql() -> str:
    """DuckDB SQL of the bar table after a repair, without load times."""
    return _with("SELECT * FROM repaired", coerced=sql_file("coerced_vendor_bars"), restated_bars=sql_file("restatements"),
                 requests=sql_file("backfill_requests"), repaired=sql_file("repaired_bars"))


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    gold = sql_file("gold_features")
    coerced = sql_file("coerced_vendor_bars")
    requested = sql_file("requested_vendor_bars")
    requested_coerced = f"SELECT * FROM ({coerced}) WHERE seq IN (SELECT seq FROM ({requested}))"
    new_bars = sql_file("new_bars")
    after_load = (
        "SELECT ticker, open, high, low, close, volume, dt FROM stored_bars UNION ALL "
        "SELECT ticker, open, high, low, close, volume, dt FROM new_bars"
    )

    def on_gold(name: str) -> str:
        return _with(sql_file(name), gold=gold)

    loaded_gold = _with("SELECT * FROM after_gold", coerced=requested_coerced, new_bars=new_bars,
                        after_gold=_gold_over(after_load))
    streamed_gold = _with("SELECT * FROM after_gold", coerced=coerced, new_bars=new_bars,
                          after_gold=_gold_over(after_load))
    features = {
        name: _with(f"SELECT ticker, dt, {name} FROM gold", gold=gold)
        for name in ("ret_1d", "ret_5d", "ret_20d", "vol_20d", "ma_50", "ma_200", "vwap_10",
                     "vol_zscore", "rsi_14")
    }
    return {
        **features,
        "avg_gain_loss": sql_file("gain_loss"),
        "bar_coerce": _with(
            "SELECT seq, ticker, dt, open, high, low, close, volume, failed FROM coerced",
            coerced=coerced,
        ),
        "bar_range_scan": requested,
        "layer_tables": "SELECT * FROM stored_bars",
        "gold_features": gold,
        "layer_views": gold,
        "feature_join": gold,
        "full_run": loaded_gold,
        "gold_refresh": loaded_gold,
        "gold_stream": streamed_gold,
        "signal_stream": _with(sql_file("signal_board"), coerced=coerced, new_bars=new_bars,
                               gold=_gold_over(after_load)),
        "silver_clean": sql_file("silver_clean"),
        "silver_rejects": sql_file("silver_rejects"),
        "bar_sanity_report": sql_file("bar_sanity"),
        "unique_key_check": sql_file("bar_key_audit"),
        "contract_bars": _with(sql_file("contract_bars"), coerced=coerced),
        "ingest_preview": _with(sql_file("ingest_preview"), requested=requested),
        "request_misses": sql_file("request_misses"),
        "late_bar_report": _with(sql_file("late_bars"), coerced=requested_coerced,
                                 new_bars=new_bars),
        "restatement_report": _with(sql_file("restatements"), coerced=coerced),
        "bar_load_report": _with(sql_file("bar_load_report"), coerced=coerced,
                                 requested=requested),
        "ticker_summary": sql_file("ticker_summary"),
        "quote_bar_reconcile": sql_file("quote_bar_reconcile"),
        "quote_repeat_audit": sql_file("quote_repeats"),
        "ticker_variants": sql_file("ticker_variants"),
        "frame_conflicts": sql_file("frame_conflicts"),
        "rsi_overbought": on_gold("overbought"),
        "volume_anomalies": on_gold("volume_anomalies"),
        "signal_board": on_gold("signal_board"),
        "signal_counts_daily": on_gold("signal_counts_daily"),
        "gold_sorted": on_gold("gold_sorted"),
        "latest_features": on_gold("latest_features"),
        "recent_sample": on_gold("recent_sample"),
        "latest_per_ticker": on_gold("latest_per_ticker"),
        "gold_range": on_gold("gold_range"),
        "signal_outcomes": _with("SELECT * FROM by_signal", gold=gold,
                                 by_signal=sql_file("signal_outcomes")),
        "feature_drift": _with("SELECT * FROM drift", gold=gold, drift=sql_file("feature_drift")),
        "ticker_peers": _with("SELECT * FROM peers", gold=gold, peers=sql_file("ticker_peers")),
        "point_in_time_features": on_gold("features_before"),
        "split_candidates": _with(sql_file("split_candidates"), all_bars=sql_file("with_archive")),
        "bar_history_import": sql_file("with_archive"),
        "split_adjusted_features": _with(
            "SELECT * FROM adjusted_gold", all_bars=sql_file("with_archive"), splits=sql_file("split_candidates"),
            adjusted=sql_file("split_adjusted_bars"),
            adjusted_gold=_gold_over("SELECT * FROM adjusted").replace("DECIMAL(12, 4)", "DECIMAL(18, 4)")),
        "quote_log_rebuild": sql_file("rebuilt_quote_log"),
        "load_undo": _gold_over(sql_file("bars_before_undo")),
        "backfill_requests": _with("SELECT * FROM requests", coerced=coerced,
                                   restated_bars=sql_file("restatements"),
                                   requests=sql_file("backfill_requests")),
    }
