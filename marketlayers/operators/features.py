"""Per-ticker rolling features of the gold layer.

Every feature is a trailing ROWS frame over one ticker's clean bars ordered by date: windows count
bars, not days, and short frames at the start of a history still give a value. All frames share
one partitioning (ticker) and one order (dt), so the whole feature set costs a single shuffle and a
single sort; the plan has two Window operators (one over the bars, one over the one-bar return)
and no join.

Skew: the window groups are tickers, and a ticker's group is bounded by its number of trading days,
because the raw bar table is unique on (ticker, dt): about 250 rows a year whatever the size of
the data. More data means more groups, never a bigger one, so the hash shuffle on ticker stays
balanced at any scale and no group needs splitting.

Each feature is written once, as a SQL expression, and used both by :func:`build_features` (through
``selectExpr``) and by the published gold view (:func:`gold_view_sql`).

Exactness
---------
* Moving averages and VWAP use a running sum minus the running sum ``n`` rows back, so a 200-bar
  mean costs O(1) per row instead of re-aggregating the frame. Closes are summed as integers in
  units of 0.0001; the mean is rounded in integer form, ``(2S + k) div 2k``.
* VWAP is rounded the same way, ``(2N + V) div (2V)`` with N the price-volume sum in 1e-4 units
  and V the volume sum, because a decimal quotient would be cut to 6 places first.
* Returns, volatility, z-score and RSI are doubles; RSI's zero tests are exact because a gain is
  positive exactly when the close rose.
* Decimals are produced by CAST, which rounds half away from zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlayers.operators.cleaning import CLEAN_CONDITION

PARTITION = "PARTITION BY ticker ORDER BY dt"


def _last(n: int) -> str:
    return f"({PARTITION} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _every() -> str:
    return f"({PARTITION} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _through(n: int) -> str:
    return f"({PARTITION} ROWS BETWEEN UNBOUNDED PRECEDING AND {n} PRECEDING)"


@dataclass(frozen=True)
class FeatureSpec:
    """Window lengths of the gold features; the defaults are the gold layer's."""

    returns: tuple[int, ...] = (1, 5, 20)
    volatility: int = 20
    moving_averages: tuple[int, ...] = (50, 200)
    vwap: int = 10
    zscore: int = 20
    rsi: int = 14
    #: Types of mean prices, of sums of closes in units of 0.0001, and of sums of volumes.
    price: str = "DECIMAL(12,4)"
    close_sum: str = "BIGINT"
    volume_sum: str = "DECIMAL(19,0)"

    @property
    def lookback(self) -> int:
        """Clean bars before a row that can change it: the longest frame minus one, or a lag."""
        return max(
            max(self.returns),
            self.volatility,  # a frame of returns, each reaching one more bar back
            max(self.moving_averages) - 1,
            self.vwap - 1,
            self.zscore - 1,
            self.rsi,
        )

    # Stage 1: windows over the bars.
    def return_exprs(self) -> list[tuple[str, str]]:
        out = []
        for n in self.returns:
            prev = f"CAST(lag(close, {n}) OVER ({PARTITION}) AS DOUBLE)"
            out.append((f"ret_{n}d", f"(CAST(close AS DOUBLE) - {prev}) / {prev}"))
        return out

    def moving_average_parts(self) -> list[tuple[str, str]]:
        # Closes in units of 0.0001 as bigint: exact, and a running sum over a daily history
        # stays far below the 64-bit limit (it would take millions of bars at the price cap).
        units = f"CAST(close * 10000 AS {self.close_sum})"
        parts = [
            ("_rn", f"row_number() OVER ({PARTITION})"),
            ("_csum", f"sum({units}) OVER {_every()}"),
        ]
        parts += [(f"_csum_{n}", f"sum({units}) OVER {_through(n)}") for n in self.moving_averages]
        return parts

    def vwap_parts(self) -> list[tuple[str, str]]:
        # Running sums minus the running sums n rows back: two additions per row instead of
        # re-adding the whole frame. The price-volume sum stays decimal (it can pass 2^63).
        n = self.vwap
        every = f"({PARTITION} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        return [
            ("_pv_all", f"sum(close * volume) OVER {every}"),
            ("_pv_old", f"sum(close * volume) OVER {_through(n)}"),
            # A volume may come close to 2^63, so their sums are decimals too.
            ("_vs_all", f"sum(CAST(volume AS {self.volume_sum})) OVER {every}"),
            ("_vs_old", f"sum(CAST(volume AS {self.volume_sum})) OVER {_through(n)}"),
        ]

    def zscore_parts(self) -> list[tuple[str, str]]:
        n = self.zscore
        return [
            ("_vmean", f"avg(CAST(volume AS DOUBLE)) OVER {_last(n)}"),
            ("_vsd", f"stddev_samp(volume) OVER {_last(n)}"),
        ]

    # Stage 2: windows over the one-bar return, and final values of stage 1.
    def volatility_expr(self) -> tuple[str, str]:
        return (
            f"vol_{self.volatility}d",
            f"CAST(stddev_samp(ret_1d) OVER {_last(self.volatility)} AS DECIMAL(20,6))",
        )

    def gain_loss_exprs(self) -> list[tuple[str, str]]:
        f = _last(self.rsi)
        return [
            ("_gain", f"avg(greatest(coalesce(ret_1d, 0D), 0D)) OVER {f}"),
            ("_loss", f"avg(greatest(-coalesce(ret_1d, 0D), 0D)) OVER {f}"),
        ]

    def moving_average_exprs(self) -> list[tuple[str, str]]:
        out = []
        for n in self.moving_averages:
            total = f"(_csum - coalesce(_csum_{n}, 0))"
            k = f"least(_rn, {n})"
            # Half away from zero in integer form: (2S + k) div 2k, S > 0 in units of 0.0001.
            rounded = f"(2 * {total} + {k}) DIV (2 * {k})"
            value = f"CAST(CAST({rounded} AS DECIMAL(18,0)) * 0.0001BD AS {self.price})"
            out.append((f"ma_{n}", value))
        return out

    def vwap_expr(self) -> tuple[str, str]:
        pv = "(_pv_all - coalesce(_pv_old, 0))"
        vs = "(_vs_all - coalesce(_vs_old, 0))"
        scaled = f"CAST({pv} * 10000 AS DECIMAL(38,0))"
        return (
            f"vwap_{self.vwap}",
            f"CASE WHEN {vs} > 0 THEN CAST(CAST((2 * {scaled} + {vs}) DIV (2 * {vs})"
            f" AS DECIMAL(20,0)) * 0.0001BD AS {self.price}) END",
        )

    def zscore_expr(self) -> tuple[str, str]:
        return (
            "vol_zscore",
            "CASE WHEN _vsd > 0 THEN CAST((volume - _vmean) / _vsd AS DECIMAL(8,4)) END",
        )

    # Stage 3.
    def rsi_expr(self) -> tuple[str, str]:
        return (
            f"rsi_{self.rsi}",
            "CASE WHEN _gain > 0 AND _loss > 0 THEN "
            "CAST(100 * _gain / (_gain + _loss) AS DECIMAL(5,2)) END",
        )

    def output_columns(self) -> list[str]:
        return (
            ["ticker", "dt", "close", "volume"]
            + [f"ret_{n}d" for n in self.returns]
            + [f"vol_{self.volatility}d"]
            + [f"ma_{n}" for n in self.moving_averages]
            + [f"vwap_{self.vwap}", "vol_zscore", f"rsi_{self.rsi}"]
        )

    def stages(self, carry: tuple[str, ...] = ()) -> list[list[str]]:
        """The three projections, as SQL select lists, that turn clean bars into features."""
        base = ["ticker", "dt", "close", "volume", *carry]
        s1 = base + [
            f"{e} AS {n}"
            for n, e in self.return_exprs()
            + self.moving_average_parts()
            + self.vwap_parts()
            + self.zscore_parts()
        ]
        rets = [f"ret_{n}d" for n in self.returns]
        v_name, v_expr = self.volatility_expr()
        s2 = (
            base
            + rets
            + [f"{v_expr} AS {v_name}"]
            + [f"{e} AS {n}" for n, e in self.gain_loss_exprs()]
            + [f"{e} AS {n}" for n, e in self.moving_average_exprs()]
            + [f"{e} AS {n}" for n, e in (self.vwap_expr(), self.zscore_expr())]
        )
        r_name, r_expr = self.rsi_expr()
        keep = [c for c in self.output_columns() if c != r_name]
        s3 = [c for c in keep if c not in base]
        s3 = base + s3 + [f"{r_expr} AS {r_name}"]
        return [s1, s2, s3]


DEFAULT_SPEC = FeatureSpec()
#: For prices and volumes that splits have multiplied.
WIDE_SPEC = FeatureSpec(price="DECIMAL(18,4)", close_sum="DECIMAL(28,0)", volume_sum="DECIMAL(38,0)")
#: Clean bars before a row that can still change it (199 for the default windows).
LOOKBACK = DEFAULT_SPEC.lookback


def build_features(
    silver: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Gold features of clean bars: one row per input row, with the 13 gold columns.

    ``carry`` names extra input columns passed through unchanged (after the gold columns).
    """
    df = silver
    for stage in spec.stages(carry):
        df = df.selectExpr(*stage)
    return df.select(*spec.output_columns(), *carry)


def features_by_bucket(
    silver: DataFrame, buckets: int, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Gold features with the clean bars hash-partitioned by ticker into ``buckets`` tasks.

    The windows reuse that partitioning (no further shuffle), and each task then holds exactly
    one ticker bucket, so a table partitioned by bucket gets one file per bucket.
    """
    return build_features(silver.repartition(buckets, "ticker"), spec)


def gold_view_sql(silver_table: str, spec: FeatureSpec = DEFAULT_SPEC) -> str:
    """SELECT text of the gold view over a clean-bar relation named ``silver_table``."""
    s1, s2, s3 = spec.stages()
    sql = f"SELECT {', '.join(s1)} FROM {silver_table}"
    sql = f"SELECT {', '.join(s2)} FROM ({sql}) AS bar_windows"
    sql = f"SELECT {', '.join(s3)} FROM ({sql}) AS return_windows"
    return f"SELECT {', '.join(spec.output_columns())} FROM ({sql}) AS features"


def silver_view_sql(bronze_table: str) -> str:
    """SELECT text of the clean-bar view over the raw bar table ``bronze_table``."""
    return (
        "SELECT ticker, dt, open, high, low, close, volume "
        f"FROM {bronze_table} WHERE {CLEAN_CONDITION}"
    )


# Feature sets computed separately, for assembling gold by joins.


def _windowed(silver: DataFrame, exprs: list[tuple[str, str]]) -> DataFrame:
    return silver.selectExpr("ticker", "dt", "close", "volume", *[f"{e} AS {n}" for n, e in exprs])


def feature_sets(silver: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    """The six feature sets as separate relations, each one row per (ticker, dt).

    returns, volatility, moving_averages, vwap, zscore, rsi. Each is defined by the same
    expressions as :func:`build_features`.
    """
    rets = spec.return_exprs()
    r1 = [(n, e) for n, e in rets if n == "ret_1d"]
    with_r = _windowed(silver, r1)
    v_name, v_expr = spec.volatility_expr()
    r_name, r_expr = spec.rsi_expr()
    mas = _windowed(silver, spec.moving_average_parts()).selectExpr(
        "ticker", "dt", *[f"{e} AS {n}" for n, e in spec.moving_average_exprs()]
    )
    vw_name, vw_expr = spec.vwap_expr()
    z_name, z_expr = spec.zscore_expr()
    return {
        "returns": _windowed(silver, rets).drop("close", "volume"),
        "volatility": with_r.selectExpr("ticker", "dt", f"{v_expr} AS {v_name}"),
        "moving_averages": mas,
        "vwap": _windowed(silver, spec.vwap_parts()).selectExpr(
            "ticker", "dt", f"{vw_expr} AS {vw_name}"
        ),
        "zscore": _windowed(silver, spec.zscore_parts()).selectExpr(
            "ticker", "dt", "volume", f"{z_expr} AS {z_name}"
        ).drop("volume"),
        "rsi": with_r.selectExpr(
            "ticker", "dt", *[f"{e} AS {n}" for n, e in spec.gain_loss_exprs()]
        ).selectExpr("ticker", "dt", f"{r_expr} AS {r_name}"),
    }


def gain_loss(silver: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean gain and mean loss of the one-bar return over the RSI frame, unrounded.

    ticker, dt, avg_gain, avg_loss; a NULL return (a history's first bar) counts as 0.
    """
    r1 = [(n, e) for n, e in spec.return_exprs() if n == "ret_1d"]
    return _windowed(silver, r1).selectExpr(
        "ticker", "dt", *[f"{e} AS {n}" for n, e in spec.gain_loss_exprs()]
    ).withColumnRenamed("_gain", "avg_gain").withColumnRenamed("_loss", "avg_loss")


def single_feature(silver: DataFrame, name: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """One gold feature on its own: ticker, dt and the column ``name`` (e.g. ``ma_200``).

    Computed with only the windows that feature needs, by the same expressions as gold.
    """
    sets = feature_sets(silver, spec)
    for rel in sets.values():
        if name in rel.columns:
            return rel.select("ticker", "dt", name)
    raise ValueError(f"unknown feature {name!r}")


def join_features(base: DataFrame, *sets: DataFrame) -> DataFrame:
    """Inner equi-join of one-to-one feature sets to the bars on (ticker, dt)."""
    out = base
    for s in sets:
        out = out.join(s, ["ticker", "dt"], "inner")
    return out


def assembled_features(silver: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Gold rows assembled by joining the six separately computed feature sets to the bars."""
    sets = feature_sets(silver, spec)
    base = silver.select("ticker", "dt", "close", "volume")
    joined = join_features(
        base,
        sets["returns"],
        sets["volatility"],
        sets["moving_averages"],
        sets["vwap"],
        sets["zscore"],
        sets["rsi"],
    )
    return joined.select(*spec.output_columns())
