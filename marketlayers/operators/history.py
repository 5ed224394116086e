"""Bars taken over from another installation, and what long histories tell.

Every window is over one ticker's bars or days, which grow with the years and not with the tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlayers.functions.rules import failed_rules
from marketlayers.operators.bars import KEY, VALUE_COLUMNS, absent_keys
from marketlayers.operators.calendar import is_trading_day
from marketlayers.operators.cleaning import is_clean
from marketlayers.operators.joins import by_ticker
from marketlayers.schemas import BAR_COLUMNS, TICKER_MAX_LEN

#: Split factors as numerator and denominator: what a split multiplies the price by.
SPLITS = ((1, 2), (1, 3), (2, 1))
HORIZONS = (1, 5, 20)
FEATURES = ("ret_1d", "ret_5d", "ret_20d", "vol_20d", "ma_50", "ma_200", "vwap_10", "vol_zscore", "rsi_14")


def _by_date() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("dt")


def archive_failures() -> Column:
    """Names of the table rules that a row of another installation fails: fields present, ticker length."""
    missing = {f"{c}_missing": F.col(c).isNull() for c in (*KEY, *VALUE_COLUMNS)}
    return failed_rules(missing | {"ticker_too_long": F.char_length("ticker") > TICKER_MAX_LEN})


def archive_winners(archive: DataFrame) -> DataFrame:
    """Valid rows of ``archive``, of each key the one with the lowest ``row_id``; load times are kept."""
    first = F.min(F.struct("row_id", *VALUE_COLUMNS, "loaded_at")).alias("first")
    valid = archive.where(F.size(archive_failures()) == 0)
    return valid.groupBy(*KEY).agg(first).select(*KEY, "first.*").select(*BAR_COLUMNS)


def with_archive(archive: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored bars and the winners of ``archive`` with other keys."""
    return stored.select(*BAR_COLUMNS).unionByName(absent_keys(archive_winners(archive), stored))


def _split_names() -> Column:
    """The split factor near close / prev_close as text, or null."""
    return F.coalesce(*(
        F.when((10 * d * F.col("close")).between(9 * n * F.col("prev_close"), 11 * n * F.col("prev_close")),
               f"{n}/{d}" if d > 1 else str(n)) for n, d in SPLITS))


def _with_previous(clean: DataFrame) -> DataFrame:
    return clean.withColumns({"prev_dt": F.lag("dt").over(_by_date()), "prev_close": F.lag("close").over(_by_date())})


def split_candidates(clean: DataFrame) -> DataFrame:
    """Clean bars whose close is within 10 % of a split factor times the close of the bar before."""
    pairs = _with_previous(clean.select(*KEY, "close"))
    ratio = F.col("close").cast("double") / F.col("prev_close").cast("double")
    return pairs.select("*", ratio.alias("ratio"), _split_names().alias("split")).where("split IS NOT NULL")


def _quotient(number: Column, by: Column) -> Column:
    """``number / by``, both whole and ``by`` positive, rounded half away from zero to a whole number."""
    twice = 2 * number + by
    return ((twice - twice % (2 * by)) / (2 * by)).cast("decimal(38,0)")


def split_adjusted(clean: DataFrame) -> DataFrame:
    """Clean bars on the newest price basis of their ticker: ticker, dt, open, close, volume.

    Prices are multiplied by the factors of all later splits of the ticker, and the volume is divided
    by them. Every factor is a power of 2 times a power of 3, so the product is kept as two exponents
    and applied at once, in whole numbers. Bars whose price falls to 0 go.
    """
    powers = {"1/2": (-1, 0), "1/3": (0, -1), "2": (1, 0)}
    rows = _with_previous(clean.select(*KEY, "open", "close", "volume")).withColumn("split", _split_names())
    for k, name in enumerate(("twos", "threes")):
        exponent = F.coalesce(*(F.when(F.col("split") == x, p[k]) for x, p in powers.items()), F.lit(0))
        rows = rows.withColumn(name, exponent)
    every = Window.partitionBy("ticker")
    until = _by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = {c: F.sum(c).over(every) - F.sum(c).over(until) for c in ("twos", "threes")}

    def power(base: int, exponent: Column) -> Column:  # exact as double: 2^n always, 3^n up to 33
        return F.pow(F.lit(float(base)), F.greatest(exponent, F.lit(0))).cast("decimal(20,0)")

    rows = rows.withColumns(later)
    up = power(2, F.col("twos")) * power(3, F.col("threes"))
    down = power(2, -F.col("twos")) * power(3, -F.col("threes"))
    rows = rows.withColumns({"up": up.cast("decimal(38,0)"), "down": down.cast("decimal(38,0)")})

    def price(c: str) -> Column:
        units = (F.col(c) * 10000).cast("decimal(16,0)")
        return (_quotient((units * F.col("up")).cast("decimal(38,0)"), F.col("down")) / 10000).cast("decimal(18,4)").alias(c)

    volume = _quotient((F.col("volume").cast("decimal(19,0)") * F.col("down")).cast("decimal(38,0)"), F.col("up"))
    return rows.select(*KEY, price("open"), price("close"), volume.alias("volume")).where(is_clean())


def signal_outcomes(gold: DataFrame) -> DataFrame:
    """Returns over the bars after each signal, and after all bars, for each horizon."""
    close = F.col("close").cast("double")
    later = [((F.lead("close", h).over(_by_date()).cast("double") - close) / close).alias(f"after_{h}") for h in HORIZONS]
    fired = F.array_compact(F.array(F.lit("all"), F.when(F.col("rsi_14") > 70, "overbought"),
                                    F.when(F.col("vol_zscore") > 2, "volume_anomaly")))
    outcomes = F.array(*(F.struct(F.lit(h).alias("horizon"), F.col(f"after_{h}").alias("outcome")) for h in HORIZONS))
    rows = gold.select("rsi_14", "vol_zscore", *later).select(F.explode(fired).alias("signal"), outcomes.alias("outcomes"))
    return rows.select("signal", F.inline("outcomes")).where("outcome IS NOT NULL").groupBy("signal", "horizon").agg(
        F.count("*").alias("n"), F.avg("outcome").alias("mean_return"), F.stddev_samp("outcome").alias("sd_return"),
        F.avg((F.col("outcome") > 0).cast("int")).alias("share_up"))


def backfill_requests(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """The fewest date ranges with all missing and restated days of each ticker and no good one.

    ``restated`` has the keys of stored bars that a vendor now delivers with other values. Missing days
    are looked for between one stored day and the next, so a task only sorts the stored days of its
    tickers, and gets about as many of them whatever the size of the table.
    """
    keys = stored.select(*KEY, F.lit(True).alias("stored"), F.lit(0).alias("restated")).unionByName(
        restated.select(*KEY).distinct().select("*", F.lit(False).alias("stored"), F.lit(1).alias("restated")))
    days = by_ticker(keys, stored.count()).groupBy(*KEY).agg(
        F.max("stored").alias("stored"), F.max("restated").alias("restated")).where("stored")
    # Needed days with as many good days before them have no good day between them.
    good_before = F.count_if(F.col("restated") == 0).over(_by_date()) - (F.col("restated") == 0).cast("int")
    days = days.select(*KEY, "restated", F.lag("dt").over(_by_date()).alias("before"), good_before.alias("good_before"))
    between = F.filter(F.sequence(F.date_add("before", 1), F.date_sub("dt", 1)), lambda day: is_trading_day(day))
    days = days.withColumn("missing", F.when(F.date_diff("dt", "before") > 1, between).otherwise(F.array()))
    again = F.when(F.col("restated") > 0, F.col("dt"))
    return days.where("restated > 0 OR size(missing) > 0").groupBy("ticker", "good_before").agg(
        F.min(F.least(F.get("missing", F.lit(0)), again)).alias("start_date"),
        F.date_add(F.max(F.greatest(F.array_max("missing"), again)), 1).alias("end_date"),
        F.sum(F.size("missing")).alias("missing"), F.sum("restated").alias("restated")).drop("good_before")


def features_before(quotes: DataFrame, gold: DataFrame) -> DataFrame:
    """Each quote with its ticker's newest features from before the day of its capture.

    The features are looked up once for each ticker and day, then joined to the quotes by both, so a
    ticker with very many quotes is spread over its days.
    """
    known = F.struct(F.col("dt").alias("feature_dt"), *FEATURES)
    asked = quotes.select("ticker", F.to_date("ts").alias("dt")).distinct()
    days = gold.select(*KEY, known.alias("known")).unionByName(asked, allowMissingColumns=True)
    # On one day, the question comes before the bar.
    order = Window.partitionBy("ticker").orderBy("dt", F.col("known").isNotNull())
    found = days.withColumn("found", F.last("known", ignorenulls=True).over(order)).where("known IS NULL")
    found = found.select(F.col("ticker").alias("of"), F.col("dt").alias("day"), "found")
    on = (F.col("ticker") == F.col("of")) & (F.to_date("ts") == F.col("day"))
    return quotes.join(found, on, "left").select("ticker", "price", "volume", "ts", "source", "found.*")
