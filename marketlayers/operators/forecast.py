"""Forecasts of each ticker's volatility over its next 20 bars.

A linear model of logarithms: how much the next volatility will differ from the present one, by how
that compares with the ticker's volatility over shorter and longer times. What the model needs to
know of the past are sums of products, a few dozen for each year, so one pass over the bars trains
the models of all years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.session import materialize

AHEAD = 20
#: Added to a volatility before its logarithm is taken, so that flat prices have one.
FLOOR = 1e-4
#: Pulls the model towards "as volatile as now" while there are few outcomes.
RIDGE = 10.0
#: What a forecast is made of: a constant, four comparisons, and the present volatility.
TERMS = 6


def _log(volatility: Column) -> Column:
    return F.ln(volatility.cast("double") + FLOOR)


def _rows(gold: DataFrame) -> DataFrame:
    """Gold rows with a volatility: what is known on the day (``terms``), and the outcome with its date."""
    by_date = Window.partitionBy("ticker").orderBy("dt")
    now = _log(F.col("vol_20d"))
    spreads = [F.stddev_samp("ret_1d").over(by_date.rowsBetween(1 - n, 0)) for n in (60, 250)]
    spreads.append(F.stddev_samp("ret_1d").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    spreads.append(F.avg(F.abs("ret_1d")).over(by_date.rowsBetween(-4, 0)))
    terms = F.array(F.lit(1.0), *(F.coalesce(_log(s) - now, F.lit(0.0)) for s in spreads), now - F.lit(float(np.log(0.01))))
    later = F.lead(F.struct("dt", "vol_20d"), AHEAD).over(by_date)
    return gold.select("ticker", "dt", "vol_20d", terms.alias("terms"), later["vol_20d"].alias("outcome"),
                       later["dt"].alias("outcome_dt")).where("vol_20d IS NOT NULL")


def _models(rows: DataFrame) -> list[tuple[int, list[float]]]:
    """Each year with the weights learned from all outcomes dated before it. Years are few: one row each is collected."""
    change = _log(F.col("outcome")) - _log(F.col("vol_20d"))
    known = rows.select(F.year(F.coalesce("outcome_dt", "dt")).alias("year"), F.when(
        F.col("outcome").isNotNull(), F.concat("terms", F.array(change))).alias("x"))
    width = TERMS + 1
    cells = [(i, j) for i in range(width) for j in range(i, width)]
    sums = known.groupBy("year").agg(*(F.coalesce(F.sum(F.col("x")[i] * F.col("x")[j]), F.lit(0.0)) for i, j in cells)).collect()
    by_year = {r[0]: r[1:] for r in sums}
    total, models = np.zeros((width, width)), []
    for year in range(min(by_year, default=0), max(by_year, default=-1) + 1):
        if total[0, 0]:
            weights = np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(width - 1), total[:-1, -1])
            models.append((year, weights.tolist()))
        for (i, j), value in zip(cells, by_year.get(year, [0.0] * len(cells))):
            total[i, j] += value
            total[j, i] = total[i, j]
    return models


def volatility_forecast(gold: DataFrame) -> DataFrame:
    """Forecast and outcome of ``vol_20d`` 20 bars later, for each gold row from the second year of outcomes on.

    A row's model has learned only from outcomes dated before the row's year. Rows without a volatility
    have no forecast; a ticker's last 20 rows have no outcome yet.
    """
    rows = materialize(_rows(gold))
    models = gold.sparkSession.createDataFrame(_models(rows), "year int, weights array<double>")
    change = F.aggregate(F.zip_with("terms", "weights", lambda t, w: t * w), F.lit(0.0), lambda a, b: a + b)
    forecast = F.greatest(F.exp(_log(F.col("vol_20d")) + change) - FLOOR, F.lit(0.0))
    return rows.join(F.broadcast(models), F.year("dt") == F.col("year")).select(
        "ticker", "dt", "vol_20d", forecast.alias("forecast"), "outcome")
