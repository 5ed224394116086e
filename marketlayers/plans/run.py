"""The end-to-end load: layers, quotes, bars, views, then the gold features.

One job over all tickers replaces polling ticker by ticker. A failing step raises and stops the
run; steps already finished stay done, and rerunning is safe: bars are inserted only when absent,
while quotes are appended again, as each run is a new poll.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marketlayers.plans.catalog import Layers, create_layers, publish_views
from marketlayers.plans.loads import load_bars, load_quotes


def run_all(
    spark: SparkSession,
    layers: Layers,
    payloads: DataFrame,
    vendor: DataFrame,
    requests: DataFrame | None,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Create the layers if missing, load quotes, load requested bars, publish the views and
    return the gold view over the bar table after the load."""
    create_layers(spark, layers)
    load_quotes(spark, layers, payloads, at=at)
    load_bars(spark, layers, vendor, requests, at=at)
    return publish_views(spark, layers)
