"""The raw quote log: recent loads beside older quotes by the day of their capture.

Every load adds a partition of its own, which a retried load replaces. A rebuild moves all loads into
partitions by day and starts an empty table for the next ones. ``quotes`` is a view over both tables,
so readers see the old log until the new one is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlayers import schemas
from marketlayers.operators.quotes import log_failures, rebuilt_log
from marketlayers.plans.catalog import DAY, DAYS, LOADS, Layers, new_loads_table, quote_log, show_quotes
from marketlayers.plans.loads import new_load_id, replace_partition
from marketlayers.plans.versions import note_written, remove_folder, remove_written, table_property

def prepare_log(spark: SparkSession, layers: Layers, quotes: DataFrame) -> Callable[[], None]:
    """Write ``quotes`` by day as the whole log. Readers see it once the returned function is called."""
    name = uuid.uuid4().hex[:12]
    folder, days = note_written(layers.path("tables", "quotes", f"days-{name}")), f"{layers.quotes}_days_{name}"
    # Rebalancing gives each day few files of a good size, and splits a day with very many quotes.
    rows = quotes.select(*schemas.QUOTE_COLUMNS, F.to_date("ts").alias(DAY)).hint("rebalance", DAY)
    rows.write.partitionBy(DAY).parquet(folder)
    spark.sql(f"CREATE TABLE {days} ({schemas.ddl(schemas.QUOTES)}, `{DAY}` date) USING parquet "
              f"PARTITIONED BY (`{DAY}`) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {days} RECOVER PARTITIONS")
    loads = new_loads_table(spark, layers)
    return partial(show_quotes, spark, layers, loads, days)


def rebuild_quote_log(spark: SparkSession, layers: Layers, load_id: str | None = None) -> list[str]:
    """Keep each valid quote once, by day of capture, and the earliest time at which it was loaded.

    Rows that break a table rule go to quarantine with the rules they fail. Then the tables that the
    log consisted of are dropped, and with them the staging copies of quote loads: results of earlier
    loads can't be read any more. Only folders that this process has written are removed; the others
    are returned, for the storage's own clean-up.
    """
    checked = quote_log(spark, layers).withColumn("failed", log_failures())
    replace_partition(checked.where(F.size("failed") > 0), layers.log_rejects, load_id or new_load_id())
    prepare_log(spark, layers, rebuilt_log(quote_log(spark, layers)))()
    return drop_old_logs(spark, layers)


def drop_old_logs(spark: SparkSession, layers: Layers) -> list[str]:
    """Drop what the log does not consist of any more; returns folders that other processes wrote."""
    used = {table_property(spark, layers.quotes, key) for key in (LOADS, DAYS)}
    left = []
    for row in spark.sql(f"SHOW TABLES IN {layers.bronze} LIKE 'quotes_*'").collect():
        name, kind, version = f"{layers.bronze}.{row.tableName}", *row.tableName.split("_")[1:]
        if name not in used:
            spark.sql(f"DROP TABLE {name}")
            folder = layers.path("tables", "quotes", f"{kind}-{version}")
            if not remove_folder(spark, folder):
                left.append(folder)
    remove_written(spark, layers.path("staging", "quotes"))
    return left
