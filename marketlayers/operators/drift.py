"""How far the features of each month have moved from all earlier history.

Equal values are counted once for each month before anything else, and the counted values are dealt
into ranges, as many as the rows need. Each range is then compared by itself, from the number of values
that lie below it, so that no task holds a whole feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlayers.operators.history import FEATURES
from marketlayers.operators.joins import task_count
from marketlayers.session import materialize

#: Values that are compared at once; each takes one number for every month.
STEP = 8192


def _distances(values: pa.Table, months: pa.Table) -> pa.Table:
    """The largest distance of each month from the months before it, over the values of one range."""
    months = months.sort_by("at")
    n, ref_n, below = (months.column(c).to_numpy().astype(np.float64) for c in ("n", "ref_n", "below"))
    values = values.sort_by("value")
    column = np.searchsorted(months.column("at").to_numpy(), values.column("month").to_numpy())
    count = values.column("n").to_numpy()
    points, row = np.unique(values.column("value").to_numpy(), return_inverse=True)
    most = np.zeros(len(n))
    for at in range(0, len(points), STEP):
        some = slice(*np.searchsorted(row, [at, at + STEP]))
        upto = np.zeros((min(STEP, len(points) - at), len(n)))
        upto[row[some] - at, column[some]] = count[some]
        upto = below + upto.cumsum(axis=0)
        earlier = upto.cumsum(axis=1) - upto
        most = np.maximum(most, np.abs(upto / np.maximum(n, 1) - earlier / np.maximum(ref_n, 1)).max(axis=0))
        below = upto[-1]
    return pa.table({"feature": months.column("of"), "month": months.column("at"), "distance": pa.array(most)})


def counted_values(gold: DataFrame) -> DataFrame:
    """How often each month has each value of a feature, dealt into ranges (``part``) of bounded size.

    Returns are rounded to 6 places, as the other features are when they are computed.
    """
    value = {c: F.col(c).cast("decimal(20,6)") if c.startswith("ret_") else F.col(c) for c in FEATURES}
    named = F.array(*(F.struct(F.lit(c).alias("feature"), v.cast("double").alias("value")) for c, v in value.items()))
    rows = gold.select(F.trunc("dt", "month").alias("month"), F.inline(named))
    ranges = task_count(gold, gold.count() * len(FEATURES))
    return materialize(rows.groupBy("feature", "value", "month").agg(F.count("*").alias("n"))
                       .repartitionByRange(ranges, "feature", "value").withColumn("part", F.spark_partition_id()))


def feature_drift(gold: DataFrame) -> DataFrame:
    """Per feature and month: values, nulls, earlier values, and the distance of the two distributions.

    ``distance`` is the largest difference between the share of the month's values and the share of
    all earlier values that are at most x, over all x; null where either has no value.
    """
    counted = counted_values(gold)
    before = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counted.groupBy("feature", "month").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
    ).withColumn("ref_n", F.coalesce(F.sum("n").over(before), F.lit(0)))

    known = counted.where("value IS NOT NULL")
    here = known.groupBy("feature", "part", "month").agg(F.sum("n").alias("here"))
    lower = Window.partitionBy("feature", "month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (months.join(here.select("feature", "part").distinct(), "feature").join(here, ["feature", "part", "month"], "left")
              .select(F.col("feature").alias("of"), F.col("part").alias("range"), F.col("month").alias("at"), "n", "ref_n",
                      F.coalesce(F.sum("here").over(lower), F.lit(0)).alias("below")))
    found = known.groupBy("feature", "part").cogroup(ranges.groupBy("of", "range")).applyInArrow(
        _distances, "feature string, month date, distance double")
    most = found.groupBy("feature", "month").agg(F.max("distance").alias("distance"))
    return months.join(most, ["feature", "month"], "left").select(
        "feature", "month", "n", "nulls", "ref_n", F.when((F.col("n") > 0) & (F.col("ref_n") > 0), F.col("distance")).alias("distance"))
