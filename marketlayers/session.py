"""Session settings and the shared work folder.

Jobs that write tables or keep streaming checkpoints put them under the shared folder that the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every executor (HDFS, S3,
a shared mount); a machine-local folder would lose data when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for. AQE re-plans joins from measured sizes and splits skewed
#: partitions; UTC keeps timestamp_ntz handling identical on every machine.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins on ticker and date may use a partitioning by ticker, which windows leave behind.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the catalog's warehouse folder (``spark.sql.warehouse.dir``,
    shared storage on a cluster) is used instead, under ``_marketlayers``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = f"{warehouse.rstrip('/')}/_marketlayers"
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job; never reused, never removed."""
    return f"{shared_root(spark)}/marketlayers/{name}-{uuid.uuid4().hex[:12]}"


def new_prefix(name: str = "ml") -> str:
    """A fresh catalog namespace prefix, so runs side by side never share tables."""
    return f"{name}_{uuid.uuid4().hex[:8]}_"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, with its lineage cut: a reliable checkpoint when the session has a
    checkpoint folder, else a Parquet copy under the shared root."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_work_folder(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
