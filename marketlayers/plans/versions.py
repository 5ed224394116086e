"""Stored tables that change in one step.

Such a table is a view over its current version, a table partitioned by ticker bucket and year. A job
writes the partitions that it changes into a new folder, makes a version of them and of all others,
which stay where they are, and then points the view to it. That last statement is the only one that
readers notice: they see the table as it was or as it is to be, and a job that stops before has
changed nothing. Appends are the exception: they add files to partitions of the current version.

One job at a time may write a table. Old versions stay for readers that still use them, until
:func:`drop_old_versions`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlayers import schemas

#: Partition columns. The year is 0 in tables without a bar date.
BUCKET, YEAR = "bucket", "year"
_VERSION, _BUCKETS = "marketlayers.version", "marketlayers.buckets"
_PLACE = re.compile(rf"([^/]+)/{BUCKET}=(\d+)/{YEAR}=(\d+)/[^/]+$")
#: Folders written by this process; only these are ever removed.
_written: set[str] = set()


def bucket_of(ticker, buckets: int) -> Column:
    """Bucket of a ticker: ``pmod(hash(ticker), buckets)``, the function Spark's hash
    partitioning uses, so ``repartition(buckets, "ticker")`` puts one bucket in each task."""
    return F.pmod(F.hash(ticker), F.lit(buckets))


def _year(columns: Iterable[str]) -> Column:
    return F.year("dt") if "dt" in columns else F.lit(0)


class Parts:
    """Partitions of a table: the years of some buckets, with ``onwards`` all later years too."""

    def __init__(self, years: dict[int, set[int]], onwards: bool = False):
        self.years = years
        self.onwards = onwards

    def __len__(self) -> int:
        return len(self.years)

    def __contains__(self, part: tuple[int, int]) -> bool:
        years = self.years.get(part[0], ())
        return part[1] in years or bool(self.onwards and years and part[1] >= min(years))

    def buckets(self) -> Column:
        """Whether a row is in one of the buckets, whatever its year."""
        return F.col(BUCKET).isin(sorted(self.years))

    def column(self) -> Column:
        """Whether a row is in one of the partitions; it reaches the scan as a partition filter."""
        alike: dict[tuple[int, ...], list[int]] = {}
        for bucket, years in self.years.items():
            alike.setdefault((min(years),) if self.onwards else tuple(sorted(years)), []).append(bucket)
        each = (F.col(BUCKET).isin(buckets) & (F.col(YEAR) >= years[0] if self.onwards else F.col(YEAR).isin(list(years)))
                for years, buckets in alike.items())
        return reduce(or_, each, F.lit(False))


def touched(rows: DataFrame, buckets: int, onwards: bool = False) -> Parts:
    """The partitions that hold the keys of ``rows``; as many as the table has at most."""
    places = rows.select(bucket_of(F.col("ticker"), buckets).alias(BUCKET), _year(rows.columns).alias(YEAR))
    found: dict[int, set[int]] = {}
    for bucket, year in places.distinct().collect():
        found.setdefault(bucket, set()).add(year)
    return Parts(found, onwards)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for a new table: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def table_property(spark: SparkSession, table: str, key: str) -> str:
    """A property of a table or view."""
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{key}')").first()["value"]


def table_buckets(spark: SparkSession, table: str) -> int:
    """Bucket count a table was created with."""
    return int(table_property(spark, table, _BUCKETS))


def version_of(spark: SparkSession, table: str) -> str:
    """Name of the current version, which has the partition columns too."""
    return table_property(spark, table, _VERSION)


def read_parts(spark: SparkSession, table: str, parts: Column | None = None) -> DataFrame:
    """Rows of the current version, of some partitions only if ``parts`` says which."""
    rows = spark.table(version_of(spark, table))
    return (rows if parts is None else rows.where(parts)).drop(BUCKET, YEAR)


def _placed(rows: DataFrame, schema: StructType, buckets: int) -> DataFrame:
    return rows.select(*schema.fieldNames(), bucket_of(F.col("ticker"), buckets).alias(BUCKET), _year(schema.fieldNames()).alias(YEAR))


def _point(spark: SparkSession, table: str, version: str, schema: StructType, buckets: int) -> None:
    columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{_VERSION}' = '{version}', '{_BUCKETS}' = '{buckets}') "
              f"AS SELECT {columns} FROM {version}")


def _new_version(spark: SparkSession, table: str, folder: str, schema: StructType, name: str) -> str:
    version = f"{table}_{name}"
    spark.sql(f"CREATE TABLE {version} ({schemas.ddl(schema)}, `{BUCKET}` int, `{YEAR}` int) USING parquet "
              f"PARTITIONED BY (`{BUCKET}`, `{YEAR}`) LOCATION '{folder}/{name}'")
    return version


def places(spark: SparkSession, version: str) -> dict[tuple[int, int], str]:
    """The version in whose folder each partition lies."""
    found = (_PLACE.search(x) for x in spark.table(version).inputFiles())
    return {(int(x[2]), int(x[3])): x[1] for x in found if x}


def create(spark: SparkSession, table: str, folder: str, schema: StructType, buckets: int | None = None) -> None:
    """An empty table, unless it exists."""
    if not spark.catalog.tableExists(table):
        name = f"v{uuid.uuid4().hex[:12]}"
        _point(spark, table, _new_version(spark, table, folder, schema, name), schema, buckets or default_buckets(spark))


def prepare(spark: SparkSession, table: str, folder: str, rows: DataFrame, schema: StructType,
            parts: Parts | None = None, buckets: int | None = None) -> Callable[[], None]:
    """Write a version with ``rows`` as the content of ``parts`` (of the whole table if None).

    Readers see it once the returned function is called, so that a job can write several tables
    before it shows any of them. ``rows`` may be computed from the table itself, and must lie in
    ``parts``. The table is created if it is missing.
    """
    exists = spark.catalog.tableExists(table)
    buckets = table_buckets(spark, table) if exists else buckets or default_buckets(spark)
    name = f"v{uuid.uuid4().hex[:12]}"
    _placed(rows, schema, buckets).write.partitionBy(BUCKET, YEAR).parquet(note_written(f"{folder}/{name}"))
    version = _new_version(spark, table, folder, schema, name)
    spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
    if exists and parts is not None:
        kept = {k: place for k, place in places(spark, version_of(spark, table)).items() if k not in parts}
        if kept:
            spark.sql(f"ALTER TABLE {version} ADD " + " ".join(
                f"PARTITION (`{BUCKET}` = {b}, `{YEAR}` = {y}) LOCATION '{folder}/{place}/{BUCKET}={b}/{YEAR}={y}'"
                for (b, y), place in sorted(kept.items())))
    return partial(_point, spark, table, version, schema, buckets)


def replace(spark: SparkSession, table: str, folder: str, rows: DataFrame, schema: StructType,
            parts: Parts | None = None, buckets: int | None = None) -> None:
    """:func:`prepare` a version and show it at once."""
    prepare(spark, table, folder, rows, schema, parts, buckets)()


def append(spark: SparkSession, table: str, rows: DataFrame, schema: StructType) -> None:
    """Add rows to the current version, one file for each partition that gets any."""
    version = version_of(spark, table)
    placed = _placed(rows, schema, table_buckets(spark, table))
    placed.repartition(BUCKET, YEAR).write.mode("append").insertInto(version)
    spark.sql(f"REFRESH TABLE {version}")


def remove_folder(spark: SparkSession, folder: str) -> bool:
    """Remove a folder that this process has written; others stay, and the answer is False."""
    if folder not in _written:
        return False
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _written.discard(folder)
    return True


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove what this process has written below ``folder``."""
    for found in [x for x in _written if x.startswith(f"{folder}/")]:
        remove_folder(spark, found)


def note_written(folder: str) -> str:
    """Remember that this process writes ``folder``, so that it may be removed once it is of no more use."""
    _written.add(folder)
    return folder


def drop_old_versions(spark: SparkSession, table: str, folder: str) -> list[str]:
    """Forget all versions but the current one. Returns folders that are of no more use but were written
    by other processes, for the storage's own clean-up."""
    current = version_of(spark, table)
    database, name = table.split(".", 1)
    used, left = set(places(spark, current).values()) | {current.rsplit("_", 1)[1]}, []
    for row in spark.sql(f"SHOW TABLES IN {database} LIKE '{name}_v*'").collect():
        version, place = f"{database}.{row.tableName}", row.tableName.rsplit("_", 1)[1]
        if version == current or not re.fullmatch(rf"{re.escape(name)}_v[0-9a-f]{{12}}", row.tableName):
            continue
        spark.sql(f"DROP TABLE {version}")
        if place not in used and not remove_folder(spark, f"{folder}/{place}"):
            left.append(f"{folder}/{place}")
    return left
