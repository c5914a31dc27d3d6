"""Versioned tables: write a complete new version, then publish it.

A table root holds ``versions/<id>/`` folders of Parquet data and a
``manifest`` folder of JSON records.  A build writes its version folder
first and appends its manifest record only after the write has committed,
so readers, who take the newest version named in the manifest, never see a
partial build: a failed or interrupted build leaves an unlisted folder and
the previous version stays the current one.  Appending a record is itself a
single-file commit.  Only Spark readers and writers are used, so the same
code runs on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version string, built_at double, path string, rows bigint"


@dataclass(frozen=True)
class Version:
    """A published version: its id, completion time (epoch seconds) and folder."""

    version: str
    built_at: float
    path: str
    rows: int


def _new_version_id(now: float) -> str:
    return f"{int(now * 1000):015d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, clock: Callable[[], float] = time.time,
            partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> Version:
    """Write ``df`` as a new version under ``root`` and publish it.

    ``options`` go to the Parquet writer.  The row count recorded in the manifest comes from the write itself
    (a second, cheap scan of the freshly written files).
    """
    spark = df.sparkSession
    vid = _new_version_id(clock())
    path = f"{root.rstrip('/')}/versions/{vid}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _list_version(spark, root, Version(vid, float(clock()), path, spark.read.parquet(path).count()))


def _list_version(spark: SparkSession, root: str, record: Version) -> Version:
    """Name a written version in the manifest, which makes it the current one."""
    (spark.createDataFrame([(record.version, record.built_at, record.path, record.rows)],
                           MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/manifest"))
    return record


def publish_all(tables: dict[str, DataFrame], root: str, clock: Callable[[], float] = time.time) -> Version:
    """Write several tables as one version, so that readers get all of them from the same run.

    ``rows`` of the version adds up all tables.  If any write fails, nothing is published.
    """
    vid = _new_version_id(clock())
    path = f"{root.rstrip('/')}/versions/{vid}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    spark = next(iter(tables.values())).sparkSession
    rows = sum(spark.read.parquet(f"{path}/{name}").count() for name in tables)
    return _list_version(spark, root, Version(vid, float(clock()), path, rows))


def read_table(spark: SparkSession, version: Version, name: str) -> DataFrame:
    """One of the tables that :func:`publish_all` wrote together."""
    return spark.read.parquet(f"{version.path}/{name}")


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """The newest published version under ``root``, or None before the first one."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/manifest")
        rows = manifest.orderBy(F.col("built_at").desc(), F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    r = rows[0]
    return Version(r["version"], r["built_at"], r["path"], r["rows"])


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Rows of a published version."""
    return spark.read.parquet(version.path)


def publish_and_read(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` as a new version and return the written rows."""
    return read_version(df.sparkSession, publish(df, root))


def refresh(spark: SparkSession, root: str, build: Callable[[], DataFrame],
            ttl_seconds: float = 300.0, clock: Callable[[], float] = time.time) -> DataFrame:
    """Serve the newest version if it is younger than ``ttl_seconds``, else rebuild.

    A rebuild reads the current sources through ``build`` and publishes a new
    version; while it runs, other readers keep getting the previous one.
    """
    current = latest_version(spark, root)
    if current is not None and clock() - current.built_at < ttl_seconds:
        return read_version(spark, current)
    return read_version(spark, publish(build(), root, clock))
