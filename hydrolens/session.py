"""Session settings and the shared folder that jobs write to.

Jobs that write tables (snapshots, quarantine tables, streaming outputs and
their checkpoints, intermediate results) put them where every executor can
read them: under ``spark.checkpoint.dir``.  A session on one machine may leave
that unset and use its warehouse folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings this package is tuned for.  Adaptive execution re-plans joins at
#: run time (a join side that turns out small is broadcast, a skewed shuffle
#: partition is split) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "hydrolens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder that the driver and all executors share.

    Order of preference: the ``spark.checkpoint.dir`` setting, the checkpoint
    folder set on the SparkContext, and in a local session the warehouse
    folder.  By default that is a folder of one machine, so a cluster needs one
    of the others.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), "hydrolens", *parts])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared location and read it back.

    Later steps then start from files that outlive any executor, read only the
    columns they use, and know the table's size when they plan a join.
    """
    path = shared_dir(df.sparkSession, "work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
