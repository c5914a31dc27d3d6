"""Lookups by id read only the row groups that hold the ids."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hydrolens.sources import indexed


def rows_read(df) -> int:
    """Rows that the Parquet reader handed on when ``df``, a scan with filters, was collected."""
    df._jdf.collectToPython()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().get("numOutputRows").get().value()


def test_a_lookup_reads_a_few_row_groups(spark, tmp_path):
    root, n = str(tmp_path), 400_000
    rows = spark.range(n).select((F.col("id") * 3).alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    version = indexed.publish_indexed(rows.orderBy(F.xxhash64("id")), root, "id", group_bytes=1 << 20)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{version.path}/*.parquet")]
    groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert len(groups) > 20 and sum(groups) == n

    wanted = [3 * i for i in range(0, 5000, 200)]  # 25 ids near each other
    found = indexed.find_rows(spark, root, "id", [*wanted, 3, 3, n * 3 - 3, -5, 10 ** 12])
    assert sorted(r["id"] for r in found.collect()) == sorted([*wanted, 3, n * 3 - 3])
    assert len(wanted) <= rows_read(found) <= 4 * max(groups)  # collected twice, from two groups
    unknown = indexed.find_rows(spark, root, "id", [3 * i + 1 for i in range(0, n, n // 10)])  # inside the ranges of ids
    assert unknown.count() == 0 and rows_read(unknown) <= 2 * max(groups)  # a Bloom filter errs now and then
    assert indexed.find_rows(spark, root, "id", []).count() == 0


def test_an_empty_table_and_a_missing_one(spark, tmp_path):
    indexed.publish_indexed(spark.range(0), f"{tmp_path}/empty", "id")
    assert indexed.find_rows(spark, f"{tmp_path}/empty", "id", [1]).count() == 0
    with pytest.raises(ValueError, match="no version"):
        indexed.find_rows(spark, f"{tmp_path}/none", "id", [1])
