"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

A table hashes a unit vector to a bucket by several random projections, each
shifted and cut into cells of one width.  Vectors at a cosine of 0.9 or more
share most cells, so with enough tables nearly every such pair shares a
bucket somewhere.  Pairs in a bucket are checked by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.blocks import meetings, paired_blocks, whole_units
from hydrolens.llm.simhash import joined_labels
from hydrolens.llm.vectors import matrix, unit_rows, usable
from hydrolens.operators.components import connected_components
from hydrolens.session import saved

LEAST_COSINE = 0.9
#: Cell width of a projection of unit vectors.
CELL = 2.0
#: Chance that all tables miss a pair at exactly the least cosine; closer pairs are missed far less.
MISSED = 0.002
#: Unrelated vectors that a vector may meet in one table; more projections keep it there as the input grows.
#: They cost one row of a matrix product.  Fewer of them would take more tables, each of which shuffles all vectors.
CHANCE_MATES = 5000
#: Vectors of a bucket that meet in one task; larger buckets are split.
BUCKET_ROWS = 4096


def same_cell(distance: float) -> float:
    """Probability that two points at this distance share a cell of one projection."""
    t = CELL / distance
    return (math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2)))


def table_plan(vectors: int, least_cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """Number of tables, and of projections in each, for so many vectors."""
    near, far = same_cell(math.sqrt(2 - 2 * least_cosine)), same_cell(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(vectors, 1) / CHANCE_MATES) / -math.log(far)))
    return math.ceil(math.log(MISSED) / math.log(1 - near ** projections)), projections


@lru_cache(maxsize=8)
def _projections(dimension: int, tables: int, projections: int, seed: int = 7) -> tuple[np.ndarray, ...]:
    r = np.random.default_rng([seed, dimension])
    shape = tables * projections
    return (np.rint(r.standard_normal((dimension, shape)) * 1024), r.uniform(0, CELL, shape),
            r.integers(-2 ** 62, 2 ** 62, (tables, projections)) | 1)


def buckets(units: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """Bucket of each unit vector in each table.

    Components and projections are rounded to whole numbers, so sums are exact
    and a vector gets the same buckets in every task.
    """
    directions, shifts, mix = _projections(units.shape[1], tables, projections)
    cells = np.floor((np.rint(units * 4096) @ directions / (4096 * 1024) + shifts) / CELL).astype(np.int64)
    return (cells.reshape(-1, tables, projections) * mix).sum(axis=2)


def near_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """For distinct vectors (``id``, ``embedding``, ``copies``): ``id``, ``n``, ``near``.

    ``n`` adds up to the copies of all other vectors at ``least_cosine`` or
    more that were found; the links id - ``near`` connect what such pairs
    connect.  A pair counts in the first table where it meets.  Pairs are
    counted in the task and not sent on, so a dense group costs one row a
    vector and table.
    """
    tables, projections = table_plan(vectors.count(), least_cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                keys = buckets(unit_rows(matrix(part.column(2))), tables, projections)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(part), size, np.int32)),
                         pa.array(np.full(len(part), table, np.int32)), pa.array(keys[:, table].copy())],
                        ["id", "copies", "embedding", "size", "table", "bucket"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select("id", "copies", "embedding").mapInArrow(
        hashed, f"id bigint, copies bigint, embedding {kind}, size int, table int, bucket bigint")
    key = ["size", "table", "bucket"]
    order = [*key, "block_a", "block_b"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches, order, BUCKET_ROWS):
            left, right = meetings(rows, key)
            several = (left[:, 1] - left[:, 0] > 1) | (left[:, 0] != right[:, 0])
            ids, copies, size = (rows[c].to_numpy() for c in ("id", "copies", "size"))
            n, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for length in np.unique(size):
                at = np.flatnonzero(size == length)  # rows are sorted by size
                units = unit_rows(matrix(rows["embedding"].slice(at[0], len(at))))
                keys, base = buckets(units, tables, projections), at[0]
                for (a0, a1), (b0, b1) in zip(left[several] , right[several]):
                    if size[a0] != length:
                        continue
                    table = rows["table"][int(a0)].as_py()
                    for a in range(a0, a1, 1024):
                        stop = min(a + 1024, a1)
                        x, y = np.nonzero(units[a - base:stop - base] @ units[b0 - base:b1 - base].T >= least_cosine)
                        x, y = x + a, y + b0
                        if a0 == b0:
                            x, y = x[x < y], y[x < y]
                        for earlier in range(table):
                            new = keys[x - base, earlier] != keys[y - base, earlier]
                            x, y = x[new], y[new]
                        np.add.at(n, x, copies[y])
                        np.add.at(n, y, copies[x])
                        labels = joined_labels(labels, x, y)
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(n[found]), pa.array(ids[labels[found]])],
                                             ["id", "n", "near"])

    units = paired_blocks(rows, key, F.xxhash64("id"), BUCKET_ROWS)
    return (units.repartition(*order).sortWithinPartitions(*order, "side")
            .select(*order, "side", "id", "copies", "embedding")
            .mapInArrow(compared, "id bigint, n bigint, near bigint"))


def near_duplicates(rows: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of ``vec_id`` and ``embedding``: vec_id, n_links, component_id, kept.

    Equal vectors are compared once.  A vector without a direction (null,
    zero, or with null or non-finite components) links with nothing, and
    vectors of different lengths don't compare.  A group is named by its
    smallest vec_id; ``kept`` marks that one.
    """
    good = rows.where(usable(F.col("embedding")))
    distinct = saved(good.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    links = saved(near_links(distinct, least_cosine), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("src"), F.col("near").alias("dst")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    placed = (distinct.join(groups, "id", "left").join(counts, "id", "left")
              .withColumn("label", F.coalesce("label", "id")))
    smallest = placed.groupBy("label").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "label").select(
        F.col("embedding").alias("vector"), "component_id",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(named, F.col("embedding") == F.col("vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate links and groups among all ``embeddings``."""
    return near_duplicates(spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding"))
