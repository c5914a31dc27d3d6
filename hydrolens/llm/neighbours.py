"""Nearest neighbours by counting collisions of single projections.

Each random projection sorts the vectors by one number.  A query takes the
vectors in a window around its own number, in every projection, and counts
how often it met each.  Windows grow step by step (virtual rehashing: no new
index for a new width) until enough vectors have met it often, and only
those are compared by their exact cosine.

Queries and vectors are cut into blocks, and each pair of blocks is a unit of
work, so no task and no broadcast holds a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.blocks import ranges, whole_units
from hydrolens.llm.vectors import matrix, unit_rows, usable
from hydrolens.session import saved

PROJECTIONS = 64
#: A vector that met the query in this many projections is verified.
COLLISIONS = 32
#: Windows grow until this share of a block's distinct vectors is verified (and at least as many as are asked for).
VERIFIED = 0.4
#: Half-widths of the windows over projections of unit vectors; the last takes everything.
HALF_WIDTHS = (0.4, 0.7, 0.85, 1.0, 1.2, 1.6, np.inf)
QUERY_ROWS = 8192
VECTOR_ROWS = 8192


@lru_cache(maxsize=8)
def _directions(dimension: int, seed: int = 11) -> np.ndarray:
    return np.random.default_rng([seed, dimension]).standard_normal((dimension, PROJECTIONS))


class SortedProjections:
    """The index of one block of unit vectors: an array of sorted numbers for each projection."""

    def __init__(self, units: np.ndarray):
        numbers = units @ _directions(units.shape[1])
        self.order = np.argsort(numbers, axis=0, kind="stable").T.copy()
        self.numbers = np.take_along_axis(numbers.T, self.order, axis=1)

    def often_met(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, the vectors to verify: ``least`` or more, if there are as many."""
        size = self.order.shape[1]
        least = min(size, max(least, int(VERIFIED * size)))
        own = (queries @ _directions(queries.shape[1])).T
        windows = np.stack([[np.stack([np.searchsorted(row, q - half, "left"), np.searchsorted(row, q + half, "right")])
                             for row, q in zip(self.numbers, own)] for half in HALF_WIDTHS])
        for windows_of_query in windows.transpose(3, 0, 1, 2):
            met, before = np.zeros(size, np.uint8), None
            for window in windows_of_query.tolist():
                if before is None:
                    for order, (low, high) in zip(self.order, window):
                        met[order[low:high]] += 1
                else:  # only what the wider windows add
                    for order, (low, high), (low_before, high_before) in zip(self.order, window, before):
                        met[order[low:low_before]] += 1
                        met[order[high_before:high]] += 1
                before = window
                often = np.flatnonzero(met >= COLLISIONS)
                if len(often) >= least:
                    break
            yield often


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors by cosine of each row that ``is_query`` marks.

    Takes ``vec_id`` and ``embedding``; returns query_id, rank (from 1),
    vec_id, score.  Ties go to the smaller vec_id.  Rows with the query's own
    vec_id are no neighbours, other repeated rows are.  Vectors without a
    direction (null, zero, or with null or non-finite components) take no
    part, and neither do those of another length than the query's.
    """
    rows = saved(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                 .select("vec_id", "embedding", F.size("embedding").alias("size"), is_query.alias("asks"))
                 .withColumn("row", F.monotonically_increasing_id()), "search-vectors")
    count = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    query_blocks, vector_blocks = (max(1, -(-n // most)) for n, most in
                                   ((count["q"], QUERY_ROWS), (count["n"], VECTOR_ROWS)))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int, side: int) -> DataFrame:
        return part.select("*", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(side).alias("side"))

    units = dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks, 0).unionByName(
        dealt(rows.where("asks"), "query_block", query_blocks, "vector_block", vector_blocks, 1))
    unit = ["size", "query_block", "vector_block"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches, unit, 1):
            for start, end in zip(*ranges(table, unit)):
                block = table.slice(start, end - start)
                side = int(np.searchsorted(block["side"].to_numpy(), 1))
                if 0 < side < len(block):
                    yield from found(block.slice(0, side), block.slice(side))

    def found(block: pa.Table, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        raw_asked, ids = matrix(queries["embedding"]), block["vec_id"].to_numpy()
        # copies are searched for once, so they can't fill the windows; of each vector only the smallest ids can count
        raw, copy_of = np.unique(matrix(block["embedding"]), axis=0, return_inverse=True)
        order = np.lexsort((ids, copy_of))
        start = np.searchsorted(copy_of[order], np.arange(len(raw)))
        copies = np.minimum(np.bincount(copy_of), k + np.unique(ids, return_counts=True)[1].max())
        lengths = np.sqrt((raw * raw).sum(axis=1))
        best = []
        for i, often in enumerate(SortedProjections(unit_rows(raw)).often_met(unit_rows(raw_asked), k + 1)):
            query, own = raw_asked[i], queries["vec_id"][i].as_py()
            # summed row by row, so equal vectors get equal scores in every task
            score = (raw[often] * query).sum(axis=1) / (lengths[often] * np.sqrt((query * query).sum()))
            n = copies[often]
            row = order[np.repeat(start[often] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            score, found_ids = np.repeat(score, n)[ids[row] != own], ids[row][ids[row] != own]
            top = np.lexsort((found_ids, -score))[:k]
            best.append((np.full(len(top), queries["row"][i].as_py()), np.full(len(top), own), found_ids[top], score[top]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*best)],
                                         ["query_row", "query_id", "vec_id", "score"])

    near = (units.repartition(*unit).sortWithinPartitions(*unit, "side")
            .select(*unit, "side", "row", "vec_id", "embedding")
            .mapInArrow(search, "query_row bigint, query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest(vectors.select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)
