"""Split large groups so that all their pairs still meet, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.session import saved


def paired_blocks(rows: DataFrame, key: list[str], spread: Column, per_block: int) -> DataFrame:
    """Deal the rows of each key to blocks; every two blocks of a key meet in one unit.

    Adds ``block_a`` <= ``block_b`` and ``side``.  Two rows of a key share the
    unit (key, block_a, block_b) exactly once: within a block where block_a =
    block_b, else as side 0 and side 1.  A unit holds about two times
    ``per_block`` rows, and keys up to that size stay whole.
    """
    large = saved(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > per_block)
                  .select(*key, F.ceil(F.col("n") / per_block).cast("int").alias("blocks")), "large-groups")
    blocks = F.coalesce("blocks", F.lit(1))
    return (rows.join(large, key, "left")
            .withColumn("own", F.pmod(spread, blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other"))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .drop("blocks", "own", "other"))


def whole_units(batches: Iterable[pa.RecordBatch], unit: list[str], at_least: int) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of ``at_least`` rows or more that split no unit."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if len(held) >= at_least:
            begin = ranges(held, unit)[0][-1]
            if begin:
                yield held.slice(0, begin).combine_chunks()
                held = held.slice(begin)
    if held is not None and len(held):
        yield held.combine_chunks()


def ranges(rows: pa.Table, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values in integer columns."""
    change = np.zeros(len(rows), bool)
    change[0] = True
    for name in columns:
        values = rows[name].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    start = np.flatnonzero(change)
    return start, np.append(start[1:], len(rows))


def meetings(rows: pa.Table, key: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The (start, end) ranges to compare, left and right, in rows of :func:`paired_blocks`.

    Rows are sorted by key, block_a, block_b and side.  A range next to itself is to be compared within.
    """
    unit = [*key, "block_a", "block_b"]
    start, end = ranges(rows, [*unit, "side"])
    at = np.column_stack([start, end])
    first = rows.take(pa.array(start))
    own = np.flatnonzero(first["block_a"].to_numpy() == first["block_b"].to_numpy())
    across = np.flatnonzero(first["side"].to_numpy() == 1)
    across = across[np.isin(start[across], ranges(rows, unit)[0], invert=True)]  # else the other side is empty
    return at[np.append(own, across - 1)], at[np.append(own, across)]
