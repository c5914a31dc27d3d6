"""Tables from which a few rows are fetched by id without reading the rest.

Rows lie in order of their id, so every Parquet row group covers a short range
of ids, and each group carries a Bloom filter (or the dictionary) of the ids it
holds.  A lookup reads the footers and then only the groups that hold a wanted id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.sources import snapshots

#: Size of a row group.  A lookup reads at least one for each id that exists, so they are smaller than usual.
GROUP_BYTES = 16 << 20
#: Spark hands a list of up to this many values to the Parquet reader one by one, and of a longer one only the bounds.
LISTED_VALUES = 10


def publish_indexed(rows: DataFrame, root: str, key: str, group_bytes: int = GROUP_BYTES,
                    in_ranges: bool = False) -> snapshots.Version:
    """Publish ``rows`` as a new version that :func:`find_rows` can search by ``key``.

    Rows are dealt to tasks by ranges of the key, which Spark samples first, so
    ids with wide gaps make no uneven files.  Null keys come first.  Rows that
    lie ``in_ranges`` of the key already are only sorted.
    """
    ordered = (rows if in_ranges else rows.repartitionByRange(key)).sortWithinPartitions(key)
    return snapshots.publish(ordered, root, options={
        f"parquet.bloom.filter.enabled#{key}": "true", "parquet.block.size": str(group_bytes)})


def one_of(key: str, values: list[int]) -> Column:
    """Whether ``key`` is among the values, in a form that reaches the Parquet reader however many there are."""
    wanted = sorted({int(v) for v in values})
    lists = [wanted[i:i + LISTED_VALUES] for i in range(0, len(wanted), LISTED_VALUES)]
    return reduce(Column.__or__, [F.col(key).isin(part) for part in lists], F.lit(False))


def find_rows(spark: SparkSession, root: str, key: str, values: list[int]) -> DataFrame:
    """Rows of the newest version whose ``key`` is among the values; repeated and unknown values are harmless.

    Meant for the values that a person or a page asks for.  For very many, join with the table instead.
    """
    current = snapshots.latest_version(spark, root)
    if current is None:
        raise ValueError(f"no version was published under {root}")
    return snapshots.read_version(spark, current).where(one_of(key, values))
