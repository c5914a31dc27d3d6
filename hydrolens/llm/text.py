"""Words of a text, and the loop that runs a Python function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """The words in UTF-8, with A to Z in lower case; splitting bytes cuts at exactly these six characters."""
    return (text or "").encode().lower().split()


def word_count(text: Column) -> Column:
    """Number of words (bigint); a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def sliced(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for functions that hold results of a whole batch."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def map_batches(df: DataFrame, rows: Callable[[Iterable[pa.RecordBatch]], Iterator[dict]],
                schema: str, at_a_time: int = 2000) -> DataFrame:
    """``mapInArrow`` for a function that yields one dict a row, sent back in small batches.

    The function sees all batches of its partition in turn, so it can keep
    counters or caches; memory holds one incoming and one outgoing batch.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in rows(batches):
            held.append(row)
            if len(held) >= at_a_time:
                yield pa.RecordBatch.from_pylist(held, schema=target)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=target)

    return df.mapInArrow(run, fields)
