"""As-of join: each row with the latest row of another table up to its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.episodes import DAYS_BITS
from hydrolens.operators.ordering import previous_max


def with_latest(rows: DataFrame, entries: DataFrame, place: str, time: str, name: str) -> DataFrame:
    """Add as ``name`` the latest of ``entries`` with the same ``place`` and a ``time`` not after the row's.

    ``name`` is a struct of ``time`` and the other columns of ``entries``, null
    if there is no such entry.  Of entries with the same time the largest
    counts, compared column by column.  Rows without a place or a time are left out.

    The latest entry is the largest one so far, so a running maximum over both
    tables finds it.  It is carried from one stretch of days to the next, and a
    place with most of the rows spreads over many tasks.
    """
    entry = F.struct(time, *[c for c in entries.columns if c not in (place, time)])
    both = [df.where(F.col(place).isNotNull() & F.col(time).isNotNull()) for df in (rows, entries)]
    row_type, entry_type = rows.select(F.struct("*").alias("x")).schema["x"].dataType, entries.select(
        entry.alias("x")).schema["x"].dataType
    ours, theirs = (
        df.select(F.col(place).alias("_place"), F.struct(F.col(time).alias("time"), F.lit(turn).alias("turn")).alias("_order"),
                  row.cast(row_type).alias("_row"), latest.cast(entry_type).alias("_entry"))
        for df, turn, row, latest in ((both[0], 1, F.struct("*"), F.lit(None)), (both[1], 0, F.lit(None), entry)))
    found = previous_max(ours.unionByName(theirs), "_order", "_entry", "_latest",
                         F.shiftright(F.unix_date(F.to_date("_order.time")), DAYS_BITS), ["_place"])
    return found.where("_order.turn = 1").select("_row.*", F.col("_latest").alias(name))
