"""Pack tokenized documents into as few fixed-length training sequences as possible.

Minimum bin slack: for each sequence, a subset-sum over the lengths still
available finds the fullest combination, which is then taken out.  Only the
number of pieces of each length matters for that, so the plan is made from a
table of at most ``capacity`` rows, whatever the corpus holds, and a
combination is used as many times as its lengths last.  Spark then hands the
places to the pieces: the k-th piece of a length takes the k-th place for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.text import map_batches
from hydrolens.llm.tokens import read_ranks, token_ids
from hydrolens.session import saved

CAPACITY = 2048


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The combination of lengths with the largest sum up to ``room``.

    Bit s of ``sums`` is set if some combination sums to s.  Longer lengths
    come first and the search stops once ``room`` is met exactly, so short
    lengths stay available for later gaps.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, size = min(available[length], room // length), 1
        while left and not sums >> room & 1:
            take = min(size, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & mask
            left, size = left - take, size * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, last, sequence, each, offset).

    Pieces ``first`` to ``last`` of a length (numbered from 0) go to the
    sequences from ``sequence`` on, ``each`` to a sequence, side by side from
    ``offset``.  The longest piece left opens a sequence, and the subset-sum
    fills the rest of it.
    """
    left, used, sequence, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        combination = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        combination[longest] = combination.get(longest, 0) + 1
        times, offset = min(left[n] // c for n, c in combination.items()), 0
        for length, each in sorted(combination.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * each - 1, sequence, each, offset))
            used[length] += times * each
            offset += length * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize ``doc_id`` and ``text``; cut what is longer than ``capacity``.

    Each document's ids end with ``end_id``, so a null or empty text is one
    piece of length 1.  Of a longer document the first piece takes the
    remainder and the others are full.  Returns doc_id, piece, start, length,
    ids (little-endian unsigned 32-bit), and the piece's place among those of
    its length in its task (``part``, ``nth``).
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        tokenize, part, seen = token_ids(ranks), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenize(text.as_py() or "") + end
                total = len(ids) // 4
                stop = (total - 1) % capacity + 1
                start = piece = 0
                while start < total:
                    length = stop - start
                    yield {"doc_id": doc_id, "piece": piece, "start": start, "length": length,
                           "ids": ids[4 * start:4 * stop], "part": part, "nth": seen[length]}
                    seen[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1

    return map_batches(docs.select("doc_id", "text"), cut,
                       "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece of :func:`token_pieces` its ``sequence_id`` and ``offset``.

    Columns other than ``length``, ``part`` and ``nth`` pass through.  Pieces
    are written once, because a rerun task may number them in another order.
    """
    spark = pieces.sparkSession
    pieces = saved(pieces, "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(places(by_length, capacity),
                                  "slot_length long, first long, last long, sequence long, each long, place long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    k = F.col("before") + F.col("nth")
    within = k - F.col("first")
    return (pieces.join(before, ["length", "part"])
            # at most a few rows for each of the capacity's lengths
            .join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & k.between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(within / F.col("each")))
            .withColumn("offset", F.col("place") + within % F.col("each") * F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset"))


def packed_sequences(docs: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Documents as packed pieces with their token ids."""
    return packed(token_pieces(docs, read_ranks(ranks_path), capacity), capacity)


def packing_report(spark: SparkSession, source: str) -> DataFrame:
    """Place and checksum of every piece of ``documents``, packed into sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    pieces = token_pieces(docs, read_ranks()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
