"""Remove passages that occur more than once in a corpus, to the word.

A window of 35 words is repeated if the same 35 words start anywhere else.
Comparing all windows would shuffle the corpus many times over, so shorter
anchors are compared first, and only at positions that lie in a difference
cover modulo 21: for any two positions some shift below 21 puts both in the
cover, so two equal windows always share an anchor of 15 words at the same
place in both.  Windows around repeated anchors are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.text import sliced
from hydrolens.session import saved

WINDOW = 35
PERIOD = 21
#: Every difference modulo 21 occurs between two of these.
COVER = (0, 1, 4, 14, 16)
#: Hashes that a task compares by itself before it sends them on.
AT_A_TIME = 500_000
#: Text whose hashes are compared in one task.
BUCKET_BYTES = 32 << 20
_SLICE = 1 << 20

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(35)
_BYTE = _random.integers(0, 2 ** 64, 256, np.uint64)
_BASES = [int(b) * 8 + 3 for b in _random.integers(0, 2 ** 60, 2)]


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.steps = [np.uint64(base), np.uint64(pow(base, -1, 2 ** 64))]
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair, the same wherever the values stand."""
        if len(values) >= len(self.up):
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * len(values), s))])
                                  for s in self.steps)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[:len(values)])])
        return (total[end] - total[start]) * self.down[start]


_in_word, in_window = map(Powers, _BASES)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word.  Long texts are hashed in slices that end between words."""
    start, end = word_bounds(data)
    parts, at = [], 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _SLICE, side="right")))
        h = _in_word.sums(_BYTE[data[start[at]:end[stop - 1]]], start[at:stop] - start[at], end[at:stop] - start[at])
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        parts.append(h ^ h >> np.uint64(29))
        at = stop
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the cover and the hash of ``length`` words from each."""
    at = np.arange(max(0, len(words) - length + 1))
    at = at[np.isin(at % PERIOD, COVER)]
    return at, in_window.sums(words, at, at + length)


def candidate_windows(n: int, anchored: np.ndarray, length: int, window: int) -> np.ndarray:
    """Starts of the windows that hold one of the anchors."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(anchored - (window - length), 0, n), 1)
    np.add.at(change, np.minimum(anchored + 1, n), -1)
    inside = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    return inside[inside <= n - window]


_PLACES = "bucket int, sure int, hashes binary, rows binary, positions binary"


def _record(bucket: int, sure: int, h: np.ndarray, row: np.ndarray, pos: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), pa.array([sure], pa.int32()),
         *(pa.array([x.tobytes()], pa.binary()) for x in (h, row, pos))],
        ["bucket", "sure", "hashes", "rows", "positions"])


def _bucketed(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The records (sure, hashes, rows, positions) of one bucket after the other."""
    records = (record for batch in batches for record in zip(*(column.to_pylist() for column in batch.columns)))
    for _, same in groupby(records, key=lambda record: record[0]):
        yield [(sure, *map(np.frombuffer, packed, (np.uint64, np.int64, np.int32))) for _, sure, *packed in same]


def _places(found: Iterable[tuple[int, np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack (row, positions, hashes) by bucket of the hash; arrays travel in a third of the space of rows.

    A hash goes to its bucket once per chunk, so a passage that most documents
    share sends one entry a chunk.  Its other places are known to be repeated
    and travel without a hash.  The first ``sure`` entries are known as well.
    """
    held, size, turn = [], 0, TaskContext.get().partitionId()

    def chunk():
        row, pos, h = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((pos, row, h))
        h_, row_, pos_ = h[order], row[order], pos[order]
        again = np.append(False, h_[1:] == h_[:-1])
        copy = again & np.append(False, (row_[1:] == row_[:-1]) & (pos_[1:] == pos_[:-1]))  # of the same text
        sure = np.append(again[1:], False) & ~again
        known = np.flatnonzero(again & ~copy)
        for i in range(0, len(known), 10_000):
            part = known[i:i + 10_000]
            yield _record((turn + i // 10_000) % buckets, len(part), h[:0], row_[part], pos_[part])
        first = np.empty(len(h), np.int8)
        first[order] = np.where(again, 2, ~sure)
        bucket = (h >> np.uint64(32)) % np.uint64(buckets)
        order = np.lexsort((first, bucket))  # stable, so a document's entries stay together and compress well
        order = order[first[order] < 2]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[k]:cuts[k + 1]]
            yield _record(int(k), int((first[part] == 0).sum()), h[part], row[part], pos[part])

    for row, pos, h in found:
        held.append((np.full(len(pos), row), pos.astype(np.int32), h))
        size += len(pos)
        if size >= AT_A_TIME:
            yield from chunk()
            held, size, turn = [], 0, turn + 1
    if size:
        yield from chunk()


def repeated_places(places: DataFrame, buckets: int) -> DataFrame:
    """``row`` and ``at`` (its positions, ascending) of all hashes that occur more than once.

    What a bucket of hashes finds goes on packed as well, by a bucket of the
    row, so each row comes out once however many buckets its hashes were in.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _bucketed(batches):
            h = np.concatenate([h for _, h, _, _ in held])
            order = np.argsort(h)
            same = h[order][1:] == h[order][:-1]
            repeated = np.concatenate([np.arange(len(h)) < sure for sure, h, _, _ in held])
            repeated[order[1:]] |= same
            repeated[order[:-1]] |= same
            hashed = [(row, pos) for _, h, row, pos in held if len(h)]
            parts = [tuple(np.concatenate(x)[repeated] for x in zip(*hashed))] if hashed else []
            parts += [(row, pos) for _, h, row, pos in held if not len(h)]
            row, pos = (np.concatenate(x) for x in zip(*parts))
            target = (row.view(np.uint64) * np.uint64(_BASES[0]) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(target, kind="stable")
            cuts = np.searchsorted(target[order], np.arange(buckets + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[k]:cuts[k + 1]]
                yield _record(int(k), 0, h[:0], row[part], pos[part])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _bucketed(batches):
            row, pos = (np.concatenate(x) for x in list(zip(*held))[2:])
            order = np.lexsort((pos, row))
            row, pos = row[order], pos[order]
            new = np.append(True, (row[1:] != row[:-1]) | (pos[1:] != pos[:-1]))
            row, pos = row[new], pos[new]
            start = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            for at in range(0, len(start), 20_000):
                some = np.append(start[at:at + 20_000], start[at + 20_000] if at + 20_000 < len(start) else len(row))
                lists = pa.ListArray.from_arrays(pa.array(some - some[0], pa.int32()), pa.array(pos[some[0]:some[-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(row[some[:-1]]), lists], ["row", "at"])

    by_row = places.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, _PLACES)
    return by_row.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, "row bigint, at array<int>")


def _columns(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(map(lambda v: v.as_py(), batch.column(batch.schema.get_field_index(n))) for n in names))


def _shrunk(text: Column) -> Column:
    """UTF-8 bytes of a text, compressed, because texts cross the network twice here."""
    @F.arrow_udf("binary")
    def shrunk(texts: pa.Array) -> pa.Array:
        return pa.array([_length(t := (text.as_py() or "").encode()) + pa.compress(t, "zstd", asbytes=True)
                         for text in texts], pa.binary())

    return shrunk(text)


def _length(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little")


def _grown(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _finished(rows: list[tuple], *types: pa.DataType, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(zip(*rows), types)], names)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that a repeated window covers out of ``text``.

    Takes ``doc_id`` and ``text``; returns doc_id, n_words, n_removed and
    kept (UTF-8 bytes of the words that stay, joined by one space).  Windows
    are judged on the input, so all copies of a passage go.  Null texts have
    no words; texts shorter than a window stay; a repeated row is a copy like
    any other.  ``window`` must be at least the period of the cover.  Equal
    windows are told by 64-bit hashes: among n windows, n * n / 2**65 pairs
    are expected to match by chance.
    """
    length = window - PERIOD + 1
    if length < 1:
        raise ValueError(f"a window needs {PERIOD} words or more")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)

    def anchor_places(batches):
        def found():
            for row, text in _columns(batches, "row", "text"):
                pos, h = anchors(word_hashes(np.frombuffer((text or "").encode(), np.uint8)), length)
                yield row, pos, h
        return _places(found(), buckets)

    # Rows with equal text share a key.  Different texts with one key (rare) only get more windows to compare.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("row"))
    anchored = repeated_places(keyed.select("row", "text").mapInArrow(anchor_places, _PLACES), buckets)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the documents without repeated anchors."""
        for batch in sliced(batches):
            rows = []
            for doc_id, data, at in _columns([batch], "doc_id", "data", "at"):
                words = _grown(data).split()
                open_ = at is not None and len(words) >= window
                rows.append((doc_id, len(words), None if open_ else b" ".join(words),
                             data if open_ else None, at if open_ else None))
            yield _finished(rows, pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()),
                            names=["doc_id", "n_words", "kept", "data", "at"])

    halfway = saved(keyed.select("doc_id", "row", _shrunk(F.col("text")).alias("data")).join(anchored, "row", "left")
                    .select("doc_id", "data", "at")
                    .mapInArrow(split, "doc_id bigint, n_words bigint, kept binary, data binary, at array<int>")
                    .withColumn("row", F.monotonically_increasing_id()), "anchored")
    done = halfway.where("data is null").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept")
    open_ = halfway.where("data is not null")

    def window_places(batches):
        def found():
            for row, data, at in _columns(batches, "row", "data", "at"):
                words = word_hashes(np.frombuffer(_grown(data), np.uint8))
                pos = candidate_windows(len(words), np.array(at), length, window)
                yield row, pos, in_window.sums(words, pos, pos + window)
        return _places(found(), buckets)

    repeated = repeated_places(open_.select("row", "data", "at").mapInArrow(window_places, _PLACES), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for doc_id, data, at in _columns([batch], "doc_id", "data", "repeated"):
                words = _grown(data).split()
                change = np.zeros(len(words) + 1, np.int64)
                if at:
                    change[at] += 1
                    change[np.array(at) + window] -= 1
                kept = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept)))
            yield _finished(rows, pa.int64(), pa.int64(), pa.int64(), pa.binary(),
                            names=["doc_id", "n_words", "n_removed", "kept"])

    return done.union(open_.select("doc_id", "data", "row")
                      .join(repeated.select("row", F.col("at").alias("repeated")), "row", "left")
                      .drop("row").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept binary"))


def repeats_report(spark: SparkSession, source: str) -> DataFrame:
    """Words removed from each of ``documents`` and a checksum of what stays."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
