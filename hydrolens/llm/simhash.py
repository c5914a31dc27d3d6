"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  To find fingerprints that differ in few bits, two subtrees of the
binary trie are walked together: going down on different sides costs one bit,
and a pair of nodes is dropped once it costs more than allowed.

For the cluster, 64 bits are read in ``distance + 1`` rotations.  Two
fingerprints within the distance agree on the leading block of at least one,
so each trie node below a leading block is a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.blocks import meetings, paired_blocks, whole_units
from hydrolens.llm.text import lower_words
from hydrolens.operators.components import connected_components
from hydrolens.session import saved

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints of one trie node that a task compares at a time; larger nodes are split.
NODE_ROWS = 50_000
#: Node pairs that are expanded at a time, which bounds memory.
PAIRS_AT_A_TIME = 1 << 20


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint; a text with fewer words than a shingle is one shingle, without words it is 0."""
    words = lower_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at:min(at + (1 << 16), n) + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(part) >= shingle else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in joined], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as bigint (the same 64 bits, signed)."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that the links a-b connect; a label is the smallest index of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def trie_links(values: np.ndarray, left: np.ndarray, right: np.ndarray, most_bits: int, top_bit: int) -> np.ndarray:
    """Group ids of ``values`` linked at up to ``most_bits`` differing bits between paired ranges.

    ``left`` and ``right`` hold one (start, end) a row.  Each range is sorted
    and agrees on all bits above ``top_bit``, which makes it a trie node; a
    range paired with itself is compared within.
    """
    labels = np.arange(len(values))
    ones = {}  # by bit: how many values before each position have it set
    todo = [(top_bit, np.column_stack([left, right, np.zeros(len(left), np.int64)]))]
    while todo:
        bit, pairs = todo.pop()
        if len(pairs) > PAIRS_AT_A_TIME:
            todo.append((bit, pairs[PAIRS_AT_A_TIME:]))
            pairs = pairs[:PAIRS_AT_A_TIME]
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = sizes <= (8 if bit >= 0 else np.iinfo(np.int64).max)
        if small.any():
            labels = _compared(values, labels, pairs[small], sizes[small], most_bits)
            pairs = pairs[~small]
        if not len(pairs):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a0, a2, b0, b2, cost = pairs.T
        a1, b1 = a2 - (ones[bit][a2] - ones[bit][a0]), b2 - (ones[bit][b2] - ones[bit][b0])
        twice = (a0 == b0) & (a2 == b2)  # its two mixed pairs are the same
        below = np.concatenate([np.column_stack(x) for x in (
            (a0, a1, b0, b1, cost), (a1, a2, b1, b2, cost), (a0, a1, b1, b2, cost + 1),
            (a1[~twice], a2[~twice], b0[~twice], b1[~twice], cost[~twice] + 1))])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= most_bits)]
        if len(below):
            todo.append((bit - 1, below))
    return labels


def _compared(values, labels, pairs, sizes, most_bits):
    """Compare the members of small node pairs one by one."""
    which = np.repeat(np.arange(len(pairs)), sizes)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = (pairs[:, 3] - pairs[:, 2])[which]
    a, b = pairs[which, 0] + nth // width, pairs[which, 2] + nth % width
    near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= most_bits)
    return joined_labels(labels, a[near], b[near])


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct fingerprints exactly as all close pairs would.

    ``prints`` has one distinct ``fingerprint`` a row.  A task reports each
    fingerprint once, with the smallest of its group there, so a dense group
    costs one row a member and not one a pair.
    """
    width = 64 // (most_bits + 1)
    turned = F.explode(F.array(*[F.struct(
        F.lit(r).alias("turn"),
        F.shiftleft("fingerprint", r * width).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - r * width) if r else F.lit(0)).alias("bits"))
        for r in range(most_bits + 1)]))
    rows = prints.select(turned.alias("t")).select("t.turn", "t.bits").withColumn(
        "node", F.shiftrightunsigned("bits", 64 - width))
    key = ["turn", "node"]
    order = [*key, "block_a", "block_b"]
    units = paired_blocks(rows, key, F.xxhash64("bits"), NODE_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches, order, NODE_ROWS):
            values = rows["bits"].to_numpy().view(np.uint64)
            labels = trie_links(values, *meetings(rows, key), most_bits, 63 - width)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            turn = rows["turn"].to_numpy()[linked].astype(np.uint64) * np.uint64(width)

            def turned_back(v):
                return (v >> turn | v << (np.uint64(64) - turn) % np.uint64(64)).view(np.int64)

            yield pa.RecordBatch.from_arrays(
                [pa.array(turned_back(values[linked])), pa.array(turned_back(values[labels[linked]]))], ["src", "dst"])

    return (units.select(*order, "side", "bits").repartition(*order)
            # flipping the sign bit sorts bigints as unsigned numbers
            .sortWithinPartitions(*order, "side", F.col("bits").bitwiseXOR(F.lit(-2 ** 63)))
            .mapInArrow(run, "src bigint, dst bigint"))


def with_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add ``group``, one of the fingerprints in reach, to rows that have a ``fingerprint``."""
    distinct = prints.select("fingerprint").distinct()
    groups = connected_components(fingerprint_links(distinct, most_bits))
    return (prints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
            .withColumn("group", F.coalesce("label", "fingerprint")).drop("label"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, nulls last, and of repeated rows one."""
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                             fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprinted")
    doc_id = F.col("doc.doc_id")
    grouped = with_groups(rows.select("row", "fingerprint", doc_id.alias("doc_id")), most_bits)
    first = grouped.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept"))
    return rows.join(first.select("kept.row"), "row", "left_semi").select("doc.*")


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and group of every one of ``documents``; a group is named by its smallest doc_id."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    prints = saved(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    groups = with_groups(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
