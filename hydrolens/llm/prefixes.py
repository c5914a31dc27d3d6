"""Beginnings that conversations share, as a trie with totals for every subtree.

A node stands for one sequence of turns that at least one conversation opens
with.  Training on the trie reads each shared beginning once, and a node's
savings say how much text that spares.

Nodes are found by fingerprints of their turns.  Runs of nodes with the same
members are one *branch*, so the trie has at most two branches a conversation,
however long they are.  Branches sorted by their path are in the order of a
walk through the trie, and any stretch of that order can be encoded as
balanced parentheses on its own: it first opens the branches that lead to it.
What stretches find for the branches they share is added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.llm.text import map_batches
from hydrolens.session import saved

#: Turns of a conversation are numbered and summed in spans of this many, so a long one is no single task.
SPAN_BITS = 12
#: Excess values that one block of a parentheses sequence summarizes.
BLOCK = 64
_FIRST = -(1 << 63)


def _running(rows: DataFrame, span: Column, order: list[Column], sums: list[str], xors: list[str]) -> DataFrame:
    """Replace columns by their running sum or exclusive or within each conversation.

    ``span`` ascends with ``order``.  Also adds ``last``, whether a row ends its conversation.
    """
    columns = [(c, F.sum) for c in sums] + [(c, F.bit_xor) for c in xors]
    rows = rows.withColumn("_span", span)
    spans = Window.partitionBy("conv_id").orderBy("_span")
    # only conversations of several spans have anything to carry over, so this table is small
    carried = (rows.groupBy("conv_id", "_span").agg(*[f(c).alias(f"_{c}") for c, f in columns])
               .select("conv_id", "_span", F.lead("_span").over(spans).isNotNull().alias("_more"),
                       *[f(f"_{c}").over(spans.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{c}")
                         for c, f in columns])
               .where(F.col("_more") | F.col(f"_{columns[0][0]}").isNotNull()))
    within = Window.partitionBy("conv_id", "_span").orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    before = {c: F.coalesce(f"_{c}", F.lit(0)) for c, _ in columns}
    totals = ({c: F.sum(c).over(upto) + before[c] for c in sums}
              | {c: F.bit_xor(c).over(upto).bitwiseXOR(before[c]) for c in xors})
    return (rows.join(carried, ["conv_id", "_span"], "left")
            .withColumn("last", F.lead(F.lit(1)).over(within).isNull() & ~F.coalesce("_more", F.lit(False)))
            .withColumns(totals).drop("_span", "_more", *[f"_{c}" for c, _ in columns]))


def _steps(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the fingerprint (x, y) of its turns so far, and their length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = saved(turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), role, text).alias("y"), F.char_length(text).cast("bigint").alias("chars")), "turns")
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    numbered = _running(said.withColumn("depth", F.lit(1).cast("bigint")),
                        F.coalesce(F.shiftright("turn", SPAN_BITS), F.lit(_FIRST)), order, ["depth"], []).drop("last")
    # a turn counts by its place, so equal fingerprints mean equal turns in equal order
    placed = saved(numbered.select("conv_id", "depth", "chars", F.col("chars").alias("reach"),
                                   F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y")), "places")
    return saved(_running(placed, F.shiftright("depth", SPAN_BITS), [F.col("depth")], ["reach"], ["x", "y"]), "steps")


def _branches(steps: DataFrame, shared: DataFrame) -> DataFrame:
    """Each conversation's way through the trie: an array of branches from the top down.

    A branch is known by ``owner``, its smallest member, and its level, the
    place in the array from 1.  A way of k branches takes as many other
    conversations of up to k turns, so arrays stay short: at most about the
    square root of twice the number of turns.
    """
    at = ["depth", "x", "y"]
    members = F.coalesce("n_convs", F.lit(1)).alias("n_convs")
    runs = (steps.join(shared.select(*at, "owner", "n_convs", "childless"), at, "left")
            .groupBy("conv_id", F.coalesce("owner", "conv_id").alias("owner"), members)
            .agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"),
                 F.min(F.col("reach") - F.col("chars")).alias("before"), F.max("reach").alias("reach"),
                 F.max(F.coalesce("childless", "last")).alias("childless")))
    fields = ["top", "owner", "n_convs", "bottom", "before", "reach", "childless"]
    return runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("way"))


def closing(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parenthesis that opens at each of ``opens`` closes.

    ``excess`` counts open minus closed ones up to each position.  A pair
    closes at the first later position with a smaller excess.  Blocks keep
    their smallest excess, and a tree above them that of ever more blocks, so
    a search skips whatever lies inside the pair.
    """
    target = excess[opens] - 1
    blocks = np.append(excess, np.full(-len(excess) % BLOCK, -1, excess.dtype)).reshape(-1, BLOCK)
    places = np.arange(BLOCK)
    own = opens // BLOCK
    inside = (blocks[own] <= target[:, None]) & (places > (opens % BLOCK)[:, None])
    found = own * BLOCK + inside.argmax(1)
    far = np.flatnonzero(~inside.any(1))
    if len(far):
        least = [blocks.min(1)]
        while len(least[-1]) > 1:
            level = np.append(least[-1], np.full(len(least[-1]) % 2, -1, excess.dtype))
            least.append(level.reshape(-1, 2).min(1))
        at, goal, height = own[far] + 1, target[far], np.full(len(far), -1)
        for level, values in enumerate(least):  # up, until the next stretch to the right holds the goal
            odd = (height < 0) & ((at % 2 == 1) | (level == len(least) - 1))
            hit = odd & (values[np.minimum(at, len(values) - 1)] <= goal)
            height[hit] = level
            at = np.where(height >= 0, at, (at + odd) // 2)
        for level in range(len(least) - 2, -1, -1):  # down to the first block that does
            lower = height > level
            left = np.where(lower, 2 * at, 0)
            at = np.where(lower, left + (least[level][left] > goal), at)
        found[far] = at * BLOCK + (blocks[at] <= goal[:, None]).argmax(1)
    return found


def subtree_totals(level: np.ndarray, saving: np.ndarray, childless: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves and summed savings below and at each branch, from branches in the order of a walk.

    ``level`` starts at 0 and grows by at most 1 from one branch to the next.
    """
    n = len(level)
    opens = 2 * np.arange(n) - level
    parens = np.full(2 * n, -1, np.int64)
    parens[opens] = 1
    excess = np.cumsum(parens)
    close = closing(excess, opens)
    pair = np.zeros(2 * n, np.int64)
    pair[opens] = (parens[opens + 1] < 0) & childless  # the last branch may have children in the next stretch
    leaves, sums = np.cumsum(pair), np.append(0, np.cumsum(saving))
    opened = (close + 1 + excess[close]) // 2  # branches that open up to there
    return leaves[close] - leaves[opens] + pair[opens], sums[opened] - sums[:n]


def _encoded(root: int):
    """Subtree totals of one stretch a batch; branches that several stretches hold appear in each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            path = batch.column("path")
            ends = path.offsets.to_numpy()
            owners, length = path.values.to_numpy(), np.diff(ends)
            lead = owners[ends[0]:ends[1] - 1]  # branches that were opened in an earlier stretch
            zeros = np.zeros(len(lead) + 1, np.int64)
            level = np.concatenate([np.arange(len(zeros)), length])
            leaves, saving = subtree_totals(level, np.append(zeros, batch.column("saving").to_numpy()),
                                            np.append(zeros > 0, batch.column("childless").to_numpy(False)))
            yield pa.RecordBatch.from_pydict({
                "owner": np.concatenate([[root], lead, owners[ends[1:] - 1]]), "level": level,
                "n_leaves": leaves, "saving": saving, "children": np.zeros(len(level), np.int64)})
    return run


def _id_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each (owner, level), ascending.

    Ids are sorted and joined in ranges of 1,024 first, so the task that
    hashes a large group gets finished text and holds one piece of it at a time.
    """
    pieces = (ended.groupBy("owner", "level", F.shiftright("conv_id", 10).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("owner", "level").sortWithinPartitions("owner", "level", "range"))

    def digests(batches):
        rows = ((r["owner"], r["level"], r["ids"]) for b in batches for at in range(0, len(b), 500)
                for r in b.slice(at, 500).to_pylist())
        for (owner, level), group in groupby(rows, key=lambda r: r[:2]):
            digest, joint = hashlib.sha256(), ""
            for _, _, ids in group:
                digest.update(f"{joint}{ids}".encode())
                joint = ","
            yield {"owner": owner, "level": level, "ends": digest.hexdigest()}

    return map_batches(pieces, digests, "owner bigint, level bigint, ends string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each.

    A conversation's turns are ordered by ``turn``, null first; equal turn
    numbers follow each other in a fixed order that depends on their content.
    Null roles and texts are empty, repeated rows are turns of their own, and
    rows without a conv_id are left out.  ``conversations`` may list conv_ids
    that have no turns as well; they belong to the root only.  Without any
    conversation there are no nodes.

    Returns, for the node of depth ``depth`` with the smallest member
    ``conv_id``: ``parent_conv_id`` (null for the root, at depth 0), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (characters that the subtree spares: each node's last text
    times its members but one) and ``ends_sha256`` (digest of the conversations
    that end here).
    """
    spark = turns.sparkSession
    steps = _steps(turns)
    ids = steps.where("depth = 1").select("conv_id")
    silent = ids.limit(0) if conversations is None else (
        conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL").distinct()
        .join(ids, "conv_id", "left_anti"))
    root, n_all = ids.unionByName(silent).agg(F.min("conv_id"), F.count(F.lit(1))).first()
    columns = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
               "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
    if not n_all:
        return spark.createDataFrame([], columns)

    shared = saved(steps.groupBy("depth", "x", "y").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.max("reach").alias("reach"), F.every("last").alias("childless")).where("n_convs > 1"), "shared-nodes")
    ways = saved(_branches(steps, shared), "ways")
    branches = saved(
        ways.select("conv_id", "way", F.posexplode("way").alias("place", "branch")).where("branch.owner = conv_id")
        .select("branch.*", (F.col("place") + 1).cast("bigint").alias("level"),
                F.slice("way.owner", F.lit(1), F.col("place") + 1).alias("path"))
        .withColumn("parent", F.coalesce(F.get("path", (F.col("level") - 2).cast("int")), F.lit(root))), "branches")

    stretches = (branches.select("path", ((F.col("n_convs") - 1) * (F.col("reach") - F.col("before"))).alias("saving"),
                                 "childless").repartitionByRange("path").sortWithinPartitions("path"))
    found = stretches.mapInArrow(_encoded(root), "owner bigint, level bigint, n_leaves bigint, saving bigint, children bigint")
    children = branches.select(F.col("parent").alias("owner"), (F.col("level") - 1).alias("level"),
                               F.lit(0).alias("n_leaves"), F.lit(0).alias("saving"), F.lit(1).alias("children"))
    totals = found.unionByName(children).groupBy("owner", "level").agg(
        *[F.sum(c).alias(c) for c in ("n_leaves", "saving", "children")])

    ended = (ways.select("conv_id", F.element_at("way", -1).alias("branch"), F.size("way").cast("bigint").alias("level"))
             .where("branch.n_convs > 1").select("branch.owner", "level", "conv_id")
             .unionByName(silent.select(F.lit(root).alias("owner"), F.lit(0).cast("bigint").alias("level"), "conv_id")))
    nothing = F.sha2(F.lit(""), 256)
    top = spark.createDataFrame([(root, 0, 0, 0, 0, 0, 0, n_all, 0, None)],
                                "owner bigint, level bigint, depth bigint, top bigint, bottom bigint, chars bigint, "
                                "reach bigint, n_convs bigint, before bigint, parent bigint")
    common = (shared.select("owner", "n_convs", "depth", "chars", "reach")
              .join(branches.select("owner", "n_convs", "level", "top", "bottom", "before", "parent"),
                    ["owner", "n_convs"]).unionByName(top)
              .join(totals, ["owner", "level"], "left").join(_id_digests(ended), ["owner", "level"], "left"))
    at_end = F.col("depth") == F.col("bottom")
    parent = F.when(F.col("depth") == F.col("top"), F.col("parent")).otherwise(F.col("owner"))
    spared = F.col("saving") - (F.col("n_convs") - 1) * (F.col("reach") - F.col("chars") - F.col("before"))
    shared_nodes = common.select(
        F.col("owner").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs",
        F.when(at_end, F.coalesce("children", F.lit(0))).otherwise(1).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce(spared, F.lit(0)).alias("saved_tokens"),
        F.when(at_end, F.coalesce("ends", nothing)).otherwise(nothing).alias("ends_sha256"))
    # the rest of a conversation that no other shares; long ones unfold in spans
    step = 1 << SPAN_BITS
    single = (branches.where("n_convs = 1")
              .withColumn("from", F.explode(F.sequence("top", "bottom", F.lit(step).cast("bigint"))))
              .withColumn("depth", F.explode(F.sequence("from", F.least("bottom", F.col("from") + step - 1))))
              .select(F.col("owner").alias("conv_id"), "depth", parent.alias("parent_conv_id"), "n_convs",
                      F.when(at_end, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
                      F.lit(0).alias("saved_tokens"),
                      F.when(at_end, F.sha2(F.col("owner").cast("string"), 256)).otherwise(nothing).alias("ends_sha256")))
    out = shared_nodes.unionByName(single)
    return out.select(*[F.col(name).cast(kind).alias(name) for name, kind in map(str.split, columns.split(", "))])
