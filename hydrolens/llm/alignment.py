"""Which tokens of two tokenizers cover the same text, and how often they do so in the corpus.

Tokenizer A is byte-level, B works on pieces and puts a space before a text,
so A reads that space too.  The tokens of both are intervals of the same bytes.
Sorted by start, they fall into groups: a new one begins where no interval
reaches past a start.  Within a group each A token is linked to each B token.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.tokens import read_ranks, token_ids
from hydrolens.session import saved

#: Documents are worked on together until their texts come to this many bytes.
CHUNK_BYTES = 1 << 20
#: Groups with more links than this are first reduced to distinct tokens.
LARGE_GROUP = 4096
_PIECES = 1 << 15  # a link is the A id times this plus the B id


def read_pieces_model(path: str | None = None) -> bytes:
    """The piece model's bytes; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def piece_ids(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """A function from texts to their piece ids, and the bytes that each id stands for."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    if pieces.vocab_size() > _PIECES:
        raise ValueError(f"the piece model has more than {_PIECES} pieces")
    read = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]
    return lambda texts: pieces.encode(texts, num_threads=1), read


def grouped(a_length: np.ndarray, b_length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A and each B token, from the lengths of tokens that cover the same bytes."""
    length = np.concatenate([a_length, b_length])
    end = np.concatenate([np.cumsum(a_length), np.cumsum(b_length)])
    order = np.lexsort((end, end - length))
    reach = np.maximum.accumulate(end[order])
    fresh = (end - length)[order][1:] >= reach[:-1]
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(fresh)
    return group[:len(a_length)], group[len(a_length):]


def links(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links as (group, link, times); tokens are in order of their groups.

    A group far from any common border can have very many links, for example
    in a long run of one character.  Its tokens are counted by id first.
    """
    size = np.bincount(a_group), np.bincount(b_group)
    large = np.flatnonzero(size[0] * size[1] > LARGE_GROUP)
    keep = np.isin(a_group, large, invert=True)
    n = size[1][a_group[keep]]
    first = (np.cumsum(size[1]) - size[1])[a_group[keep]]
    right = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    found = [(np.repeat(a_group[keep], n), np.repeat(a[keep], n) * _PIECES + b[right], np.ones(len(right), np.int64))]
    for group in large:
        (ours, m), (theirs, n) = (np.unique(ids[slice(*np.searchsorted(of, [group, group + 1]))], return_counts=True)
                                  for ids, of in ((a, a_group), (b, b_group)))
        found.append((np.full(len(ours) * len(theirs), group), np.add.outer(ours * _PIECES, theirs).ravel(),
                      np.outer(m, n).ravel()))
    return tuple(map(np.concatenate, zip(*found)))


class _Aligner:
    """Aligns chunks of documents; each Python worker builds the tables once."""

    def __init__(self, ranks: bytes, model: bytes):
        import base64

        self.a_ids = token_ids(ranks)
        self.b_ids, self.b_bytes = piece_ids(model)
        entries = [line.split() for line in ranks.splitlines()]
        self.a_length = np.zeros(1 + max(int(rank) for _, rank in entries), np.int64)
        for token, rank in entries:
            self.a_length[int(rank)] = len(base64.b64decode(token))
        self.b_length = np.array([len(piece) for piece in self.b_bytes])
        self.ids = max(len(self.a_length), _PIECES)
        self.written = [f"{i}{mark}" for mark in ",|;\n" for i in range(self.ids)]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by A and by B; none where B does not give the text back."""
        none = np.zeros(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        for i, (text, pieces) in enumerate(zip(texts, self.b_ids(texts))):
            spaced = f" {text}"
            if text and b"".join(map(self.b_bytes.__getitem__, pieces)) == spaced.encode():
                a[i] = np.frombuffer(self.a_ids(spaced), "<u4").astype(np.int64)  # byte-level ids lose nothing
                b[i] = np.array(pieces, np.int64)
        return a, b

    def text_of(self, a, a_group, b, b_group, last_group) -> list[str]:
        """Groups as ``a1,a2|b1;a3|b2,b3``, one text for each document that has any."""
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        out = np.empty(len(a) + len(b), np.int64)
        ends_a = np.append(a_group[1:] != a_group[:-1], True)
        ends_b = np.append(b_group[1:] != b_group[:-1], True)
        closes = np.zeros(len(n_a), bool)
        closes[last_group] = True
        out[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a_group]] = a + self.ids * ends_a
        out[np.arange(len(b)) + np.cumsum(n_a)[b_group]] = b + self.ids * (ends_b * (2 + closes[b_group]))
        return "".join(map(self.written.__getitem__, out.tolist())).split("\n")[:-1]

    def chunk(self, number: int, doc_ids: list[int], texts: list[str], form: Callable[[str], str]) -> pa.RecordBatch:
        a_parts, b_parts = self.tokens(texts)
        n_a, n_b = (np.array([len(part) for part in parts]) for parts in (a_parts, b_parts))
        a, b = np.concatenate(a_parts), np.concatenate(b_parts)
        n_groups, n_links, groups = np.zeros((2, len(texts)), np.int64).tolist() + [[""] * len(texts)]
        links_of, times, pairs, holders = np.zeros((4, 0), np.int64)
        per_doc = np.zeros(len(texts), np.int64)
        if len(a):
            a_group, b_group = grouped(self.a_length[a], self.b_length[b])
            full = np.flatnonzero(n_a)
            last = a_group[np.cumsum(n_a)[full] - 1]
            for i, text in zip(full, self.text_of(a, a_group, b, b_group, last)):
                groups[i] = form(text)
            of_group, link, n = links(a, a_group, b, b_group)
            doc = full[np.searchsorted(last, of_group)]
            n_groups = np.zeros(len(texts), np.int64)
            n_groups[full] = np.diff(last, prepend=-1)
            n_links = np.bincount(doc, n, len(texts)).astype(np.int64)
            key = doc << 32 | link
            order = np.argsort(key, kind="stable")
            start = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            key, times = key[order][start], np.add.reduceat(n[order], start)
            per_doc = np.bincount(key >> 32, minlength=len(texts))
            pairs, links_of, holders = np.unique(key & 0xFFFFFFFF, return_inverse=True, return_counts=True)
        ends = pa.array(np.append(0, np.cumsum(per_doc)), pa.int32())
        once = pa.array([0] + [len(pairs)] * len(texts), pa.int32())
        return pa.RecordBatch.from_pydict({
            "chunk": np.full(len(texts), number), "doc_id": pa.array(doc_ids, pa.int64()), "n_a": n_a, "n_b": n_b,
            "n_groups": n_groups, "n_links": n_links, "groups": groups,
            "links": pa.ListArray.from_arrays(ends, pa.array(links_of, pa.int32())),
            "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64())),
            # the chunk's distinct links, and how many of its documents hold each, stand with its first document
            "pairs": pa.ListArray.from_arrays(once, pa.array(pairs, pa.int64())),
            "holders": pa.ListArray.from_arrays(once, pa.array(holders, pa.int64()))})


def _rated(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links; both tables are of one chunk."""
    place = counts["place"].to_numpy()
    count, best = np.zeros((2, len(place)), np.int64)
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    held, times = (documents[name].combine_chunks() for name in ("links", "times"))
    ends = np.append(0, np.cumsum(held.value_lengths().to_numpy(False)))
    link, n = held.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.diff(np.append(0, np.cumsum(values[link] * n))[ends]) for values in (best, count)]
    out = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (out.append_column("n_best", pa.array(sums[0], pa.int64())).append_column("count_sum", pa.array(sums[1], pa.int64()))
            .append_column("groups", documents["groups"]))


def aligned_documents(documents: DataFrame, form: Callable[[str], str] = str, ranks_path: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """The token alignment of every whole text in ``documents`` (doc_id, text).

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, ``n_best`` (links
    that are as common as any of their A token), ``count_sum`` (over its links,
    the number of documents that hold such a link) and ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``.  ``form`` may turn that long text into what is to be kept of it.

    Texts that are null or empty, or that B does not give back byte for byte,
    have no tokens, zeros and an empty ``groups``.  Strings that look like
    special tokens are plain text.  Each row stands for itself, repeated ids
    included.  Memory holds one chunk of texts, or a single longer text.

    Documents are tokenized once and kept as numbers of their chunk's links.
    Only a chunk's distinct links are counted, looked up and brought back.
    """
    ranks, model = read_ranks(ranks_path), read_pieces_model(model_path)

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(ranks, model)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for doc_id, text in ((i.as_py(), t.as_py() or "") for batch in batches for i, t in zip(*batch.columns)):
            ids.append(doc_id)
            texts.append(text)
            size += len(text) + 100
            if size >= CHUNK_BYTES:
                yield aligner.chunk(number, ids, texts, form)
                ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield aligner.chunk(number, ids, texts, form)

    found = saved(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenized, "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
                   "links array<int>, times array<bigint>, pairs array<bigint>, holders array<bigint>"), "alignments")
    held = found.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")).select(
        "chunk", "place", "held.*")
    # an A token has at most as many links as B has pieces, so these windows are small
    most = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 15)))
    counts = (held.groupBy("pairs").agg(F.sum("holders").alias("count"))
              .withColumn("best", (F.col("count") == most).cast("int")))
    rates = held.join(counts, "pairs").select(F.col("chunk").alias("of"), "place", "count", "best")
    return (found.drop("pairs", "holders").groupBy("chunk").cogroup(rates.groupBy("of"))
            .applyInArrow(_rated, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "n_best bigint, count_sum bigint, groups string"))


def alignment_report(spark: SparkSession, source: str) -> DataFrame:
    """Alignment figures of all ``documents``, with a digest of the groups in place of their text."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    return (aligned_documents(documents, lambda groups: sha256(groups.encode()).hexdigest())
            .withColumnRenamed("groups", "groups_sha256"))
