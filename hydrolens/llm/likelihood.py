"""Score texts by the likelihood of all their subword segmentations.

The pieces come from a public vocabulary.  How likely each piece is, is
learned from the corpus: expected piece counts over all segmentations of all
training words, starting from the vocabulary's own order.  A text is a
sequence of pieces and an end; no piece reaches across words, so its
probability is the product of its words', and each distinct word is
segmented once however often it occurs.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.text import lower_words, map_batches
from hydrolens.session import saved

#: Rounds in which piece counts are learned from the words.
ROUNDS = 2
#: Added to each word's count in the plain word model.
SMOOTHING = 0.1
#: Words that make up a share of 1 / FREQUENT of the training tokens or more are sent to every task, if they have
#: no more than LONGEST bytes.  There are at most FREQUENT of them, and far fewer in practice.  Others are joined.
FREQUENT, LONGEST = 1_000_000, 32
#: Distinct words that a task counts before it sends them on.
WORDS_AT_A_TIME = 400_000
#: How much less likely (natural logarithm) than the rarest piece a byte without a piece is.
UNKNOWN = 10.0
_START = "▁"


def read_pieces(path: str | None = None) -> list[str] | dict[str, float]:
    """Pieces of a SentencePiece file, with their log-probabilities if it is a unigram model.

    Other models have none: their pieces come as a list, most useful first.  By default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The mark of a word's start may only come first in a piece.  ``<0x00>`` to
    ``<0xFF>`` stand for single bytes of characters that have no piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(len(model)) if not model.is_control(i) and not model.is_unknown(i)]
    return usable_pieces({model.id_to_piece(i): model.get_score(i) for i in ids})


def usable_pieces(scores: dict[str, float]) -> list[str] | dict[str, float]:
    """Pieces that can stand in a word, with the scores if these are log-probabilities and not mere ranks.

    Ranks are whole numbers.  A vocabulary with probabilities may lack pieces for
    single bytes; they then get less than any other piece.
    """
    found = {p: s for p, s in sorted(scores.items(), key=lambda item: -item[1]) if _START not in p[1:]}
    spelled = {f"<0x{b:02X}>" for b in range(256)}
    if all(float(s).is_integer() for p, s in found.items() if p not in spelled):
        return list(found)
    lowest = min(s for p, s in found.items() if p not in spelled) - UNKNOWN
    return found | {p: lowest for p in sorted(spelled) if not found.get(p)}


class Lattice:
    """All segmentations of many words at once, with the log-probability of each piece."""

    def __init__(self, scores: dict[str, float]):
        self.pieces = list(scores)
        self.scores = np.array([*scores.values(), -np.inf])  # the last is for no piece
        self.bytes = np.array([scores[f"<0x{b:02X}>"] for b in range(256)])
        self.longest = max(map(len, self.pieces))
        self.keys = np.zeros(len(self.pieces) + 1, np.uint64)
        for n in range(1, self.longest + 1):
            some = [i for i, p in enumerate(self.pieces) if len(p) == n]
            if some:
                self.keys[some] = self._hashes(_letters([self.pieces[i] for i in some]), n)[-1][:, 0]
        self.tables, rest = [], np.arange(len(self.pieces))
        while len(rest):  # a piece takes its place in the first table where that is free
            table = np.full(1 << 18, len(self.pieces), np.int32)
            table[self._place(self.keys[rest], len(self.tables))[::-1]] = rest[::-1]
            self.tables.append(table)
            rest = rest[table[self._place(self.keys[rest], len(self.tables) - 1)] != rest]

    @staticmethod
    def _hashes(letters: np.ndarray, longest: int) -> list[np.ndarray]:
        """Hashes of the stretches of 1, 2, ... letters from each position."""
        found = [letters.astype(np.uint64) + np.uint64(1)]
        for n in range(1, longest):
            found.append(found[-1][:, :-1] * np.uint64(0x9E3779B97F4A7C15) + found[0][:, n:])
        return found

    @staticmethod
    def _place(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(0xD6E8FEB86659FD93 + 2 * table) >> np.uint64(46)).astype(np.int64)

    def _arcs(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece and score by (word, end, longest length - length), and which single letters are spelled in bytes."""
        words, size = letters.shape
        most, none = min(self.longest, size), len(self.pieces)
        ids = np.full((words, size + 1, most), none, np.int32)
        for n, keys in enumerate(self._hashes(letters, most), 1):
            found = np.full(keys.shape, none, np.int32)
            for k, table in enumerate(self.tables):
                at = table[self._place(keys, k)]
                found = np.where(self.keys[at] == keys, at, found)
            found[:, 1:][letters[:, 1:size - n + 1] == ord(_START)] = none  # only a word's first mark is a mark
            ids[:, n:, most - n] = found
        scores = self.scores[ids]
        spelled = np.zeros((words, size + 1), bool)
        spelled[:, 1:] = ids[:, 1:, -1] == none
        chars, which = np.unique(letters[spelled[:, 1:]], return_inverse=True)
        scores[..., -1][spelled] = np.array([self.bytes[list(chr(c).encode())].sum() for c in chars] or [0.0])[which]
        return ids, scores, spelled

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        """Log-probability of reaching each position over all ways there, after as many columns as a piece is long."""
        words, ends, most = scores.shape
        reached = np.full((words, most + ends), -np.inf)
        reached[:, most] = 0.0
        for end in range(1, ends):
            ways = reached[:, end:end + most] + scores[:, end]
            best = ways.max(axis=1, keepdims=True)
            reached[:, most + end] = best[:, 0] + np.log(np.exp(ways - best).sum(axis=1))
        return reached

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        found = np.empty(len(words))
        for at, letters in _by_length(words):
            found[at] = self._forward(self._arcs(letters)[1])[:, -1]
        return found

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece if each word occurs so many times."""
        uses, spelled_bytes = np.zeros(len(self.pieces) + 1), np.zeros(256)
        for at, letters in _by_length(words):
            ids, scores, spelled = self._arcs(letters)
            reached, most = self._forward(scores), scores.shape[2]
            passing = np.zeros(reached.shape)  # how many of the words pass each position
            passing[:, -1] = times[at]
            for end in range(letters.shape[1], 0, -1):
                here = most + end
                share = passing[:, here, None] * np.exp(reached[:, end:here] + scores[:, end] - reached[:, here, None])
                passing[:, end:here] += share
                uses += np.bincount(ids[:, end].ravel(), share.ravel(), len(uses))
                for row in np.flatnonzero(spelled[:, end]):
                    np.add.at(spelled_bytes, list(chr(letters[row, end - 1]).encode()), share[row, -1])
        uses[[self.pieces.index(f"<0x{b:02X}>") for b in range(256)]] += spelled_bytes
        return uses[:-1]


def _letters(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time, as positions in the list and a matrix of letters with the start mark."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        step = max(1, 400_000 // (sizes[group[0]] + 1)) if len(group) else 1
        for at in range(0, len(group), step):
            some = group[at:at + step]
            yield some, _letters([_START + words[i] for i in some])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, its count ``c`` in rows marked ``learn``, over all words of all rows (``text``, ``learn``)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        learned, others = Counter(), Counter()

        def sent():
            yield from ({"word": w, "c": c} for w, c in learned.items())
            yield from ({"word": w, "c": 0} for w in others.keys() - learned.keys())

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1)):
                (learned if learn.as_py() else others).update(lower_words(text.as_py()))
                if len(learned) + len(others) > WORDS_AT_A_TIME:
                    yield from sent()
                    learned, others = Counter(), Counter()
        yield from sent()

    return (map_batches(docs.select("text", "learn"), count, "word binary, c bigint", 20_000)
            .groupBy("word").agg(F.sum("c").alias("c")))


def piece_scores(words: DataFrame, texts: int, pieces: list[str]) -> tuple[dict[str, float], float]:
    """Log-probability of each piece, and of the end of a text, learned from word counts."""
    scores = {p: -math.log(rank + 10) for rank, p in enumerate(pieces)}
    end = 0.0
    for _ in range(ROUNDS):
        lattice = Lattice(scores)

        def expect(batches, lattice=lattice):
            uses = np.zeros(len(lattice.pieces))
            for batch in batches:
                uses += lattice.expected([w.decode() for w in batch.column(0).to_pylist()], batch.column(1).to_numpy())
            yield from ({"piece": lattice.pieces[i], "n": uses[i]} for i in np.flatnonzero(uses))

        # one row a piece of the vocabulary
        found = {r["piece"]: r["n"] for r in map_batches(
            words.where("c > 0").select("word", "c"), expect, "piece string, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        total = sum(found.values()) + 0.01 * len(pieces) + texts + 0.01
        scores = {p: math.log((found.get(p, 0.0) + 0.01) / total) for p in pieces}
        end = math.log((texts + 0.01) / total)
    return scores, end


def end_scores(words: int, texts: int) -> tuple[float, float]:
    """Log-probabilities that a text ends or goes on before its next word."""
    return math.log((texts + 0.01) / (words + texts + 0.02)), math.log((words + 0.01) / (words + texts + 0.02))


def scored(docs: DataFrame, learn: Column, pieces: list[str] | dict[str, float]) -> DataFrame:
    """Score every text with what the rows marked by ``learn`` teach.

    ``pieces`` with log-probabilities keep them; those of a plain list are learned.

    Takes ``doc_id`` and ``text``; returns doc_id, learned, n_tokens (words
    and one end), n_known (those that occur in training texts), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (log10
    probability over all segmentations).  A null text has only its end.
    Without any training text, all pieces keep a small equal probability.
    """
    marked = docs.select("doc_id", "text", learn.alias("learn"))
    counted = saved(word_counts(marked), "word-counts")
    texts = marked.where("learn").count()
    total = counted.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v")).first()
    n, v = (total["n"] or 0) + texts, total["v"] + (texts > 0)
    if isinstance(pieces, dict):
        scores, (end, more) = pieces, end_scores(n - texts, texts)
    else:  # the end of a text is one of the learned pieces
        (scores, end), more = piece_scores(counted, texts, pieces), 0.0
    lattice = Lattice(scores)

    def base(c: int) -> float:
        return math.log10((c + SMOOTHING) / (n + SMOOTHING * (v + 1)))

    def score_words(batches):
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = (lattice.log_probabilities([w.decode() for w in words]) + more) / math.log(10)
            for word, c, score in zip(words, counts, found.tolist()):
                yield {"word": word, "c": c, "base": base(c), "score": score}

    words = saved(map_batches(counted.select("word", "c"), score_words,
                              "word binary, c bigint, base double, score double", 20_000), "word-scores")
    frequent = {bytes(r["word"]): (r["c"] > 0, r["base"], r["score"]) for r in words.where(
        (F.col("c") > n / FREQUENT) & (F.octet_length("word") <= LONGEST)).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def score_texts(batches):
        known_words = shared.value
        for batch in batches:
            for doc_id, learned, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = lower_words(text.as_py())
                row = {"doc_id": doc_id, "learned": learned, "n_tokens": len(words) + 1, "n_known": int(texts > 0),
                       "base_score": base(texts), "score": end / math.log(10), "rare": []}
                for word, times in Counter(words).items():
                    if found := known_words.get(word):
                        row["n_known"] += times * found[0]
                        row["base_score"] += times * found[1]
                        row["score"] += times * found[2]
                    else:
                        row["rare"].append((word, times))
                yield row

    partly = saved(map_batches(marked.select("doc_id", "learn", "text"), score_texts,
                               "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, "
                               "score double, rare array<struct<word: binary, times: bigint>>")
                   .withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    rare = (partly.select("row", F.inline("rare")).join(words, "word").groupBy("row")
            .agg(F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("more_known"),
                 F.sum(F.col("times") * F.col("base")).alias("more_base"),
                 F.sum(F.col("times") * F.col("score")).alias("more_score")))
    return partly.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def likelihood_report(spark: SparkSession, source: str) -> DataFrame:
    """Score all ``documents`` with nine tenths of them as training texts, told by a checksum of their id."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return scored(docs, part != 0, read_pieces()).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
