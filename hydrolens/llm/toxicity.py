"""Tell abusive texts by a learned lexicon that also catches misspellings.

Terms are words that occur in toxic documents more often than chance explains.
They form a trie, and a Levenshtein automaton walks it: the states of both are
followed together, so each word of a text is read once, letter by letter, and
most words end after a few.  Each hit is weighed by the words around it:
quoting or reporting a term counts less than using it.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.repeats import in_window, word_hashes
from hydrolens.llm.simhash import fingerprint
from hydrolens.llm.text import map_batches

#: The lexicon is learned from so many labelled documents at most, chosen by a hash of their id.
LABELLED = 50_000
#: Texts with a common passage are near copies if their fingerprints differ in so many of 64 bits at most.
COPY_BITS = 10
_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Terms from this length on may have one wrong, missing or extra letter.
FUZZY_LENGTH = 5
#: What one hit can add; two different terms pass the threshold, one does not.
STRONGEST = 0.65
THRESHOLD = 0.7
#: A hit in a quotation whose marks are each at most so many words away counts less.
QUOTE_WORDS = 8
QUOTED = 0.3
#: Quotation marks by the kind they pair up with.
_KIND = {'"': '"', "'": "'", "“": "“", "”": "“", "„": "“", "«": "«", "»": "«", "‘": "‘", "’": "‘"}
_gaps = re.compile(r"[\W_]+").finditer
_AROUND = string.punctuation + "“”„«»‘’…¡¿"
_CACHED = 300_000


def plain(word: str) -> str:
    """A lower-case word without the marks around it."""
    return word.strip(_AROUND)


class Lexicon:
    """Finds the term that a word spells with at most one edit."""

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
        self.start = self._with_missing({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.found: dict[str, tuple[str, int] | None] = {}

    def _with_missing(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached when the word lacks a letter of the term."""
        return frozenset(states | {(child, 1) for node, edits in states if not edits
                                   for child in self.children[node].values()})

    def _step(self, states: frozenset, letter: str) -> frozenset:
        """All (trie node, edits) after one more letter; computed once for each state set."""
        after = self.steps.get((states, letter))
        if after is None:
            reached = set()
            for node, edits in states:
                if letter in self.children[node]:
                    reached.add((self.children[node][letter], edits))
                if not edits:  # an extra letter, or a wrong one
                    reached |= {(node, 1), *((child, 1) for child in self.children[node].values())}
            after = self.steps[states, letter] = self._with_missing(reached)
        return after

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) with the fewest edits, then the first term by code point."""
        states = self.start
        for letter in word:
            states = self._step(states, letter)
            if not states:
                return None
        ends = [(edits, self.term[node]) for node, edits in states
                if self.term[node] and (not edits or len(self.term[node]) >= FUZZY_LENGTH)]
        return min(ends)[::-1] if ends else None

    def __call__(self, word: str) -> tuple[str, int] | None:
        """:meth:`match` for a word with marks around it, remembered for later texts."""
        if word not in self.found:
            if len(self.found) >= _CACHED:
                self.found.clear()
            self.found[word] = self.match(plain(word))
        return self.found[word]


def quotations(words: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Positions of the first and the last word of each quotation.

    A mark opens a quotation if the nearest letters of its word follow it, and
    closes the latest one of its kind if they precede it, so styles like „a“
    and »a« work too.  Where neither is nearer, the shape of the mark tells;
    a straight one closes what is open or else opens.
    """
    opened: dict[str, int] = {}
    for at, word in enumerate(words):
        if word.isalnum():
            continue
        for gap in _gaps(word):
            for i, mark in enumerate(gap[0]):
                if mark not in _KIND:
                    continue
                kind = _KIND[mark]
                before = i if gap.start() else math.inf
                after = len(gap[0]) - 1 - i if gap.end() < len(word) else math.inf
                if mark in "'’" and (before == after == 0 or mark == "’" and after < before):
                    continue  # an apostrophe
                if after < before or after == before and (mark in "“„«‘" or mark in "\"'" and kind not in opened):
                    opened[kind] = at
                elif kind in opened:
                    yield opened.pop(kind), at


def quoted(words: Iterable[str]) -> set[int]:
    """Positions of the words in a quotation that opens shortly before them and closes shortly after them."""
    return {at for first, last in quotations(words)
            for at in range(max(first, last - QUOTE_WORDS), min(last, first + QUOTE_WORDS) + 1)}


def text_score(text: str | None, lexicon: Lexicon, weights: dict[tuple[str, int], float]) -> float:
    """From 0 to 1; each new term adds its weight to what is left, its second use half of it, others nothing."""
    words = (text or "").lower().split()
    calm, seen, inside = 1.0, Counter(), None
    for at, word in enumerate(words):
        if hit := lexicon(word):
            if inside is None:  # most texts have no hit
                inside = quoted(words)
            if seen[hit[0]] < 2:
                calm *= 1 - weights[hit] * (QUOTED if at in inside else 1) / (1 + seen[hit[0]])
            seen[hit[0]] += 1
    return 1 - calm


def passage_keys(text: Column) -> Column:
    """The smallest hash of five consecutive words in each of a few orders; near copies share most of them."""
    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        found = []
        for t in texts:
            words = word_hashes(np.frombuffer(t.as_py().encode(), np.uint8))
            at = np.arange(max(1, len(words) - 4))
            passages = in_window.sums(words, at, np.minimum(at + 5, len(words)))
            found.append([int((passages * order).min().view(np.int64)) for order in _ORDERS])
        return pa.array(found, pa.list_(pa.int64()))

    return keys(text)


def without_near_copies(texts: DataFrame) -> DataFrame:
    """Leave out each text that nearly equals one of a smaller ``doc_id``; the others keep their own label.

    ``texts`` has doc_id, text and toxic, for at most :data:`LABELLED` ids.  Texts
    meet by a shared passage, but only close fingerprints make them copies.
    """
    rows = (texts.groupBy(fingerprint(F.col("text")).alias("fingerprint"))
            .agg(F.min(F.struct("doc_id", "text", "toxic")).alias("first")).select("fingerprint", "first.*").persist())
    own = F.struct("doc_id", "fingerprint")
    met = rows.select(own.alias("own"), F.posexplode(passage_keys(F.col("text"))).alias("order", "passage")).persist()
    first = met.groupBy("order", "passage").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    apart = F.bit_count(F.col("own.fingerprint").bitwiseXOR(F.col("first.fingerprint")))
    copies = (met.join(F.broadcast(first), ["order", "passage"])
              .where((F.col("own") > F.col("first")) & (apart <= COPY_BITS)).select("own.fingerprint").distinct())
    kept = rows.join(F.broadcast(copies), "fingerprint", "left_anti").select("text", "toxic").persist()
    kept.count()
    met.unpersist()
    rows.unpersist()
    return kept


def learned_weights(docs: DataFrame, labels: DataFrame) -> dict[tuple[str, int], float]:
    """Weight of each term spelled right (0) and with one edit (1).

    ``labels`` has ``doc_id`` and ``toxic``; at most :data:`LABELLED` of them
    are used.  Of near copies one counts, so their rare words don't look typical.  Without labels of both kinds there are no terms.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    texts = without_near_copies(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # LABELLED rows at most
                                .where("text is not null").withColumn("toxic", F.col("toxic").cast("int")))

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic > 0].update({plain(w) for w in set(text.as_py().lower().split())})
        yield from ({"word": w, "clean": counts[0][w], "toxic": counts[1][w]}
                    for w in counts[0].keys() | counts[1].keys() if w)

    totals = texts.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    if not 0 < totals["toxic"] < totals["all"]:
        texts.unpersist()
        return {}
    share = totals["toxic"] / totals["all"]
    by_word = (map_batches(texts.select("text", "toxic"), words, "word string, clean long, toxic long", 20_000)
               .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist())
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # what the word's counts say against the general share, in nats; chance gives some of n words log(n)
    surprise = (F.col("toxic") * F.log(own / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0.0))
    terms = sorted(r["word"] for r in by_word.where((F.col("toxic") > 0) & (own > 0.8))
                   .where(surprise > math.log(max(by_word.count(), 2))).collect())
    lexicon = Lexicon(terms)

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for word, clean, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                if (hit := lexicon.match(word)) and hit[1]:
                    yield {"term": hit[0], "clean": clean, "toxic": toxic}

    misspelt = map_batches(by_word, near, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).collect()
    weights = {(term, edits): (STRONGEST, 0.5)[edits] for term in terms for edits in (0, 1)}
    for r in misspelt:  # ordinary words close to a term speak against its misspellings
        weights[r["term"], 1] = min(STRONGEST, (r["toxic"] + 1) / (r["toxic"] + r["clean"] + 2))
        if weights[r["term"], 1] < 2 * share:
            weights[r["term"], 1] = 0.0
    by_word.unpersist()
    texts.unpersist()
    return weights


def toxicity(text: Column, weights: dict[tuple[str, int], float]) -> Column:
    """Score of a text column (double, 0 to 1); null and empty texts score 0."""
    lexicon = Lexicon(sorted({term for term, _ in weights}))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([text_score(t.as_py(), lexicon, weights) for t in texts], pa.float64())

    return score(text)


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Score all ``documents``; a third of them, told by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    weights = learned_weights(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with their columns, that score below the threshold."""
    weights = learned_weights(docs, labels)
    return (docs.select(F.struct("*").alias("doc"), toxicity(F.col("text"), weights).alias("score"))
            .where(F.col("score") < THRESHOLD).select("doc.*"))
