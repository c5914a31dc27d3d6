"""Language of a text, told by its words and, for words never seen, by their letters.

Each known word adds the logarithm of its frequency in every language.  An
unseen word is judged by its character sequences instead: the longest size of
which any is known counts, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolens.llm.text import map_batches
from hydrolens.session import saved

#: Characters of labelled text that the model is learned from, in equal shares for all languages.
LEARNED_CHARS = 40_000_000
#: Longest character sequence that stands for an unseen word.
LONGEST = 5
#: Times that a language is taken to have seen what it never has.
UNSEEN = 0.1
#: What is returned for texts without any letter.
UNDETERMINED = "und"
_words = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    """How often each run of letters occurs, in lower case."""
    text = (text or "").lower()
    if len(text) < 1_000_000:
        return Counter(_words.findall(text))
    return Counter(found[0] for found in _words.finditer(text))  # holds no list of all words


def learned_counts(labelled: DataFrame, learned_chars: int = LEARNED_CHARS) -> DataFrame:
    """Counts per language of words (size 0) and of character sequences (size 1 and up): lang, size, part, n.

    ``labelled`` has doc_id, text, lang; rows without a text or language are
    left out.  A language with more than its share of ``learned_chars`` is
    learned from whole documents picked by a hash of their ids.  The shares, one
    row per language, are sent to where the texts are, since one language may
    have most of them.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.sum(F.char_length("text")).alias("chars"))
    shares = sizes.select("lang", (F.lit(learned_chars) / F.count(F.lit(1)).over(Window.partitionBy())
                                   / F.greatest("chars", F.lit(1))).alias("share"))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*map(pa.Array.to_pylist, batch.columns)):
                held.setdefault(lang, Counter()).update(word_counts(text))
            if sum(map(len, held.values())) > 200_000:
                yield from ({"lang": lang, "word": w, "n": n} for lang, c in held.items() for w, n in c.items())
                held = {}
        yield from ({"lang": lang, "word": w, "n": n} for lang, c in held.items() for w, n in c.items())

    words = saved(map_batches(rows.join(F.broadcast(shares), "lang").where(picked).select("lang", "text"), counted,
                              "lang string, word string, n bigint")
                  .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words-by-language")
    # sequences include the borders of the word
    bordered = words.select("lang", F.concat(F.lit("<"), "word", F.lit(">")).alias("word"), "n",
                            F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size"))
    parts = (bordered.where(F.char_length("word") >= F.col("size"))
             .withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("word") - F.col("size") + 1)))
             .groupBy("lang", "size", F.substring("word", F.col("at"), F.col("size")).alias("part"))
             .agg(F.sum("n").alias("n")))
    return words.select("lang", F.lit(0).alias("size"), F.col("word").alias("part"), "n").unionByName(parts)


class LanguageModel:
    """Log frequencies of words and character sequences in each language."""

    def __init__(self, counts: pa.Table):
        counts = counts.sort_by([("size", "ascending"), ("part", "ascending")])
        self.languages = sorted(set(counts["lang"].unique().to_pylist()))
        size, n = counts["size"].to_numpy(), counts["n"].to_numpy()
        lang = pc.index_in(counts["lang"], pa.array(self.languages, pa.string())).to_numpy()
        parts = counts["part"].to_numpy(zero_copy_only=False)
        fresh = np.append(True, (parts[1:] != parts[:-1]) | (size[1:] != size[:-1])) if len(n) else np.zeros(0, bool)
        self.start = np.append(np.flatnonzero(fresh), len(n))
        self.parts, self.size = parts[fresh].tolist(), size[fresh]
        totals = np.zeros((LONGEST + 1, len(self.languages)))
        np.add.at(totals, (size, lang), n)
        #: log frequency of what a language has never seen, and how much more likely its known parts are
        self.unseen = np.log(UNSEEN / (totals + 1))
        self.lang, self.gain = lang.astype(np.int16), np.log((n + UNSEEN) / UNSEEN).astype(np.float32)

    def scorer(self):
        """A function from word counts to the log likelihood of each language."""
        place: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        for i, (size, part) in enumerate(zip(self.size.tolist(), self.parts)):
            place[size][part] = i

        @lru_cache(maxsize=100_000)
        def backed_off(word: str) -> tuple[int, ...]:
            bordered = f"<{word}>"
            for size in range(min(LONGEST, len(bordered)), 0, -1):
                found = tuple(i for at in range(len(bordered) - size + 1)
                              if (i := place[size].get(bordered[at:at + size])) is not None)
                if found and (size > 1 or len(found) > 2):  # the borders alone say nothing
                    return found
            return ()

        def score(words: Counter) -> np.ndarray:
            parts, weights = [], []
            for word, n in words.items():
                known = place[0].get(word)
                if known is not None:
                    parts.append(known)
                    weights.append(n)
                elif found := backed_off(word):
                    parts += found
                    weights += [n / len(found)] * len(found)
            if not parts:
                return np.zeros(len(self.languages))
            part, weight = np.array(parts), np.array(weights, float)
            n = self.start[part + 1] - self.start[part]
            entry = np.repeat(self.start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            gains = np.bincount(self.lang[entry], self.gain[entry] * np.repeat(weight, n), len(self.languages))
            return gains + np.bincount(self.size[part], weight, LONGEST + 1) @ self.unseen

        return score


@lru_cache(maxsize=1)
def _scorer(model: Broadcast):
    """Built once in each Python worker."""
    return model.value.languages, model.value.scorer()


def predicted_languages(documents: DataFrame, labelled: DataFrame, learned_chars: int = LEARNED_CHARS) -> DataFrame:
    """The language of every whole text in ``documents``: doc_id, lang_pred, score.

    ``labelled`` (doc_id, text, lang) teaches the words.  ``lang_pred`` is one
    of its languages, the first in code-point order where several are equally
    likely, and ``score`` the share of likelihood that it has among them.
    Texts that are null or hold no letter are ``und`` with score 0, as is
    everything when nothing was learned.  Repeated rows are judged one by one.

    The model comes from a bounded amount of text (:func:`learned_counts`), so
    it can be sent to every worker whatever the size of the corpus.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        LanguageModel(learned_counts(labelled, learned_chars).toArrow()))

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        languages, score = _scorer(model)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_counts(text.as_py())
                if not words or not languages:
                    yield {"doc_id": doc_id, "lang_pred": UNDETERMINED, "score": 0.0}
                    continue
                likelihood = score(words)
                best = int(likelihood.argmax())
                yield {"doc_id": doc_id, "lang_pred": languages[best],
                       "score": float(1 / np.exp(likelihood - likelihood[best]).sum())}

    return map_batches(documents.select(F.col("doc_id").cast("bigint"), "text"), judged,
                       "doc_id bigint, lang_pred string, score double")


def language_report(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of all ``documents``; a quarter of them is held out from learning."""
    documents = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predicted_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
