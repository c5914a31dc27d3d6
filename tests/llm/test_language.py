"""Language identification: a plain version, held-out accuracy and odd rows; short texts are made up for the test."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from hydrolens.llm import language
from tests.conftest import data_dir

LEARNED = [(1, "the cat and the dog", "en"), (2, "die Katze und der Hund", "de"), (3, "le chat et le chien, le", "fr"),
           (4, "kein Satz", None), (5, None, "en"), (6, "", "xx"), (7, "123", "de")]
SCHEMA = "doc_id long, text string, lang string"


def likelihoods(text):
    """Log likelihood of each language by the definition, with plain dictionaries."""
    counts = {lang: [Counter() for _ in range(6)] for lang in ("de", "en", "fr")}
    for _, said, lang in LEARNED:
        if lang in counts and said:
            for word in "".join(c if c.isalpha() else " " for c in said.lower()).split():
                counts[lang][0][word] += 1
                for n in range(1, 6):
                    counts[lang][n].update(f"<{word}>"[i:i + n] for i in range(len(word) + 3 - n))

    def parts(word):
        if any(c[0][word] for c in counts.values()):
            return 0, [word]
        for n in range(5, 0, -1):
            known = [p for i in range(len(word) + 3 - n) if any(c[n][p := f"<{word}>"[i:i + n]] for c in counts.values())]
            if known and set(known) != {"<", ">"}:
                return n, known
        return 0, []

    total = Counter()
    for word in text.lower().split():
        n, known = parts(word)
        for lang, c in counts.items():
            total[lang] += sum(math.log((c[n][p] + 0.1) / (c[n].total() + 1)) for p in known) / max(1, len(known))
    return total


def test_scores_match_plain_version(spark):
    texts = ["the dog", "die Hunde", "chats et chatte", "the Katze und", "catty undo", "zzz", "xq"]
    got = {r["doc_id"]: r for r in language.predicted_languages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(LEARNED, SCHEMA)).collect()}
    for i, text in enumerate(texts):
        want = likelihoods(text)
        best = max(sorted(want), key=want.get)
        assert got[i]["lang_pred"] == best, text
        assert abs(got[i]["score"] - 1 / sum(math.exp(v - want[best]) for v in want.values())) < 1e-4


def test_odd_rows(spark):
    rows = [(1, None, 0.5), (2, "", 0.5), (3, "12 :-) _", 0.5), (4, "漢字", 0.5), (5, "the " * 300_000, 0.5), (5, "Hund", 0.5), (5, "Hund", 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    learned = spark.createDataFrame(LEARNED, SCHEMA)
    got = sorted((r["doc_id"], r["lang_pred"]) for r in language.predicted_languages(documents, learned).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (5, "de"), (5, "de"), (5, "en")]
    assert language.predicted_languages(documents.limit(0), learned).count() == 0
    assert {r["lang_pred"] for r in language.predicted_languages(documents, learned.limit(0)).collect()} == {"und"}


def test_learned_text_is_bounded_and_shared_by_languages(spark):
    rows = [(i, "aa bb", "x" if i % 10 else "y") for i in range(4000)]
    learned = language.learned_counts(spark.createDataFrame(rows, SCHEMA), learned_chars=4000)
    words = {r["lang"]: r["n"] for r in learned.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    assert words["y"] == 800 and 600 < words["x"] < 1000


def test_held_out_documents_of_a_folder(spark):
    source = data_dir("sf0.01")
    got = language.language_report(spark, source)
    assert got.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = got.join(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.95
