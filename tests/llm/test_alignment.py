"""Token alignment against a plain version over single tokens; texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from hydrolens.llm import alignment

TEXTS = ["hello world", "  two  spaces\n\n\tand tabs", "", None, "café naïve 漢字 \U0001f600!!", "piece▁mark", "▁",
         " ", "hello world", "<|endoftext|> </s> <s>", "=" * 3001, "x" * 500 + " " * 700 + "über", "\x00� 1234567 it's"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def byte_of_letter() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def groups_of(text, tokenizers, letters):
    """Groups as lists of A ids and B ids, cut at every offset where tokens of both end."""
    a, b = tokenizers
    if not text:
        return []
    ours, theirs = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    read = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ours], [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in theirs]
    if any(b"".join(token for _, token in side) != (" " + text).encode() for side in read):
        return []
    ends = []
    for side in read:
        at, places = 0, []
        for i, token in side:
            at += len(token)
            places.append((at, i))
        ends.append(places)
    groups, start = [], 0
    for cut in sorted({at for at, _ in ends[0]} & {at for at, _ in ends[1]}):
        groups.append([[i for at, i in side if start < at <= cut] for side in ends])
        start = cut
    return groups


def expected(texts, tokenizers):
    letters = byte_of_letter()
    found = [groups_of(text, tokenizers, letters) for text in texts]
    links = [Counter((x, y) for ours, theirs in groups for x in ours for y in theirs) for groups in found]
    held = Counter(link for document in links for link in document)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(len(sum((g[0] for g in groups), [])), len(sum((g[1] for g in groups), [])), len(groups), sum(n.values()),
             sum(k for link, k in n.items() if held[link] == most[link[0]]), sum(k * held[link] for link, k in n.items()),
             ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups))
            for groups, n in zip(found, links)]


@pytest.mark.parametrize("chunk_bytes", [1, 300, 1 << 20])
def test_alignment_matches_plain_version(spark, tokenizers, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    r = random.Random(1)
    texts = TEXTS + ["".join(r.choices(["the ", "Straße", " 12", "\n", "漢", "ing", ".", "  ", "▁", "tion "], [9] * 8 + [1, 9],
                                       k=r.randint(1, 60))) for _ in range(40)]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = sorted(tuple(r) for r in alignment.aligned_documents(rows).collect())
    assert [r[1:] for r in got] == expected(texts, tokenizers)


def test_report_of_a_folder(spark, tokenizers, tmp_path):
    """Digests stand for the groups, repeated ids keep their rows, and an empty table gives no rows."""
    rows = [(3, "hello world"), (3, "hello world"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = alignment.alignment_report(spark, str(tmp_path))
    assert got.dtypes == [(n, "bigint") for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [
        ("groups_sha256", "string")]
    want = [(i, *row[:-1], sha256(row[-1].encode()).hexdigest() if row[-1] else "")
            for (i, _), row in zip(rows, expected([t for _, t in rows], tokenizers))]
    assert sorted(map(tuple, got.collect())) == want
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
