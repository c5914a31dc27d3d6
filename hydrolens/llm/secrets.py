"""Find and mask credentials in texts.

An Aho-Corasick automaton over all keywords runs once through each text.
Regular expressions are tried only where it hits, anchored at the hit, and
tokens that embed a checksum count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.text import map_batches

_ANY_CASE = {word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
             for word in ("password", "passwd", "secret", "token", "api")}
_KEY = "[kK][eE][yY]"

#: kind: (keywords in lower case, pattern that must match from the keyword on, least length of its last group)
KINDS: dict[str, tuple[tuple[str, ...], str, int]] = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"),
               "(?:" + "|".join([*list(_ANY_CASE.values())[:4], _ANY_CASE["api"] + "_?" + _KEY])
               + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (("akia",), "(AKIA[A-Z0-9]+)", 18),
    # any run of 16 hexadecimal digits holds four of them in a row
    "hex": (tuple("".join(p) for p in product("0123456789abcdef", repeat=4)), "([0-9a-f]+)", 16),
    # tokens of 30 characters and a checksum of six
    "checked": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
                "((?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9]))", 40),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _checksum_holds(token: str) -> bool:
    body = token[4:]
    return checksum_62(body[:-6]) == body[-6:]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton, {kind: re.compile(pattern).match for kind, (_, pattern, _) in KINDS.items()}


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, by start and then by the order of :data:`KINDS`.

    Matches of a kind are taken from the left and do not overlap; one that is
    too short or fails its checksum is dropped, but still uses up its text.
    """
    automaton, match = _automaton()
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow in lower case, which would shift the hits
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    done, spans = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in automaton.iter(lower):
        start = last - length + 1
        if start >= done[kind] and (found := match[kind](text, start)):
            done[kind] = found.end()
            if (len(found[1]) >= KINDS[kind][2]) and (kind != "checked" or _checksum_holds(found[1])):
                spans.append((start, found.end(), kind))
    order = list(KINDS)
    return sorted(spans, key=lambda span: (span[0], order.index(span[2])))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (array of start, end, kind) for every document.

    Positions count code points, the end is exclusive.  Null and empty texts
    have no secrets; repeated rows give repeated results.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield {"doc_id": doc_id, "secrets": [{"start": a, "end": b, "kind": kind}
                                                     for a, b, kind in secret_spans(text.as_py() or "")]}

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id bigint, secrets array<struct<start: bigint, end: bigint, kind: string>>")


def masked(text: str) -> str:
    """The text with each secret replaced by ``[kind]``; overlapping secrets become one."""
    parts, at = [], 0
    for start, end, kind in secret_spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their columns, secrets masked and ``n_chars`` (if there) counted anew."""
    schema, at = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([None if (t := text.as_py()) is None else masked(t) for text in batch.column(at)],
                             batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    cleaned = docs.mapInArrow(run, schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cleaned


def secrets_report(spark: SparkSession, source: str) -> DataFrame:
    """Counts and positions of secrets in every one of ``documents``."""
    found = scan(spark.read.parquet(f"{source}/documents.parquet"))
    base = F.filter("secrets", lambda s: s["kind"] != "checked")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
