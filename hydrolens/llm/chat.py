"""Format conversations as training windows of a bounded number of tokens.

Each turn is marked by control strings.  Prefix sums of turn sizes decide
where a window ends, always between turns.  Later windows open with the
system turn and repeat some of the latest turns as context, and only new
assistant texts count in the loss, so each is learned once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.llm.text import map_batches
from hydrolens.llm.tokens import read_ranks, token_ids

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
#: Tokens of a window, and how many of them may repeat earlier turns.
BUDGET, REPEATED = 1024, 256

#: Control strings of this template and of other common ones, cut after their first character.
_CONTROL = r"(\|\w+\|>|/?s>|</?SYS>>|/?INST\])"
_escape = re.compile(r"([<\[])(\\*)" + _CONTROL).sub
_unescape = re.compile(r"([<\[])\\(\\*)" + _CONTROL).sub
_turns = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL).finditer


def escaped(text: str) -> str:
    """Put a backslash behind the first character of each control string, before any that are there."""
    return _escape(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    """Undo :func:`escaped`."""
    return _unescape(r"\1\2\3", text)


def marked(role: str, text: str) -> str:
    """A turn as windows hold it, between control strings."""
    return f"{START}{escaped(role)}{TEXT}{escaped(text)}{END}"


def windows(turns: Iterable[tuple[str, str, int]], budget: int = BUDGET, repeated: int = REPEATED) -> Iterator[dict]:
    """Cut one conversation, given as (role, text, tokens of the marked turn) in order, into windows.

    Yields ``formatted``, ``new_from`` (where turns that no earlier window has
    begin) and ``loss`` (start and end of each text to learn), in code points.
    A turn that is larger than the budget has a window to itself, with the
    system turn.  Only the turns of one window are held at a time.
    """
    lead, lead_size, first = "", 0, True  # the system turn, if the conversation opens with one
    held: list[tuple[str, str, int]] = []  # formatted turn, role, length of its text
    sums, old = [0], 0  # prefix sums of their sizes; the first `old` turns are repeated

    def window():
        loss, at = [], len(lead)
        for i, (turn, role, length) in enumerate(held):
            at += len(turn)
            if i >= old and role == "assistant":
                loss.append({"start": at - len(END) - length, "end": at - len(END)})
        before = 0 if first else len(lead) + sum(len(turn) for turn, _, _ in held[:old])
        return {"formatted": lead + "".join(turn for turn, _, _ in held), "new_from": before, "loss": loss}

    def drop(n):
        nonlocal held, sums, old
        held, sums, old = held[n:], [s - sums[n] for s in sums[n:]], max(0, old - n)

    for role, text, cost in turns:
        turn = marked(role, text)
        if first and not lead and not held and role == "system":
            lead, lead_size = turn, cost
            continue
        room = budget - lead_size - cost
        if len(held) > old and sums[-1] > room:
            yield window()
            first = False
            drop(bisect_left(sums, sums[-1] - repeated))
            old = len(held)
        if old and sums[-1] > room:
            drop(min(old, bisect_left(sums, sums[-1] - room)))
        held.append((turn, role, len(turn) - turn.index(TEXT) - len(TEXT) - len(END)))
        sums.append(sums[-1] + cost)
    yield window()


def read_back(formatted: str, new_from: int = 0) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns in a window from ``new_from`` on."""
    for turn in _turns(formatted, new_from):
        yield unescaped(turn[1]), unescaped(turn[2])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(map(lambda v: v.as_py(), column) for column in batch.columns))


def formatted_conversations(rows: DataFrame, ranks_path: str | None = None,
                            budget: int = BUDGET, repeated: int = REPEATED) -> DataFrame:
    """All conversations as windows: conv_id, window (from 0), formatted, new_from, loss.

    ``rows`` has conv_id, turn, role, text.  Turns are ordered by ``turn`` with
    null last, then by role and text (null last as well); repeated rows are turns of their own,
    null roles and texts are empty, and null ids form one conversation.

    Turns are tokenized where they are read, wherever their conversation
    belongs.  Then a conversation's rows are sorted on disk if need be and stream through
    one task, which only adds up sizes and holds no more than a window, so a
    very long one costs little time and no memory.  Its windows stay in order in one partition.
    """
    ranks = read_ranks(ranks_path)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = token_ids(ranks)
        for batch in batches:
            tokens = [len(ids(marked(role.as_py() or "", text.as_py() or ""))) // 4
                      for role, text in zip(batch.column("role"), batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int32())], [*batch.schema.names, "tokens"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            for n, window in enumerate(windows(((role or "", text or "", tokens) for _, role, text, tokens in turns),
                                               budget, repeated)):
                yield {"conv_id": conv_id, "window": n, **window}

    turns = rows.select("conv_id", "turn", "role", "text")
    types = ", ".join(f"{name} {kind}" for name, kind in turns.dtypes)
    ordered = (turns.mapInArrow(counted, f"{types}, tokens int").repartition("conv_id")
               .sortWithinPartitions("conv_id", *(F.col(c).asc_nulls_last() for c in ("turn", "role", "text"))))
    return map_batches(ordered.select("conv_id", "role", "text", "tokens"), cut,
                       "conv_id bigint, window int, formatted string, new_from int, loss array<struct<start: int, end: int>>")


def round_trip(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back from the windows, and describe what was read.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars, loss_sha256 (of all texts to learn), formatted_chars.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, found in groupby(_rows(batches), key=lambda row: row[0]):
            turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, formatted, new_from, spans in found:
                chars += len(formatted)
                for role, text in read_back(formatted, new_from):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                for span in spans:
                    learned = unescaped(formatted[span["start"]:span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
            yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    # no shuffle in between, so the windows of a conversation arrive in order
    return map_batches(formatted_conversations(rows).select("conv_id", "formatted", "new_from", "loss"), read,
                       "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                       "loss_sha256 string, formatted_chars bigint")
