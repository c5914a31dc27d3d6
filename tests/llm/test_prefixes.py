"""The prefix trie of conversations against a plain walk; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from hydrolens.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, level int, owner string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, found by grouping the conversations by each of their beginnings."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        childless = [other for other in below if all(len(o) <= len(other) or o[:len(other)] != other for o in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                  len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def nodes(spark, conversations, silent=True):
    rows = [(c, n, role, text, 1, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if silent else None
    found = [tuple(r) for r in prefixes.prefix_nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("span_bits", [1, 12])
def test_nodes_match_a_plain_walk(spark, monkeypatch, span_bits):
    """Also where conversations are worked on in spans of two turns, and stretches hold seven branches."""
    monkeypatch.setattr(prefixes, "SPAN_BITS", span_bits)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        r = random.Random(span_bits)
        made = {c: [(r.choice("ua"), r.choice(["", "é😀", "long"])) for _ in range(r.choice([0, 1, 2, 3, 9]))]
                for c in range(120)}
        for c in range(120, 260):  # copies and continuations of earlier ones
            made[c] = made[r.randrange(c)] + [("u", "more")] * r.choice([0, 0, 1, 2])
        assert nodes(spark, made) == expected(made)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_few_conversations(spark):
    for made in ({5: []}, {5: [("u", "a")]}, {5: [], 7: []}, {5: [("u", "a")] * 3, 7: [("u", "a")] * 3, -1: [("u", "a")] * 2}):
        assert nodes(spark, made) == expected(made)
    assert nodes(spark, {}) == nodes(spark, {}, silent=False) == set()


def test_odd_rows(spark):
    """Null roles and texts are empty, null turns come first, repeated rows count, rows without an id don't."""
    rows = [(1, 3, "u", "b"), (1, None, None, None), (1, 3, "u", "b"), (2, 0, "", ""), (None, 0, "u", "x")]
    found = {tuple(r) for r in prefixes.prefix_nodes(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == expected({1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", "")]})


def test_pairs_close_where_a_stack_says():
    r = random.Random(3)
    for n in (1, 2, 40, 3000):
        for deep in (0.1, 0.9):
            level = [0]
            for _ in range(n - 1):
                level.append(level[-1] + 1 if r.random() < deep else r.randint(1, level[-1] + 1))
            parens, stack, close = [], [], {}
            for at, depth in enumerate(level):
                while len(stack) > depth:
                    close[stack.pop()] = len(parens)
                    parens.append(-1)
                stack.append(len(parens))
                parens.append(1)
            while stack:
                close[stack.pop()] = len(parens)
                parens.append(-1)
            opens = np.array(sorted(close))
            assert prefixes.closing(np.cumsum(parens), opens).tolist() == [close[i] for i in opens]
