"""Chat windows: exact round trips over conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

from hydrolens.llm import chat

PARTS = ["<|end|>", "<|start|>", "\\", "<", "[", "</s>", "[INST]", "<<SYS>>", "a", " ", "|>", "<|", "s>", "漢", "\n", "INST]"]


def test_escaping_is_reversible_and_leaves_no_control_string():
    r = random.Random(1)
    for _ in range(20_000):
        text = "".join(r.choices(PARTS, k=r.randint(0, 9)))
        hidden = chat.escaped(text)
        assert chat.unescaped(hidden) == text
        assert not any(control in hidden for control in ("<|end|>", "<|start|>", "</s>", "[INST]", "<<SYS>>"))


def test_windows_hold_every_turn_once():
    r = random.Random(2)
    for _ in range(2000):
        turns = [(r.choice(["user", "assistant", "system", ""]), "".join(r.choices(PARTS, k=r.randint(0, 30))))
                 for _ in range(r.randint(1, 15))]
        found = list(chat.windows([(*turn, len(chat.marked(*turn))) for turn in turns], budget=200, repeated=60))
        assert [t for w in found for t in chat.read_back(w["formatted"], w["new_from"])] == turns
        assert [chat.unescaped(w["formatted"][s["start"]:s["end"]]) for w in found for s in w["loss"]] == [
            text for role, text in turns if role == "assistant"]
        for w in found:
            held = list(chat.read_back(w["formatted"]))
            assert len(w["formatted"]) <= 200 or len(held) - (turns[0][0] == "system") <= 1
            assert turns[0][0] != "system" or held[0] == turns[0]


def test_round_trip_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "</s> yes"), (1, 0, "user", None), (1, None, None, "late"), (2, 0, "user", "x" * 50_000),
            (2, 1, "assistant", ""), (2, 1, "assistant", ""), (None, 0, "system", "s")]
    got = {r["conv_id"]: r for r in chat.round_trip(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\n</s> yes\n\nlate\n").hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (8, hashlib.sha256(b"</s> yes").hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"], got[None]["n_turns"]) == (3, 0, 1)
    assert chat.round_trip(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
