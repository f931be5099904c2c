"""All conversations here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from starmart.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, row string"


def plain(rows):
    logs = {}
    for conv_id, turn, role, text, _ in set(rows):
        logs.setdefault(conv_id, []).append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    contents = {c: [x[2:] for x in sorted(turns)] for c, turns in logs.items()}
    return {c: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, _, text in turns) for c, turns in contents.items()
            if not any(other[:len(turns)] == turns and (len(other) > len(turns) or d < c)
                       for d, other in contents.items() if d != c)}


@pytest.mark.parametrize("part_turns", [1000, 2])
def test_keeps_conversations_that_no_other_one_continues(spark, part_turns):
    chance = random.Random(5)
    rows = []
    for conv_id in range(150):
        for turn in range(chance.randrange(1, 7)):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", chance.choice(["hi", "yes", "no"]), "x"))
    rows += [(200, 0, None, None, "x"), (201, 0, None, "", "x"), (202, None, "user", "hi", "x"), (203, 0, "user", "long " * 20_000, "x")]
    rows += rows[:40]
    found = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), part_turns).orderBy("conv_id", "part").collect()
    texts = {}
    for r in found:
        assert r["n_turns"] <= part_turns
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
    assert texts == plain(rows)


def test_turns_without_conv_id_stay(spark):
    rows = [(None, 0, "user", "hi", "x"), (None, 1, "assistant", "yes", "x"), (1, 0, "user", "hi", "x"), (2, 0, "user", "no", "x")]
    found = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["conv_id"], r["n_turns"], r["text"]) for r in found} == {
        (None, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"), (2, 1, "<|im_start|>user\nno<|im_end|>\n")}


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
