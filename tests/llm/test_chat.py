"""Chat formatting: what is read back equals what went in, and the loss mask covers answers only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docsift.llm.chat import ChatTemplate, format_conversations, read_conversations

SCHEMA = "pieces string, conv_id long, turn long, role string, text string, merged int"
# Made-up turns: marks inside texts, null and repeated turns, other roles, long texts.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi \\[INST] <s>"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 3, "assistant", "[NEXT]\\"), (1, 4, "user", ""), (1, 4, "user", ""), (1, 5, None, None),
    (2, None, "assistant", "<"), (2, None, "assistant", None), (2, 0, "tool[TEXT]x", "[/ROLE] 日本語 \n"),
    (3, 7, "assistant", "word " * 30_000), (4, 0, "user", "[[INST]"), (None, 1, "user", "lost"),
    *[(5, i, "assistant" if i % 3 else "user", f"\\{i}[") for i in range(300)],
]


def _want():
    found: dict = {}
    for conv, turn, role, text in TURNS:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(r, x) for *_, r, x in sorted(v)] for c, v in found.items()}


def test_turns_and_loss_mask_are_read_back(spark):
    rows = spark.createDataFrame([("p", *t, 1) for t in TURNS], SCHEMA).repartition(3)
    formatted = format_conversations(rows)
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_conversations(formatted).collect()}
    assert read == _want()
    for r in formatted.collect():
        at, under = 0, []
        for run in r.loss:
            under += [r.text[at:at + run.chars]] if run.learned else []
            at += run.chars
        assert at == len(r.text)
        plain = spark.createDataFrame([(x,) for x in under] or [("",)], "x string").select(
            ChatTemplate.unescape(F.col("x"))).collect()
        assert [p[0] for p in plain if under] == [x for role, x in _want()[r.conv_id] if role == "assistant"]


def test_neighbouring_turns_of_one_role_share_marks(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
                                 "conv_id long, turn long, role string, text string")
    assert format_conversations(rows).first().text == "[INST]a[NEXT]b[/INST]<s>c</s>"
    assert format_conversations(rows.limit(0)).count() == 0
    assert read_conversations(format_conversations(rows.limit(0))).count() == 0


def test_marks_that_could_be_confused_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(between="<s><s>")
    with pytest.raises(ValueError):
        ChatTemplate(between="[INST]x")
