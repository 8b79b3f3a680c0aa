"""Formatting conversations and reading them back.  All turns are made up."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from webtide.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, position string, state int"


@given(st.text(alphabet="<\\/turn:> #é\n", max_size=40) | st.sampled_from(["</turn>\n", r"<\turn:user>", r"<\\/turn>", "<<turn:"]))
def test_any_text_survives(text):
    for role in ("assistant", "", "a>b %:", text):
        segments = chat.TEMPLATE.segments(role, text)
        assert chat.TEMPLATE.turns("".join(s["text"] for s in segments) * 2) == [(role, text)] * 2


def test_only_marks_are_escaped():
    assert chat.TEMPLATE.escape(r"C:\new <b> \n") == r"C:\new <b> \n"
    assert "</turn>" not in chat.TEMPLATE.escape("</turn>")


@pytest.fixture(scope="module")
def conversations():
    return {
        1: [("system", "Be brief."), ("user", "Hi </turn>"), ("assistant", "Hello\\ <turn:user>"), ("user", "Bye"), ("assistant", "")],
        2: [("assistant", "I start."), ("user", None)],
        3: [("user", "x" * 3_000_000), ("assistant", "é\n" * 900_000)],
        4: [(None, "who?"), ("critic", "me")],
        5: [("user", "only asked")],
        6: [],
    }


def test_digests_match_the_turns(spark, conversations):
    rows = [(c, i, role, text, "p", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    formatted = chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4))
    got = {r.conv_id: r for r in chat.digest_conversations(formatted).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for c, r in got.items():
        turns = [(role or "", text or "") for role, text in conversations[c]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert {c: r.state for c, r in got.items()} == {1: "answered", 2: None, 3: "answered", 4: None, 5: "asked"}
    assert {r.formatted_chars for r in got.values() if r.conv_id == 5} == {len("<turn:user>only asked</turn>\n")}


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, None, "user", "a"), (1, 1, "assistant", "b"), (None, 0, "user", "q")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.position): (r.segments[1].text, r.segments[1].loss, r.state) for r in out.collect()}
    assert got == {(1, 0): ("a", False, "asked"), (1, 1): ("b", True, "answered"), (1, 2): ("b", True, None), (None, 0): ("q", False, "asked")}


def test_a_template_of_ones_own(spark):
    tutor = chat.Template(tag="say", learned=("tutor", "user"), order={"start": {"tutor": "open"}, "open": {"user": "open", "tutor": "open"}})
    rows = spark.createDataFrame([(1, 0, "tutor", "</say> </turn>"), (1, 1, "user", "ok")], "conv_id long, turn long, role string, text string")
    got = chat.digest_conversations(chat.format_conversations(rows, tutor), tutor).first()
    assert (got.n_turns, got.loss_chars, got.state) == (2, 16, "open")


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_conversations(chat.format_conversations(empty)).count() == 0
