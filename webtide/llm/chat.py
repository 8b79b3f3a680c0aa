"""Formatting conversations as training texts, from a declarative template.

The template says how turns are marked, which roles' texts the model learns to
write, and which roles may follow each other.  The last is a finite-state machine:
it reads the roles of a conversation in order, and a role it has no way for breaks
the order.

Marks inside texts are escaped by one backslash behind their ``<``, and only there,
so all other text, backslashes included, stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from webtide.session import ship_package

ROWS = 200  # turns taken out of a batch at once


class Template(NamedTuple):
    """How conversations are written; ``order`` gives, by state and role, the next state."""

    tag: str = "turn"  # a turn is <tag:role>text</tag> and a line break
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }

    def escape(self, text: str) -> str:
        return re.sub(rf"<(\\*/?{self.tag}[:>])", r"<\\\1", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"<\\(\\*/?{self.tag}[:>])", r"<\1", text)

    def segments(self, role: str, text: str) -> list[dict]:
        """A turn as pieces of text, each with whether the model learns to write it."""
        return [
            {"text": f"<{self.tag}:{quote(role, safe='')}>", "loss": False},
            {"text": self.escape(text), "loss": role in self.learned},
            {"text": f"</{self.tag}>\n", "loss": False},
        ]

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts of a formatted text."""
        found = re.findall(rf"<{self.tag}:([^>]*)>(.*?)</{self.tag}>\n", formatted, re.DOTALL)
        return [(unquote(role), self.unescape(text)) for role, text in found]


TEMPLATE = Template()


def format_conversations(conversations: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Every turn of every conversation as text segments with loss flags.

    Returns one row per row of ``conversations``: conv_id, position (from 0, by
    turn), segments (array of text and loss) and state.  The segments of a
    conversation, in order, are its training text; ``loss`` marks what the model
    learns to write.  ``state`` is where the template's machine stands after the
    turn, null from the first turn on that is out of order.  Such conversations are
    formatted too, for the caller to keep or drop.

    Null texts and roles count as empty.  Rows with the same turn number are all
    taken, ordered by role and text; null numbers come first.  Null conv_ids are one
    conversation.  Other columns are not read.
    """
    ship_package(conversations.sparkSession)
    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def run(batches):
        current, position, state = object(), 0, None
        for b in batches:
            for low in range(0, len(b), ROWS):
                out = []
                for r in b.slice(low, ROWS).to_pylist():
                    if r["conv_id"] != current:
                        current, position, state = r["conv_id"], 0, "start"
                    role = r["role"] or ""
                    state = template.order.get(state, {}).get(role)
                    out.append({"conv_id": current, "position": position, "segments": template.segments(role, r["text"] or ""), "state": state})
                    position += 1
                yield pa.RecordBatch.from_pylist(out, SEGMENTS)

    return ordered.mapInArrow(run, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, state string")


SEGMENTS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()),
    ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))), ("state", pa.string()),
])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("state", pa.string()),
])


class _Digest:
    """What is read back from one conversation, turn after turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.chars, self.state = conv_id, 0, 0, 0, None
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segments: list[dict], state: str | None, template: Template) -> None:
        formatted = "".join(s["text"] for s in segments)
        learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
        self.chars += len(formatted)
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())
        for role, text in template.turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        self.state = state

    def row(self) -> dict:
        return dict(zip(DIGESTS.names, (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars, self.state)))


def digest_conversations(formatted: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Read formatted conversations back and summarise each, to check them against their source.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (of role, line
    break, text and line break of every turn), loss_chars and loss_sha256 (of all
    text the model learns to write), formatted_chars, and state after the last turn,
    null if the turns are out of order.  Turns are found by their marks, and hashed as
    they come, so a conversation of any length takes the memory of one batch.
    """
    ship_package(formatted.sparkSession)
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def run(batches):
        digest = None
        for b in batches:
            done = []
            for low in range(0, len(b), ROWS):
                for r in b.slice(low, ROWS).to_pylist():
                    if digest is None or r["conv_id"] != digest.conv_id:
                        done += [digest.row()] if digest else []
                        digest = _Digest(r["conv_id"])
                    digest.add(r["segments"], r["state"], template)
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row()], DIGESTS)

    return ordered.select("conv_id", "segments", "state").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, state string"
    )
