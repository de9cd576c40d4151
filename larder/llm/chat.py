"""Chat formatting that can be read back exactly.

A turn is written as `### Role: text </turn>` and a line break. The text is first written as
it is and read back by the same deterministic reader that consumers use. Where that does not
return the source, its control strings are escaped with a backslash and the turn is read
again, until both are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.batches import text_slices, texts_of

ROLES = {"system": "System", "user": "User", "assistant": "Assistant"}
ROLE_OF = {name: role for role, name in ROLES.items()}
TURN_END = "</turn>"
HEADER = r"### (?:System|User|Assistant|=[\w.~%-]*):"
CONTROL = re.compile(rf"({HEADER}|{TURN_END})", re.A)
#: a control string that is meant as one has no backslash before it
MARK = re.compile(rf"(?<!\\)(?:{HEADER}|{TURN_END})", re.A)
ESCAPED = re.compile(rf"\\({HEADER}|{TURN_END})", re.A)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn; any unescaped control string begins or ends a turn."""
    turns, role, start = [], None, 0
    for mark in MARK.finditer(formatted):
        if role is not None:
            turns.append((role, ESCAPED.sub(r"\1", formatted[start : mark.start() - 1])))
        name = None if mark[0] == TURN_END else mark[0][4:-1]
        role = None if name is None else ROLE_OF.get(name) or unquote(name[1:])
        start = mark.end() + 1
    return turns


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and the start and end of its text in it."""
    name = ROLES.get(role) or "=" + quote(role, safe="")
    written = text
    while read_turns(formatted := f"### {name}: {written} {TURN_END}\n") != [(role, text)]:
        if written != text:
            raise ValueError(f"a turn of role {role!r} can't be read back")
        written = CONTROL.sub(r"\\\1", text)
    return formatted, len(name) + 6, len(name) + 6 + len(written)


def _write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        roles = texts_of(batch, "role")
        formatted, starts, ends = zip(*map(write_turn, roles, texts_of(batch)), strict=True)
        learned = [role == "assistant" for role in roles]
        yield pa.record_batch({
            "conv_id": batch.column("conv_id"),
            "turn": batch.column("turn"),
            "formatted": pa.array(formatted, pa.string()),
            "loss_start": pa.array([a if x else 0 for a, x in zip(starts, learned, strict=True)], pa.int64()),
            "loss_end": pa.array([b if x else 0 for b, x in zip(ends, learned, strict=True)], pa.int64()),
        })


def format_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, loss_start and loss_end for every row.

    The formatted turns of a conversation, joined in order of `turn`, are its training text.
    Loss is taken on [loss_start, loss_end) of each, which is the text of assistant turns
    and empty for others. A null text or role counts as empty; unknown roles are kept in an
    encoded form. Repeated rows are turns of their own; other columns are ignored.
    """
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(_write, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    """What is read back from one conversation, turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learned = ESCAPED.sub(r"\1", formatted[start:end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in DIGEST.split(", ")]
    kept: _Digest | None = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if kept is None or kept.conv_id != conv_id:
                if kept:
                    done.append(kept.row())
                kept = _Digest(conv_id)
            kept.add(*turn)
        if done:
            yield pa.record_batch(dict(zip(names, map(pa.array, zip(*done, strict=True)), strict=True)))
    if kept:
        yield pa.record_batch(dict(zip(names, ([x] for x in kept.row()), strict=True)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    `turns_sha256` covers role, line break, text, line break of every turn in order;
    `loss_sha256` and `loss_chars` the text that loss is taken on. Turns that share a number
    follow in the order of their text; those without one come first. Rows without a conv_id
    are left out. Turns stream through the task in order, so a conversation of any length
    takes little memory.
    """
    rows = formatted.where("conv_id IS NOT NULL").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(_digest, DIGEST)
