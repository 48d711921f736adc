"""Formatting conversations for training, from a declarative template.

A template names the marks around each role's text, the roles whose text the
model learns from, and the turns that may follow each other.  The formatter
walks a conversation as a finite-state machine over its roles and emits text
segments with a loss flag; ``read_turns`` restores roles and texts from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.rows import table_of, utf8

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks by role, roles under the loss, and allowed turn order.

    ``marks[role]`` is (before, after).  A role without marks is written with
    ``other`` marks around its name.  Every mark must begin with a character
    that no mark has further inside, so that text and mark can't run together.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    learned: frozenset[str]
    follows: dict[str, frozenset[str]]
    last: frozenset[str]
    controls: re.Pattern = field(init=False)

    def __post_init__(self) -> None:
        marks = sorted({m for pair in [*self.marks.values(), self.other] for m in pair}, key=len, reverse=True)
        if any(len(m) < 2 or ESCAPE in m or m[0] in other[1:] for m in marks for other in marks):
            raise ValueError("a mark is one character, or holds the escape character or a mark's first character")
        object.__setattr__(self, "controls", re.compile(f"(?=({'|'.join(map(re.escape, marks))}))(.)", re.DOTALL))

    def escape(self, text: str) -> str:
        """Break up marks inside a text; ``unescape`` is its exact inverse."""
        return self.controls.sub(lambda m: m[2] + ESCAPE, text.replace(ESCAPE, ESCAPE * 2))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


INSTRUCT = ChatTemplate(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
    learned=frozenset({"assistant"}),
    follows={"": frozenset({"system", "user"}), "system": frozenset({"user"}),
             "user": frozenset({"assistant"}), "assistant": frozenset({"user"})},
    last=frozenset({"assistant"}))

SEGMENTS = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("text", pa.string()),
                      ("loss", pa.bool_()), ("in_order", pa.bool_())])
TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("loss", pa.bool_()), ("in_order", pa.bool_()), ("formatted_chars", pa.int64())])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple, pa.RecordBatch | None]]:
    """(new conversation, row) over batches that keep conversations together;
    (False, None) after each batch."""
    before: object = batches
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            yield before is batches or row[0] != before, row
            before = row[0]
        yield False, None


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Segments (conv_id, segment, text, loss, in_order) of all conversations,
    each conversation's together and in order.

    ``rows`` has conv_id, turn, role and text.  Turns go by number, null last,
    ties by role and text; repeated rows are turns of their own.  A null text
    or role is empty.  A turn that breaks the template's order is formatted all
    the same, with in_order false; so is a last turn that may not be the last.
    Rows without a conv_id are one conversation.  Texts stream through, so a
    conversation may have any number of turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {name: [] for name in SEGMENTS.names}
        state, at = "", 0
        for new, row in _runs(batches):
            if row is None:
                yield table_of(out, SEGMENTS)
                out = {name: [] for name in SEGMENTS.names}
                continue
            conv_id, _, role, text, ends = row
            role, text = role.decode("utf-8", "replace"), text.decode("utf-8", "replace")
            state, at = ("", 0) if new else (state, at)
            in_order = role in template.follows.get(state, ()) and (not ends or role in template.last)
            before, after = template.marks.get(role, (None, template.other[2]))
            if before is None:
                before = template.other[0] + template.escape(role) + template.other[1]
            for part, loss in ((before, False), (template.escape(text), role in template.learned), (after, False)):
                for name, value in zip(SEGMENTS.names, (conv_id, at, part, loss, in_order), strict=True):
                    out[name].append(value)
                at += 1
            state = role

    order = [F.col("turn").isNull(), F.col("turn"), F.col("role"), F.col("text")]
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), utf8("role").alias("role"), utf8("text").alias("text"))
    ends = F.lead(F.lit(False), 1, True).over(Window.partitionBy("conv_id").orderBy(*order))
    return turns.withColumn("ends", ends).mapInArrow(
        run, "conv_id long, segment long, text string, loss boolean, in_order boolean")


def read_turns(segments: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Turns (conv_id, turn, role, text, loss, in_order, formatted_chars) read
    back from the marks in the segments of ``format_conversations``."""
    closing = {after: (role, before) for role, (before, after) in template.marks.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {name: [] for name in TURNS.names}
        written, learned, at = "", False, 0
        for new, row in _runs(batches):
            if row is None:
                yield table_of(out, TURNS)
                out = {name: [] for name in TURNS.names}
                continue
            conv_id, _, text, loss, in_order = row
            written, learned, at = ("", False, 0) if new else (written, learned, at)
            written, learned = written + text, learned or loss
            if text in closing:
                role, before = closing[text]
                body = written[len(before):-len(text)]
            elif text == template.other[2]:
                role, _, body = written[len(template.other[0]):-len(text)].partition(template.other[1])
            else:
                continue
            for name, value in zip(TURNS.names, (conv_id, at, template.unescape(role), template.unescape(body),
                                                 learned, in_order, len(written)), strict=True):
                out[name].append(value)
            written, learned, at = "", False, at + 1

    return segments.mapInArrow(run, "conv_id long, turn long, role string, text string, loss boolean, "
                                    "in_order boolean, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``read_turns``: the number of turns, digests
    of all turns and of the text under the loss, and whether all are in order.

    The rows of a conversation must come together, as the reader leaves them.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now: list = []

        def close() -> None:
            if now:
                done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), *now[5:]))

        for new, row in _runs(batches):
            if row is None:
                if done:
                    yield table_of(dict(zip(schema.names, map(list, zip(*done, strict=True)), strict=True)), schema)
                    done.clear()
                continue
            conv_id, _, role, text, loss, in_order, chars = row
            if new:
                close()
                now = [conv_id, 0, sha256(), 0, sha256(), 0, True]
            now[1] += 1
            now[2].update(f"{role}\n{text}\n".encode())
            if loss:
                now[3] += len(text)
                now[4].update(text.encode())
            now[5] += chars
            now[6] = now[6] and in_order
        close()
        if done:
            yield table_of(dict(zip(schema.names, map(list, zip(*done, strict=True)), strict=True)), schema)

    return turns.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long, in_order boolean")
