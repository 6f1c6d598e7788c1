"""Conversations as marked-up training text, with a flag for the parts that count towards the loss.

A finite-state machine over the roles judges the order of turns; a declarative template says how turns are marked.
A conversation's turns pass through one task in order and are never held together, however many they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Template:
    """Marks around turns, roles whose texts are learned, and which role may follow which (None: the start).

    Every mark must begin with ``<|``, which texts never hold once escaped.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    new_line: str = "<|nl|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


CHAT = Template()


def escaped(text: str) -> str:
    r"""``<|`` becomes ``<\|``; a backslash is added to those that stand there already, so that it can be undone."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _in_order(rows: DataFrame, group: str, order: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType, batch: int = 2000) -> DataFrame:
    """``work`` over the rows (as tuples) of each task, where rows of a group are together and in order."""
    def run(batches):
        tuples = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        kinds = [f.type for f in empty]
        out: list[tuple] = []
        for row in work(tuples):
            out.append(row)
            if len(out) == batch:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.names)

    from pyspark.sql.pandas.types import to_arrow_schema
    empty = to_arrow_schema(schema)
    return rows.repartition(group).sortWithinPartitions(group, *order).mapInArrow(run, schema)


def format_chats(turns: DataFrame, template: Template = CHAT, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``chat``, ``place`` (from 0), ``segments`` (text, loss) and ``valid``.

    The segments of a chat's rows, joined by place, are its training text; the model learns those with ``loss``.
    ``valid`` tells whether the role may follow the one before it; turns that may not are formatted too. Turns with the same
    number go by role and text. A null role or text is empty.
    """
    def work(rows):
        now, place, before = object(), 0, None
        for chat_id, _, who, said in rows:
            if chat_id != now:
                now, place, before = chat_id, 0, None
            head = template.begin + escaped(who).replace("\n", template.new_line) + "\n"
            segments = [{"text": head, "loss": False}, {"text": escaped(said), "loss": who in template.learned}, {"text": template.end, "loss": False}]
            yield chat_id, place, segments, who in template.follows.get(before, ())
            place, before = place + 1, who

    schema = T.StructType([T.StructField("chat", turns.schema[chat].dataType)] + T._parse_datatype_string("place long, segments array<struct<text: string, loss: boolean>>, valid boolean").fields)
    rows = turns.select(F.col(chat).alias("chat"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return _in_order(rows, "chat", ["turn", "role", "text"], work, schema)


def read_turn(marked: str, template: Template = CHAT) -> tuple[str, str]:
    """Role and text of one turn's training text."""
    if not (marked.startswith(template.begin) and marked.endswith(template.end)):
        raise ValueError("not a formatted turn")
    role, _, text = marked[len(template.begin):-len(template.end)].partition("\n")
    return unescaped(role.replace(template.new_line, "\n")), unescaped(text)


def chat_digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Per chat, what its training text holds once it is read back: checks that nothing was lost or learned by mistake.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn, ``loss_sha256`` over all text that is learned.
    """
    def work(rows):
        now, sums = object(), None
        for chat, _, segments, valid in rows:
            if chat != now:
                if sums:
                    yield now, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4], sums[5]
                now, sums = chat, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
            marked = "".join(s["text"] for s in segments)
            role, text = read_turn(marked, template)
            learned = unescaped("".join(s["text"] for s in segments if s["loss"]))
            sums[0] += 1
            sums[1].update(f"{role}\n{text}\n".encode())
            sums[2] += len(learned)
            sums[3].update(learned.encode())
            sums[4] += len(marked)
            sums[5] &= valid
        if sums:
            yield now, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4], sums[5]

    schema = T.StructType([T.StructField("conv_id", formatted.schema["chat"].dataType)] + T._parse_datatype_string(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean").fields)
    return _in_order(formatted.select("chat", "place", "segments", "valid"), "chat", ["place"], work, schema)
