"""Conversations as training texts: windows of whole turns within a token budget."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows
from chirpwork.llm.tokens import word_ids

#: A turn is its role and its text between these marks.
TURN = "<|role|>{}<|text|>{}<|end|>"
TURNS = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

#: Strings that this template or other common ones give a meaning.  Any number of
#: backslashes may follow the first character.
CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")

WINDOW_SCHEMA = """conv_id long, window long, text string, repeated int, tokens long,
    loss array<struct<start: long, end: long>>"""


def escape(text: str) -> str:
    """Put a backslash into every control string, so that none is left."""
    return CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted window."""
    return [(unescape(role), unescape(said)) for role, said in TURNS.findall(text)]


class Turn:
    """A formatted turn with its token count."""

    def __init__(self, role: str, text: str, tokens: int):
        said, head = escape(text), len(TURN.split("{}")[0] + escape(role) + TURN.split("{}")[1])
        self.role, self.start, self.end = role, head, head + len(said)
        self.text = TURN.format(escape(role), said)
        self.tokens = tokens


def windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Cut a conversation into spans; yields (repeated turns, new turns) of each window.

    Running sums of the token counts tell how far back the history reaches and
    how many new turns fit after it.  If not even one fits, the history is left
    out; a turn over the budget has a window of its own.  Only the turns of a
    window and its history are held.
    """
    system, past, held = None, deque(), 0
    front, new, used = [], [], 0
    for turn in turns:
        if new and used + turn.tokens > budget:
            yield front, new
            new = []
        if not new:
            front = [system] if system and system not in past else []
            used = held + sum(t.tokens for t in front)
            if used + turn.tokens <= budget:
                front += past
            else:
                front = [system] if system else []
                used = sum(t.tokens for t in front)
        new.append(turn)
        used += turn.tokens
        past.append(turn)
        held += turn.tokens
        while held > history:
            held -= past.popleft().tokens
        if system is None and turn.role == "system":
            system = turn
    if new:
        yield front, new


def window_row(repeated: list[Turn], new: list[Turn]) -> tuple:
    """text, repeated, tokens and loss of a window."""
    turns, loss, at = repeated + new, [], 0
    for i, turn in enumerate(turns):
        if i >= len(repeated) and turn.role == "assistant":
            loss.append({"start": at + turn.start, "end": at + turn.end})
        at += len(turn.text)
    return "".join(t.text for t in turns), len(repeated), sum(t.tokens for t in turns), loss


def format_windows(
    conversations: DataFrame, tokenizer_file: str, budget: int = 2048, history: int = 512
) -> DataFrame:
    """Format `conversations` (conv_id, turn, role, text) as windows of at most `budget` tokens.

    A window has the conversation's system turn, up to `history` tokens of the
    turns before it, and new turns.  Each turn is new in one window.  `loss` has
    the places of the new assistant texts; `repeated` counts the turns in front
    that are system turn or history, which carry no loss.  Windows are numbered
    from 0 in each conversation.

    Turns are taken in order of turn, role and text; repeated rows are turns of
    their own.  A turn is never cut, so one over the budget makes its window
    longer.  NULL texts and roles count as empty, and rows without a conv_id are
    one conversation.  An empty table gives no rows.  Tokens are counted where
    the turns are read; then one task reads a conversation in order and holds
    one window of it at a time.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def count(batches):
        encode = word_ids(tokenizer_file).encode
        for batch in few_rows(batches):
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            ids = encode([TURN.format(escape(r), escape(t)) for r, t in zip(roles, texts)])
            yield batch.append_column("tokens", pa.array([len(i) // 4 for i in ids], pa.int64()))

    counted = turns.mapInArrow(count, "conv_id long, turn long, role string, text string, tokens long")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def build(batches):
        columns = ("conv_id", "role", "text", "tokens")
        rows = (row for b in few_rows(batches) for row in zip(*(b.column(c).to_pylist() for c in columns)))
        ready = []
        for conv, group in groupby(rows, key=lambda r: r[0]):
            for number, window in enumerate(windows((Turn(*row[1:]) for row in group), budget, history)):
                ready.append((conv, number, *window_row(*window)))
                if len(ready) == 500:
                    yield _batch(ready)
                    ready = []
        if ready:
            yield _batch(ready)

    return ordered.mapInArrow(build, WINDOW_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "window", "text", "repeated", "tokens", "loss"]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), span]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


ship_with_tasks(__name__)
