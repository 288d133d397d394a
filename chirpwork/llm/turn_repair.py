"""Cheapest repair of conversations whose turns are missing, repeated, cut off or of the wrong role.

A conversation should have an optional system turn and then user and assistant
turns in alternation.  The cheapest edits are the shortest path through four
states (nothing yet, after system, after user, after assistant), found turn by
turn.  The best path to each state is a branch of a tree of edits.  Branches
that lose are cut off, and once all that are left share their first edits,
those are final and leave memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows

WHITE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted or renamed turn gets after each state, and the state after it.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Inserted turns that end a conversation well from each state.
CLOSING = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
#: What it costs at most to go on from the second state as one would from the first.
#: A branch that is dearer than another by more can't win.
CATCH_UP = {
    (START, ASSISTANT): 4, (START, USER): 7, (SYSTEM, ASSISTANT): 0, (SYSTEM, USER): 3,
    (USER, ASSISTANT): 3, (ASSISTANT, USER): 3,
}

EDITS = """conv_id long, step long, edit string, turn long, given_role string, fault string, role string,
    text string, cost long"""
KINDS = [pa.int64(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64()]


class Branch:
    """The edits for one turn, after those of `parent`."""

    __slots__ = ("parent", "edits", "turn", "children")

    def __init__(self, parent: Branch | None, edits: str, turn: dict | None):
        self.parent, self.edits, self.turn, self.children = parent, edits, turn, []
        if parent is not None:
            parent.children.append(self)

    def cut_off(self) -> None:
        """Remove a losing branch up to the fork that others still use."""
        node = self
        while node.parent is not None and not node.children:
            node.parent.children.remove(node)
            node.parent, node = None, node.parent


def keeps(state: int, role: str) -> int | None:
    """The state after a turn that keeps its role; None if it may not stand there."""
    if role[:1] == "s":
        return SYSTEM if state == START else None
    return NEXT_STATE[state] if role[:1] == NEXT_ROLE[state][0] else None


def repair(turns: Iterator[dict]) -> Iterator[tuple[str, dict | None]]:
    """The cheapest edits of a conversation in order, each with the turn it applies to.

    Turns have a role and a fault.  Of equally cheap series of edits, the one
    whose letters come first in ASCII order wins.
    """
    root = Branch(None, "", None)
    # By state: cost, place among the branches in the order of all their letters, and branch.
    best = {START: (0, 0, root)}
    for turn in turns:
        found = {}
        extra = TRUNCATED_COST if turn["fault"] == "truncated" else 0
        for state, (cost, place, branch) in best.items():
            options = [(state, cost + COST[DELETE], place, DELETE, branch)]
            if turn["fault"] not in ("blank", "duplicate"):
                for before, at in (("", state), (INSERT, NEXT_STATE[state])):
                    so_far = cost + extra + len(before) * COST[INSERT]
                    kept = keeps(at, turn["role"])
                    # A system turn can't follow an inserted one.
                    if kept is not None:
                        options.append((kept, so_far, place, before + KEEP, branch))
                    options.append((NEXT_STATE[at], so_far + COST[REROLE], place, before + REROLE, branch))
            for option in options:
                if option[0] not in found or option[1:4] < found[option[0]][1:4]:
                    found[option[0]] = option
        # No branch's letters begin another's, as each ends with an edit of this turn, so their order stays.
        left = [o for o in found.values() if not any(p[1] + CATCH_UP.get((o[0], p[0]), 99) < o[1] for p in found.values())]
        left.sort(key=lambda o: o[2:4])
        last = [b for _, _, b in best.values()]
        best = {o[0]: (o[1], i, Branch(o[4], o[3], turn)) for i, o in enumerate(left)}
        for branch in last:
            branch.cut_off()
        while len(root.children) == 1:  # all that are left share these edits
            root = root.children[0]
            root.parent = None
            yield from _edits(root)
    ends = [(cost + len(CLOSING[s]) * COST[INSERT], place, CLOSING[s], branch) for s, (cost, place, branch) in best.items()]
    _, _, closing, branch = min(ends, key=lambda e: e[:3])
    path = []
    while branch is not root:
        path.append(branch)
        branch = branch.parent
    for branch in reversed(path):
        yield from _edits(branch)
    yield from ((edit, None) for edit in closing)


def _edits(branch: Branch) -> Iterator[tuple[str, dict | None]]:
    return ((edit, None if edit == INSERT else branch.turn) for edit in branch.edits)


def repaired_rows(conv_id: int | None, turns: Iterator[dict]) -> Iterator[tuple]:
    """The result rows of one conversation."""
    state = START
    for step, (edit, turn) in enumerate(repair(turns)):
        role = text = None
        cost = COST[edit]
        if edit == INSERT:
            role, text, state = NEXT_ROLE[state], "", NEXT_STATE[state]
            yield conv_id, step, edit, None, None, None, role, text, cost
            continue
        if edit == KEEP:
            role, text, state = turn["role"], turn["text"], keeps(state, turn["role"])
        elif edit == REROLE:
            role, text, state = NEXT_ROLE[state], turn["text"], NEXT_STATE[state]
        if edit != DELETE and turn["fault"] == "truncated":
            cost += TRUNCATED_COST
        yield conv_id, step, edit, turn["turn"], turn["role"], turn["fault"], role, text, cost


def with_fault(turn: dict) -> dict:
    """The turn with its first fault: blank, duplicate or truncated."""
    said = turn["text"].rstrip(WHITE)
    fault = "blank" if not said else "duplicate" if turn["copy"] > 1 else "truncated" if said[-1] not in SENTENCE_ENDS else None
    return {**turn, "fault": fault}


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation of `turns` (conv_id, turn, role, text) its proper order.

    Roles count by their first letter.  Keeping a turn is free, renaming its
    role costs 3, deleting it 4 and inserting an empty user or assistant turn 3.
    Blank turns, and those whose role and text were there before, must go.
    A turn that doesn't end a sentence costs 3 more if it stays.

    Returns a row per edit, in order within each conversation and partition:
    conv_id, step from 0, edit (K, R, D or I), the turn's number, role and
    fault, then role and text after the edit (NULL if deleted) and its cost.

    Turns without a number come first, and equal numbers are ordered by role and
    text.  A NULL role counts as empty and a NULL text as blank.  Repeated rows
    are duplicates.  Turns without a conversation form one.  An empty table
    gives no rows.  Other columns are not read.  A conversation is read in order
    by one task, which holds only the turns whose edits are still open.
    """
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = given.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    ordered = numbered.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")

    def edit(batches):
        rows = (with_fault(row) for b in few_rows(batches) for row in b.to_pylist())
        found, chars = [], 0
        for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
            for row in repaired_rows(conv_id, group):
                found.append(row)
                chars += len(row[7] or "")
                if len(found) == 5000 or chars > 1 << 23:
                    yield _batch(found)
                    found, chars = [], 0
        if found:
            yield _batch(found)

    return ordered.mapInArrow(edit, EDITS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in EDITS.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), KINDS)], names)


ship_with_tasks(__name__)
