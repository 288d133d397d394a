"""Conversation repair against a search of all edits, and on odd rows.  All turns are made up for the test."""

from __future__ import annotations

import random
import re

from chirpwork.llm import turn_repair as tr

ROLES = ["user", "assistant", "system", "user", "assistant", " ", "", "other"]
FAULTS = [None, None, None, "blank", "duplicate", "truncated", "truncated"]


def cheapest(rows):
    """Cost and letters of the cheapest edits, by trying all."""
    best = (10**9, "")

    def go(i, roles, cost, letters, inserted):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 3, letters + "I", inserted + 1)
        if i < len(rows):
            role, fault = rows[i]
            go(i + 1, roles, cost + 4, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                stays = cost + 3 * (fault == "truncated")
                if role[:1] and role[0] in "sua":
                    go(i + 1, roles + role[0], stays, letters + "K", 0)
                for new in "ua":
                    go(i + 1, roles + new, stays + 3, letters + "R", 0)

    go(0, "", 0, "", 0)
    return best


def numbered(rows):
    return ({"role": r, "fault": f, "text": "t", "turn": i} for i, (r, f) in enumerate(rows))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(1500):
        rows = [(rng.choice(ROLES), rng.choice(FAULTS)) for _ in range(rng.randrange(6))]
        found = list(tr.repaired_rows(1, numbered(rows)))
        assert (sum(r[8] for r in found), "".join(r[2] for r in found)) == cheapest(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[6][0] for r in found if r[6]))


def test_edits_of_a_long_conversation_come_out_while_it_is_read():
    rng = random.Random(6)
    rows = [(rng.choice(ROLES[:3]), rng.choice(FAULTS)) for _ in range(20_000)]
    read = 0

    def feed():
        nonlocal read
        for turn in numbered(rows):
            read += 1
            yield turn

    behind, done = 0, 0
    for _, turn in tr.repair(feed()):
        done += turn is not None
        behind = max(behind, read - done)
    assert done == len(rows) and behind < 100


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there."),
        (1, 1, "assistant", "Yes."),
        (1, 1, "assistant", "Yes."),
        (1, None, None, None),
        (1, 2, "user", "And then"),
        (2, 5, "system", "Be kind."),
        (None, 0, "assistant", "x." * 200_000),
    ]
    df = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, copy string, step string")
    found = {}
    for r in tr.repair_turns(df).collect():
        found.setdefault(r.conv_id, []).append((r.step, r.edit, r.turn, r.fault, r.role))
    assert found[1] == [
        (0, "D", None, "blank", None),
        (1, "K", 0, None, "user"),
        (2, "K", 1, None, "assistant"),
        (3, "D", 1, "duplicate", None),
        (4, "D", 2, "truncated", None),
    ]
    assert [r[1] for r in found[2]] == ["D"] and [r[1] for r in found[None]] == ["I", "K"]
    assert tr.repair_turns(df.limit(0)).count() == 0
