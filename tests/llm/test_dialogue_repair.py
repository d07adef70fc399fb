"""Repairs are compared with every possible sequence of edits. All dialogues are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from gridlake.llm.dialogue_repair import apply_repairs, repair_dialogues, repaired

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows, longest: int) -> tuple[int, str, str]:
    """Try all sequences of up to ``longest`` edits, each with all choices of roles."""
    found = []

    def extend(left, cost, audit, turns):
        if not left and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
            found.append((cost, audit, turns))
        if len(audit) == longest:
            return
        for role in ("user", "assistant"):
            extend(left, cost + 2, audit + "I", [*turns, (role, "")])
        if left:
            (role, text, fault), rest = left[0], left[1:]
            extend(rest, cost + 3, audit + "D", turns)
            if fault in (None, "truncated"):
                unfinished = 1 if fault else 0
                extend(rest, cost + unfinished, audit + "K", [*turns, (role, text)])
                for new in ("user", "assistant"):
                    extend(rest, cost + 2 + unfinished, audit + "R", [*turns, (new, text)])

    extend(rows, 0, "", [])
    cost, audit, turns = min(found, key=lambda f: f[:2])
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_cheapest_of_all_edits():
    roles, faults = ["system", "user", "assistant", "tool", ""], [None, None, "truncated", "blank", "duplicate"]
    for size in (0, 1, 2):
        for chosen in itertools.product(roles, repeat=size):
            rows = [(role, f"line {i}", None) for i, role in enumerate(chosen)]
            assert repaired(rows) == cheapest(rows, 5), rows
    draw = random.Random(5)
    for _ in range(60):
        rows = [(draw.choice(roles), f"line {i}", draw.choice(faults)) for i in range(draw.randint(3, 4))]
        assert repaired(rows) == cheapest(rows, 6), rows


def test_faults_gaps_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"),
        (2, 3, "user", "One?"), (2, 3, "user", "One?"), (2, 7, "assistant", "no end"), (2, 8, "user", " \t\n"),
        (3, None, None, None), (3, None, "user", "Why?"),
        (4, 0, "assistant", "é" * 100_000 + "."), (4, 1, "assistant", "Second."),
    ]
    dialogues = spark.createDataFrame([(*r, "kept out") for r in rows], SCHEMA + ", audit string").repartition(3)
    repairs = repair_dialogues(dialogues)
    got = {r["conv_id"]: r.asDict() for r in repairs.collect()}
    figures = {i: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for i, r in got.items()}
    assert figures[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert figures[2] == (3, 1, 1, 1, 1, 7, "KDKD")
    assert figures[3] == (0, 1, 0, 0, 1, 5, "DKI")
    assert figures[4] == (0, 0, 0, 0, 1, 2, "RK")
    lines = {i: [] for i in got}
    for turn in apply_repairs(dialogues, repairs).orderBy("conv_id", "place").collect():
        lines[turn["conv_id"]].append(f"{turn['role']}:{turn['text']}")
    for conv_id, row in got.items():
        assert hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest() == row["repaired_sha256"]


def test_empty_table_and_a_long_dialogue(spark):
    assert repair_dialogues(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.range(20_000).selectExpr("1L conv_id", "id turn", "'user' role", "concat('Line ', id, '.') text")
    report = repair_dialogues(rows).first()
    assert (report["cost"], len(report["audit"])) == (20_000, 20_000)
