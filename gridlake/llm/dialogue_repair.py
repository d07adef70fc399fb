"""Repair damaged dialogues: the cheapest edits that turn the roles of their rows into a well-formed exchange.

A dialogue is an optional system turn followed by pairs of a user and an assistant turn, or nothing at all. A
generalised LR parser reads the rows in order. Beside reading a row as it stands, it may delete it, give it another
role, or insert a turn before it. All parses advance together as a graph of stacks with shared history. Stacks with
equal tops accept the same continuations here, so of these only the one with the least (cost, audit) goes on.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}

#: Role initials that may follow each symbol on top of the stack; a user turn also starts a dialogue without opening.
FOLLOWING = {"": "su", "opening": "u", "turns": "u", "u": "a"}
#: Grammar rules, the longest first: the symbols of the right side become the one on the left.
RULES = [("turns", ("turns", "u", "a")), ("turns", ("u", "a")), ("opening", ("s",))]
COMPLETE = ("", "turns")

_WHITE = " \t\n\x0b\f\r"
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def top(stack: tuple[str, ...]) -> str:
    return stack[-1] if stack else ""


@functools.cache
def shifted(stack: tuple[str, ...], role: str) -> tuple[str, ...] | None:
    """The stack after a turn of this role, with all rules applied, or None if the turn can't come here."""
    if not role or role not in FOLLOWING[top(stack)]:
        return None
    if not stack and role == "u":
        stack = ("opening",)
    stack = (*stack, role)
    for left, right in RULES:
        if stack[-len(right) :] == right:
            return (*stack[: -len(right)], left)
    return stack


@dataclass(slots=True)
class Parse:
    """One way to read the rows so far. ``rank`` orders the parses of a row by their audits.

    ``trail`` links back through the letters of all edits, and ``text`` is the running hash of the repaired turns.
    ``letters`` and ``turns`` are what edits since the last row have added. No audit of the same rows starts with
    another, as each ends with its row's letter. So two parses compare by the ranks of those they come from, and then
    by their latest letters.
    """

    stack: tuple[str, ...] = ()
    cost: int = 0
    rank: int = 0
    trail: tuple | None = None
    text: Any = None
    letters: str = ""
    turns: tuple[tuple[str, str], ...] = ()

    def key(self) -> tuple[int, int, str]:
        return self.cost, self.rank, self.letters

    def then(self, letter: str, cost: int, role: str | None = None, turn: tuple[str, str] | None = None) -> Parse | None:
        """This parse after one more edit, or None if a turn of this role can't come here. A deletion has no role."""
        stack = self.stack if role is None else shifted(self.stack, role)
        if stack is None:
            return None
        return Parse(stack, self.cost + cost, self.rank, self.trail, self.text, self.letters + letter, (*self.turns, turn) if turn else self.turns)

    def settled(self, rank: int) -> Parse:
        """This parse with its latest turns hashed and its letters linked."""
        text = self.text
        if self.turns:
            lines = "\n".join(f"{role}:{content}" for role, content in self.turns).encode()
            text = text.copy() if text else hashlib.sha256()
            text.update(b"\n" + lines if self.text else lines)
        return Parse(self.stack, self.cost, rank, (self.trail, self.letters), text)


def merged(parses) -> list[Parse]:
    """The cheapest parse of each stack top, and of equally cheap ones that with the least audit."""
    best: dict[str, Parse] = {}
    for parse in parses:
        if parse is not None and (top(parse.stack) not in best or parse.key() < best[top(parse.stack)].key()):
            best[top(parse.stack)] = parse
    return list(best.values())


def with_insertions(parses: list[Parse]) -> list[Parse]:
    """``parses`` and what inserted turns make of them, as long as that leads anywhere cheaper."""
    while True:
        more = merged([*parses, *(p.then("I", INSERT, r, (name, "")) for p in parses for r, name in ROLES.items())])
        if {top(p.stack): p.key() for p in more} == {top(p.stack): p.key() for p in parses}:
            return parses
        parses = more


def repaired(rows) -> tuple[int, str, str]:
    """Cost, audit and digest of the cheapest repair of ``rows``: role, text, and the row's fault if it has one."""
    parses = [Parse()]
    for role, text, fault in rows:
        parses = with_insertions(parses)
        after = [p.then("D", DELETE) for p in parses]
        if fault not in ("blank", "duplicate"):
            extra = UNFINISHED if fault else 0
            after += [p.then("K", extra, role[:1], (role, text)) for p in parses]
            after += [p.then("R", REROLE + extra, r, (name, text)) for p in parses for r, name in ROLES.items()]
        ranked = sorted(merged(after), key=lambda p: (p.rank, p.letters))
        parses = [p.settled(rank) for rank, p in enumerate(ranked)]
    best = min((p for p in with_insertions(parses) if top(p.stack) in COMPLETE), key=Parse.key).settled(0)
    letters, trail = [], best.trail
    while trail:
        trail, latest = trail
        letters.append(latest)
    return best.cost, "".join(reversed(letters)), (best.text or hashlib.sha256()).hexdigest()


def _report(rows) -> dict:
    """Figures and repair of one dialogue, whose rows (turn, role, text) come in order and are seen once."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    first = last = None
    distinct, seen = 0, set()

    def faulty():
        nonlocal first, last, distinct
        before = None
        for turn, role, text in rows:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            said, content = text.rstrip(_WHITE), hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            fault = "blank" if not said else "duplicate" if content in seen else "truncated" if said[-1] not in ".!?" else None
            seen.add(content)
            if fault:
                counts[fault] += 1
            counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            yield role, text, fault

    cost, audit, digest = repaired(faulty())
    gaps = last - first + 1 - distinct if distinct else 0
    return {"gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": digest}


def _reports(batches):
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True))
    reports = ({"conv_id": conv_id, **_report(row[1:] for row in mine)} for conv_id, mine in itertools.groupby(rows, key=lambda row: row[0]))
    while some := list(itertools.islice(reports, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema=_REPORT)


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _rows(dialogues: DataFrame) -> DataFrame:
    return dialogues.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def repair_dialogues(dialogues: DataFrame) -> DataFrame:
    """Find the cheapest repair of each dialogue in ``dialogues`` (conv_id, turn, role, text).

    Rows stand by turn, nulls first; rows of one turn by role and text. A row's first fault counts: blank, without
    a character but white space; duplicate, of an earlier row's role and text; truncated, without ``.``, ``!`` or
    ``?`` at its end. Blank and duplicate rows must go. Keeping a row is free, and deleting it costs 3, another role 2,
    an inserted empty turn 2, and each truncated row that stays 1.

    Returns a row per dialogue: conv_id; gaps, turn numbers missing between the least and the greatest; how many
    rows are blank, duplicate and truncated; illegal, neighbours whose roles can't follow each other; cost; audit,
    the initials of Keep, Rerole, Delete and Insert in order, the least by ASCII of the cheapest; and
    repaired_sha256, the digest of the repaired dialogue's lines ``role:text``. A role counts by its initial. A null
    role or text counts as empty. :func:`apply_repairs` gives the repaired turns.

    One digest covers a whole dialogue, so its rows pass through one task, however many there are. They stream: the
    task keeps some 200 bytes for each row of the current dialogue, and no texts.
    """
    rows = _rows(dialogues).repartition("conv_id").sortWithinPartitions("conv_id", *_in_order())
    fields = ", ".join(f"{f.name} {'string' if pa.types.is_string(f.type) else 'long'}" for f in _REPORT)
    return rows.mapInArrow(_reports, fields)


def apply_repairs(dialogues: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired dialogues: (conv_id, place, role, text, edit), places counted from 0.

    ``repairs`` comes from :func:`repair_dialogues` for the same ``dialogues``. Deleted rows are left out.
    """
    mine, so_far = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = repairs.where("audit <> ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    edits = edits.withColumn("nth", F.when(F.col("edit") != "I", F.sum((F.col("edit") != "I").cast("int")).over(so_far)))
    rows = _rows(dialogues).withColumn("nth", F.row_number().over(mine.orderBy(*_in_order())))
    kept = edits.join(rows, ["conv_id", "nth"], "left").where("edit <> 'D'").withColumn("place", F.count("*").over(so_far) - 1)
    opening = F.max(((F.col("place") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")).cast("int")).over(mine)
    role = F.when(F.col("edit") == "K", F.col("role")).when((F.col("place") - opening) % 2 == 0, F.lit("user")).otherwise(F.lit("assistant"))
    return kept.select("conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
