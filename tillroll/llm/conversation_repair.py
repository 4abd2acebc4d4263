"""Repair of chat transcripts: the cheapest edits after which a conversation reads well.

A repaired conversation is empty, or a system turn at most followed by pairs of
a user and an assistant turn.  Turns can be kept (``K``, free), given another
role (``R``, 2), deleted (``D``, 3) or inserted without text (``I``, 2).  Blank
turns and repeats have to go, and a truncated turn that stays costs 1.

The edits are found by depth-first branch and bound over one letter for each
turn, with an explicit stack.  A suffix bound says what the remaining turns cost
at least, the incumbent what is known to suffice, and a table keeps the best
(cost, edits) that reached each state after each turn.  Edits are tried in
alphabetical order, so that the first way of some cost to a state is also the
alphabetically least of that cost, and is followed only once.

Long conversations are searched in segments.  Only the best way to each state
goes on from one segment to the next, and turns on which all of these agree
leave the task at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What the last kept turn was: nothing yet, system, user or assistant.  A repaired conversation ends open or answered.
OPEN, SYSTEM, USER, ANSWERED = range(4)
_NEXT_ROLE = {OPEN: "u", SYSTEM: "u", USER: "a", ANSWERED: "u"}
_AFTER = {"s": SYSTEM, "u": USER, "a": ANSWERED}
ROLES = {"u": "user", "a": "assistant"}

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Turns searched at once: a search takes time with the square of their number.
SEGMENT = 16
#: What the best way after a segment pays at most to go on like any other way: two turns put in, a system turn deleted.
SLACK = 2 * INSERT + DELETE

#: Code of a turn that has to go; others have their role's initial, in upper case if truncated.
MUST_GO = "-"


def _suffix_bounds(codes: str) -> list[int]:
    """What the turns from each position on cost at least.

    Of two neighbours with the same role, one has to change or something has to
    come between them; each turn counts in one such pair only.
    """
    bounds, unpaired = [0], ""
    for code in reversed(codes):
        role = code.lower()
        cost = DELETE if code == MUST_GO else TRUNCATED * code.isupper()
        if role not in "sua-":
            cost += REROLE
        if role in "ua" and role == unpaired:
            cost, unpaired = cost + INSERT, ""
        elif code != MUST_GO:
            unpaired = role
        bounds.append(bounds[-1] + cost)
    return bounds[::-1]


def _simple_cost(codes: str, state: int) -> int:
    """The cost of a repair that never looks ahead: the first incumbent."""
    cost = 0
    for code in codes:
        role = code.lower()
        if code == MUST_GO:
            cost += DELETE
            continue
        cost += TRUNCATED * code.isupper()
        if role == "s" and state == OPEN:
            state = SYSTEM
        elif role == _NEXT_ROLE[state]:
            state = _AFTER[role]
        elif role in ROLES:
            cost, state = cost + INSERT, _AFTER[role]
        else:
            cost, state = cost + REROLE, _AFTER[_NEXT_ROLE[state]]
    return cost + {SYSTEM: 2 * INSERT, USER: INSERT}.get(state, 0)


@lru_cache(maxsize=100_000)
def search(codes: str, entries: tuple[tuple[int, int, str], ...], last: bool) -> tuple[tuple[int, int, str], ...]:
    """The best ``(state, cost, edits)`` after a segment's turns, from those before it.

    After the last segment only the best way to end the conversation is left.
    Ways to one state after equally many turns never start with one another
    unless one costs more, so comparing their edits also orders what follows.
    """
    bounds, slack = _suffix_bounds(codes), 0 if last else SLACK
    incumbent = min(cost + _simple_cost(codes, state) for state, cost, _ in entries)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, *entry) for entry in sorted(entries, key=lambda e: e[2], reverse=True)]
    while stack:
        at, state, cost, edits = stack.pop()
        if cost + bounds[at] > incumbent + slack or best.get((at, state), (cost + 1,)) <= (cost, edits):
            continue
        best[at, state] = (cost, edits)
        upcoming = _NEXT_ROLE[state]
        inserted = (at, _AFTER[upcoming], cost + INSERT, edits + "I")
        if at == len(codes):
            if not last or state in (OPEN, ANSWERED):
                incumbent = min(incumbent, cost)
            else:
                stack.append(inserted)
            continue
        code = codes[at]
        role, stays = code.lower(), cost + TRUNCATED * code.isupper()
        if code != MUST_GO:
            stack.append((at + 1, _AFTER[upcoming], stays + REROLE, edits + "R"))
            if role == upcoming or (role == "s" and state == OPEN):
                stack.append((at + 1, _AFTER[role], stays, edits + "K"))
        stack.append(inserted)
        stack.append((at + 1, state, cost + DELETE, edits + "D"))
    ends = [(state, *found) for (at, state), found in best.items() if at == len(codes)]
    if last:
        ends = [min((e for e in ends if e[0] in (OPEN, ANSWERED)), key=lambda e: e[1:])]
    return tuple(sorted(ends))


class EditPlanner:
    """Takes the turn codes of a conversation in order and gives its edits as soon as they are certain."""

    def __init__(self) -> None:
        self.ways: tuple[tuple[int, int, str], ...] = ((OPEN, 0, ""),)
        self.codes: list[str] = []

    def add(self, code: str) -> str:
        """Take one more turn; return the edits that have become certain."""
        self.codes.append(code)
        return self._advance(last=False) if len(self.codes) == SEGMENT else ""

    def finish(self) -> str:
        """The remaining edits; the planner is ready for the next conversation."""
        edits = self._advance(last=True)
        self.ways = ((OPEN, 0, ""),)
        return edits

    def _advance(self, last: bool) -> str:
        ways = search("".join(self.codes), self.ways, last)
        self.codes.clear()
        certain = os.path.commonprefix([edits for _, _, edits in ways])
        least = min(cost for _, cost, _ in ways)
        self.ways = tuple((state, cost - least, edits[len(certain):]) for state, cost, edits in ways)
        return certain


def cheapest_edits(codes: str) -> str:
    """The cheapest edits of a whole conversation, the alphabetically least among equals."""
    planner = EditPlanner()
    return "".join(map(planner.add, codes)) + planner.finish()


class _Editor:
    """Applies edits to the turns of one conversation after another."""

    def __init__(self) -> None:
        self.planner = EditPlanner()
        self.rows: list[tuple] = []
        self.open(None)

    def open(self, conv_id) -> None:
        self.conv_id, self.state, self.step, self.waiting = conv_id, OPEN, 0, []

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        self.waiting.append((turn, role, text, fault))
        initial = role[:1] if role[:1] in _AFTER else "x"
        self._apply(self.planner.add(MUST_GO if fault in ("blank", "duplicate")
                                     else initial.upper() if fault == "truncated" else initial))

    def close(self) -> None:
        self._apply(self.planner.finish())

    def _apply(self, edits: str) -> None:
        read = 0
        for edit in edits:
            upcoming = _NEXT_ROLE[self.state]
            if edit == "I":
                turn, role, fault, cost, new_role, text = None, None, None, INSERT, ROLES[upcoming], ""
            else:
                turn, role, text, fault = self.waiting[read]
                read += 1
                cost = {"K": 0, "R": REROLE, "D": DELETE}[edit]
                new_role = {"K": role, "R": ROLES[upcoming], "D": None}[edit]
                if edit != "D":
                    cost += TRUNCATED * (fault == "truncated")
            if new_role:
                self.state = _AFTER[new_role[0]]
            self.step += 1
            self.rows.append((self.conv_id, self.step, turn, role, fault, edit, cost, new_role,
                              text if new_role else None))
        del self.waiting[:read]


def _repair(schema: pa.Schema):
    """A function that edits the turns of a partition, which holds whole conversations in order."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor, opened = _Editor(), False
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not opened or conv_id != editor.conv_id:
                    editor.close()
                    editor.open(conv_id)
                    opened = True
                editor.add(turn, role, text, fault)
            yield _batch(editor.rows, schema)
            editor.rows.clear()
        editor.close()
        yield _batch(editor.rows, schema)

    return repair


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Returns a row for each edit, numbered by ``step`` in a conversation: the
    original ``turn``, ``role`` and first ``fault`` (blank, duplicate of an earlier
    turn, truncated; null for none), the ``edit`` (K, R, D or I), its ``cost``, and
    ``new_role`` and ``text`` as repaired, which are null for deleted turns.

    Turns follow each other by ``turn``, nulls first, then by role and text;
    repeated rows are duplicates.  Null roles and texts count as empty.  Turns
    without ``conv_id`` are one conversation.  Other columns are ignored, and no
    turns give no rows.  The turns of a conversation pass one task in a stream:
    it holds about ``SEGMENT`` of them, or more while two equally cheap repairs
    differ from an earlier turn on.
    """
    texts = turns.select("conv_id", "turn", *(F.coalesce(F.col(name), F.lit("")).alias(name)
                                              for name in ("role", "text"))).repartition("conv_id")
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    in_order = texts.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = T.StructType([turns.schema["conv_id"], T.StructField("step", T.LongType()), turns.schema["turn"]]
                          + [T.StructField(name, T.LongType() if name == "cost" else T.StringType())
                             for name in ("role", "fault", "edit", "cost", "new_role", "text")])
    return in_order.mapInArrow(_repair(to_arrow_schema(schema)), schema)


class _Report:
    """Counts the faults and edits of one conversation and digests its repaired text."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.edits: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, turn, role, fault, edit, cost, new_role, text) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
            self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
            self.role = role
            if fault:
                self.faults[fault] += 1
        if new_role:
            self.digest.update(f"{chr(10) * self.started}{new_role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.digest.hexdigest())


def _report(schema: pa.Schema):
    """A function that sums up the edits of a partition, which holds whole conversations in order."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, step, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step == 1:
                    if current:
                        done.append(current.row())
                    current = _Report(conv_id)
                current.add(*edit)
            yield _batch(done, schema)
        if current:
            yield _batch([current.row()], schema)

    return report


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, and the repair's cost, edits and digest.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may not
    follow each other, ``audit`` the letters of all edits, and ``repaired_sha256``
    the digest of the repaired turns as lines ``role:text``.  See
    ``repair_conversations`` for odd rows.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([turns.schema["conv_id"]] + [T.StructField(name, T.LongType()) for name in names]
                          + [T.StructField(name, T.StringType()) for name in ("audit", "repaired_sha256")])
    return repair_conversations(turns).mapInArrow(_report(to_arrow_schema(schema)), schema)
