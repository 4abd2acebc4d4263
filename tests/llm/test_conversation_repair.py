"""Conversation repair against plain searches.  All conversations here are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from tillroll.llm import conversation_repair
from tillroll.llm.conversation_repair import cheapest_edits, repair_conversations, repair_reports

FOLLOW = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_edits(codes):
    """The least (cost, edits) by keeping the best way to every last role after every turn."""
    def with_inserts(ways):
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                for new in FOLLOW[state]:
                    if new != "s":
                        ways[new] = min(ways.get(new, (9**9, "")), (cost + 2, edits + "I"))
        return ways

    ways = with_inserts({"": (0, "")})
    for code in codes:
        after = {}
        for state, (cost, edits) in ways.items():
            options = [(state, 3, "D")]
            if code != "-":
                options += [(new, 2 + code.isupper(), "R") for new in FOLLOW[state] if new != "s"]
                options += [(new, int(code.isupper()), "K") for new in FOLLOW[state] if new == code.lower()]
            for new, more, edit in options:
                after[new] = min(after.get(new, (9**9, "")), (cost + more, edits + edit))
        ways = with_inserts(after)
    return min(ways[state] for state in ("", "a") if state in ways)[1]


def test_all_short_conversations():
    for size in range(5):
        for codes in map("".join, itertools.product("suaxSUAX-", repeat=size)):
            assert cheapest_edits(codes) == plain_edits(codes), codes


@pytest.mark.parametrize("segment", [1, 2, 5, 64])
def test_longer_conversations_in_segments(monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT", segment)
    draw = random.Random(7)
    for _ in range(300):
        codes = "".join(draw.choices(draw.choice(["uaUA-", "suaxSUAX-", "u", "ux", "uaUAs"]), k=draw.randrange(40)))
        assert cheapest_edits(codes) == plain_edits(codes), codes


def test_very_long_conversations():
    draw = random.Random(8)
    for letters in ("uaUA-sx", "u", "x", "-", "ua"):
        codes = "".join(draw.choices(letters, k=20_000))
        assert cheapest_edits(codes) == plain_edits(codes)


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, step int")


def test_repaired_turns_and_report(spark):
    turns = rows_of(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", " \n"),
        (1, 5, "user", "And then"), (1, 6, "assistant", "Done. \n"),
        (2, None, None, "No one said this."), (2, None, "assistant", None), (2, 3, "tool", "42"),
        (2**60 + 1, 3, "user", "x" * 100_000 + "."), (None, 1, "user", "Alone."), (3, 7, "user", "")])
    edits = {}
    for r in repair_conversations(turns).orderBy("conv_id", "step").collect():
        edits.setdefault(r.conv_id, []).append((r.edit, r.turn, r.fault, r.new_role, r.text))
    assert edits[1] == [
        ("K", 0, None, "system", "Be kind."), ("K", 1, None, "user", "Hello?"), ("D", 1, "duplicate", None, None),
        ("D", 2, "blank", None, None), ("D", 5, "truncated", None, None),
        ("K", 6, None, "assistant", "Done. \n")]
    report = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert set(report) == {1, 2, 3, None, 2**60 + 1}
    text = "system:Be kind.\nuser:Hello?\nassistant:Done. \n"
    assert tuple(report[1])[1:] == (2, 1, 1, 1, 1, 9, "KKDDDK", hashlib.sha256(text.encode()).hexdigest())
    assert (report[2].gaps, report[2].blank, report[2].truncated, report[2].illegal) == (0, 1, 1, 2)
    assert report[3].audit == "D" and report[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert report[2**60 + 1].audit == report[None].audit == "KI"
    assert repair_reports(turns.limit(0)).collect() == []


def test_one_conversation_holds_most_turns(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"Turn {i}.") for i in range(30_000)] + [(i, 0, "user", "Hi.") for i in range(2, 99)]
    report = {r.conv_id: r for r in repair_reports(rows_of(spark, rows)).collect()}
    assert (report[1].cost, report[1].audit) == (0, "K" * 30_000)
    assert {report[i].audit for i in range(2, 99)} == {"KI"}
