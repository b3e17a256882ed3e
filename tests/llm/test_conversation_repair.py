"""Conversation repair against a search of all edits, on small conversations made up for the tests, odd ones included."""

import hashlib
import heapq
import random
import re

import pytest

from summitry.llm import conversation_repair
from summitry.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns


def every_repair(turns):
    """The cheapest edits, ties by their letters, among all that give a sound order of roles: best first, so exact."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (i, letters, roles)
        if state in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add(state)
        for r in "ua":
            if letters.count("I") < 3:
                heapq.heappush(heap, (cost + 5, letters + "I", i, roles + r))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, roles))
            if turns[i] != "-":
                more = 5 * turns[i].isupper()
                heapq.heappush(heap, (cost + more, letters + "K", i + 1, roles + turns[i].lower()))
                for r in "ua":
                    heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, roles + r))


@pytest.mark.parametrize("piece", [512, 3, 1])
def test_edits_equal_a_search_of_all(monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    cheapest_edits.cache_clear()
    draw = random.Random(2)
    for _ in range(400):
        turns = "".join(draw.choice("suaxSUAX-uauaua") for _ in range(draw.randint(0, 7)))
        assert cheapest_edits(turns) == every_repair(turns), turns
    cheapest_edits.cache_clear()


def test_pieces_change_nothing(monkeypatch):
    draw = random.Random(3)
    long = ["".join(draw.choice("suaxSUA-uauauauaua") for _ in range(n)) for n in (200, 511, 512)]
    whole = [cheapest_edits(x) for x in long]
    monkeypatch.setattr(conversation_repair, "PIECE", 7)
    cheapest_edits.cache_clear()
    assert [cheapest_edits(x) for x in long] == whole
    cheapest_edits.cache_clear()


def plain_report(rows):
    """One conversation's report; ``rows`` are (turn, role, text)."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, seen, faults = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        solid = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        turns += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    cost, audit = every_repair(turns)
    out, left = [], list(rows)
    for letter in audit:
        _, role, text = left.pop(0) if letter != "I" else (0, "", "")
        if letter != "D":
            expected = "assistant" if out and out[-1][0][0] == "u" else "user"
            out.append((role if letter == "K" else expected, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *faults.values(), illegal, cost, audit, digest), out


def test_reports_equal_a_plain_reading(spark):
    draw = random.Random(4)
    texts = ["Hello.", "Why?", "No stop", "Fine! \n", "", " \t", None, "é?", "Hello."]
    rows = [(i if i else None, draw.choice([None, 0, 1, 2, 3, 5, 9]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
             draw.choice(texts), "own") for i in range(60) for _ in range(draw.randint(1, 6))]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(5)
    turns = {}
    for r in repaired_turns(frame).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r[0]: tuple(r[1:]) for r in repair_report(frame).collect()}
    assert len(found) == 60
    for i in found:
        report, repaired = plain_report([r[1:4] for r in rows if r[0] == i])
        assert found[i] == report, i
        assert turns.get(i, []) == repaired


def test_one_long_conversation(spark):
    frame = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('Turn ', id, if(id = 500, '', '.')) AS text")
    row = repair_report(frame).first()
    assert (row.truncated, row.cost, len(row.audit)) == (1, 4, 30_000)
    assert row.audit.count("D") == 2 and row.audit[500] == "D"


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
