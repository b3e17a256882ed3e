"""Repairing the structure of conversations at the least cost.

A sound conversation may start with a system turn, and then user and assistant take turns, the assistant last. A repair
goes through the turns in order and keeps, reroles or deletes each, or inserts an empty turn. Blank and repeated turns
must be deleted; a turn whose text breaks off costs more to keep. Of the cheapest repairs, the one whose letters (D, I, K
and R, in the order of the edits) come first in the alphabet is taken.

Cost and letters are one integer, so that the smallest integer is the repair to take: its high digits are the cost, and
below stand a fixed number of places for the letters, first letter highest and zeros at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summitry.llm.tasks import send_package

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: Turns that share one row of letter places; longer conversations are worked out piece by piece.
PIECE = 512
_WHITE = " \t\n\x0b\f\r"
_LETTERS = " DIKR"
_D, _I, _K, _R = 1, 2, 3, 4
#: Where a conversation can stand: at its start, or after a turn of system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that may follow, other than system at the start, and where it leads.
_NEXT = [("user", _USER), ("user", _USER), ("assistant", _ASSISTANT), ("user", _USER)]
_LEADS = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, letters) of the repair to take.

    ``turns`` has one character a turn: ``-`` if it must be deleted, else the first letter of its role, in upper case if
    its text breaks off. A turn with another role than system, user and assistant is written as ``x``.

    Long conversations are worked out from their end in pieces. Between pieces only the order of what follows counts,
    and repairs with an inserted turn are dropped. That loses nothing: without that turn and one beside it the repair
    is sound as well (or empty, if a system turn goes too), and costs at least 1 less.
    """
    # For each place where the next piece may begin: the least cost from there, and the order of its letters.
    ahead: dict[int, tuple[int, int]] = {_START: (0, 0), _ASSISTANT: (0, 0)}
    pieces = []
    for begin in range((max(len(turns), 1) - 1) // PIECE * PIECE, -1, -PIECE):
        piece = turns[begin:begin + PIECE]
        width = 3 * (3 * len(piece) + 4)
        low = (1 << width) - 1

        def edit(letter: int, cost: int, rest: int) -> int:
            """``rest`` with one more edit in front, which moves the others one place down."""
            return (((rest >> width) + cost) << width) | (letter << (width - 3)) | ((rest & low) >> 3)

        def with_inserts(plain: dict[int, int]) -> dict[int, int]:
            best = plain
            for _ in range(2):  # further inserts would come back to the same place
                more = {at: edit(_I, INSERT, best[to]) for at, (_, to) in enumerate(_NEXT) if to in best}
                best = {at: min(x[at] for x in (plain, more) if at in x) for at in plain | more}
            return best

        # What follows this piece is one digit: its place in the alphabet.
        best = {at: (cost << width) | (place << (width - 3)) for at, (cost, place) in ahead.items()}
        best = with_inserts(best)
        for turn in reversed(piece):
            plain = {}
            for at in range(4):
                options = [edit(_D, DELETE, best[at])] if at in best else []
                if turn != "-":
                    more = BROKEN_OFF * turn.isupper()
                    kept = _LEADS.get((at, turn.lower()))
                    if kept in best:
                        options.append(edit(_K, more, best[kept]))
                    if _NEXT[at][1] in best:
                        options.append(edit(_R, REROLE + more, best[_NEXT[at][1]]))
                if options:
                    plain[at] = min(options)
            best = with_inserts(plain)
        digits = {at: format(x & low, "o").zfill(width // 3) for at, x in best.items()}
        if not begin:
            break
        length = len(piece) + (begin + PIECE < len(turns))
        whole = {at: x[:length] for at, x in digits.items() if len(x.rstrip("0")) == length}
        order = {x: i + 1 for i, x in enumerate(sorted(set(whole.values())))}
        ahead = {at: (best[at] >> width, order[x]) for at, x in whole.items()}
        pieces.append({i: x for x, i in order.items()})
    return best[_START] >> width, _letters(digits[_START], pieces)


def _letters(digits: str, pieces: list[dict[int, str]]) -> str:
    out = []
    for following in [*reversed(pieces), None]:
        digits = digits.rstrip("0")
        if following is None:
            out.append(digits)
        else:
            out.append(digits[:-1])
            digits = following[int(digits[-1])]
    return "".join(out).translate({ord(str(i)): c for i, c in enumerate(_LETTERS)})


class _Conversation:
    """What is known of one conversation: first its turns without texts, then the texts in the same order."""

    def __init__(self) -> None:
        self.turns, self.seen, self.initials = [], set(), ""
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.low = self.high = None
        self.distinct = 0
        self.cost, self.letters, self.at, self.place = 0, None, 0, _START
        self.digest, self.written = hashlib.sha256(), 0

    def add(self, turn: int | None, initial: str, state: str, key: bytes) -> None:
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.distinct += 1
        if self.turns:
            self.counts["illegal"] += self.initials + initial not in ("su", "ua", "au")
        self.initials = initial
        role = initial if initial in ("s", "u", "a") else "x"
        if state != "blank" and key in self.seen:
            state = "duplicate"
        self.seen.add(key)
        if state:
            self.counts[state] += 1
        self.turns.append("-" if state in ("blank", "duplicate") else role.upper() if state else role)

    def decide(self) -> None:
        if self.letters is None:
            self.cost, self.letters = cheapest_edits("".join(self.turns))
            self.turns, self.seen = [], set()

    def repaired(self, role: str | None, text: str | None) -> Iterator[tuple[int, str, str]]:
        """The repaired turns up to the next given one, which is (role, text); None for the end."""
        while self.at < len(self.letters):
            letter = self.letters[self.at]
            if role is None and letter != "I":
                break
            self.at += 1
            if letter == "D":
                return
            new_role, place = _NEXT[self.place]
            if letter == "K":
                new_role, place = role, _LEADS[self.place, role[0]]
            self.place = place
            new_text = "" if letter == "I" else text
            self.digest.update(f"{chr(10) * (self.written > 0)}{new_role}:{new_text}".encode())
            yield self.written, new_role, new_text
            self.written += 1
            if letter != "I":
                return

    def report(self) -> dict:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return self.counts | {"gaps": gaps, "cost": self.cost, "audit": self.letters, "repaired_sha256": self.digest.hexdigest()}


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURNS = "place long, role string, text string"


def _streamed(conversations: DataFrame) -> DataFrame:
    """Every turn twice, in the order of its conversation: first all turns without their texts, then all with them.

    So a task decides on a conversation before its texts pass by, and holds no conversation whole.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    end = F.rtrim(F.col("text"), F.lit(_WHITE))
    state = (F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    key = F.unhex(F.md5(F.concat_ws("\0", F.length("role").cast("string"), "role", "text")))
    nothing = F.lit(None)
    both = F.array(
        F.struct(F.lit(0).alias("pass"), F.substring("role", 1, 1).alias("role"), nothing.cast("string").alias("text"),
                 state.alias("state"), key.alias("key")),
        F.struct(F.lit(1).alias("pass"), F.col("role"), F.col("text"), nothing.cast("string").alias("state"),
                 nothing.cast("binary").alias("key")))
    return (turns.withColumn("place", F.row_number().over(in_order))
            .select("conv_id", "place", "turn", F.inline(both)).sortWithinPartitions("conv_id", "pass", "place"))


def _repair(conversations: DataFrame, turns_wanted: bool) -> DataFrame:
    send_package(conversations.sparkSession)
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, out, schema = None, None, [], None

        def finished() -> None:
            known.decide()
            rest = list(known.repaired(None, None))
            out.extend({"conv_id": current, "place": p, "role": r, "text": t} for p, r, t in rest) if turns_wanted else \
                out.append({"conv_id": current} | known.report())

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *(_ARROW_TURNS if turns_wanted else _ARROW_REPORT)])
            columns = [batch[name].to_pylist() for name in ("conv_id", "pass", "turn", "role", "text", "state", "key")]
            for conv_id, second, turn, role, text, state, key in zip(*columns):
                if known is None or conv_id != current:
                    if known is not None:
                        finished()
                    current, known = conv_id, _Conversation()
                if not second:
                    known.add(turn, role, state, key)
                    continue
                known.decide()
                for p, r, t in known.repaired(role, text):
                    if turns_wanted:
                        out.append({"conv_id": conv_id, "place": p, "role": r, "text": t})
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
        if known is not None:
            finished()
            yield pa.RecordBatch.from_pylist(out, schema)

    return _streamed(conversations).mapInArrow(repair, f"conv_id {kind}, {_TURNS if turns_wanted else _REPORT}")


_ARROW_TURNS = [("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]
_ARROW_REPORT = [(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64())
                 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")]


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role and text.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, nulls first
    and equal numbers by role and text. A null role or text counts as one space, a null conv_id as one conversation.
    A conversation of which nothing can be kept has no rows.
    """
    return _repair(conversations, True)


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair; takes the same table as ``repaired_turns``.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated (turns, each counted once by the first
    that holds), illegal (neighbours whose roles can't follow each other), cost, audit (the letters of the edits) and
    repaired_sha256 (of the repaired turns as ``role:text`` lines).
    """
    return _repair(conversations, False)
