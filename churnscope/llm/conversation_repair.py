"""Repairs the structure of conversations with the cheapest edits, by Knuth's lightest derivation.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Rows are kept, given another role, deleted, or
new empty turns are inserted. A repair is a derivation: an item says that the
first rows have been dealt with and which turn came last, and a rule joins an
item with the next row. Every rule makes a repair dearer or longer, so an agenda
that always takes the item with the least (cost, audit) finds the best repair
when it takes the goal.

Conversations may be of any length. Rows are dealt out by conversation and turn,
so that a long one is cut into pieces that many tasks search, each from every
turn that may come before it. The pieces are then joined in order, and their
text is passed on as soon as all repairs still possible agree on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost; a truncated row that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED_STAYS = 2, 3, 2, 1

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
_SPACE = " \t\n\x0b\x0c\r"

#: Rows and characters of a piece that is searched at once.
PIECE_ROWS = 1_000
PIECE_CHARS = 1_000_000

# The turn that came last: none yet, system, user or assistant. A conversation may end after none or an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATE = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: The initials that may follow a state, and the role that a new or changed turn gets there.
_FOLLOWS = {_NONE: ("s", "u"), _SYSTEM: ("u",), _USER: ("a",), _ASSISTANT: ("u",)}
_ROLE = {_NONE: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
#: What has to be inserted for a conversation to end after a state.
_CLOSING = {_NONE: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}

Repair = tuple[int, str]


def row_fault(text: str, repeated: bool) -> str:
    """The first fault of a row: blank, said before in the same role, or without an end mark."""
    said = text.rstrip(_SPACE)
    if not said:
        return BLANK
    return DUPLICATE if repeated else SOUND if said[-1] in ".!?" else TRUNCATED


def lightest_repairs(rows: list[tuple[str, str]], before: int = _NONE, whole: bool = True) -> dict[int, Repair]:
    """The cheapest (cost, audit) over ``rows`` of (role initial, fault), by the turn that comes last.

    The audit holds the initials of the edits (Keep, Rerole, Delete, Insert)
    in order; of equally cheap repairs the one with the least audit counts.
    For a ``whole`` conversation only the best repair is searched for.
    Otherwise every last turn gets one, and none of them ends with an insertion.
    """
    agenda, finished, goals = [(0, "", 0, before)], set(), {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in finished:
            continue
        finished.add((at, state))
        role = _STATE[_ROLE[state][0]]
        if at == len(rows):
            if not whole or not _CLOSING[state]:
                goals[state] = (cost, audit)
                if whole or len(goals) == len(_ROLE):
                    break
            if whole:
                heappush(agenda, (cost + INSERT, audit + "I", at, role))
            continue
        initial, fault = rows[at]
        heappush(agenda, (cost + INSERT, audit + "I", at, role))
        heappush(agenda, (cost + DELETE, audit + "D", at + 1, state))
        if fault not in (BLANK, DUPLICATE):
            stays = cost + (TRUNCATED_STAYS if fault == TRUNCATED else 0)
            heappush(agenda, (stays + REROLE, audit + "R", at + 1, role))
            if initial in _FOLLOWS[state]:
                heappush(agenda, (stays, audit + "K", at + 1, _STATE[initial]))
    return goals


def repaired(turns: Iterable[tuple[str, str]], audit: str, before: int = _NONE) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits of ``audit`` make of ``turns``."""
    state, rows = before, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLE[state]
        state = _STATE[role[0]]
        yield role, text


_PIECE = pa.schema(
    [
        ("conversation", pa.string()),
        ("part", pa.int32()),
        ("number", pa.int64()),
        ("roles", pa.list_(pa.string())),
        ("texts", pa.list_(pa.string())),
        ("faults", pa.string()),
        ("turns", pa.list_(pa.int64())),
        ("repairs", pa.list_(pa.struct([("before", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
    ]
)
_PIECE_TYPES = (
    "conversation string, part int, number long, roles array<string>, texts array<string>, faults string, "
    "turns array<long>, repairs array<struct<before: int, last: int, cost: long, audit: string>>"
)


def _pieces(batches: Iterator[pa.RecordBatch], piece_rows: int) -> Iterator[pa.RecordBatch]:
    """Cuts sorted rows (conversation, turn, role, text, repeated) into pieces with their lightest repairs."""
    part, number, ready, ready_size = TaskContext.get().partitionId(), 0, [], 0
    piece, size, begins, last = None, 0, False, None

    def searched(ends: bool) -> dict:
        rows = [(role[:1], fault) for role, fault in zip(piece["roles"], piece["faults"], strict=True)]
        repairs = [
            {"before": before, "last": state, "cost": cost, "audit": audit}
            for before in ((_NONE,) if begins else _ROLE)
            for state, (cost, audit) in lightest_repairs(rows, before, begins and ends).items()
        ]
        return piece | {"faults": "".join(piece["faults"]), "repairs": repairs}

    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            conversation, turn, role, text, repeated = row
            same = piece is not None and piece["conversation"] == conversation
            if piece is None or not same or len(piece["roles"]) >= piece_rows or size >= PIECE_CHARS:
                if piece is not None:
                    ready.append(searched(not same))
                    ready_size += size
                    if len(ready) >= 1_000 or ready_size >= PIECE_CHARS:
                        yield pa.RecordBatch.from_pylist(ready, _PIECE)
                        ready, ready_size = [], 0
                begins = piece is not None and not same
                number += 1
                size = 0
                piece = {"conversation": conversation, "part": part, "number": number} | {k: [] for k in ("roles", "texts", "faults", "turns")}
            piece["roles"].append(role)
            piece["texts"].append(text)
            piece["faults"].append(row_fault(text, repeated or (same and row[:4] == last)))
            piece["turns"].append(turn)
            size += len(text) + len(role)
            last = row[:4]
    if piece is not None:
        ready.append(searched(False))
    yield pa.RecordBatch.from_pylist(ready, _PIECE)


class _Survivor(NamedTuple):
    """The best repair up to a piece that ends with a certain turn."""

    cost: int
    rank: int
    trail: tuple[tuple[int, str], ...]


class _Conversation:
    """Joins the pieces of one conversation and passes on what can no longer change."""

    def __init__(self, name: str | None):
        self.name = name
        self.survivors = {_NONE: _Survivor(0, 0, ())}
        self.waiting: list[dict] = []
        self.audit: list[str] = []
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.gaps, self.last_role, self.last_turn = 0, 0, None, None

    def add(self, piece: dict) -> Iterator[tuple[str, str]]:
        for fault in self.faults:
            self.faults[fault] += piece["faults"].count(fault)
        for role in piece["roles"]:
            if self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = role
        for turn in piece["turns"]:
            if self.last_turn is not None and turn != self.last_turn:
                self.gaps += turn - self.last_turn - 1
            self.last_turn = turn
        best: dict[int, tuple] = {}
        for repair in piece["repairs"]:
            if repair["before"] not in self.survivors:
                continue
            cost, rank, _ = self.survivors[repair["before"]]
            found = (cost + repair["cost"], rank, repair["audit"], repair["before"])
            best[repair["last"]] = min(found, best.get(repair["last"], found))
        # No audit here begins with another one, as none ends with an insertion: their order is that of their pieces.
        order = sorted(best, key=lambda state: best[state][1:3])
        self.survivors = {
            state: _Survivor(cost, order.index(state), (*self.survivors[before].trail, (before, audit)))
            for state, (cost, _, audit, before) in best.items()
        }
        self.waiting.append(piece)
        yield from self._settled()

    def _settled(self) -> Iterator[tuple[str, str]]:
        while self.waiting and len({s.trail[0] for s in self.survivors.values()}) == 1:
            piece = self.waiting.pop(0)
            before, audit = next(iter(self.survivors.values())).trail[0]
            self.survivors = {state: s._replace(trail=s.trail[1:]) for state, s in self.survivors.items()}
            self.audit.append(audit)
            yield from repaired(zip(piece["roles"], piece["texts"], strict=True), audit, before)

    def finish(self) -> Iterator[tuple[str, str]]:
        closed = {state: (s.cost + INSERT * len(_CLOSING[state]), s.rank) for state, s in self.survivors.items()}
        state = min(closed, key=closed.get)
        self.survivors = {state: self.survivors[state]._replace(cost=closed[state][0])}
        yield from self._settled()
        self.audit.append(_CLOSING[state])
        yield from repaired([], _CLOSING[state], state)

    def summary(self) -> dict:
        return {
            "conversation": self.name,
            "gaps": self.gaps,
            "blank": self.faults[BLANK],
            "duplicate": self.faults[DUPLICATE],
            "truncated": self.faults[TRUNCATED],
            "illegal": self.illegal,
            "cost": next(iter(self.survivors.values())).cost,
            "audit": "".join(self.audit),
        }


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple[str, str]], bool]]:
    """Each conversation with its repaired turns as they settle, and whether these are its last."""
    current = None
    for batch in batches:
        for piece in (row for at in range(0, batch.num_rows, 100) for row in batch.slice(at, 100).to_pylist()):
            if current is None or current.name != piece["conversation"]:
                if current is not None:
                    yield current, current.finish(), True
                current = _Conversation(piece["conversation"])
            yield current, current.add(piece), False
    if current is not None:
        yield current, current.finish(), True


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ready, size = [], 0
    for row in rows:
        ready.append(row)
        size += 100 + sum(len(x) for x in row.values() if isinstance(x, str))
        if size >= 8 * PIECE_CHARS:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready, size = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema)


_SUMMARY = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURNS = "conversation string, position long, role string, text string"


def _arrow(types: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in types.split(", "))])


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    digest, written = hashlib.sha256(), False
    for conversation, turns, ends in _joined(batches):
        for role, text in turns:
            digest.update((("\n" if written else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            written = True
        if ends:
            yield conversation.summary() | {"repaired_sha256": digest.hexdigest()}
            digest, written = hashlib.sha256(), False


def _repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    position = 0
    for conversation, turns, ends in _joined(batches):
        for role, text in turns:
            yield {"conversation": conversation.name, "position": position, "role": role, "text": text}
            position += 1
        if ends:
            position = 0


def _searched(conversations: DataFrame, piece_rows: int) -> DataFrame:
    """Pieces of all conversations with their repairs, each conversation's in order on one task."""
    rows = conversations.select(
        F.col("conv_id").cast("string").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.sha2("text", 256))
    said_again = (
        rows.groupBy("conversation", "role", "digest")
        .agg(F.count("*").alias("times"), F.min(F.struct("turn")).alias("first"))
        .where("times > 1")
        .select(F.col("conversation").alias("in"), F.col("role").alias("as"), F.col("digest").alias("said"), "first")
    )
    same = F.col("conversation").eqNullSafe(F.col("in")) & (F.col("role") == F.col("as")) & (F.col("digest") == F.col("said"))
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    order = ["conversation", "turn", "role"]
    pieces = (
        rows.join(said_again, same, "left")
        .select(*order, "text", later.alias("repeated"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "text")
        .mapInArrow(lambda batches: _pieces(batches, piece_rows), _PIECE_TYPES)
    )
    return pieces.repartition("conversation").sortWithinPartitions("conversation", "part", "number")


def _with_id(found: DataFrame, conversations: DataFrame) -> DataFrame:
    kind = conversations.schema["conv_id"].dataType
    return found.select(F.col("conversation").cast(kind).alias("conv_id"), *found.columns[1:])


def repaired_turns(conversations: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """(conv_id, position, role, text): the turns of every repaired conversation, from position 0.

    ``conversations`` holds ``conv_id, turn, role, text``. Rows are taken by
    turn, NULL first; rows of one turn by role and text. A NULL role or text counts as
    one space, so such a row is given a role or deleted. Rows without a
    ``conv_id`` are one conversation. Repeated rows are duplicates, which are
    deleted. Conversations that lose all turns have no rows. Other columns are ignored.
    """
    found = _searched(conversations, piece_rows).mapInArrow(
        lambda batches: _in_batches(_repaired_turns(batches), _arrow(_TURNS)), _TURNS
    )
    return _with_id(found, conversations)


def repair_summary(conversations: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the repaired turns.

    ``gaps`` counts the turns missing between the first and the last;
    ``illegal`` the neighbouring rows whose roles may not follow each other. The digest
    is over ``role:text`` lines. Input and order are those of
    :func:`repaired_turns`; only the digest and the audit of a conversation are made by one task, which reads it as a stream.
    """
    found = _searched(conversations, piece_rows).mapInArrow(
        lambda batches: _in_batches(_summarised(batches), _arrow(_SUMMARY)), _SUMMARY
    )
    return _with_id(found, conversations)
