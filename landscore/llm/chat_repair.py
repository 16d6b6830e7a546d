"""Repairs the order of speakers in damaged conversations with the fewest changes.

A sound conversation has at most one system turn, first, and then user and
assistant in turn, the assistant last. While a conversation is read, it is in one
of four states: empty, after a system turn, after a user, after an assistant.
For the cheapest repair, the costs of reaching each state from the front meet
the costs of ending well from there in the middle of the turns. The best state
to cross there splits the task in two, which are solved in the same way. Only
the path itself needs space.

Long conversations are cut into pieces. The same rule finds the states
at which a repair crosses from piece to piece, from the costs of each piece between
all pairs of states; so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.taskcontext import TaskContext

from landscore.llm.keys import stored

#: Turns and characters of a piece.
PIECE_TURNS = 2000
PIECE_CHARS = 2 << 20

_EMPTY, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_SPACE = " \t\n\v\f\r"
_INSERT = 3
_NEXT = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_OTHER = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}

#: For each state the states after a step, with the cost of getting there and a key that orders equal costs.
Step = dict[int, dict[int, tuple[int, object]]]


@lru_cache
def turn_step(initial: str, fault: str) -> Step:
    """What can be done at a turn: insert turns before it, then delete, keep or rerole it. Keys are the edits."""
    more = 3 if fault == "truncated" else 0
    step: Step = {}
    for state in _STATES:
        ways: dict[int, tuple[int, str]] = {}
        now = state
        for inserts in range(3):
            ends = [(4, "D", now)]
            if fault not in ("blank", "duplicate"):
                ends.append((3 + more, "R", _OTHER[now]))
                if now in _NEXT.get(initial, {}):
                    ends.append((more, "K", _NEXT[initial][now]))
            for cost, edit, after in ends:
                way = (_INSERT * inserts + cost, "I" * inserts + edit)
                ways[after] = min(ways.get(after, way), way)
            now = _OTHER[now]
        step[state] = ways
    return step


#: A conversation may end empty or after an assistant; turns can still be inserted.
END: Step = {_EMPTY: {_EMPTY: (0, "")}, _SYSTEM: {_EMPTY: (2 * _INSERT, "II")}, _USER: {_EMPTY: (_INSERT, "I")},
             _ASSISTANT: {_EMPTY: (0, "")}}


def costs_ahead(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state after ``steps`` the least cost, and the rank of its edits in ASCII order among the states.

    No two of these edits begin alike up to the end of one, so ranks stay right whatever follows.
    """
    now = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in now.items():
            for after, (more, key) in step[state].items():
                way = (cost + more, rank, key)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda s: best[s][1:])
        now = {s: (best[s][0], rank) for rank, s in enumerate(order)}
    return now


def costs_behind(steps: list[Step], goal: int) -> dict[int, int]:
    """For each state before ``steps`` the least cost of reaching ``goal``."""
    now = {goal: 0}
    for step in reversed(steps):
        now = {s: min(costs) for s, ways in step.items()
               if (costs := [cost + now[after] for after, (cost, _) in ways.items() if after in now])}
    return now


def crossings(steps: list[Step], start: int, goal: int) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest way, the first in ASCII order of its edits."""
    if len(steps) < 2:
        return [start, goal]
    half = len(steps) // 2
    ahead, behind = costs_ahead(steps[:half], start), costs_behind(steps[half:], goal)
    middle = min((cost + behind[s], rank, s) for s, (cost, rank) in ahead.items() if s in behind)[2]
    return crossings(steps[:half], start, middle)[:-1] + crossings(steps[half:], middle, goal)


def _fault(text: str, again: bool) -> str:
    said = text.rstrip(_SPACE)
    return "blank" if not said else "duplicate" if again else "" if said[-1] in ".!?" else "truncated"


def _faults(piece: dict) -> list[str]:
    """The fault of each turn; ``earlier`` has the marks of turns that pieces before this one have too."""
    seen, faults = set(piece["earlier"] or ()), []
    for text, mark in zip(piece["texts"], piece["marks"]):
        faults.append(_fault(text, mark in seen))
        seen.add(mark)
    return faults


def _steps(piece: dict, faults: list[str]) -> list[Step]:
    return [turn_step(role[:1], fault) for role, fault in zip(piece["roles"], faults)]


def _repaired(piece: dict, faults: list[str], steps: list[Step], states: list[int]) -> tuple[int, str, list[dict]]:
    """Cost, edits and turns of a piece that is crossed in ``states``."""
    cost, audit, turns = 0, [], []
    for i, (step, state, after) in enumerate(zip(steps, states, states[1:])):
        more, edits = step[state][after]
        cost += more
        audit.append(edits)
        for edit in edits:
            other = _OTHER[state]
            if edit == "K":
                turns.append({"role": piece["roles"][i], "text": piece["texts"][i]})
            elif edit != "D":
                turns.append({"role": "user" if other == _USER else "assistant", "text": piece["texts"][i] if edit == "R" else ""})
                state = other
    return cost, "".join(audit), turns


_PIECE = "part int, number int, whole boolean, turns array<long>, roles array<string>, texts array<string>, marks array<long>"
_COUNTS = ["blank", "duplicate", "truncated", "illegal", "n_turns", "cost"]


def _pieces(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Conversations in order of their turns, as rows of limited size."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    rows = rows.withColumn("mark", F.xxhash64("role", "text"))
    order = ["conv", "turn", "role", "text"]
    # Equal rows may be many; the last key lets them be dealt over several tasks.
    ordered = (rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
               .sortWithinPartitions(*order).drop("row"))
    schema = StructType([StructField("conv", rows.schema["conv"].dataType), *StructType.fromDDL(_PIECE)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size, begun = TaskContext.get().partitionId(), 0, [], 0, False

        def piece(whole: bool) -> pa.RecordBatch:
            columns = list(zip(*held))
            values = [held[0][0], part, number, whole, *map(list, columns[1:])]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=schema.names)

        types = None
        for batch in batches:
            kinds = {f.name: f.type for f in batch.schema}
            types = [kinds["conv"], pa.int32(), pa.int32(), pa.bool_(), *[pa.list_(kinds[c]) for c in ("turn", "role", "text", "mark")]]
            for row in zip(*[batch[c].to_pylist() for c in ("conv", "turn", "role", "text", "mark")]):
                new = bool(held) and row[0] != held[0][0]
                if new or len(held) >= PIECE_TURNS or size > PIECE_CHARS:
                    # Whole are those that begin and end inside this task, in one piece.
                    yield piece(new and begun)
                    number, held, size, begun = number + 1, [], 0, new
                held.append(row)
                size += len(row[3])
        if held:
            yield piece(False)

    return stored(ordered.mapInArrow(cut, schema), "conversation-pieces")


def _with_earlier(pieces: DataFrame) -> DataFrame:
    """Adds ``earlier``: marks of turns that an earlier piece of the same conversation has too, if it has several."""
    place = F.struct("part", "number")
    marks = pieces.where("not whole").select("conv", "part", "number", F.explode(F.array_distinct("marks")).alias("mark"))
    first = F.min(place).over(Window.partitionBy("conv", "mark"))
    again = marks.withColumn("first", first).where(place > F.col("first")).groupBy("part", "number").agg(
        F.collect_list("mark").alias("earlier"))
    return pieces.join(stored(again, "repeated-turns"), ["part", "number"], "left")


def _piece_costs(pieces: DataFrame) -> DataFrame:
    """For each piece of a cut conversation its costs between states, and what the next piece needs to know."""
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, p in zip(batch["conv"], batch.to_pylist()):
                steps = _steps(p, _faults(p))
                ways = [[s, after, *way] for s in _STATES for after, way in costs_ahead(steps, s).items()]
                known = [t for t in p["turns"] if t is not None]
                yield pa.record_batch({
                    "conv": pa.array([conv.as_py()], batch["conv"].type), "part": pa.array([p["part"]], pa.int32()),
                    "number": pa.array([p["number"]], pa.int32()), "ways": pa.array([ways], pa.list_(pa.list_(pa.int64()))),
                    "initials": [p["roles"][0][:1] + "," + p["roles"][-1][:1]],
                    "low": pa.array([min(known, default=None)], pa.int64()), "high": pa.array([max(known, default=None)], pa.int64())})

    schema = StructType([pieces.schema["conv"], *StructType.fromDDL(
        "part int, number int, ways array<array<long>>, initials string, low long, high long")])
    return pieces.where("not whole").mapInArrow(summed, schema)


def _is_illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _borders(table: pa.Table) -> pa.Table:
    """Where the repair of one conversation enters and leaves each of its pieces; a piece takes some hundred bytes here."""
    table = table.sort_by([("part", "ascending"), ("number", "ascending")])
    steps: list[Step] = []
    for ways in table["ways"].to_pylist():
        step: Step = {s: {} for s in _STATES}
        for state, after, cost, rank in ways:
            step[state][after] = (cost, rank)
        steps.append(step)
    states = crossings([*steps, END], _EMPTY, _EMPTY)
    initials = [i.split(",") for i in table["initials"].to_pylist()]
    high, again = None, []
    for a, b in zip(table["low"].to_pylist(), table["high"].to_pylist()):
        again.append(a is not None and a == high)
        high = b if b is not None else high
    last = table.num_rows - 1
    return pa.table({"part": table["part"], "number": table["number"], "enter": pa.array(states[:-2], pa.int32()),
                     "leave": pa.array(states[1:-1], pa.int32()), "last": [i == last for i in range(last + 1)],
                     "bad_start": [i > 0 and _is_illegal(initials[i - 1][1], own[0]) for i, own in enumerate(initials)],
                     "same_turn": again})


def repair_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """The cheapest repair of each conversation.

    Turns are taken in the order of their numbers, NULL first, then of role and
    text. Of each, the first fault counts: blank, duplicate (role and text
    occurred before) or truncated (no ``.``, ``!`` or ``?`` at the end). Keeping a turn
    costs nothing, another role 3, deletion 4, a new empty turn 3. Blank turns and
    duplicates must go; a truncated turn that stays adds 3. Of equally cheap
    repairs, the one whose edits (D, I, K, R) come first in ASCII order is taken.

    Returns a row for each piece of a conversation, most of which have one:
    ``conv_col``, ``part`` and ``number`` (their order), ``audit`` (the edits),
    ``repaired`` (role and text of each turn), numbers of ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` turns (no speaker may follow the one before), ``n_turns``
    (different turn numbers), ``cost``, and ``low`` and ``high`` (turn numbers). Counts add up over
    pieces. NULL roles and texts are empty; rows with a NULL conversation form one. An
    empty table gives no rows.
    """
    pieces = _with_earlier(_pieces(turns, conv_col, turn_col, role_col, text_col))
    borders = _piece_costs(pieces).groupBy("conv").applyInArrow(
        _borders, "part int, number int, enter int, leave int, last boolean, bad_start boolean, same_turn boolean")
    joined = pieces.join(stored(borders, "piece-borders"), ["part", "number"], "left")

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for p in batch.to_pylist():
                faults = _faults(p)
                steps = _steps(p, faults)
                enter, leave = (_EMPTY, _EMPTY) if p["whole"] else (p["enter"], p["leave"])
                if p["whole"] or p["last"]:
                    steps, leave = [*steps, END], _EMPTY
                cost, audit, made = _repaired(p, faults, steps, crossings(steps, enter, leave))
                initials = [r[:1] for r in p["roles"]]
                known = {t for t in p["turns"] if t is not None}
                counts = [*map(faults.count, _COUNTS[:3]), sum(map(_is_illegal, initials, initials[1:])) + bool(p["bad_start"]),
                          len(known) - bool(p["same_turn"]), cost]
                rows.append({"part": p["part"], "number": p["number"], "audit": audit, "repaired": made,
                             "low": min(known, default=None), "high": max(known, default=None), **dict(zip(_COUNTS, counts))})
            if rows:
                yield pa.record_batch([batch["conv"], *[pa.array([r[f.name] for r in rows], f.type) for f in result[1:]]],
                                      names=[conv_col, *[f.name for f in result[1:]]])

    ints = ["low", "high", *_COUNTS]
    result = [None, pa.field("part", pa.int32()), pa.field("number", pa.int32()), pa.field("audit", pa.string()),
              pa.field("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
              *[pa.field(c, pa.int64()) for c in ints]]
    schema = StructType([StructField(conv_col, pieces.schema["conv"].dataType), *StructType.fromDDL(
        "part int, number int, audit string, repaired array<struct<role: string, text: string>>, "
        + ", ".join(f"{c} long" for c in ints))])
    return joined.mapInArrow(repaired, schema)


def repair_reports(pieces: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each repaired conversation: its faults, edits, and the hash of what it says now.

    ``gaps`` counts turn numbers that are missing between the lowest and the
    highest. ``repaired_sha256`` is of ``role:text`` of all turns, one a line. The pieces are read
    one after the other, so a long conversation is never held whole.
    """
    counts = [c for c in _COUNTS if c != "n_turns"]
    sums = pieces.select(conv_col, "part", "number", "audit", "repaired", "low", "high", *_COUNTS)
    ordered = sums.repartition(conv_col).sortWithinPartitions(conv_col, "part", "number")
    schema = StructType([pieces.schema[conv_col], *StructType.fromDDL(
        "gaps long, " + ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")])

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kind = None, None

        def finished() -> pa.RecordBatch:
            gaps = held["high"] - held["low"] + 1 - held["n_turns"] if held["low"] is not None else 0
            values = [gaps, *[held[c] for c in counts], "".join(held["audit"]), held["hash"].hexdigest()]
            return pa.record_batch([pa.array([held["conv"]], kind), *[pa.array([v]) for v in values]], names=schema.names)

        for batch in batches:
            kind = batch.schema.field(conv_col).type
            for row in batch.to_pylist():
                if held is None or row[conv_col] != held["conv"]:
                    if held:
                        yield finished()
                    held = {"conv": row[conv_col], "hash": sha256(), "said": False, "audit": [], "low": None, "high": None,
                            **dict.fromkeys(_COUNTS, 0)}
                for said in row["repaired"]:
                    line = f"{said['role']}:{said['text']}"
                    held["hash"].update((("\n" if held["said"] else "") + line).encode())
                    held["said"] = True
                held["audit"].append(row["audit"])
                for c in _COUNTS:
                    held[c] += row[c]
                for end, pick in (("low", min), ("high", max)):
                    held[end] = pick((v for v in (held[end], row[end]) if v is not None), default=None)
        if held:
            yield finished()

    return ordered.mapInArrow(report, schema)
