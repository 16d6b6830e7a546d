"""Repairs of damaged conversations against a plain search that carries whole edit strings."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from landscore.llm import chat_repair
from landscore.llm.chat_repair import repair_chats, repair_reports

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain(rows):
    """Counts, cost, edits and hash for (turn, role, text) rows in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.sub(r"[ \t\n\v\f\r]", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def longer(state, way, times):
        for _ in range(times):
            state = AFTER[state]
            way = (way[0] + 3, way[1] + "I", way[2] + ({"u": "user:", "a": "assistant:"}[state],))
        return state, way

    for (_, role, text), fault in zip(rows, faults):
        ways = defaultdict(list)
        for begin in best.items():
            for times in range(3):
                state, (cost, edits, out) = longer(*begin, times)
                ways[state].append((cost + 4, edits + "D", out))
                if fault in ("", "truncated"):
                    more, then = 3 * (fault == "truncated"), AFTER[state]
                    ways[then].append((cost + 3 + more, edits + "R", out + (f"{'user' if then == 'u' else 'assistant'}:{text}",)))
                    if role[:1] == then or (role[:1], state) in (("s", ""),):
                        ways[role[:1]].append((cost + more, edits + "K", out + (f"{role}:{text}",)))
        best = {s: min(w) for s, w in ways.items()}
    cost, edits, out = min(longer(s, w, {"": 0, "s": 2, "u": 1, "a": 0}[s])[1] for s, w in best.items())
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, sha256("\n".join(out).encode()).hexdigest())


def chats(rng, sizes):
    """Made-up conversations with wrong speakers, empty, repeated and unfinished turns."""
    for chat, size in enumerate(sizes):
        turn = 0
        for _ in range(size):
            turn += rng.choice([0, 1, 1, 1, 2])
            text = rng.choice(["Yes.", "No", "", " \n", f"Say {rng.random()}!", f"é {rng.random()}"])
            yield chat, rng.choice([turn] * 9 + [None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool"]), text


@pytest.mark.parametrize("piece", [2000, 7])
def test_repairs_match_plain_search(spark, monkeypatch, piece):
    monkeypatch.setattr(chat_repair, "PIECE_TURNS", piece)
    rows = list(chats(random.Random(5), [1, 2, 3, 4, 5, 6, 7, 8] * 12 + [400, 90, 14]))
    want = defaultdict(list)
    for chat, *row in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, *r[2:])):
        want[chat].append(tuple(row))
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {r[0]: tuple(r)[1:] for r in repair_reports(repair_chats(turns.repartition(6))).collect()}
    assert got == {chat: plain(own) for chat, own in want.items()}


def test_odd_conversations(spark):
    rows = [(None, None, None, None), ("a", 1, "user", "Hi."), ("a", 1, "user", "Hi."), ("a", 2, "assistant", "Yes!")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r["conv_id"]: r for r in repair_chats(turns).groupBy("conv_id").agg({"audit": "max", "cost": "sum"}).collect()}
    assert got[None]["max(audit)"] == "D" and got["a"]["max(audit)"] == "KDK" and got["a"]["sum(cost)"] == 4
    assert repair_reports(repair_chats(turns.where("false"))).collect() == []
