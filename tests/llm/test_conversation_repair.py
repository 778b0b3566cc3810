"""Conversation repair compared with a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from tessera.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost long, fault string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def search(turns):
    """The least (cost, audit) and its result, by a shortest-path search over (turns read, last role)."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, read, last, out = heapq.heappop(waiting)
        if last == "end":
            return cost, audit, out
        if (read, last) in seen:
            continue
        seen.add((read, last))
        if read == len(turns) and last in ("", "a"):
            heapq.heappush(waiting, (cost, audit, read, "end", out))
        new = [(r, name) for r, name in repair.ROLES.items() if (last, r) in AFTER]
        for r, name in new:
            heapq.heappush(waiting, (cost + 2, audit + "I", read, r, (*out, (name, ""))))
        if read < len(turns):
            role, text, fault = turns[read]
            heapq.heappush(waiting, (cost + 3, audit + "D", read + 1, last, out))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            if (last, role[:1]) in AFTER:
                heapq.heappush(waiting, (cost, audit + "K", read + 1, role[:1], (*out, (role, text))))
            for r, name in new:
                heapq.heappush(waiting, (cost + 2, audit + "R", read + 1, r, (*out, (name, text))))


def expected(rows):
    """What describe_repairs returns for one conversation, turn by turn."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    turns, seen = [], set()
    for _, role, text in rows:
        end = text.strip(" \t\n\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, out = search(turns)
    return gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def made_up_conversations():
    """Random roles, foreign and null ones included, with repeated, blank and cut-off texts."""
    rng = random.Random(2)
    roles = ["user", "assistant", "system", "Tool", "", None]
    texts = ["Hi.", "Yes!", "cut off", "", " \n", None, "So? ", "Ça va ?"]
    return {
        conv: [(rng.choice([None, *range(6)]), rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        for conv in range(150)
    }


def test_repairs_equal_a_search_over_all_edits(spark):
    conversations = made_up_conversations()
    conversations[-1] = [(i, "user", f"Turn {i}.") for i in range(300)]
    rows = [(conv, *turn, 7, "old") for conv, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in repair.describe_repairs(turns, spark.range(149, 152).toDF("conv_id")).collect()}
    for conv, said in conversations.items():
        assert found.pop(conv) == expected(said), said
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {150: nothing, 151: nothing}


def test_repaired_turns_come_in_order_with_their_texts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (1, 2, "assistant", "Yes.")]
    found = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    # Keeping all and inserting an answer costs less than any deletion.
    assert [(r.position, r.edit, r.role, r.text, r.turn) for r in found.collect()] == [
        (0, "K", "user", "Hi.", 0),
        (1, "I", "assistant", "", None),
        (2, "K", "user", "Still there?", 1),
        (3, "K", "assistant", "Yes.", 2),
    ]


def test_an_empty_table_gives_no_repairs(spark):
    assert repair.describe_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
