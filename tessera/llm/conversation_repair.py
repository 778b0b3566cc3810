"""Repair of damaged conversations by generalised LR parsing.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Where a conversation breaks this grammar, the parser
follows all edits at once: keep a turn, delete it, give it another role, or insert
an empty one. Its stacks form a graph in which stacks with equal tops are merged,
the one with the smaller (cost, audit) staying; the cheapest way to accept wins.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import broadcast_if_bounded, store

#: Costs of the edits, named in the audit by their initials. Keeping a turn is free.
REROLE, DELETE, INSERT = 2, 3, 2
#: Added for a truncated turn that stays.
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}

# The grammar's rules as (left side, right side); the start symbol is C.
RULES = [("C", ""), ("C", "T"), ("C", "sT"), ("T", "ua"), ("T", "Tua")]
TERMINALS = {"s", "u", "a"}


@functools.cache
def _closure(items: frozenset) -> frozenset:
    found, waiting = set(items), list(items)
    while waiting:
        left, right, dot = waiting.pop()
        for rule_left, rule_right in RULES:
            item = (rule_left, rule_right, 0)
            if right[dot : dot + 1] == rule_left and item not in found:
                found.add(item)
                waiting.append(item)
    return frozenset(found)


START = _closure(frozenset((left, right, 0) for left, right in RULES if left == "C"))


def _advance(state: frozenset, symbol: str) -> frozenset | None:
    """The parser state after ``symbol``, or None where the grammar forbids it."""
    moved = frozenset((left, right, dot + 1) for left, right, dot in state if right[dot : dot + 1] == symbol)
    return _closure(moved) if moved else None


@functools.cache
def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after reading one role initial and reducing all complete pairs; None if it can't follow."""
    state = _advance(stack[-1], role) if role in TERMINALS else None
    if state is None:
        return None
    stack = (*stack, state)
    for left, right, dot in state:
        if left == "T" and dot == len(right):
            below = stack[: -len(right)]
            return (*below, _advance(below[-1], left))
    return stack


def accepts(stack: tuple) -> bool:
    """Whether a conversation may end here."""
    return any(left == "C" and dot == len(right) for left, right, dot in stack[-1])


@functools.cache
def moves(stack: tuple, role: str, must_go: bool, truncated: bool) -> tuple[tuple[tuple, int, str], ...]:
    """All ways past one turn: (stack after it, cost, edits), inserted turns before it included.

    More than two successive insertions lead to no new top of the stack.
    """
    ways = []
    for length in range(3):
        for inserted in product(ROLES, repeat=length):
            at = functools.reduce(lambda s, r: s and shift(s, r), inserted, stack)
            if at is None:
                continue
            spent, edits = INSERT * length, "I" * length
            ways.append((at, spent + DELETE, edits + "D"))
            if must_go:
                continue
            stays = spent + TRUNCATED * truncated
            if kept := shift(at, role):
                ways.append((kept, stays, edits + "K"))
            ways += [(to, stays + REROLE, edits + "R") for new in ROLES if (to := shift(at, new))]
    return tuple(ways)


class Parser:
    """The cheapest repair of one conversation, read turn by turn.

    Only a few stack tops live at a time. For every turn each of them remembers
    the top it came from and the edits in between; texts are not held.
    """

    def __init__(self):
        self.tops = [((START,), 0)]
        self.steps: list[tuple[tuple[int, str], ...]] = []

    def read(self, role: str, must_go: bool, truncated: bool) -> None:
        """Take one turn with the initial of its role."""
        merged: dict[frozenset, tuple[int, int, str, tuple]] = {}
        # Tops are kept in the order of their audits. Audits that cover the same turns never
        # begin with one another, so (cost, position, new edits) orders them as (cost, audit) does.
        for position, (stack, cost) in enumerate(self.tops):
            for to, price, edits in moves(stack, role, must_go, truncated):
                way = (cost + price, position, edits, to)
                if to[-1] not in merged or way[:3] < merged[to[-1]][:3]:
                    merged[to[-1]] = way
        ordered = sorted(merged.values(), key=lambda way: way[1:3])
        self.tops = [(to, cost) for cost, _, _, to in ordered]
        self.steps.append(tuple((position, edits) for _, position, edits, _ in ordered))

    def finish(self) -> tuple[int, str]:
        """The cost and the audit of the cheapest repair; ties go to the audit that is least in ASCII."""
        ends = []
        for position, (stack, cost) in enumerate(self.tops):
            for length in range(3):
                for inserted in product(ROLES, repeat=length):
                    at = functools.reduce(lambda s, r: s and shift(s, r), inserted, stack)
                    if at and accepts(at):
                        ends.append((cost + INSERT * length, position, "I" * length))
        cost, position, edits = min(ends)
        audit = [edits]
        for step in reversed(self.steps):
            position, edits = step[position]
            audit.append(edits)
        return cost, "".join(reversed(audit))


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, digest and ``fault``: blank, duplicate, truncated or null, the first that applies.

    Null roles and texts count as one space. A turn is a duplicate if its
    conversation has the same role and text earlier, at another turn number;
    copies within one turn number are told by their place in the order.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")),
    ).withColumn("digest", F.md5("text"))
    keys = ["conv_id", "role", "digest"]
    # Null turns come first, hence the struct.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).filter("copies > 1")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.col("first").isNotNull() & (place > F.col("first")), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return rows.join(broadcast_if_bounded(store(repeated, "repeated-turns")), keys, "left").withColumn("fault", fault).drop("copies", "first")


REPAIRED = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("position", pa.int64()),
        ("edit", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
        ("fault", pa.string()),
        ("turn", pa.int64()),
        ("old_role", pa.string()),
    ]
)
SUMMARY = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _map_rows(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> DataFrame:
    """Pass the rows of every partition, in order, through a generator of rows of ``schema``."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), schema.types, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, characters = [], 0
        for row in change(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            held.append(row)
            characters += sum(len(value) for value in row if isinstance(value, str))
            if len(held) == 5000 or characters > 1 << 24:
                yield batch(held)
                held, characters = [], 0
        if held:
            yield batch(held)

    return df.mapInArrow(run, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that make every conversation sound, one row each, in order.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Rows
    are taken by turn (nulls first), then role and text digest. ``edit`` is K
    (kept), R (new role), D (deleted) or I (inserted, with an empty text);
    ``fault`` and ``old_role`` describe the turn as it came. The rows of a
    conversation stay together and in order in one partition. Rows with a null
    conv_id form one conversation.

    Every conversation passes through the parser twice in one sorted stream: first
    its roles, then its texts, which are changed one at a time. So a task holds a
    few bytes for each turn of its longest conversation, but never its texts.
    """
    rows = with_faults(turns)
    roles = rows.withColumns({"text": F.lit(None).cast("string"), "pass": F.lit(0)})
    stream = (
        roles.unionByName(rows.withColumn("pass", F.lit(1)))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "pass", F.asc_nulls_first("turn"), "role", "digest", F.asc_nulls_first("fault"))
        .select("conv_id", "pass", "turn", "role", "text", "digest", "fault")
    )

    return _map_rows(stream, _edits, REPAIRED)


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of REPAIRED from sorted (conv_id, pass, turn, role, text, digest, fault) rows."""
    for conv_id, conversation in groupby(rows, itemgetter(0)):
        parser, audit = Parser(), ""
        for texts_follow, turns in groupby(conversation, itemgetter(1)):
            if texts_follow:
                yield from _apply(conv_id, audit, _with_copies(turns))
            else:
                for _, role, _, fault in _with_copies(turns):
                    parser.read(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
                audit = parser.finish()[1]


def _with_copies(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(turn, role, text, fault), where equal rows of one turn number, which are neighbours, are duplicates."""
    before = None
    for _, _, turn, role, text, digest, fault in turns:
        if (turn, role, digest) == before and fault != "blank":
            fault = "duplicate"
        before = turn, role, digest
        yield turn, role, text, fault


def _apply(conv_id: int | None, audit: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Carry out the edits of an audit; the grammar leaves only one role for a new or changed turn."""
    last = ""
    for position, edit in enumerate(audit):
        turn, role, text, fault = next(turns) if edit != "I" else (None, None, "", None)
        if edit in "IR":
            last = "a" if last == "u" else "u"
        elif edit == "K":
            last = role[:1]
        yield conv_id, position, edit, ROLES[last] if edit in "IR" else role, text, fault, turn, role


def describe_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles can't follow each other.
    ``conversations`` may name further conv_ids; those without turns have
    zeros and the digest of an empty text. An empty table gives an empty result.
    """

    repaired = _map_rows(repair_conversations(turns), _summaries, SUMMARY)
    numbers = turns.groupBy(F.col("conv_id").cast("long").alias("id")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps")
    )
    ids = turns.select(F.col("conv_id").cast("long").alias("id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("id")))

    def filled(name: str, empty: object) -> Column:
        return F.coalesce(F.col(name), F.lit(empty)).alias(name)

    return (
        ids.distinct()
        .join(numbers.withColumnRenamed("id", "numbered"), F.col("id").eqNullSafe(F.col("numbered")), "left")
        .join(repaired, F.col("id").eqNullSafe(F.col("conv_id")), "left")
        .select(
            F.col("id").alias("conv_id"),
            *(filled(name, 0) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
            filled("audit", ""),
            filled("repaired_sha256", hashlib.sha256().hexdigest()),
        )
    )


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of SUMMARY from edits in order; texts are hashed as they pass."""
    prices = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    for conv_id, conversation in groupby(edits, itemgetter(0)):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        illegal, cost, audit, digest = 0, 0, [], hashlib.sha256()
        before, joint = None, ""
        for _, _, edit, role, text, fault, _, old_role in conversation:
            audit.append(edit)
            cost += prices[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode("utf-8", "replace"))
                joint = "\n"
        yield conv_id, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
