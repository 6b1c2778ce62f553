"""Repair the order of roles in conversations at the least cost.

A repaired conversation may begin with a system turn and then has pairs of a
user and an assistant turn. Turns can be kept (K, free), given another role
(R), deleted (D) or inserted without text (I). Blank turns and repetitions of
an earlier turn must go; keeping a truncated one costs extra. Of all cheapest
edits those whose letters come first in ASCII order are taken.

The cheapest way to end a conversation from each state of the role pattern is
a vector of four costs. Less its smallest entry it takes few values, so the
change over every block of ``BLOCK`` turns is computed once and looked up
from then on. Each block is then opened from its end to name its edits.

Null roles and texts count as one space, null turn numbers come first, and
turns of one number are ordered by role and text. A conversation's texts are
never held together: its task needs a few bytes for each turn.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import saved

BLANKS = " \t\n\x0b\f\r"
BLOCK = 4
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: at the start, after a system turn, after a user, after an assistant.
#: For each the next role and state, and whether a conversation may end there.
NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
MAY_END = (True, False, False, True)
ROLES = {"u": "user", "a": "assistant"}

#: Kinds of turns: nothing (fills up the last block), one that must go, then
#: each role's initial ("o": any other), whole and truncated.
KINDS = ["nothing", "must go", *("suao"), *(r + "!" for r in "suao")]


def follow(state: int, role: str) -> int | None:
    """The state after a turn of that role; None if it can't stand there."""
    if role == "s":
        return 1 if state == 0 else None
    return NEXT[state][1] if NEXT[state][0] == role else None


def steps(kind: str, state: int) -> list[tuple[str, int, int]]:
    """What can happen to a turn: letter, cost and next state."""
    if kind == "nothing":
        return [("", 0, state)]
    out = [("D", DELETE, state)]
    if kind != "must go":
        extra = TRUNCATED if kind.endswith("!") else 0
        if follow(state, kind[0]) is not None:
            out.append(("K", extra, follow(state, kind[0])))
        out.append(("R", RETYPE + extra, NEXT[state][1]))
    return out


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs once turns may also be inserted here."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[q][1]]) for q, c in enumerate(costs)]
    return tuple(costs)


@dataclass
class BlockTables:
    """``before`` and ``shift``: for each block of kinds and vector of costs
    after it, the vector before it and what was taken off its entries.
    ``single`` and ``cost`` are the same for one turn, by vector and kind."""

    vectors: list[tuple[int, ...]]
    single: np.ndarray
    cost: np.ndarray
    before: np.ndarray
    shift: np.ndarray

    @staticmethod
    @lru_cache(maxsize=1)
    def build() -> BlockTables:
        end = with_inserts([0 if ok else 10 ** 6 for ok in MAY_END])
        vectors, number, moves = [end], {end: 0}, []
        for vector in vectors:  # grows while new vectors are found
            for kind in KINDS:
                whole = with_inserts([min(c + vector[to] for _, c, to in steps(kind, q)) for q in range(4)])
                low = min(whole)
                small = tuple(c - low for c in whole)
                if small not in number:
                    number[small] = len(vectors)
                    vectors.append(small)
                moves.append((number[small], low))
        single, cost = np.moveaxis(np.array(moves).reshape(len(vectors), len(KINDS), 2), 2, 0)
        before, shift = np.arange(len(vectors))[None], np.zeros((1, len(vectors)), int)
        for _ in range(BLOCK):  # one more turn in front of every block
            shift = np.concatenate([cost[before, k] + shift for k in range(len(KINDS))])
            before = np.concatenate([single[before, k] for k in range(len(KINDS))])
        return BlockTables(vectors, single, cost, before, shift)


@lru_cache(maxsize=200_000)
def opened(block: int, after: int, state: int) -> tuple[str, str, int]:
    """Edits of one block from ``state`` on: letters, roles made and last state."""
    tables = BlockTables.build()
    kinds = [block // len(KINDS) ** i % len(KINDS) for i in reversed(range(BLOCK))]
    ahead = [after]
    for kind in reversed(kinds):
        ahead.append(tables.single[ahead[-1], kind])
    letters, roles = "", ""
    for kind, here, then in zip(kinds, ahead[::-1], ahead[-2::-1]):
        costs, later = tables.vectors[here], tables.vectors[then]
        taken = int(tables.cost[then, kind])
        while True:  # inserted turns come before the turn itself
            ways = {a: to for a, c, to in steps(KINDS[kind], state) if c + later[to] == costs[state] + taken}
            role, to = NEXT[state]
            if INSERT + costs[to] == costs[state] and KINDS[kind] != "nothing":
                ways["I"] = to
            letter = min(ways)
            if letter in ("I", "R"):
                roles += role
            elif letter:
                roles += "-"
            letters, state = letters + letter, ways[letter]
            if letter != "I":
                break
    return letters, roles, state


def edits(kinds: np.ndarray) -> tuple[int, str, str]:
    """Least cost for a conversation's kinds of turns, its edits' letters, and
    the role that each edit makes ("-": none)."""
    tables = BlockTables.build()
    rows = np.concatenate([kinds, np.zeros(-len(kinds) % BLOCK, int)]).reshape(-1, BLOCK)
    blocks = (rows @ len(KINDS) ** np.arange(BLOCK)[::-1]).tolist()
    after, cost = [0], 0
    for block in reversed(blocks):
        cost += int(tables.shift[block, after[-1]])
        after.append(int(tables.before[block, after[-1]]))
    cost += tables.vectors[after[-1]][0]
    letters, roles, state = [], [], 0
    for block, vector in zip(blocks, after[-2::-1]):
        some, made, state = opened(block, vector, state)
        letters.append(some)
        roles.append(made)
    while not MAY_END[state]:
        role, state = NEXT[state]
        letters.append("I")
        roles.append(role)
    return cost, "".join(letters), "".join(roles)


def marked(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Every turn with its place from 1, its fault and whether its role may follow.

    ``fault`` is blank, duplicate, truncated or null, ``kind`` its number in ``KINDS``.
    """
    filled = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                          *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    seen = F.rtrim("text", F.lit(BLANKS))
    known = filled.select("*", F.sha2("text", 256).alias("digest"), F.right(seen, F.lit(1)).alias("last"))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    again = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    whole = Window.partitionBy("conversation").orderBy(*order)
    initial = F.left("role", F.lit(1))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    place = F.when(initial.isin("s", "u", "a"), F.instr(F.lit("sua"), initial)).otherwise(4) + 1
    return (known.repartition("conversation").withColumn("again", again).withColumn("fault", fault)
            .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), 1)
                        .otherwise(place + F.when(F.col("fault").isNull(), 0).otherwise(4)).cast("byte"))
            .withColumn("place", F.row_number().over(whole))
            .withColumn("pair", F.lag(initial).over(whole))
            .withColumn("illegal", F.coalesce(~F.concat("pair", initial).isin("su", "ua", "au"), F.lit(False)))
            .select("conversation", "place", "turn", "role", "text", "fault", "kind", "illegal"))


def repairs(turns: DataFrame) -> DataFrame:
    """``cost``, ``audit`` (letters of all edits) and ``made`` (roles that they
    make) for each conversation of ``marked`` turns."""
    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(batch.column("conversation").to_pylist(), batch.column("kind").to_pylist())
        done = []
        for name, kinds in groupby(rows(), lambda r: r[0]):
            done.append((name, *edits(np.frombuffer(bytes(k for _, k in kinds), np.uint8).astype(int))))
            if len(done) == 5000:
                yield batch_of(done)
                done = []
        yield batch_of(done)

    def batch_of(done):
        columns = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
                                          names=["conversation", "cost", "audit", "made"])

    kind = pa.int64()
    return (turns.select(F.col("conversation").cast("long"), "place", "kind").repartition("conversation")
            .sortWithinPartitions("conversation", "place").mapInArrow(run, "conversation long, cost long, audit string, made string"))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conversation, place, role, text."""
    letter, made = F.substring("audit", F.col("at"), F.lit(1)), F.substring("made", F.col("at"), F.lit(1))
    each = (found.where(F.col("audit") != "")
            .select("conversation", "audit", "made", F.explode(F.sequence(F.lit(1), F.length("audit"))).alias("at"))
            .select("conversation", "at", letter.alias("edit"), made.alias("made")))
    old = F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(Window.partitionBy("conversation").orderBy("at"))
    each = each.withColumn("place", F.when(F.col("edit") != "I", old)).where(F.col("edit") != "D")
    role: Column = F.when(F.col("made") == "u", ROLES["u"]).when(F.col("made") == "a", ROLES["a"]).otherwise(F.col("role"))
    return (each.join(turns.select("conversation", "place", "role", "text"), ["conversation", "place"], "left")
            .select("conversation", F.col("at").alias("place"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row per conversation: faults, cost, edits and digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    can't follow each other.
    """
    each = saved(marked(turns, conversation, turn))
    found = saved(repairs(each))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = each.groupBy("conversation").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")), F.count_if("illegal").alias("illegal"))
    lines = F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    digests = repaired(each, found).groupBy("conversation").agg(
        F.sha2(F.concat_ws("\n", F.transform(lines, lambda x: x["line"])), 256).alias("digest"))
    return (faults.join(found, "conversation").join(digests, "conversation", "left")
            .select(F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
