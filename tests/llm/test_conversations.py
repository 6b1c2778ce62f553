"""Repair of conversations against a search of all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache
from itertools import product

import numpy as np

from gridlens.llm import conversations as c


def cheapest(kinds: list[str]) -> tuple[int, str]:
    """Least cost and, of the cheapest edits, the first in ASCII order."""
    @cache
    def best(at: int, state: int, inserts: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(kinds) and c.MAY_END[state] else []
        if inserts:
            ways.append((c.INSERT, "I", best(at, c.NEXT[state][1], inserts - 1)))
        if at < len(kinds):
            ways += [(cost, letter, best(at + 1, to, 3)) for letter, cost, to in c.steps(kinds[at], state)]
        return min((w if len(w) == 2 else (w[0] + w[2][0], w[1] + w[2][1]) for w in ways), default=(10 ** 9, ""))
    return best(0, 0, 3)


def test_block_lookup_equals_a_search_of_all_edits():
    rng = random.Random(1)
    short = [list(k) for n in range(3) for k in product(range(1, len(c.KINDS)), repeat=n)]
    for kinds in short + [rng.choices(range(1, len(c.KINDS)), k=rng.randint(3, 40)) for _ in range(300)]:
        assert c.edits(np.array(kinds, int))[:2] == cheapest([c.KINDS[k] for k in kinds])


def test_report_counts_faults_and_repairs_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "assistant", "and then"),
            (1, 5, "user", "Hi."), (2, 0, "user", "So?"), (2, 1, "user", "Yes."), (3, None, None, None),
            (4, None, "user", "A."), (4, 1, "tool", "B."), (4, 2, "", " \t")]
    table = spark.createDataFrame([r + ("x",) for r in rows], "conv_id long, turn long, role string, text string, cost string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in c.report(table).collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKKDD", digest("system:Be kind.\nuser:Hi.\nassistant:Hello!")),
        2: (0, 0, 0, 0, 1, 1, "KR", digest("user:So?\nassistant:Yes.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 1, 0, 0, 2, 3, "KRD", digest("user:A.\nassistant:B."))}


def test_no_conversation(spark):
    assert c.report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
