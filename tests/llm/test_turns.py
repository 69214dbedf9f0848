"""Turn repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from giftwright.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")
SOUND_START = re.compile("s?(ua)*u?")
TURNS = "conv_id long, turn long, role string, text string"


def _by_search(codes: list[int]) -> tuple[int, str]:
    """The cheapest edits by trying them all, cheapest first."""
    best, found = None, []
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        if best is not None and cost > best:
            break
        if at == len(codes) and SOUND.fullmatch(roles):
            best = cost
            found.append(letters)
        steps = [(2, "I", at, r) for r in "ua"]
        if at < len(codes):
            fault, role = divmod(codes[at], 4)
            steps.append((3, "D", at + 1, ""))
            if fault < turn_repair.DUPLICATE:
                steps += [(fault, "K", at + 1, "sua?"[role]), *((2 + fault, "R", at + 1, r) for r in "ua")]
        for more, letter, to, role in steps:
            if SOUND_START.fullmatch(roles + role):
                heapq.heappush(heap, (cost + more, letters + letter, to, roles + role))
    return best, min(found)


def test_edits_are_the_cheapest_and_the_lowest_of_those():
    rng = random.Random(5)
    for length in range(7):
        for _ in range(25):
            codes = rng.choices([*range(8), 1, 2, 1, 2, 9, 14], k=length)
            assert turn_repair.cheapest_edits(np.array(codes, int)) == _by_search(codes), codes


def test_a_long_conversation_is_as_sound_as_its_blocks():
    cost, letters = turn_repair.cheapest_edits(np.array([0] + [1, 2] * 50_000 + [1]))
    assert (cost, letters) == (2, "K" * 100_001 + "KI")


def _sha(*turns: str) -> str:
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_report_of_odd_conversations(spark):
    rows = [  # made up
        (1, 3, "assistant", "Yes."),
        (1, 0, "user", "Is it?"),
        (2, 0, "user", "Hello."),
        (2, 0, "user", "Hello."),
        (2, 1, "assistant", "cut off in the"),
        (3, None, None, None),
        (4, 5, "tool", "Result."),
        (4, None, "user", "Go!"),
        (5, 0, "user", "x" * 300_000 + "."),
        (5, 1, "assistant", "ü."),
        (None, 0, "user", "Nobody's."),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'other' as audit", "1 as place")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns).collect()}
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KK", _sha("user:Is it?", "assistant:Yes.")),
        2: (0, 0, 1, 1, 1, 4, "KDK", _sha("user:Hello.", "assistant:cut off in the")),
        3: (0, 1, 0, 0, 0, 3, "D", _sha("")),
        4: (0, 0, 0, 0, 1, 2, "KR", _sha("user:Go!", "assistant:Result.")),
        5: (0, 0, 0, 0, 0, 0, "KK", _sha("user:" + "x" * 300_000 + ".", "assistant:ü.")),
    }


def test_no_conversations(spark):
    assert turn_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_one_conversation_over_many_partitions(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(400)]
    plan = turn_repair.edit_plans(spark.createDataFrame(rows, TURNS).repartition(8))
    assert plan.collect()[0].asDict() | {"audit": ""} == {
        "conv_id": 7, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
    }
