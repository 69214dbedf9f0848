"""Repairing the order of turns in damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits come from a dynamic program whose state is one cost for each of
four places in that pattern. Only differences between the costs matter, and few sets of differences
occur, so the step over any block of four turns is looked up in a table made once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftwright.llm.common import WHITE_SPACE, sorted_groups
from giftwright.session import stored

# Places in the pattern: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWED_BY = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, INSERT, REROLE = 3, 2, 2
AT_END = (0, 2 * INSERT, INSERT, 0)  # what it costs to end at each place

# A turn is one byte: its role's initial (0 s, 1 u, 2 a, 3 other) and 4 times its fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
INITIAL_PLACES = (SYSTEM, USER, ASSISTANT, None)
DROPPED = 8  # the one symbol for turns that must go, whatever their role
SYMBOLS = 9
BLOCK = 4

NO_TURN = -(2**63)  # sorts turns without a number first
ORDER = ("conv_id", "place", "role", "mark")


def _choices(symbol: int, place: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next place) of what can be done with a turn, in the order of the letters."""
    yield "D", DELETE, place
    if symbol != DROPPED:
        cost = symbol // 4
        kept = INITIAL_PLACES[symbol % 4]
        if kept == FOLLOWED_BY[place] or (kept == SYSTEM and place == START):
            yield "K", cost, kept
        yield "R", REROLE + cost, FOLLOWED_BY[place]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each place before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _choices(symbol, place)) for place in range(4)]
    for _ in range(3):  # turns can be inserted ahead of it
        costs = [min(cost, INSERT + costs[FOLLOWED_BY[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """(vectors, next, added): for every cost vector less its minimum, and every block of turns, the
    vector before the block and what the minimum grows by.

    A block's number has its first turn as the lowest digit, to the base of 9.
    """
    vectors, steps = [AT_END], {}
    for vector in vectors:  # grows while it is read
        for symbol in range(SYMBOLS):
            costs = _before(symbol, vector)
            less = tuple(c - min(costs) for c in costs)
            if less not in vectors:
                vectors.append(less)
            steps[vectors.index(vector), symbol] = vectors.index(less), min(costs)
    one = np.array([[steps[v, s] for s in range(SYMBOLS)] for v in range(len(vectors))])
    to, added = one[..., 0], one[..., 1]
    for _ in range(BLOCK - 1):  # one more turn ahead of the block, as its lowest digit
        added = (added[..., None] + one[..., 1][to]).reshape(len(vectors), -1)
        to = one[..., 0][to].reshape(len(vectors), -1)
    return vectors, to, added


@cache
def _trace(vector: int, symbols: tuple[int, ...], place: int) -> tuple[str, int]:
    """(letters, next place) of the cheapest edits of a block, given the costs after it.

    The costs within the block are worked out from its end. Of equally cheap edits, the lowest letter
    is taken at every step, which gives the lowest sequence of letters.
    """
    costs = [block_tables()[0][vector]]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    letters = []
    for symbol, now, after in zip(symbols, costs[:0:-1], costs[-2::-1]):
        moved = False
        while not moved:
            options = [(x, to) for x, cost, to in _choices(symbol, place) if cost + after[to] == now[place]]
            if INSERT + now[FOLLOWED_BY[place]] == now[place]:
                options.append(("I", FOLLOWED_BY[place]))
            letter, place = min(options)
            letters.append(letter)
            moved = letter != "I"
    return "".join(letters), place


def cheapest_edits(codes: np.ndarray) -> tuple[int, str]:
    """(cost, letters) for a conversation: K keep, R give another role, D delete, I insert an empty turn."""
    vectors, to, added = block_tables()
    symbols = np.where(codes >= 4 * DUPLICATE, DROPPED, codes)
    rest = len(symbols) % BLOCK
    blocks = symbols[rest:].reshape(-1, BLOCK)
    numbers = blocks @ SYMBOLS ** np.arange(BLOCK)
    vector, cost = 0, 0
    after = []
    for number in numbers[::-1].tolist():
        after.append(vector)
        cost += int(added[vector, number])
        vector = int(to[vector, number])
    first = tuple(symbols[:rest].tolist())
    ahead = vectors[vector]
    for symbol in reversed(first):
        ahead = _before(symbol, ahead)
    letters, place = _trace(vector, first, START)
    found = [letters]
    for vector, block in zip(reversed(after), blocks.tolist()):
        letters, place = _trace(vector, tuple(block), place)
        found.append(letters)
    found.append("I" * (AT_END[place] // INSERT))
    return cost + ahead[START], "".join(found)


def _marked(turns: DataFrame) -> DataFrame:
    """The turns of conversations with their sort keys; a NULL role or text is one blank."""
    text = F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("place"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.md5(text).alias("mark"),
        text.alias("text"),
    )


def _coded(marked: DataFrame) -> DataFrame:
    """(conv_id, place, role, mark, code, again, copies, first): a row per different turn, no text.

    `code` is its byte; `again` the one for its repeats; `first` whether nothing like it came before.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.left("role", F.lit(1))
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    different = marked.groupBy(*ORDER, number.alias("initial"), fault.alias("fault")).agg(F.count("*").alias("copies"))
    firsts = different.groupBy("conv_id", "role", "mark").agg(F.min("place").alias("first_place"))
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    return different.join(firsts, ["conv_id", "role", "mark"]).select(
        *ORDER,
        (F.col("initial") + 4 * F.col("fault")).alias("code"),
        (F.col("initial") + 4 * again).alias("again"),
        "copies",
        (F.col("place") == F.col("first_place")).cast("int").alias("first"),
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shrinks the sorted turns of each conversation to a byte each, with the turn numbers they span."""
    part = TaskContext.get().partitionId()
    for group in sorted_groups(batches, ("conv_id",)):
        place, code, again, copies, first = (
            group[c].to_numpy() for c in ("place", "code", "again", "copies", "first")
        )
        codes = np.repeat(again, copies)
        starts = np.cumsum(copies) - copies
        codes[starts[first == 1]] = code[first == 1]
        numbered = np.unique(place[place != NO_TURN])
        low, high = (int(numbered[0]), int(numbered[-1])) if len(numbered) else (None, None)
        row = [group["conv_id"][0].as_py(), part, low, high, len(numbered), codes.astype(np.uint8).tobytes()]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["conv_id", "part", "low", "high", "n_turns", "codes"]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    follows = np.zeros((4, 4), bool)
    follows[[0, 1, 2], [1, 2, 1]] = True
    for batch in batches:
        rows = []
        for conv, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            codes = np.frombuffer(b"".join(p["codes"] for p in parts), np.uint8).astype(np.int64)
            spans = [p for p in parts if p["n_turns"]]
            turns = sum(p["n_turns"] for p in spans) - sum(a["high"] == b["low"] for a, b in zip(spans, spans[1:]))
            gaps = spans[-1]["high"] - spans[0]["low"] + 1 - turns if spans else 0
            faults = np.bincount(codes // 4, minlength=4).tolist()
            initials = codes % 4
            illegal = int((~follows[initials[:-1], initials[1:]]).sum())
            cost, letters = cheapest_edits(codes)
            rows.append((conv, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, letters))
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        kinds = [*[pa.int64()] * 7, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def edit_plans(turns: DataFrame) -> DataFrame:
    """Per conversation: what is wrong with its turns, and the cheapest edits that put it right.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Turns are taken by number,
    those without one first, equal numbers by role and text. A NULL role or text is one blank. Rows
    without a conv_id belong to no conversation and are left out. Returns conv_id, gaps (missing turn
    numbers), the turns that are blank, duplicate or truncated (the first fault of each), illegal
    (neighbours whose roles do not follow each other), cost and audit, a letter for each edit.

    A conversation of any length is sorted across tasks and only meets in one row when each of its
    turns is a single byte, as long as its audit.
    """
    thin = _coded(_marked(turns)).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    stretches = thin.mapInArrow(
        _stretches, "conv_id long, part int, low long, high long, n_turns long, codes binary"
    )
    parts = F.sort_array(F.collect_list(F.struct("part", "low", "high", "n_turns", "codes"))).alias("parts")
    return stretches.groupBy("conv_id").agg(parts).mapInArrow(
        _audited,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of `plans`: conv_id, position, role, text.

    Rows come out in order, each conversation in one partition. Texts pass through one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, at, position, last = None, "", 0, 0, ""
        out: list[tuple] = []

        def put(role: str, text: str) -> None:
            nonlocal position, last
            out.append((conv, position, role, text))
            position, last = position + 1, role[:1]

        def inserted() -> None:
            nonlocal at
            while at < len(letters) and letters[at] == "I":
                put(ROLES[ASSISTANT if last == "u" else USER], "")
                at += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            names = ["conv_id", "position", "role", "text"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for key, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if audit is not None:  # the plan comes ahead of its conversation's turns
                    inserted()
                    conv, letters, at, position, last = key, audit, 0, 0, ""
                    continue
                inserted()
                if letters[at] == "K":
                    put(role, text)
                elif letters[at] == "R":
                    put(ROLES[ASSISTANT if last == "u" else USER], text)
                at += 1
            yield flush()
        inserted()
        yield flush()

    rows = _marked(turns).withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), *ORDER[1:])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        run, "conv_id long, position long, role string, text string"
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """`edit_plans` and the SHA-256 of each repaired conversation, its turns as role:text joined by line feeds."""
    plans = stored(edit_plans(turns), "edit-plans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for key, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(conv, digest.hexdigest())] if digest else [])

    digests = repaired_turns(turns, plans).mapInArrow(run, "conv_id long, repaired_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, "conv_id", "left").select(
        *plans.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256")
    )


def _digests(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [[], []]
    arrays = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string()))]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "repaired_sha256"])
