"""Repair conversations so that user and assistant take turns.

A repaired conversation is empty, or starts with at most one system message and
goes on with pairs of a user and an assistant message. The cheapest edits are
found by working backwards over the messages: for each state of the
conversation, the least cost of what follows. Only every so many messages are
these costs kept, about the square root of the number of messages; the walk
forward that picks the edits works out the costs of one stretch at a time.

Texts are never gathered by conversation. The search sees one letter for each
message, no more than its result, one letter for each edit, takes up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.plans.common import stored_copy

BLANKS = r"[\x20\x09-\x0D]"
DELETE, RETITLE, INSERT, CUT_OFF = 4, 3, 3, 3

# States: nothing yet, after the system message, after a user's, after an assistant's.
# What each waits for, and the state that follows.
WAITS, THEN = ("user", "assistant"), (2, 2, 3, 2)
WANTED = (0, 0, 1, 0)
AT_END = (0, 2 * INSERT, INSERT, 0)

# A message's letter: its role (s, u, a, or x for any other), and its fault.
ROLES, FAULTS = "suax", ("", "blank", "duplicate", "truncated")
LETTERS = {chr(65 + 4 * r + f): (role, fault) for r, role in enumerate(ROLES) for f, fault in enumerate(FAULTS)}


def _options(letter: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a message: name, cost and next state."""
    role, fault = LETTERS[letter]
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        cost = CUT_OFF if fault else 0
        if role == "s" and state == 0:
            yield "K", cost, 1
        if role == "ua"[WANTED[state]]:
            yield "K", cost, THEN[state]
        yield "R", cost + RETITLE, THEN[state]


OPTIONS = {letter: [list(_options(letter, state)) for state in range(4)] for letter in LETTERS}


def _before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a message, given those after it."""
    a, b, c, d = (min(cost + after[to] for _, cost, to in options) for options in OPTIONS[letter])
    c, d = min(c, INSERT + d), min(d, INSERT + c)
    return min(a, INSERT + c), min(b, INSERT + c), c, d


def cheapest_edits(letters: str) -> Iterator[tuple[str, str | None]]:
    """The cheapest edits as (initial, new role), of equal ones the first in ASCII order.

    D deletes, K keeps and R gives a message another role; I inserts one.
    """
    step = isqrt(len(letters)) + 1
    kept, costs = [AT_END], AT_END
    for k in range(len(letters) - 1, -1, -1):
        costs = _before(letters[k], costs)
        if k % step == 0:
            kept.append(costs)
    state = 0
    for start in range(0, len(letters), step):
        costs, stretch = kept.pop(), letters[start : start + step]
        ahead = [kept[-1]]
        for letter in reversed(stretch):
            ahead.append(_before(letter, ahead[-1]))
        for letter in stretch:
            costs = ahead.pop()
            while True:
                tight = [(name, to, True) for name, cost, to in OPTIONS[letter][state] if cost + ahead[-1][to] == costs[state]]
                if INSERT + costs[THEN[state]] == costs[state]:
                    tight.append(("I", THEN[state], False))
                name, to, uses = min(tight)
                yield name, WAITS[WANTED[state]] if name in "IR" else None
                state = to
                if uses:
                    break
    while AT_END[state]:
        yield "I", WAITS[WANTED[state]]
        state = THEN[state]


def _letter(role: Column, fault: Column) -> Column:
    known = F.position(F.substring(role, 1, 1), F.lit(ROLES[:3]))
    number = F.when((known == 0) | (role == ""), len(ROLES) - 1).otherwise(known - 1)
    return F.char(65 + 4 * number + fault)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every conversation, a row for each message that stays or is new, then one with the totals."""
    names = ["conv_id", "place", "at", "role", "gaps", *FAULTS[1:], "illegal", "cost", "audit"]
    prices = {"D": DELETE, "I": INSERT, "R": RETITLE, "K": 0}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    kinds = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 6 + [pa.string()]
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts").to_pylist()):
            letters = "".join(p["letters"] for p in parts)
            positions = (p["first"] + k for p in parts for k in range(len(p["letters"])))
            known = [p for p in parts if p["low"] is not None]
            turns = sum(p["turns"] for p in known) - sum(a["high"] == b["low"] for a, b in pairwise(known))
            gaps = known[-1]["high"] - known[0]["low"] + 1 - turns if known else 0
            place, cost, audit, seen = 0, 0, bytearray(), iter(letters)
            for name, role in cheapest_edits(letters):
                audit += name.encode()
                cost += prices[name]
                at = -1 - place if name == "I" else next(positions)
                if name != "I" and LETTERS[next(seen)][1] == "truncated" and name != "D":
                    cost += CUT_OFF
                if name != "D":
                    rows.append((conv_id, place, at, role, *[None] * 7))
                    place += 1
                if len(rows) >= 10_000:
                    yield packed(rows)
                    rows = []
            faults = [LETTERS[x][1] for x in letters]
            roles = "".join(LETTERS[x][0] for x in letters)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
            rows.append((conv_id, None, None, None, gaps, *map(faults.count, FAULTS[1:]), illegal, cost, audit.decode()))
        if rows:
            yield packed(rows)


def repair_turns(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation, and what was wrong with it.

    Needs ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other
    columns are left out. Messages are taken by turn, nulls first, those of one
    turn by role and text. A message's first fault counts: *blank*, *duplicate*
    (role and text were there before) or *truncated* (does not end in ``.``,
    ``!`` or ``?``). Blank and duplicate messages are deleted. Deleting costs 4,
    another role 3, a new empty message 3, and a truncated message that stays 3.

    Returns two tables. Messages: ``conv_id``, ``place`` (from 0), ``role`` and
    ``text``. Conversations: ``conv_id``, ``gaps`` (turns missing between the
    first and the last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``
    (the edits' initials). Null roles and texts read as one blank; messages
    without ``conv_id`` are one conversation. An empty table gives two more.
    """
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "role", "text", "tie"]
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        # Spreads equal rows over tasks.
        F.monotonically_increasing_id().alias("tie"),
    )
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("tie")
    ordered = stored_copy(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-messages")
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    bare = F.regexp_replace("text", BLANKS + r"+\z", "")
    ends = F.substring(bare, -1, 1).isin(".", "!", "?")
    fault = F.when(bare == "", 1).when(F.col("new").isNull(), 2).when(~ends, 3).otherwise(0)
    letters = ordered.join(firsts, "at", "left").select("conv_id", "at", "turn", _letter(F.col("role"), fault).alias("letter"))
    # At most one stored range of a conversation meets in a row here.
    pieces = letters.groupBy("conv_id", F.shiftright("at", 33).alias("part")).agg(
        F.min("at").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "").alias("letters"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"),
    )
    chains = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "first", "letters", "low", "high", "turns"))).alias("parts"))
    schema = "conv_id long, place long, at long, role string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    found = stored_copy(chains.mapInArrow(_repair, schema), "repaired-turns")
    edits = found.where("place IS NOT NULL").select("conv_id", "place", "at", F.col("role").alias("given"))
    texts = ordered.select("at", "role", "text")
    repaired = edits.join(texts, "at", "left").select("conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repaired, found.where("place IS NULL").drop("place", "at", "role")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, sha = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([held[0]], pa.int64()), "sha256": [sha.hexdigest()]})

    for batch in batches:
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if held != (conv_id,):
                if held:
                    yield result()
                held, sha = (conv_id,), hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(line.encode())
    if held:
        yield result()


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of ``place``: ``conv_id``, ``sha256``.

    Such a digest can only be computed from start to end, so one task reads a
    conversation, message by message, and holds none.
    """
    lines = messages.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_digest, "conv_id long, sha256 string")
