"""Repair the order of roles in conversations with the fewest and least edits.

A sound conversation may begin with a system turn and then has user and assistant turn by turn,
ending with the assistant. An edit keeps a turn (K), gives it another role (R), deletes it (D) or
inserts an empty turn (I). Blank and repeated turns must go; keeping a truncated one costs extra.

Four states say what came last: nothing, system, user, assistant. A turn is a step from state to
state with a cost. Costs forward from the start and backward from the end meet in the middle of a
conversation; the cheapest state to cross there splits it in two, and so on down to single turns,
so only four numbers are kept for each half. Long conversations are cut into segments: a segment
is again a step between states, so the same search first finds where segments join, then each one
is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.numbering import number_in_groups, stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SEGMENT_TURNS = 1 << 14
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a role's first letter leads from each state, and where an inserted or relabelled turn does.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ADDED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "uas"
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
#: A step that is impossible.
NEVER = 1 << 60
#: step[before][after] = (cost, key); among equal costs the least key wins.
Step = tuple[tuple[tuple[int, object], ...], ...]


@cache
def turn_step(kind: str) -> Step:
    """The cheapest edits of a turn, with inserted turns before it; the keys are the edits' letters.

    A kind is the letter number 3 * initial + (0 sound, 1 truncated, 2 must go); `.` is the end.
    """
    out = []
    for before in range(4):
        if kind == ".":
            tail = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}[before]
            out.append(((INSERT * len(tail), tail), *[(NEVER, "")] * 3))
            continue
        initial, fault = divmod(ord(kind) - ord("a"), 3)
        best, at = [(NEVER, "")] * 4, before
        for inserted in range(3):
            ways = [(at, DELETE, "D")]
            if fault < 2:
                ways.append((ADDED[at], RELABEL + TRUNCATED * fault, "R"))
                if INITIALS[initial : initial + 1] in FOLLOWS[at]:
                    ways.append((FOLLOWS[at][INITIALS[initial]], TRUNCATED * fault, "K"))
            for after, cost, letter in ways:
                best[after] = min(best[after], (cost + INSERT * inserted, "I" * inserted + letter))
            at = ADDED[at]
        out.append(tuple(best))
    return tuple(out)


def forward(steps: list[Step], start: int) -> list[tuple[int, int]]:
    """For each state after `steps`: the least cost, and the rank of its least edits among the four.

    Edits that lead to different states differ before either ends, so their order never depends on
    what follows, and ranks are enough to compare them.
    """
    now = [(0 if state == start else NEVER, 0) for state in range(4)]
    for step in steps:
        ways = [[(cost + step[p][s][0], rank, step[p][s][1]) for p, (cost, rank) in enumerate(now)] for s in range(4)]
        best = [min((w for w in to if w[0] < NEVER), default=None) for to in ways]
        order = sorted(b[1:] for b in best if b)
        now = [(b[0], order.index(b[1:])) if b else (NEVER, 0) for b in best]
    return now


def backward(steps: list[Step], end: int) -> list[int]:
    """The least cost from each state before `steps` to `end`."""
    left = [0 if state == end else NEVER for state in range(4)]
    for step in reversed(steps):
        left = [min(NEVER, *(step[p][s][0] + left[s] for s in range(4))) for p in range(4)]
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from `start` to `end`, least edits first."""
    if len(steps) < 2:
        return [end] * len(steps)
    middle = len(steps) // 2
    reached, left = forward(steps[:middle], start), backward(steps[middle:], end)
    state = min(range(4), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(steps[:middle], start, state) + crossings(steps[middle:], state, end)


@lru_cache(4096)
def segment_step(kinds: str) -> Step:
    steps = [turn_step(k) for k in kinds]
    return tuple(tuple(forward(steps, start)) for start in range(4))


def edits(kinds: str, start: int, end: int) -> Iterator[tuple[int, str, str | None]]:
    """(number of the turn, letter, new role) of each edit; what follows the last turn counts to it."""
    steps = [turn_step(k) for k in kinds]
    before = start
    for at, (step, after) in enumerate(zip(steps, crossings(steps, start, end), strict=True)):
        state = before
        for letter in step[before][after][1]:
            state = ADDED[state] if letter in "IR" else state
            yield min(at, len(kinds.rstrip(".")) - 1), letter, ROLE[state] if letter in "IR" else None
        before = after


def illegal_pairs(kinds: str) -> int:
    initials = [INITIALS[n : n + 1] for n in ((ord(k) - ord("a")) // 3 for k in kinds.rstrip("."))]
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


def _faults(rows: DataFrame) -> DataFrame:
    """One row for each turn without its text: chat, conv_id, turn, place, of, fault, kind."""
    first = rows.groupBy("chat", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("chat", "place", F.lit(True).alias("first"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    slim = rows.select("chat", "conv_id", "turn", "place", "of", F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    number = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS)), F.col("initial")), F.lit(0))
    number = F.when(number == 0, len(INITIALS)).otherwise(number - 1) * 3 + F.when(fault.isNull(), 0).when(fault == "truncated", 1).otherwise(2)
    kind = F.concat(F.char(number + ord("a")), F.when(F.col("place") == F.col("of") - 1, ".").otherwise(""))
    return slim.join(first, ["chat", "place"], "left").select("chat", "conv_id", "turn", "place", fault.alias("fault"), kind.alias("kind"))


def _segments(faults: DataFrame) -> DataFrame:
    """chat, segment, kinds: the turns' kinds in order, at most SEGMENT_TURNS of them."""
    turns = F.array_sort(F.collect_list(F.struct("place", "kind")))
    segment = F.floor(F.col("place") / SEGMENT_TURNS).alias("segment")
    return faults.groupBy("chat", segment).agg(F.array_join(F.transform(turns, lambda t: t["kind"]), "").alias("kinds"))


def _routes(segments: DataFrame) -> DataFrame:
    """chat, segment, start, end (states), and for the chat: cost, illegal."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("kinds").to_pylist()
            steps = [[n for row in segment_step(k) for pair in row for n in pair] for k in kinds]
            borders = [k[0] + k.rstrip(".")[-1] for k in kinds]
            yield pa.record_batch([batch.column("chat"), batch.column("segment"), pa.array(steps, pa.list_(pa.int64())), pa.array(borders), pa.array([*map(illegal_pairs, kinds)], pa.int64())], ["chat", "segment", "step", "border", "illegal"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chat, parts in zip(batch.column("chat").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                steps = [tuple(tuple(zip(p["step"][k : k + 8 : 2], p["step"][k + 1 : k + 8 : 2], strict=True)) for k in range(0, 32, 8)) for p in parts]
                illegal = sum(p["illegal"] for p in parts) + sum(illegal_pairs(a["border"][1] + b["border"][0]) for a, b in zip(parts, parts[1:]))
                states = [START, *crossings(steps, START, START)]
                cost = sum(step[a][b][0] for step, a, b in zip(steps, states, states[1:]))
                out += [(chat, p["segment"], a, b, cost, illegal) for p, a, b in zip(parts, states, states[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["chat", "segment", "start", "end", "cost", "illegal"])

    steps = segments.mapInArrow(sum_up, "chat long, segment long, step array<long>, border string, illegal long")
    chats = steps.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("segment", "step", "border", "illegal"))).alias("parts"))
    return chats.mapInArrow(join, "chat long, segment long, start long, end long, cost long, illegal long")


def _edits(segments: DataFrame, routes: DataFrame) -> DataFrame:
    """chat, place, nth, edit, new_role: the edits of each turn in order."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [*edits(row["kinds"], row["start"], row["end"])]
                first = row["segment"] * SEGMENT_TURNS
                yield pa.record_batch({
                    "chat": pa.array([row["chat"]] * len(found), pa.int64()), "place": pa.array([first + at for at, _, _ in found], pa.int64()),
                    "nth": pa.array(range(len(found)), pa.int64()), "edit": pa.array([e for _, e, _ in found], pa.string()), "new_role": pa.array([r for _, _, r in found], pa.string())})

    return segments.join(routes, ["chat", "segment"]).mapInArrow(solve, "chat long, place long, nth long, edit string, new_role string")


def _digest(repaired: DataFrame) -> DataFrame:
    """audit and repaired_sha256 of each chat, read turn by turn, so that no conversation is held whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, audit, text, lines = None, [], sha256(), 0
        result = lambda: pa.record_batch({"chat": pa.array([chat], pa.int64()), "audit": ["".join(audit)], "repaired_sha256": [text.hexdigest()]})
        for batch in batches:
            for now, edit, role, content in zip(*(batch.column(c).to_pylist() for c in ("chat", "edit", "role", "text")), strict=True):
                if now != chat:
                    if chat is not None:
                        yield result()
                    chat, audit, text, lines = now, [], sha256(), 0
                audit.append(edit)
                if edit != "D":
                    text.update(("\n" * (lines > 0) + f"{role}:{content}").encode())
                    lines += 1
        if chat is not None:
            yield result()

    text = F.when(F.col("edit") != "D", F.col("text")).alias("text")
    ordered = repaired.select("chat", "place", "nth", "edit", "role", text).repartition("chat").sortWithinPartitions("chat", "place", "nth")
    return ordered.mapInArrow(read, "chat long, audit string, repaired_sha256 string")


def _repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Faults of the turns, routes through the segments, and the edited turns."""
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = number_in_groups(conversations.select("conv_id", "turn", empty("role"), empty("text")), "conv_id", ["turn", "role", "text"])
    rows = rows.withColumnRenamed("group_place", "chat")
    faults = stored(_faults(rows))
    segments = _segments(faults)
    routes = stored(_routes(segments))
    inserted = F.col("edit") == "I"
    repaired = rows.join(_edits(segments, routes), ["chat", "place"]).select(
        "chat", "conv_id", "turn", "place", "nth", "edit", F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))
    return faults, routes, repaired


def repair_turns(conversations: DataFrame) -> DataFrame:
    """One row for each edit, in order of conv_id, place, nth: turn, edit, role, text.

    Without the rows whose edit is D this is the repaired conversation. Turns come in the order of
    `turn`, NULL first, ties by role and text; a NULL role or text is an empty one, and rows with a
    NULL conv_id are one conversation. Among repairs of least cost, the one is taken whose edits'
    letters come first in byte order. An inserted turn has the `turn` of the one that it belongs to.
    """
    return _repair(conversations)[2].drop("chat")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each of `conv_ids`: faults, cost, edits and the digest of the repaired text.

    - gaps: turn numbers missing between the least and the greatest; blank, duplicate, truncated:
      turns by their first fault; illegal: neighbours whose roles may not follow each other
    - cost and audit: the edits' cost and letters
    - repaired_sha256: of the repaired turns as `role:text`, joined by newlines.

    A conversation without any turns has zeros and empty texts.
    """
    faults, routes, repaired = _repair(conversations)
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = faults.groupBy("chat", "conv_id").agg(gaps.alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    totals = routes.where("segment = 0").select("chat", "cost", "illegal")
    found = counts.join(totals, "chat").join(_digest(repaired), "chat").withColumnRenamed("conv_id", "_conv_id")
    every = conv_ids.select("conv_id").distinct()
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        "conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
