"""Cheapest repair of damaged conversations, found by iterative-deepening A*.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user's and an assistant's turn.  Four edits lead there: D deletes a
turn, I inserts an empty one, K keeps it and R gives it the other side's role.
Blank and repeated turns must go; a turn that breaks off costs extra if it stays.

The search goes depth-first through the edits in that order, under a cost bound
that rises by one, and remembers which states failed with which budget.  So the
first repair it finds is the cheapest, and of equally cheap ones the first in
alphabetical order.

Conversations are cut into blocks of at most BLOCK turns.  A conversation of
one block is searched as a whole.  Longer ones are searched block by block, once
for each pair of roles that can stand at a block's edges, and the blocks' repairs
are chained.  So no task ever holds the turns of a long conversation.

Defined results: null roles and texts are one space; turns of one number are
ordered by role, then text, null numbers first; a turn without conv_id belongs
to no conversation and is left out; an empty table gives no rows.  Texts of any
length stay whole.  Columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnlens.llm.common import stage

BLOCK = 64
DELETE, INSERT, REROLE, BROKEN_OFF = 2, 5, 1, 5
BLANKS = " \t\n\x0b\x0c\r"

#: The role that each last role allows next: none yet, system, user, assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

WAYS = "array<struct<entry:string,exit:string,cost:long,audit:string>>"


@lru_cache(1 << 16)
def cheapest_repair(turns: str, entry: str = "", exits: tuple[str, ...] = COMPLETE,
                    ends: bool = True) -> tuple[int, str] | None:
    """(cost, edits) that lead from the role ``entry`` over all turns to one of ``exits``; None if none do.

    A turn is the first letter of its role, in upper case if its text breaks off; 'x' must be deleted and 'o' is a
    role that can't stay.  Turns are inserted after the last one only where the conversation ``ends``.
    """
    n = len(turns)
    least = [0] * (n + 1)  # what the turns from i on cost at least
    for i in reversed(range(n)):
        least[i] = least[i + 1] + (DELETE if turns[i] == "x" or turns[i].isupper() else REROLE * (turns[i] == "o"))
    failed: dict[tuple[int, str], int] = {}

    def search(i: int, role: str, budget: int) -> str | None:
        """The first edits in alphabetical order that need no more than the budget."""
        if i == n and role in exits:
            return ""
        if least[i] > budget or failed.get((i, role), -1) >= budget:
            return None
        added = NEXT[role][-1]
        moves = []
        if i < n:
            moves.append(("D", DELETE, i + 1, role))
        if i < n or ends:
            moves.append(("I", INSERT, i, added))
        if i < n and turns[i] != "x":
            extra = BROKEN_OFF * turns[i].isupper()
            if turns[i].lower() in NEXT[role]:
                moves.append(("K", extra, i + 1, turns[i].lower()))
            moves.append(("R", REROLE + extra, i + 1, added))
        for edit, cost, at, then in moves:
            if cost <= budget and (rest := search(at, then, budget - cost)) is not None:
                return edit + rest
        failed[i, role] = budget
        return None

    # Deleting all turns and inserting two reaches every role that can be reached, but for a system turn.
    for bound in range(least[0], DELETE * n + 2 * INSERT + 1):
        found = search(0, entry, bound)
        if found is not None:
            return bound, found
    return None


def repairs(turns: str, whole: bool) -> list[dict]:
    """The repair of a whole conversation, or the cheapest of a block for each role before it and at its end."""
    if whole:
        cost, audit = cheapest_repair(turns)
        return [{"entry": "", "exit": "a", "cost": cost, "audit": audit}]
    out = []
    for entry in NEXT:
        for role in NEXT:
            # Nothing leads back to the start, and only the start to a system turn.
            if role == entry or role in "ua" and role or role == "s" and entry == "" and set(turns) & set("sS"):
                found = cheapest_repair(turns, entry, (role,), False)
                if found:
                    out.append({"entry": entry, "exit": role, "cost": found[0], "audit": found[1]})
    return out


def chain(blocks: list[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """The cost and, for each block, the role before it and its edits, for the cheapest chain of the blocks' repairs.

    Each block's edits treat the same turns and end with one of them, so of two
    different chains up to a block none starts the other, and their order stays
    whatever follows.  It is kept as a rank instead of comparing long strings.
    """
    paths = {"": (0, 0)}  # by last role: cost and rank
    steps = []
    for ways in blocks:
        best: dict[str, tuple] = {}
        for way in ways:
            if way["entry"] in paths:
                cost, rank = paths[way["entry"]]
                new = (cost + way["cost"], rank, way["audit"], way["entry"])
                best[way["exit"]] = min(new, best.get(way["exit"], new))
        order = sorted(best, key=lambda role: best[role][1:3])
        paths = {role: (best[role][0], rank) for rank, role in enumerate(order)}
        steps.append(best)
    closings = {role: cheapest_repair("", role) for role in paths}
    role = min(paths, key=lambda r: (paths[r][0] + closings[r][0], paths[r][1]))
    cost, edits = paths[role][0] + closings[role][0], [(role, closings[role][1])]
    for best in reversed(steps):
        _, _, audit, role = best[role]
        edits.append((role, audit))
    edits.reverse()
    (last, audit), (_, closing) = edits[-2:]
    return cost, [*edits[:-2], (last, audit + closing)]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``at``; a long conversation is spread over tasks."""
    text, role = (F.coalesce(F.col(c), F.lit(" ")) for c in ("text", "role"))
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return stage(rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
                     .sortWithinPartitions("conv_id", "turn", "role", "text")
                     .withColumn("at", F.monotonically_increasing_id()), "ordered_turns")


def with_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, at, turn, initial, fault): 'blank', 'duplicate', 'truncated' or none, the first that holds."""
    kept = F.btrim("text", F.lit(BLANKS))
    rows = ordered.select("conv_id", "at", "turn", "role", F.sha2("text", 256).alias("digest"),
                          (kept == "").alias("blank"), F.right(kept, F.lit(1)).isin(".", "!", "?").alias("ended"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate")
              .when(~F.col("ended"), "truncated"))
    return rows.join(first, ["conv_id", "role", "digest"]).select(
        "conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def blocks_of_turns(faults: DataFrame) -> DataFrame:
    """One row for each block: its turns in order, the search's letters for them, and what a report counts."""
    turn = F.col("turn")
    spans = faults.groupBy("conv_id").agg(
        F.min("at").alias("start"), F.count("*").alias("rows"),
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x")
               .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    count = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    block = F.shiftright(F.col("at") - F.col("start"), BLOCK.bit_length() - 1)
    return faults.join(spans, "conv_id").groupBy("conv_id", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "initial", letter.alias("letter")))).alias("turns"),
        F.first("rows").alias("rows"), F.first("gaps").alias("gaps"), *count)


def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each block's repairs, its roles at both ends and its neighbours whose roles may not follow each other."""
    for batch in batches:
        ways, illegal, first, last = [], [], [], []
        for turns, rows in zip(batch.column("turns").to_pylist(), batch.column("rows").to_pylist()):
            roles = [t["initial"] for t in turns]
            ways.append(repairs("".join(t["letter"] for t in turns), len(turns) == rows))
            illegal.append(sum(b not in follows(a) for a, b in zip(roles, roles[1:])))
            first.append(roles[0])
            last.append(roles[-1])
        kind = pa.list_(pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()),
                                   ("audit", pa.string())]))
        kept = [c for c in batch.schema.names if c not in ("turns", "rows")]
        yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(ways, kind), pa.array(illegal, pa.int64()),
                               pa.array(first, pa.string()), pa.array(last, pa.string())],
                              [*kept, "ways", "illegal", "first", "last"])


def follows(role: str) -> tuple[str, ...]:
    return tuple(NEXT[role]) if role in NEXT and role else ()


def chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation its cost, its illegal neighbours and, block by block, the chosen edits."""
    kind = pa.list_(pa.struct([("block", pa.int64()), ("entry", pa.string()), ("audit", pa.string()),
                               ("step", pa.int64())]))
    for batch in batches:
        costs, illegal, edits = [], [], []
        for parts in batch.column("parts").to_pylist():
            if len(parts) == 1 and len(ways := parts[0]["ways"]) == 1:
                cost, chosen = ways[0]["cost"], [("", ways[0]["audit"])]
            else:
                cost, chosen = chain([p["ways"] for p in parts])
            costs.append(cost)
            illegal.append(sum(p["illegal"] for p in parts)
                           + sum(b["first"] not in follows(a["last"]) for a, b in zip(parts, parts[1:])))
            step, out = 0, []
            for part, (entry, audit) in zip(parts, chosen):
                out.append({"block": part["block"], "entry": entry, "audit": audit, "step": step})
                step += len(audit)
            edits.append(out)
        yield pa.record_batch([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()),
                               pa.array(edits, kind)], ["conv_id", "cost", "illegal", "edits"])


def expand_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that stays or is new: its place, the original turn's number and its new role."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns, role = iter(row["turns"]), row["entry"]
            for step, edit in enumerate(row["audit"], row["step"]):
                turn = None if edit == "I" else next(turns)
                if edit == "D":
                    continue
                role = turn["letter"].lower() if edit == "K" else NEXT[role][-1]
                out.append((row["conv_id"], step, edit, turn and turn["at"], None if edit == "K" else ROLES[role]))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            list(zip(*out)) or [[]] * 5, (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string()))],
            ["conv_id", "step", "edit", "at", "new_role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired) of conversations given as turns (conv_id, turn, role, text).

    The report has one row for each conversation: gaps in its turn numbers, its
    blank, duplicate and truncated turns, illegal neighbours, the repair's cost
    and its edits as one string.  ``repaired`` holds (conv_id, step, edit, role,
    text), the turns of the repaired conversations in the order of ``step``.
    """
    ordered = ordered_turns(turns)
    key = f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}"
    blocks = stage(blocks_of_turns(with_faults(ordered)), "turn_blocks")
    counts = ("gaps", "blank", "duplicate", "truncated")
    searched = blocks.mapInArrow(
        search_blocks, f"{key}, block long, {', '.join(f'{c} long' for c in counts)}, ways {WAYS}, illegal long, "
                       f"first string, last string")
    parts = searched.groupBy("conv_id").agg(
        F.first("gaps").alias("gaps"), *(F.sum(c).alias(c) for c in counts[1:]),
        F.array_sort(F.collect_list(F.struct("block", "ways", "illegal", "first", "last"))).alias("parts"))
    parts = stage(parts, "searched_blocks")
    chosen = stage(parts.select("conv_id", "parts").mapInArrow(
        chain_blocks, f"{key}, cost long, illegal long, "
                      "edits array<struct<block:long,entry:string,audit:string,step:long>>"), "chosen_edits")
    audit = F.array_join(F.transform("edits", lambda e: e["audit"]), "")
    report = parts.select("conv_id", *counts).join(
        chosen.select("conv_id", "illegal", "cost", audit.alias("audit")), "conv_id")
    steps = chosen.select("conv_id", F.inline("edits")).join(blocks.select("conv_id", "block", "turns"), ["conv_id", "block"])
    kept = steps.select("conv_id", "entry", "audit", "step", "turns").mapInArrow(
        expand_edits, f"{key}, step long, edit string, at long, new_role string")
    repaired = kept.join(ordered.select("at", "role", "text"), "at", "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, read as a stream in the order of ``step``."""
    key = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, lines = None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if lines is not None and conv == current:
                    lines.update(b"\n")
                else:
                    if lines is not None:
                        done.append((current, lines.hexdigest()))
                    current, lines = conv, hashlib.sha256()
                lines.update(line.as_buffer())
            yield pa.record_batch([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                  ["conv_id", "sha256"])
        if lines is not None:
            yield pa.record_batch([pa.array([current], kind), pa.array([lines.hexdigest()])], ["conv_id", "sha256"])

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").select(
        "conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line")).mapInArrow(
        digest, f"conv_id {key}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report with the digest of each repaired conversation, for every conv_id of ``conversations``.

    A conversation without turns has counts of zero, no edits and the digest of an empty text.
    """
    report, repaired = repair_conversations(turns)
    ids = conversations.filter(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.join(report, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
