"""Repairs the structure of conversations by their cheapest edits.

A conversation is well formed if its roles are an optional system turn and then pairs of a user
and an assistant turn, or if it is empty. Turns can be kept (K, free), given the role user or assistant
(R, 2), deleted (D, 3) or inserted without text (I, 2). Blank and repeated turns must go, and
keeping one whose text breaks off costs 1 more. The letters of the edits, in order, are the audit.

The edits follow from a shortest path in a graph of turns and expected roles. A path's weight is one
big integer: its high digits carry the cost, its low digits the audit letters, each at its
place, with zeros after the end. The least integer thus is the cheapest edit with the audit
that comes first in ASCII order.

Texts never gather in memory. Paths need a few bits of each turn, and the repaired text is
hashed while its turns pass by in order. One conversation passes through one task, since its
digest is one running hash.

Defined results: a null role or text counts as one space, so a turn with a null text is blank.
Turns are taken by number, null first, then by role and text. Rows without conv_id form one
conversation. A role without a first letter s, u or a can't be kept. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
DIGIT = 3  # bits of an audit letter
INITIALS = "?sua"  # the first letter of a role, by its code
MUST_GO, BREAKS_OFF, BLANK = 4, 8, 16
# What may come next: from the start, after the system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLAN = pa.schema([("conv_id", pa.string()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string())])
_PLAN_SCHEMA = f"conv_id string, {', '.join(f'{c} long' for c in _COUNTS)}, audit string"


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and audit of the repair of a conversation, given the code of each turn."""
    bits = DIGIT * (3 * len(turns) + 1)  # more letters can't be cheaper than to delete all turns
    low = (1 << bits) - 1

    def before(letter: str, cost: int, path: int) -> int:
        return ((path >> bits) + cost << bits) | LETTERS[letter] << (bits - DIGIT) | (path & low) >> DIGIT

    def with_inserted(paths: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            new = {s: before("I", 2, paths[t]) for s, t in NEXT.items() if t in paths}
            paths = {s: min(p[s] for p in (paths, new) if s in p) for s in paths.keys() | new.keys()}
        return paths

    paths = with_inserted({START: 0, ASSISTANT: 0})
    for turn in reversed(turns):
        options = {s: [before("D", 3, p)] for s, p in paths.items()}
        if not turn & MUST_GO:
            own, extra = turn & 3, bool(turn & BREAKS_OFF)
            for s, t in NEXT.items():
                if t in paths:
                    options.setdefault(s, []).append(before("R", 2 + extra, paths[t]))
                    if own == t:
                        options[s].append(before("K", extra, paths[t]))
            if own == SYSTEM and SYSTEM in paths:
                options.setdefault(START, []).append(before("K", extra, paths[SYSTEM]))
        paths = with_inserted({s: min(p) for s, p in options.items()})
    best, names = paths[START], {v: k for k, v in LETTERS.items()}
    letters = oct((best & low) | 1 << bits)[3:].rstrip("0")
    return best >> bits, "".join(names[int(x)] for x in letters)


_short_edits = lru_cache(1 << 16)(cheapest_edits)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each conversation in a partition that is sorted by conversation."""
    rows = (r for b in batches for at in range(0, b.num_rows, 256) for r in b.slice(at, 256).to_pylist())
    return (own for _, own in groupby(rows, key=lambda r: r["conv_id"]))


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1024):
        yield pa.RecordBatch.from_pylist(list(some), schema=schema)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of each conversation from the sorted codes of its turns."""
    return _in_batches(map(_plan, _conversations(batches)), _PLAN)


def _plan(rows: Iterator[dict]) -> dict:
    codes, first, last, distinct = bytearray(), None, None, 0
    for row in rows:
        codes.append(row["code"])
        if row["turn"] is not None and row["turn"] != last:
            first, last, distinct = row["turn"] if first is None else first, row["turn"], distinct + 1
    blank = sum(c & BLANK > 0 for c in codes)
    pairs = (INITIALS[a & 3] + INITIALS[b & 3] for a, b in pairwise(codes))
    cost, audit = (_short_edits if len(codes) <= 16 else cheapest_edits)(bytes(codes))
    return {
        "conv_id": row["conv_id"],
        "gaps": last - first + 1 - distinct if distinct else 0,
        "blank": blank,
        "duplicate": sum(c & MUST_GO > 0 for c in codes) - blank,
        "truncated": sum(c & BREAKS_OFF > 0 for c in codes),
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": audit,
    }


def repaired_turns(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits of `audit` leave."""
    last = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        last = INITIALS.index(role[0]) if letter == "K" else NEXT[last]
        yield role if letter == "K" else {USER: "user", ASSISTANT: "assistant"}[last], text


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's plan, which comes first, with the digest of its repaired turns."""

    def finished(rows: Iterator[dict]) -> dict:
        plan, digest, between = next(rows), hashlib.sha256(), ""
        for role, text in repaired_turns(plan["audit"], ((r["role"], r["text"]) for r in rows)):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return {c: plan[c] for c in _PLAN.names} | {"repaired_sha256": digest.hexdigest()}

    return _in_batches(map(finished, _conversations(batches)), _PLAN.append(pa.field("repaired_sha256", pa.string())))


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of each conversation.

    `rows` needs conv_id, turn, role and text. Returns conv_id; gaps (missing turn numbers); blank,
    duplicate and truncated, which count each turn's first fault; illegal (neighbours whose roles
    may not follow each other); cost; audit; and repaired_sha256, the digest of the repaired
    `role:text` lines. `conversations` may name further conv_ids, all of whose rows are lost.
    """
    text, role = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("text", "role"))
    turns = rows.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role, text)
    # Turns seldom share a number. If they do, the start of the text and a digest put them in order.
    same = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    turns = turns.withColumns({"start": F.left("text", F.lit(64)), "same": same})
    order = ["turn", "role", "start", "same"]

    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.when(F.length("role") > 0, F.position(F.left("role", F.lit(1)), F.lit(INITIALS[1:]))).otherwise(0)
    marks = turns.select("conv_id", *order, end.alias("end"), initial.alias("initial"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("turn"))
    fault = F.when(F.col("end") == "", MUST_GO + BLANK).when(nth > 1, MUST_GO)
    fault = fault.when(~F.col("end").isin(*".!?"), BREAKS_OFF).otherwise(0)
    codes = marks.select("conv_id", *order, (F.col("initial") + fault).alias("code"))
    codes = codes.repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "code")
    plans = codes.mapInArrow(_plans, _PLAN_SCHEMA)

    # The plan of a conversation goes ahead of its turns, which are taken in the same order again.
    both = plans.withColumn("plan", F.lit(0)).unionByName(turns.withColumn("plan", F.lit(1)), allowMissingColumns=True)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("string")).distinct()
        lost = ids.join(plans.select("conv_id").alias("p"), F.equal_null(ids["conv_id"], F.col("p.conv_id")), "left_anti")
        none = {c: F.lit(0).cast("long") for c in _PLAN.names[1:-1]} | {"audit": F.lit(""), "plan": F.lit(0)}
        both = both.unionByName(lost.withColumns(none), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "plan", *order)
    repaired = both.select(*_PLAN.names, "role", "text").mapInArrow(_digests, f"{_PLAN_SCHEMA}, repaired_sha256 string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))
