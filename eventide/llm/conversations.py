"""Repairs chat conversations: blank, repeated and cut turns, wrong roles and gaps.

The edits are found on narrow rows (role initial and fault), which are dealt by
range over conversation and turn. So a very long conversation is spread over
tasks; its parts are joined by their cheapest edits from each role to each
other role. Texts are shuffled once, to meet the edits of their conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventide.llm.edits import (CUT, DELETE, DROP, INSERT, SOUND, STATES, Best, Edits, Path, apply_edit, finished,
                                joined, paths_of)
from eventide.session import cut_lineage, ship_package

BLANKS = " \t\n\x0b\f\r"
PART_TURNS = 4096  # turns whose edits are held as linked nodes at a time
LEGAL = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
PART = ("part int, seq long, whole boolean, first_turn double, last_turn double, turns long, blank long, duplicate long, "
        "truncated long, illegal long, first_role string, last_role string, starts array<string>, ends array<string>, "
        "costs array<long>, audits array<string>")
PART_COLUMNS = [c.split()[0] for c in PART.split(", ")]


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("hash_a"), F.asc("hash_b")]


def _hashed(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b"))


def find_faults(rows: DataFrame) -> DataFrame:
    """Narrow rows of all turns with their first fault: blank, duplicate, truncated or none."""
    same = Window.partitionBy("conv_id", "role", "hash_a", "hash_b").orderBy(F.asc_nulls_first("turn"))
    body = F.rtrim("text", F.lit(BLANKS))
    sized = _hashed(rows).select("conv_id", "turn", "role", "hash_a", "hash_b", (body == "").alias("blank"),
                                 F.right(body, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = (F.when(F.col("blank"), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("ended"), "truncated").otherwise(""))
    return sized.select("conv_id", "turn", "role", "hash_a", "hash_b", fault.alias("fault"))


@dataclass
class Part:
    """Neighbouring turns of one conversation: counts and cheapest edits."""

    opens: bool  # the conversation may have begun before
    best: dict[str, Best] = field(init=False)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", ""), 0))
    first_turn: float | None = None
    last_turn: float | None = None
    turns: int = 0
    illegal: int = 0
    first_role: str | None = None
    last_role: str = ""
    size: int = 0

    def __post_init__(self) -> None:
        self.best = {s: Best({s: (0, Edits())}) for s in (STATES if self.opens else ("",))}

    def add(self, turn: float, initial: str, fault: str) -> None:
        if turn == turn and turn != self.last_turn:  # not a missing number
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        if self.first_role is None:
            self.first_role = initial
        else:
            self.illegal += self.last_role + initial not in LEGAL
        self.last_role = initial
        self.faults[fault] += 1
        self.size += 1
        kind = DROP if fault in ("blank", "duplicate") else CUT if fault else SOUND
        self.best = {start: best.after(initial, kind) for start, best in self.best.items()}

    def row(self, conv_id: object, part: int, seq: int, whole: bool) -> tuple:
        starts, ends, costs, audits = zip(*paths_of(self.best))
        return (conv_id, part, seq, whole, self.first_turn, self.last_turn, self.turns, self.faults["blank"],
                self.faults["duplicate"], self.faults["truncated"], self.illegal, self.first_role, self.last_role,
                list(starts), list(ends), list(costs), list(audits))


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted turns to parts; a part is whole unless it touches an end of this partition or was split."""
    number, seq = TaskContext.get().partitionId(), 0
    current, part, split = None, None, True
    for batch in batches:
        rows = []
        for conv_id, turn, initial, fault in zip(batch["conv_id"].tolist(), batch["turn"].tolist(),
                                                 batch["initial"].tolist(), batch["fault"].tolist()):
            if part is None:
                current, part = conv_id, Part(opens=True)
            elif conv_id != current:
                rows.append(part.row(current, number, seq, not split))
                current, part, split, seq = conv_id, Part(opens=False), False, seq + 1
            elif part.size >= PART_TURNS:
                rows.append(part.row(current, number, seq, False))
                part, split, seq = Part(opens=True), True, seq + 1
            part.add(turn, initial, fault)
        yield pd.DataFrame(rows, columns=["conv_id", *PART_COLUMNS])
    if part is not None:
        yield pd.DataFrame([part.row(current, number, seq, False)], columns=["conv_id", *PART_COLUMNS])


def _summary(parts: list) -> tuple:
    """Counts, cost and audit of a conversation from its parts in order."""
    turns = [(p.first_turn, p.last_turn, p.turns) for p in parts if p.turns]
    shared = sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))
    gaps = int(turns[-1][1] - turns[0][0]) + 1 - sum(t[2] for t in turns) + shared if turns else 0
    seams = sum(a.last_role + b.first_role not in LEGAL for a, b in zip(parts, parts[1:]))
    cost, audit = finished(joined([[Path(*p) for p in zip(p.starts, p.ends, p.costs, p.audits)] for p in parts]))
    return (gaps, *(sum(getattr(p, c) for p in parts) for c in ("blank", "duplicate", "truncated")),
            seams + sum(p.illegal for p in parts), cost, audit)


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, and the cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. Turns count in ascending order, missing numbers first, rows of one
    number by role and text hash. ``gaps`` are missing turn numbers; ``illegal``
    counts neighbours whose roles may not follow each other. ``audit`` holds an
    edit per turn (K keep, R change the role, D delete) and I for each inserted
    turn. A null role or text is empty; rows without an id belong to no
    conversation and are left out.
    """
    ship_package(rows.sparkSession)
    key = f"conv_id {dict(rows.dtypes)['conv_id']}"
    narrow = find_faults(rows)
    order = [F.asc("conv_id"), *_order()]
    dealt = narrow.repartitionByRange(*order).sortWithinPartitions(*order)
    slim = dealt.select("conv_id", F.col("turn").cast("double").alias("turn"), F.substring("role", 1, 1).alias("initial"), "fault")
    parts = cut_lineage(slim.mapInPandas(_parts, f"{key}, {PART}"), "conversation-parts")
    columns = ["conv_id", *COUNTS, "audit"]
    report = f"{key}, {', '.join(c + ' long' for c in COUNTS)}, audit string"

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(p.conv_id, *_summary([p])) for p in batch.itertuples(index=False)], columns=columns)

    def split(group: pd.DataFrame) -> pd.DataFrame:
        found = list(group.sort_values(["part", "seq"]).itertuples(index=False))
        return pd.DataFrame([(found[0].conv_id, *_summary(found))], columns=columns)

    return (parts.where("whole").mapInPandas(whole, report)
            .unionByName(parts.where("not whole").groupBy("conv_id").applyInPandas(split, report)))


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations`` over the same rows. Every
    partition holds whole conversations, one after the other and in order; they
    are streamed, so a long one needs no more memory than a batch and its audit.
    """
    ship_package(rows.sparkSession)
    turns = _hashed(rows).withColumn("audit", F.lit(None).cast("string"))
    first = audits.select("conv_id", "audit")
    met = first.unionByName(turns, allowMissingColumns=True)
    order = [F.asc("conv_id"), F.asc_nulls_last("audit"), *_order()]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, audit, at, position, state = None, "", 0, 0, ""
        out: list[tuple] = []

        def leave(edit: str, role: str = "", text: str = "") -> None:
            nonlocal position, state
            state, role, text = apply_edit(edit, state, role, text)
            out.append((current, position, edit, role, text))
            position += 1

        for batch in batches:
            for conv_id, edits, role, text in zip(*(batch[c].tolist() for c in ("conv_id", "audit", "role", "text"))):
                if isinstance(edits, str):
                    current, audit, at, position, state = conv_id, edits, 0, 0, ""
                    continue
                while audit[at] == INSERT:
                    leave(INSERT)
                    at += 1
                if audit[at] != DELETE:
                    leave(audit[at], role, text)
                at += 1
                if at == len(audit) - 1 and audit[at] == INSERT:  # after the last turn
                    leave(INSERT)
                    at += 1
            yield pd.DataFrame(out, columns=["conv_id", "position", "edit", "role", "text"])
            out.clear()

    return (met.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")
            .mapInPandas(repair, f"conv_id {dict(rows.dtypes)['conv_id']}, position long, edit string, role string, text string"))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` turns, joined by line feeds.

    Takes the rows as ``repair_conversations`` returns them, in that order."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch[c].tolist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running is not None:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.mapInPandas(digest, f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")
