"""Repair of conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A repaired conversation is empty or alternates user and assistant turns, ending with the assistant, after
at most one system turn. Every turn is kept (K), given another role (R) or deleted (D), and empty turns are
inserted (I); the cheapest such edits are found by dynamic programming over four states, the role of the
last turn. What a turn does to the costs depends only on its role and fault, so it is a small
min-plus matrix. Equal consecutive turns are collapsed to a run, a run is passed by cached binary powers of its
matrix, and runs are unrolled again by halves to read off the edits.

Because matrices compose, a conversation need not fit in one task: turns are range-partitioned into slices,
and where a conversation crosses slices, only its matrices and end states pass between them.
"""

from __future__ import annotations

import hashlib
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
# States: nothing yet, and after a system, user or assistant turn. Any further turn but the first system turn
# is determined by the state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
INITIAL = " sua"
NAMES = {"u": "user", "a": "assistant"}
# What is left to pay after the last turn: inserts until the assistant has spoken.
CLOSING = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
WHITE = " \t\n\x0b\x0c\r"
LOST = "x"


def _kept(state: int, sign: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand here."""
    to = "sua".find(sign[0]) + 1
    return to if to and (to == NEXT[state] or (to, state) == (SYSTEM, START)) else None


def _product(a: tuple, b: tuple) -> tuple:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in range(4)) for j in range(4)) for i in range(4))


def _before(matrix: tuple, after: tuple) -> tuple:
    """Cheapest costs from each state on, given those after the matrix's turns."""
    return tuple(min(row[j] + after[j] for j in range(4)) for row in matrix)


class Powers(dict):
    """Matrices of 2**k equal turns, by (sign, k). A sign is a role's initial and '-' if cut off, or LOST."""

    def __missing__(self, key: tuple[str, int]) -> tuple:
        sign, k = key
        self[key] = value = _product(self[sign, k - 1], self[sign, k - 1]) if k else self._single(sign)
        return value

    @staticmethod
    def _single(sign: str) -> tuple:
        rows = []
        for start in range(4):
            row, state, paid = [NEVER] * 4, start, 0
            for _ in range(4):
                row[state] = min(row[state], paid + DELETE)
                if sign != LOST:
                    cut = TRUNCATED * sign.endswith("-")
                    row[NEXT[state]] = min(row[NEXT[state]], paid + REROLE + cut)
                    to = _kept(state, sign)
                    if to:
                        row[to] = min(row[to], paid + KEEP + cut)
                state, paid = NEXT[state], paid + INSERT
            rows.append(tuple(row))
        return tuple(rows)

    def run(self, sign: str, length: int, after: tuple) -> tuple:
        """Costs before ``length`` equal turns."""
        for k in range(length.bit_length()):
            if length >> k & 1:
                after = _before(self[sign, k], after)
        return after

    def matrix(self, runs: list[tuple[str, int]]) -> tuple:
        columns = [tuple(0 if i == j else NEVER for i in range(4)) for j in range(4)]
        for sign, length in reversed(runs):
            columns = [self.run(sign, length, c) for c in columns]
        return tuple(zip(*columns))

    def edits(self, runs: list[tuple[str, int]], state: int, after: tuple) -> tuple[list[tuple[str, str]], int]:
        """Per turn its edits and the roles they give, and the last state; of the cheapest edits, the first in ASCII order."""
        costs = [after]
        for sign, length in reversed(runs):
            costs.append(self.run(sign, length, costs[-1]))
        found: list[tuple[str, str]] = []
        for (sign, length), after in zip(runs, reversed(costs[:-1])):
            todo = [(length, after)]
            while todo:
                n, after = todo.pop()
                if n > 1:
                    k = (n - 1).bit_length() - 1
                    todo += [(1 << k, after), (n - (1 << k), _before(self[sign, k], after))]
                    continue
                letters, roles, state = self._turn(sign, state, after)
                found.append((letters, roles))
        return found, state

    def _turn(self, sign: str, state: int, after: tuple) -> tuple[str, str, int]:
        here, letters, roles = _before(self[sign, 0], after), "", ""
        cut = TRUNCATED * sign.endswith("-")
        while True:
            left, to = here[state], NEXT[state]
            if DELETE + after[state] == left:
                return letters + "D", roles, state
            if INSERT + here[to] == left:
                letters, roles, state = letters + "I", roles + INITIAL[to], to
                continue
            own = _kept(state, sign)
            if own and KEEP + cut + after[own] == left:
                return letters + "K", roles + INITIAL[own], own
            return letters + "R", roles + INITIAL[to], to


def closing(state: int) -> tuple[str, str]:
    """Edits after the last turn."""
    roles = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}[state]
    return "I" * len(roles), roles


def _parts(signs: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, list[tuple[str, int]]]]:
    """The conversations of one slice, with their turns in order and as runs of equal signs."""
    for conv, rows in signs.sort_values("seq").groupby("conv_id", sort=False):
        yield conv, rows, [(sign, len(list(equal))) for sign, equal in groupby(rows["sign"])]


def _placed(turns: DataFrame, slices: int) -> DataFrame:
    """The turns in order, written once: conv_id, turn, role, text, slice and seq, their place among all turns."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # A long beginning of the text is enough to spread turns of one number, and cheaper to sample.
    return materialize(rows.repartitionByRange(slices, "conv_id", "turn", "role", F.substring("text", 1, 64))
                       .sortWithinPartitions(*order).withColumn("slice", F.spark_partition_id())
                       .withColumn("seq", F.monotonically_increasing_id()), "turns")


def _faults(placed: DataFrame) -> DataFrame:
    """Fault and sign of every placed turn. Texts are only read: what is shuffled are digests."""
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    flaw = F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    initial = F.when(F.col("role").isin("system", "user", "assistant"), F.substring("role", 1, 1)).otherwise("?")
    facts = placed.select("conv_id", "slice", "seq", flaw.alias("flaw"), initial.alias("initial"),
                          F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("same"))
    again = facts.groupBy("conv_id", "same").agg(F.min("seq").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = facts.join(again, ["conv_id", "same"]).where("seq > first").select("seq", F.lit(True).alias("again"))
    fault = F.when(F.col("again") & ~F.col("flaw").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("flaw"))
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), LOST)
            .otherwise(F.concat("initial", F.when(F.col("fault") == "truncated", "-").otherwise(""))))
    marked = facts.join(later, "seq", "left").withColumn("fault", fault)
    return materialize(marked.select("conv_id", "slice", "seq", "fault", sign.alias("sign")), "turn-faults")


def audited_turns(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every turn with its fault and repair: conv_id, turn, role, text, seq, fault, edits and roles.

    Turns of a conversation are ordered by turn (NULL first), role and text, and ``seq`` gives that order. A fault is
    'blank', 'duplicate' (role and text occurred before), 'truncated' (the last sign ends no sentence) or NULL.
    ``edits`` are letters in order, where inserts stand before the turn that they precede, or after the last one, and
    ``roles`` the initials of the turns that come of them. ``partitions`` is the number of slices, by default the
    session's shuffle partitions.
    """
    n = partitions or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _placed(turns, n)
    faults = _faults(placed)
    # A stated number keeps Spark from merging slices, whose rows are small, into one task.
    signs = faults.select("slice", "conv_id", "seq", "sign").repartition(n, "slice")
    ends, states = _crossings(signs)

    def edited(rows: pd.DataFrame) -> pd.DataFrame:
        powers, at = Powers(), int(rows["slice"].iloc[0])
        out = []
        for conv, own, runs in _parts(rows):
            after, last = ends.get((at, conv), (CLOSING, True))
            found, state = powers.edits(runs, states.get((at, conv), START), after)
            if last:
                found[-1] = tuple(a + b for a, b in zip(found[-1], closing(state)))
            out += [(seq, *edit) for seq, edit in zip(own["seq"], found)]
        return pd.DataFrame(out, columns=["seq", "edits", "roles"])

    repairs = signs.groupBy("slice").applyInPandas(edited, "seq long, edits string, roles string")
    return placed.drop("slice").join(faults.select("seq", "fault").join(repairs, "seq"), "seq")


def _crossings(signs: DataFrame) -> tuple[dict, dict]:
    """For conversations in several slices: costs after each part and whether it is the last, and its first state.

    Only the first and last conversation of a slice can continue elsewhere, so what is gathered is bounded by
    the number of slices.
    """
    edges = signs.groupBy("slice").agg(F.min("conv_id").alias("low"), F.max("conv_id").alias("high")).collect()
    slices = defaultdict(set)
    for r in edges:
        slices[r["low"]].add(r["slice"])
        slices[r["high"]].add(r["slice"])
    crossing = {conv: sorted(at) for conv, at in slices.items() if len(at) > 1}
    if not crossing:
        return {}, {}
    here = signs.where(F.col("conv_id").isin(*crossing))

    def matrices(rows: pd.DataFrame) -> pd.DataFrame:
        powers = Powers()
        return pd.DataFrame([(int(rows["slice"].iloc[0]), conv, [x for row in powers.matrix(runs) for x in row])
                             for conv, _, runs in _parts(rows)], columns=["slice", "conv_id", "cells"])

    cells = {(r["slice"], r["conv_id"]): r["cells"] for r in here.groupBy("slice").applyInPandas(
        matrices, "slice int, conv_id long, cells array<long>").collect()}
    ends = {}
    for conv, at in crossing.items():
        after = CLOSING
        for i, place in enumerate(reversed(at)):
            ends[place, conv] = after, i == 0
            flat = cells[place, conv]
            after = _before(tuple(tuple(flat[4 * r : 4 * r + 4]) for r in range(4)), after)

    def exits(rows: pd.DataFrame) -> pd.DataFrame:
        powers, at = Powers(), int(rows["slice"].iloc[0])
        return pd.DataFrame([(at, conv, [powers.edits(runs, s, ends[at, conv][0])[1] for s in range(4)])
                             for conv, _, runs in _parts(rows)], columns=["slice", "conv_id", "exits"])

    leaves = {(r["slice"], r["conv_id"]): r["exits"] for r in here.groupBy("slice").applyInPandas(
        exits, "slice int, conv_id long, exits array<long>").collect()}
    states = {}
    for conv, at in crossing.items():
        state = START
        for place in at:
            states[place, conv] = state
            state = leaves[place, conv][state]
    return ends, states


def _messages(role: str, text: str, edits: str, roles: str) -> list[tuple[str, str]]:
    given = iter(roles)
    out = []
    for letter in edits:
        if letter != "D":
            name = NAMES.get(next(given), role)
            out.append((name, "" if letter == "I" else text))
    return out


def repaired(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """The repaired conversations: conv_id, seq and place (their order), role and text; inserted turns are empty."""
    def messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(c, s, i, *m) for c, s, *turn in zip(b["conv_id"], b["seq"], b["role"], b["text"], b["edits"], b["roles"])
                    for i, m in enumerate(_messages(*turn))]
            yield pd.DataFrame(rows, columns=["conv_id", "seq", "place", "role", "text"])

    return audited_turns(turns, partitions).select("conv_id", "seq", "role", "text", "edits", "roles").mapInPandas(
        messages, "conv_id long, seq long, place int, role string, text string")


class Report:
    """What one conversation's turns add up to, read in order; holds no text."""

    COLUMNS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def __init__(self, conv: int):
        self.conv, self.faults, self.illegal, self.cost = conv, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.first = self.turn = None
        self.numbers, self.audit, self.role, self.digest, self.begun = 0, [], None, hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str, roles: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.numbers = turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        self.cost += (INSERT * edits.count("I") + DELETE * edits.count("D") + REROLE * edits.count("R")
                      + TRUNCATED * (fault == "truncated" and "D" not in edits))
        self.audit.append(edits)
        for name, words in _messages(role, text, edits, roles):
            self.digest.update(f"{chr(10) * self.begun}{name}:{words}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def reports(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per conversation with what was wrong and how it was repaired.

    ``turns`` has conv_id, turn, role and text. Columns: conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    turns; illegal (neighbouring roles that may not follow each other); cost of the repair; audit, its edits in
    order; repaired_sha256 of the repaired ``role:text`` lines. Of equally cheap repairs, the first in ASCII order of its audit counts.
    NULL roles and texts count as one space, unknown roles have to be changed, and rows without conv_id are left out.
    A digest needs all turns in order, so each conversation is streamed through one task, which holds one batch of it.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report, done = None, []
        columns = [c.split()[0] for c in Report.COLUMNS.split(", ")]
        for b in batches:
            numbers = [None if pd.isna(t) else int(t) for t in b["turn"]]
            for conv, *turn in zip(b["conv_id"], numbers, b["role"], b["text"], b["fault"], b["edits"], b["roles"]):
                if report is None or report.conv != conv:
                    done += [report.row()] if report else []
                    report = Report(conv)
                report.add(*turn)
            yield pd.DataFrame(done, columns=columns)
            done = []
        yield pd.DataFrame([report.row()] if report else [], columns=columns)

    n = partitions or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = audited_turns(turns, partitions).select("conv_id", "seq", "turn", "role", "text", "fault", "edits", "roles")
    return rows.repartition(n, "conv_id").sortWithinPartitions("conv_id", "seq").mapInPandas(summed, Report.COLUMNS)
