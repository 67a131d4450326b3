"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cytocohort.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, slice string, seq int"


def brute(turns):
    """What ``reports`` returns for one conversation, by recursion over its turns."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def after(before, role):
        return role == "u" if before in ("", "s", "a") else role == "a"

    def best(i, before):
        options = [(0, "", ())] if i == len(turns) and before in ("", "a") else []
        inserted = "a" if before == "u" else "u"
        if (i, before) not in busy:
            busy.add((i, before))
            c, e, m = best(i, inserted)
            options.append((c + 2, "I" + e, ((inserted, None), *m)))
            busy.discard((i, before))
        if i < len(turns):
            c, e, m = best(i + 1, before)
            options.append((c + 3, "D" + e, m))
            cut = faults[i] == "truncated"
            if faults[i] not in ("blank", "duplicate"):
                own = turns[i][1][0]
                if after(before, own) or (own, before) == ("s", ""):
                    c, e, m = best(i + 1, own)
                    options.append((c + cut, "K" + e, ((own, i), *m)))
                c, e, m = best(i + 1, inserted)
                options.append((c + 2 + cut, "R" + e, ((inserted, i), *m)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    # States that are being worked out: inserting on and on never pays.
    busy = set()
    cost, audit, messages = best(0, "")
    names = {"s": "system", "u": "user", "a": "assistant"}
    lines = "\n".join(f"{names[r]}:{'' if i is None else turns[i][2]}" for r, i in messages)
    numbers = {t for t, _, _ in turns if t is not None}
    roles = [r[0] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def random_turns(rnd, n):
    texts = ["Yes.", "No!", "Why?", "Because", "", " \n", None, "Well. ", "é."]
    return [(rnd.choice([None, *range(9)]), rnd.choice(["user", "assistant", "system", "user", "assistant", None]),
             rnd.choice(texts) if rnd.random() < 0.5 else f"{rnd.random()}.") for _ in range(n)]


@pytest.mark.parametrize("slices", [1, 7])
def test_reports_equal_a_search_over_all_edits(spark, slices):
    rnd = random.Random(slices)
    talks = {i: random_turns(rnd, rnd.randint(1, 5)) for i in range(150)}
    rows = [(i, *t, "clash", 0) for i, talk in talks.items() for t in talk] + [(None, 1, "user", "Lost.", "", 0)]
    rnd.shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in dialogue.reports(spark.createDataFrame(rows, SCHEMA), slices).collect()}
    assert got == {i: brute(talk) for i, talk in talks.items()}


def test_runs_are_repaired_like_single_turns():
    rnd = random.Random(3)
    powers = dialogue.Powers()
    for _ in range(200):
        runs = [(rnd.choice(["s", "u", "a", "u-", "a-", "?", "x"]), rnd.randint(1, 20)) for _ in range(rnd.randint(1, 5))]
        single = [(sign, 1) for sign, n in runs for _ in range(n)]
        assert powers.matrix(runs) == powers.matrix(single)
        assert powers.edits(runs, 0, dialogue.CLOSING) == powers.edits(single, 0, dialogue.CLOSING)


def test_a_conversation_in_many_slices_is_repaired_as_a_whole(spark):
    rnd = random.Random(9)
    rows = [(5, i, rnd.choice(["user", "assistant"]), f"{i}{rnd.choice(['.', ''])}", "", 0) for i in range(3000)]
    rows += [(i, 0, "user", "Alone.", "", 0) for i in (1, 4, 6, 9)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole, cut = ({tuple(r) for r in dialogue.reports(table, n).collect()} for n in (1, 16))
    assert whole == cut and len(whole) == 5
    said = dialogue.repaired(table.where("conv_id = 5"), 16).orderBy("seq", "place").collect()
    assert [r.role for r in said] == ["user", "assistant"] * (len(said) // 2)
    digest = hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in said).encode()).hexdigest()
    assert digest in {r[-1] for r in whole}
    assert dialogue.reports(table.limit(0)).count() == dialogue.repaired(table.limit(0)).count() == 0
