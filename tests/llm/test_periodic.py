"""Periodic runs against a direct search for every period, on invented words."""

from __future__ import annotations

import random
import time

import pytest

from cytocohort.llm import periodic


def brute(w, shortest=12):
    found = []
    for q in range(1, len(w) // 2 + 1):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            s = i - q
            smaller = any(all(w[x] == w[x - d] for x in range(s + d, j)) for d in range(1, q))
            if j - s >= max(shortest, 2 * q) and j > i and not smaller:
                found.append((s, j - s, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def shortened(w, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def looping(rnd, letters, depth=0):
    if depth > 3 or rnd.random() < 0.3:
        return [rnd.choice(letters) for _ in range(rnd.randint(1, 6))]
    if rnd.random() < 0.6:
        return looping(rnd, letters, depth + 1) * rnd.randint(1, 5)
    return looping(rnd, letters, depth + 1) + looping(rnd, letters, depth + 1)


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_of_all_periods(seed):
    rnd = random.Random(seed)
    texts = [sum((looping(rnd, "abcde"[: rnd.randint(1, 5)]) for _ in range(rnd.randint(0, 9))), [])[:170] for _ in range(120)]
    got = list(periodic.repeats([" ".join(t).encode() for t in texts]))
    for words, (runs, n, text) in zip(texts, got, strict=True):
        want = brute(words)
        assert (runs, n, text) == (want, len(words), shortened(words, want))


def test_very_long_texts_take_seconds():
    for text, runs in ((b"same " * 1_000_000, 1), (b"x y " * 300_000, 1), (b" ".join(b"%d" % i for i in range(500_000)), 0),
                       ((b"a " * 300 + b"b ") * 700, 701)):
        start = time.perf_counter()
        assert len(next(periodic.repeats([text]))[0]) == runs
        assert time.perf_counter() - start < 60


def test_runs_of_odd_rows(spark):
    passage = "one two three four five six seven eight"
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, f"{passage}\n{passage}\x0b end"), (4, f"{passage} {passage} end"),
            (None, "é " * 12), (5, "a\u00a0b " * 11), (6, "no repeats here")]
    table = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.periodic_runs(table).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 17, [(0, 16, 8)], f"{passage} end"), (4, 17, [(0, 16, 8)], f"{passage} end"),
        (None, 12, [(0, 12, 1)], "é"), (5, 11, [], " ".join(["a\u00a0b"] * 11)), (6, 3, [], "no repeats here")], key=str)
    assert periodic.periodic_runs(table.limit(0)).count() == 0
