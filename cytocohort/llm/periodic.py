"""Runs of words that repeat with a period, such as looped or pasted passages.

Comparing every word with the one ``lag`` words earlier gives a diagonal; a stretch of matches on it that
is at least as long as the lag is a run. Going through the text, each word's earlier occurrences extend
the diagonals they lie on, and a diagonal that stops matching after enough words gives a run. Two things
keep the work near the length of the text, however repetitive it is:

- Lags of 8 words and more are followed for groups of 8, 16, 32, ... words: a run with a lag of 16 to 31
  words contains a group of 16 that occurred that many words earlier, and equal groups are rare.
- Groups inside an already periodic stretch occur at many lags, but a longer period can only align the
  first such group with the first of an earlier stretch, the last with the last, or follow directly on
  the last one, so only these open a diagonal.

Texts are joined into long arrays of word numbers, which NumPy scans at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.hashing import mix64, slabs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 12
GROUP = 8
SLAB_BYTES = 1_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).view(np.int8)))
    start, length = edges[::2], edges[1::2] - edges[::2]
    keep = length >= least
    return start[keep], length[keep]


def _matching(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal, forwards (step 1) or backwards (-1, from the words before)."""
    done, size = 0, 32
    while True:
        if step > 0:
            x, y = words[a + done : a + done + size], words[b + done : b + done + size]
        else:
            x, y = words[max(0, a - done - size) : a - done][::-1], words[max(0, b - done - size) : b - done][::-1]
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        if len(differ):
            return done + int(differ[0])
        done += n
        if n < size:
            return done
        size *= 2


def _primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no divisor of ``period`` is a period too."""
    root, left, prime = words[start : start + period], period, 2
    while left > 1:
        if prime * prime > left:
            prime = left
        if left % prime == 0:
            shorter = period // prime
            if np.array_equal(root[shorter:], root[:-shorter]):
                return False
            while left % prime == 0:
                left //= prime
        prime += 1
    return True


def _open_diagonals(places: np.ndarray, first: np.ndarray, group: int) -> np.ndarray:
    """Pairs (lag, place) of groups with an earlier occurrence worth following.

    ``places`` lists the groups of ``group`` words, equal ones together in text order, and ``first`` marks where
    another group begins.
    """
    n = len(places)
    gap = np.diff(places, prepend=places[:1])
    # Occurrences at most half a group apart lie in one periodic stretch.
    head = first | (gap > group // 2)
    heads = np.flatnonzero(head)
    tails = np.append(heads[1:], n) - 1
    stretch = np.cumsum(head) - 1
    kind = np.cumsum(first) - 1
    found = []
    for ends in (heads, tails):
        for back in (1, 2, 3):
            now, then = ends[back:], ends[:-back]
            found.append((now[kind[now] == kind[then]], then[kind[now] == kind[then]]))
    # A period that starts where the earlier stretch ends is at least as long as what lies between them.
    begin, period = places[heads], gap[np.minimum(heads + 1, n - 1)]
    touches = np.append(False, (kind[heads][1:] == kind[heads][:-1]) & (heads < tails)[1:]
                        & (begin[1:] < places[tails][:-1] + group + period[1:]))
    after = np.flatnonzero(touches[stretch])
    found.append((after, tails[stretch[after] - 1]))
    now, then = (np.concatenate(side) for side in zip(*found))
    lag = places[now] - places[then]
    keep = (lag >= group) & (lag < 2 * group)
    return np.unique(np.stack([lag[keep], places[now][keep]], 1), axis=0)


def find_runs(words: np.ndarray, texts: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in an array of word numbers, as rows (start, length, period) in that order.

    ``texts`` numbers the text of each word. No run crosses texts, because a word that occurs nowhere
    else stands between them.
    """
    runs = []
    for lag in range(1, min(GROUP, len(words))):
        start, length = _stretches(words[lag:] == words[:-lag], max(shortest - lag, lag))
        runs += [(s, n + lag, lag) for s, n in zip(start.tolist(), length.tolist()) if _primitive(words, s, lag)]
    group = 1
    code = mix64(words.astype(np.uint64)) ^ mix64(texts.astype(np.uint64) + np.uint64(1 << 40))
    alive = np.arange(len(words))
    while len(alive):
        # A group twice as long can only repeat where both of its halves do.
        spot = np.full(len(words) + 2 * group, -1)
        spot[alive] = np.arange(len(alive))
        other = spot[alive + group]
        pair = other >= 0
        alive, code = alive[pair], mix64(code[pair]) ^ code[other[pair]]
        group *= 2
        order = np.argsort(code, kind="stable")
        sorted_ = code[order]
        first = np.append(True, sorted_[1:] != sorted_[:-1])[: len(order)]
        single = first & np.append(first[1:], True)[: len(order)]
        order, first = order[~single], first[~single]
        if group >= GROUP and len(order):
            runs += _follow(words, _open_diagonals(alive[order], first, group), shortest)
        keep = np.sort(order)
        alive, code = alive[keep], code[keep]
    table = np.array(sorted(set(runs)), np.int64).reshape(-1, 3)
    return table[np.lexsort((table[:, 2], table[:, 0]))]


def _follow(words: np.ndarray, diagonals: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """The runs on the opened diagonals; each stretch of matches is followed once."""
    runs, at, until = [], 0, 0
    for lag, place in diagonals.tolist():
        if lag == at and place < until:
            continue
        ahead, behind = _matching(words, place, place - lag, 1), _matching(words, place, place - lag, -1)
        at, until = lag, place + ahead
        start, length = place - behind - lag, behind + ahead + lag
        if length >= max(shortest, 2 * lag) and _primitive(words, start, lag):
            runs.append((start, length, lag))
    return runs


class Numbers(dict):
    """Numbers of words in order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value


def repeats(texts: list[bytes], shortest: int = SHORTEST) -> Iterator[tuple[list[tuple[int, int, int]], int, str]]:
    """For each text: its runs, its number of words, and the text with every run cut to its first period.

    Words are runs of anything but ASCII white space, and joined by single spaces in the shortened text.
    """
    for part in slabs(texts, SLAB_BYTES):
        split = [t.split() for t in texts[part]]
        sizes = np.array([len(w) + 1 for w in split])
        starts = np.cumsum(sizes) - sizes
        numbers, words = Numbers(), np.empty(int(sizes.sum()), np.int64)
        for i, (at, own) in enumerate(zip(starts.tolist(), split)):
            words[at : at + len(own)] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
            words[at + len(own)] = -1 - i
        runs = find_runs(words, np.repeat(np.arange(len(split)), sizes), shortest)
        # +1 where a run's repeats begin and -1 where they end: words under a positive sum are repeats.
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(marks) == 0
        cuts = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
        for i, (at, own) in enumerate(zip(starts.tolist(), split)):
            mine = runs[cuts[i] : cuts[i + 1]]
            left = own if not len(mine) else [w for w, k in zip(own, kept[at : at + len(own)].tolist()) if k]
            yield [(s - at, n, p) for s, n, p in mine.tolist()], len(own), b" ".join(left).decode()


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document's runs and its text without their repeats: doc_id, n_words, runs, collapsed.

    A run is a longest stretch of words that repeats with its smallest ``period`` at least twice and has
    at least ``shortest`` words; it is given with its first word's number (from 0) and its length. Runs are in
    order of start, then period. One row per input row, whatever its doc_id; NULL texts count as empty, and other columns are ignored.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(repeats(batch["text"].tolist(), shortest))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_words": [n for _, n, _ in rows],
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _, _ in rows],
                "collapsed": [text for _, _, text in rows]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(found, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")
