"""Document quality by co-training two classifiers on separate views of a page.

The text view describes what is written: how varied and how repetitive the words are, how long, how
many signs and capitals there are. The metadata view knows the page only from outside: its declared
language, its source and its length. Both start from the same labels. In each round, either classifier
labels the unlabelled documents it is most sure of, and the other one learns from them. At the end each view is
calibrated on labels that neither has learned from, and a document's quality is the mean of both in log odds.

Every document takes part. Its features are computed once and written; after that a step of either
classifier is one pass that adds up gradients and curvatures, and only those sums reach the driver. Which
documents a classifier has labelled follows from its coefficients and thresholds, so nothing is kept per document.
"""

from __future__ import annotations

import operator
import string
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.logistic import Logistic
from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents that set the scale of the scores; all others are learned from.
CALIBRATION_ROWS = 20_000
ASIDE = 0
ROUNDS = 3
STEPS = 7
SHARE_PER_ROUND = 0.05
# Log odds of a probability of 0.95, and steps of the search for thresholds above it.
SURE, FINEST, BINS = 2.944, 0.05, 600
RIGHT, LEAST_SEEN = 0.95, 10
# Labels given by the other view weigh at most this much of the true ones.
TAUGHT_WEIGHT = 0.5
PENALTY = 1.0
LANGUAGE_BUCKETS, SOURCE_BUCKETS = 16, 32

LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
CAPITALS = string.ascii_uppercase.encode()
SPACES = b" \t\r\n\x0b\x0c"


def text_view(text: bytes) -> list[float]:
    words = text.split()
    n, size = max(1, len(words)), max(1, len(text))
    distinct = len(set(words))
    repeats = sum(map(operator.eq, words, words[1:]))
    letters_last = sum(w[-1] in LETTERS for w in words)
    signs = len(text.translate(None, LETTERS + SPACES)) / size
    capitals = (len(text) - len(text.translate(None, CAPITALS))) / size
    return [distinct / n, distinct / n**0.75, repeats / n, sum(map(bytes.isupper, words)) / n, letters_last / n,
            sum(map(len, words)) / n, sum(len(w) == 1 for w in words) / n, signs, signs**0.5, capitals]


def metadata_view(lang: str | None, source: str | None, n_chars: int, n_bytes: int) -> list[float]:
    spots = [0.0] * (LANGUAGE_BUCKETS + SOURCE_BUCKETS)
    spots[zlib.crc32((lang or "").encode()) % LANGUAGE_BUCKETS] = 1.0
    spots[LANGUAGE_BUCKETS + zlib.crc32((source or "").encode()) % SOURCE_BUCKETS] = 1.0
    return [np.log1p(n_chars), np.log1p(n_chars) ** 2, n_bytes / max(1, n_chars), *spots]


VIEWS = (slice(0, len(text_view(b""))), slice(len(text_view(b"")), len(text_view(b"")) + len(metadata_view(None, None, 0, 0))))
FEATURES = VIEWS[1].stop


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), FEATURES).astype(float)


def _sums(table: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all documents of what ``measure`` returns for (features, labels, parts) of a batch."""
    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for b in batches:
            total = total + measure(_matrix(b["x"]), b["label"].to_numpy(float), b["part"].to_numpy())
        if np.ndim(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "value": total})

    rows = table.select("x", "label", "part").mapInPandas(added, "i int, value double").groupBy("i").agg(F.sum("value")).collect()
    return np.array([v for _, v in sorted(map(tuple, rows))])


class CoTrained:
    """Two classifiers over all documents of a feature table that teach each other."""

    def __init__(self, table: DataFrame):
        moments = _sums(table, lambda x, y, part: np.concatenate([[np.sum(y >= 0)], x[y >= 0].sum(0), (x[y >= 0] ** 2).sum(0),
                                                                   [np.sum(y == 1), len(y)]]))
        n, self.good, self.size = max(1.0, moments[0]), moments[-2] / max(1.0, moments[0]), moments[-1]
        self.mean = moments[1 : FEATURES + 1] / n
        self.scale = np.sqrt(np.maximum(moments[FEATURES + 1 : -2] / n - self.mean**2, 0)) + 1e-6
        self.betas = [np.zeros(v.stop - v.start + 1) for v in VIEWS]
        # Per finished round and view: coefficients, and the log odds from which it labels documents good or bad.
        self.lessons: list[list[tuple[np.ndarray, float, float]]] = []

    def inputs(self, x: np.ndarray) -> list[np.ndarray]:
        # Far outliers would dominate a linear score.
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return [np.column_stack([np.ones(len(z)), z[:, v]]) for v in VIEWS]

    def taught(self, z: list[np.ndarray], y: np.ndarray, part: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Labels that each view got from the other one (-1: none), and the documents that are still free.

        Odd and even parts are open to one view in one round and to the other in the next, so that a view that is
        sure of many documents at once leaves some to the other.
        """
        given, free = [np.full(len(y), -1.0) for _ in VIEWS], y < 0
        for i, lesson in enumerate(self.lessons):
            for mine, (beta, good, bad) in enumerate(lesson):
                odds = z[mine] @ beta
                open_ = (part + i) % 2 == mine
                for label, sure in ((1.0, open_ & (odds >= good)), (0.0, open_ & (odds <= bad))):
                    given[1 - mine][free & sure] = label
                    free = free & ~sure
        return given, free

    def step(self, table: DataFrame) -> None:
        """One Newton step of both classifiers."""
        def slopes(x: np.ndarray, y: np.ndarray, part: np.ndarray) -> np.ndarray:
            z = self.inputs(x)
            given, _ = self.taught(z, y, part)
            parts = []
            for mine, beta in enumerate(self.betas):
                for labels, rows in ((y, (y >= 0) & (part != ASIDE)), (given[mine], given[mine] >= 0)):
                    own = z[mine][rows]
                    p = Logistic._sigmoid(own @ beta)
                    parts += [[rows.sum()], own.T @ (p - labels[rows]), ((own * (p * (1 - p))[:, None]).T @ own).ravel()]
            return np.concatenate(parts)

        sums, at = _sums(table, slopes), 0
        for mine, beta in enumerate(self.betas):
            k, known, slope, curve = len(beta), 0.0, PENALTY * beta, PENALTY * np.eye(len(beta))
            for given in (False, True):
                n = sums[at]
                known = n if not given else known
                weight = min(1.0, TAUGHT_WEIGHT * known / n) if given and n else 1.0
                slope = slope + weight * sums[at + 1 : at + 1 + k]
                curve = curve + weight * sums[at + 1 + k : at + 1 + k + k * k].reshape(k, k)
                at += 1 + k + k * k
            move = np.linalg.solve(curve, slope)
            self.betas[mine] = beta - move / max(1.0, np.abs(move).max() / 4)

    def teach(self, table: DataFrame) -> None:
        """Let each view label the free documents it is most sure of, good and bad in their share among the labels.

        How sure it may be is checked against the labels it learned from: where fewer than ``RIGHT`` of those agree, or too
        few exist, it labels nothing.
        """
        def surest(x: np.ndarray, y: np.ndarray, part: np.ndarray) -> np.ndarray:
            z = self.inputs(x)
            _, free = self.taught(z, y, part)
            learned, found = (y >= 0) & (part != ASIDE), []
            for mine, beta in enumerate(self.betas):
                odds, open_ = z[mine] @ beta, free & ((part + len(self.lessons)) % 2 == mine)
                for label, side in ((1, odds), (0, -odds)):
                    bins = np.minimum((side - SURE) / FINEST, BINS - 1).astype(int)
                    for rows in (open_, learned & (y == label), learned & (y != label)):
                        found.append(np.bincount(bins[rows & (side >= SURE)], minlength=BINS))
            return np.concatenate(found).astype(float)

        # From each threshold on: free documents, and labelled ones that agree or not.
        counts = np.cumsum(_sums(table, surest).reshape(len(VIEWS), 2, 3, BINS)[..., ::-1], axis=-1)[..., ::-1]
        lesson = []
        for beta, sides in zip(self.betas, counts):
            ends = []
            for (free, right, wrong), share in zip(sides, (self.good, 1 - self.good)):
                enough = np.flatnonzero(free >= SHARE_PER_ROUND * share * self.size)
                trusted = (right >= RIGHT * (right + wrong)) & (right >= LEAST_SEEN)
                trusted[: enough[-1] if len(enough) else 0] = False
                ends.append(SURE + FINEST * int(trusted.argmax()) if trusted.any() else np.inf)
            lesson.append((beta.copy(), ends[0], -ends[1]))
        self.lessons.append(lesson)

    def odds(self, x: np.ndarray) -> list[np.ndarray]:
        return [z @ beta for z, beta in zip(self.inputs(x), self.betas)]


class Calibrated:
    """Scores of two trained views, scaled by labels that they have not seen."""

    def __init__(self, views: CoTrained, x: np.ndarray, y: np.ndarray):
        self.views = views
        self.scales = [Logistic(o[:, None], y) for o in views.odds(x)]
        self.joint = Logistic(np.column_stack(self._scaled(x)), y)

    def _scaled(self, x: np.ndarray) -> list[np.ndarray]:
        return [s.logit(o[:, None]) for s, o in zip(self.scales, self.views.odds(x))]

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Quality, and the calibrated probability of either view."""
        text, metadata = self._scaled(x)
        return self.joint.probability(np.column_stack([text, metadata])), Logistic._sigmoid(text), Logistic._sigmoid(metadata)


def feature_table(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Features of every document, written once: row (its ``key``), doc_id, x, label (-1: none) and part.

    Labelled documents of part ``ASIDE``, a quarter of them, are kept for the scale of the scores.
    """
    rows = docs.select(*dict.fromkeys(["doc_id", key]), F.coalesce("text", F.lit("")).cast("binary").alias("text"), "lang", "source",
                       F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = [np.array(text_view(t) + metadata_view(lang, source, n, len(t)), np.float32).tobytes()
                 for t, lang, source, n in zip(b["text"], b["lang"], b["source"], b["n_chars"])]
            yield pd.DataFrame({"row": b[key], "doc_id": b["doc_id"], "x": x})

    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").cast("double").alias("label")))
    part = F.pmod(F.xxhash64("doc_id", "row"), F.lit(4)).cast("int")
    return materialize(rows.mapInPandas(measured, "row long, doc_id long, x binary").join(known, "doc_id", "left")
                       .select("row", "doc_id", "x", F.coalesce("label", F.lit(-1.0)).alias("label"), part.alias("part")), "quality-features")


def quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, reject_below: float = 0.5, key: str = "doc_id",
            calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """Quality of every document: doc_id, quality, text_score, metadata_score, keep.

    ``docs`` has doc_id, text, lang, source; ``labels`` doc_id and quality (1 good, 0 bad). The classifiers
    learn from all labelled and unlabelled documents, but for every fourth labelled one: of those, up to ``calibration_rows``
    with the smallest hashes of their ids set the scale of the scores. One row per input row. NULL texts count as
    empty, NULL languages and sources as values of their own. Without labels of both kinds nothing can be learned: all scores
    are 1 and everything is kept. ``key`` is the column of whole numbers that names the rows of the result in place of doc_id.
    """
    table = feature_table(docs, labels, key)
    model = _trained(table, rounds, calibration_rows)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            q, t, m = model.scores(_matrix(b["x"])) if model else np.ones((3, len(b)))
            yield pd.DataFrame({key: b["row"], "quality": q, "text_score": t, "metadata_score": m})

    return (table.select("row", "x").mapInPandas(scored, f"{key} long, quality double, text_score double, metadata_score double")
            .withColumn("keep", F.col("quality") >= reject_below))


def _trained(table: DataFrame, rounds: int, calibration_rows: int) -> Calibrated | None:
    held = (table.where(f"label >= 0 AND part = {ASIDE}").orderBy(F.xxhash64("doc_id", F.lit("scale")), "doc_id").limit(calibration_rows)
            .select("doc_id", "x", "label").toPandas().sort_values("doc_id"))
    kinds = {r["label"] for r in table.where(f"label >= 0 AND part <> {ASIDE}").select("label").distinct().collect()}
    if len(kinds) < 2 or held["label"].nunique() < 2:
        return None
    views = CoTrained(table)
    for i in range(rounds + 1):
        # From zero, as steps from an earlier fit of other labels may overshoot.
        views.betas = [np.zeros_like(beta) for beta in views.betas]
        for _ in range(STEPS):
            views.step(table)
        if i < rounds:
            views.teach(table)
    return Calibrated(views, _matrix(held["x"]), held["label"].to_numpy(float))
