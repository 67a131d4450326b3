"""Toxicity scores from a weighted lexicon, learned from labelled texts.

Texts are folded first: lower case, look-alike letters of other alphabets and digits
standing for letters become plain letters, and everything else a space, so that disguised
spellings match. Entries are word beginnings, weighted by how much likelier they are in toxic
texts. An Aho-Corasick automaton finds all entries of a text in one pass; exception phrases,
longer words or phrases that are harmless although they begin like an entry, cancel the
entries inside them. The summed weights, normalised by the text's length, give the score.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.folds import fold_of
from cytocohort.llm.logistic import Logistic
from cytocohort.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows from which the lexicon and the scale of the scores are learned, at most.
TRAINING_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_TEXTS = 3
MIN_LOG_ODDS = 2.0

# Letters of other alphabets that look like Latin ones, then digits used for letters.
LOOK_ALIKES = dict(zip("асеіјорѕухԁһӏαεικνορτυ", "aceijopsyxdhlaeiknoptu"))
SUBSTITUTES = dict(zip("01345789", "oieastbg"))


class _Folding(dict):
    """A translation table for single characters, filled as they occur."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if 0xFF01 <= code <= 0xFF5E:
            c = chr(code - 0xFEE0).lower()
        self[code] = out = LOOK_ALIKES.get(c) or SUBSTITUTES.get(c) or (c if c.isalpha() else " ")
        return out


FOLDING = _Folding()


def fold(text: str) -> str:
    """Lower-case letters and spaces only, with a space at either end."""
    return f" {text.lower().translate(FOLDING)} "


def _beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each word and word beginning, by label."""
    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            seen[int(toxic)].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}
                                    | {w + " " for w in words})
    entries = [*(seen[0] | seen[1])]
    if entries:
        yield pd.DataFrame({"entry": entries, "clean": [seen[0][e] for e in entries],
                            "toxic": [seen[1][e] for e in entries]})


class Lexicon:
    """Weighted entries and exceptions, each starting with the space before a word."""

    def __init__(self, weights: dict[str, float], exceptions: frozenset[str] = frozenset()):
        self.weights, self.exceptions = weights, exceptions
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def features(self, text: str) -> tuple[float, float, float]:
        """Strongest entry, weight per word and total weight of what matches outside exceptions."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self.automaton.add_word(phrase, (len(phrase), None))
            self.automaton.make_automaton()
        if not len(self.automaton):
            return 0.0, 0.0, 0.0
        folded = fold(text)
        best: dict[int, float] = {}
        harmless = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            else:
                best[start] = max(weight, best.get(start, 0.0))
        for a, b in harmless:
            for start in [s for s in best if a <= s < b] if len(best) < 64 else range(a, b):
                best.pop(start, None)
        if not best:
            return 0.0, 0.0, 0.0
        total = sum(best.values())
        return max(best.values()), total / (1 + len(folded) / 6), float(np.log1p(total))


def learn_lexicon(rows: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """The lexicon of labelled texts (text, toxic); ``exceptions`` are further harmless phrases."""
    size = rows.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_rows, clean_rows = (size[0] or 0), (size[1] or 0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic_rows + 1.0)) - F.log((F.col("clean") + 0.5) / (clean_rows + 1.0))
    counts = materialize(rows.mapInPandas(_beginnings, "entry string, clean long, toxic long")
                         .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                         .withColumn("odds", odds), "lexicon-counts")
    # Every entry that passes counts; the labelled texts, bounded in number, bound the lexicon.
    strong = counts.where((F.col("odds") >= MIN_LOG_ODDS) & (F.col("toxic") >= MIN_TEXTS)).collect()
    weights = {" " + r["entry"]: r["odds"] for r in strong}
    stems = F.broadcast(rows.sparkSession.createDataFrame([(w[1:],) for w in weights if w[-1] != " "], "stem string"))
    # Words are joined by each of their beginnings, so that no word is compared with every stem.
    beginnings = F.transform(F.sequence(F.lit(1), F.length("entry")), lambda i: F.substring("entry", F.lit(1), i))
    harmless = (counts.where((F.col("odds") < 0) & (F.col("clean") >= MIN_TEXTS) & F.col("entry").endswith(" "))
                .select("entry", F.explode(beginnings).alias("stem")).join(stems, "stem").select("entry").distinct().collect())
    return Lexicon(weights, frozenset(" " + r["entry"] for r in harmless) | frozenset(map(fold, exceptions)))


def toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, exceptions: tuple[str, ...] = (),
             training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score (0 to 1), predicted.

    ``labels`` has doc_id and toxic (0 or 1). Rows of fold 0 are held out; from the others, the
    ``training_rows`` with the smallest hashes of their id teach the lexicon and the scale of the
    scores. One row per input row; NULL and empty texts match nothing and get the score of such
    texts. Without labels of both kinds every score is the share of toxic labels, or 0.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = (known.where(fold_of(F.col("doc_id"), folds) != 0).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(training_rows))
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample has at most ``training_rows`` short rows, so it can be sent to every task.
    sample = materialize(text.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    lexicon = learn_lexicon(sample, exceptions)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [lexicon.features(t) for t in batch["text"]]
            yield pd.DataFrame(x, columns=["top", "density", "total"]).assign(toxic=batch["toxic"].to_numpy())

    train = sample.mapInPandas(measured, "top double, density double, total double, toxic int").toPandas()
    model = Logistic(train[["top", "density", "total"]].to_numpy(float), train["toxic"].to_numpy(float))
    constant = None if train["toxic"].nunique() == 2 else float(train["toxic"].mean()) if len(train) else 0.0

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array([lexicon.features(t) for t in batch["text"]], float).reshape(-1, 3)
            score = model.probability(x) if constant is None else np.full(len(x), constant)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    return text.mapInPandas(scored, "doc_id long, score double").select(
        "doc_id", F.coalesce(fold_of(F.col("doc_id"), folds) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
