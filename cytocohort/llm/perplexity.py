"""Score texts with an interpolated modified Kneser-Ney bigram model of the corpus.

Counting takes two passes over the training texts. The first counts words; merged by ranges of
their 64-bit hash they become sorted arrays, and a word's position in them is its number. The second
counts pairs of numbers, merged by ranges of a scrambled pair, so that frequent words do not
gather in one task. Each pass reduces whole blocks of text to sorted unique arrays before the
shuffle. The model is a set of files of sorted arrays in the shared folder; workers map them into
memory and look up many pairs at once, so its size is bounded by disk, not by memory, and nothing
of it passes through the driver except one manifest row per file.

Every pair is stored, as most pairs of a corpus are seen only once and many new texts rest on them.
A caller can ask for pairs from a higher count on; the share of the others goes to the lower order,
so probabilities still add up to one.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytocohort.llm.files import shared
from cytocohort.llm.hashing import WordHashes, slabs
from cytocohort.session import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_BYTES = 32_000_000
SLAB = 8_000_000
MIN_PAIR = 1
# The end of a text is a word of its own, and the context of the first word; no word is a space.
END = b" "
SCRAMBLE = 0x9E3779B97F4A7C15
RESTORE = pow(SCRAMBLE, -1, 2**64)

WORD_COLUMNS = (("hash", np.uint64), ("count", np.uint64), ("before", np.uint32), ("backoff", np.float32))
# As wide as 32-bit whole numbers, but without their limit; exact up to 2**24 and to seven digits beyond.
PAIR_COLUMNS = (("pair", np.uint64), ("count", np.float32))


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def word_hashes(texts: list[bytes], words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by its end, and the texts' lengths."""
    tokens, lengths = [], []
    for text in texts:
        own = text.lower().split()
        tokens += own
        tokens.append(END)
        lengths.append(len(own) + 1)
    return words.of(tokens), np.array(lengths)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _by_shard(keys: np.ndarray, counts: np.ndarray, shards: int) -> pd.DataFrame:
    """One row of binary arrays per shard, from sorted keys."""
    ends = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    spans = [(s, a, b) for s, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    return pd.DataFrame({"shard": [s for s, _, _ in spans], "keys": [keys[a:b].tobytes() for _, a, b in spans],
                         "counts": [counts[a:b].astype(np.uint32).tobytes() for _, a, b in spans]})


def _merged(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(np.frombuffer(b"".join(group["keys"]), np.uint64),
                      np.frombuffer(b"".join(group["counts"]), np.uint32).astype(np.uint64))


def _dealt(parts: DataFrame, key: str, shards: int) -> DataFrame:
    """``parts`` dealt to tasks by shard; their number grows with the shards, so that no task gets ever more of them."""
    return parts.repartition(2 * shards, key)


def _save(folder: str, arrays: list[np.ndarray]) -> str:
    """Write arrays one after another to a new file; only names in a manifest are ever read."""
    files, root = shared(folder)
    files.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with files.open_output_stream(f"{root}/{name}", compression=None) as out:
        for a in arrays:
            out.write(np.ascontiguousarray(a).data)
    return name


class SortedShards:
    """Files of sorted arrays, mapped into memory when first used."""

    def __init__(self, folder: str, columns: tuple, manifest: list[tuple[int, str, int]], shards: int):
        self.folder, self.columns, self.shards = folder, columns, shards
        self.files = {shard: (name, size) for shard, name, size in manifest if size}
        self.starts = np.zeros(shards + 1, np.int64)
        for shard, _, size in manifest:
            self.starts[shard + 1] = size
        self.starts = self.starts.cumsum()
        self.open: dict[int, dict[str, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    def arrays(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self.open:
            name, size = self.files[shard]
            files, root = shared(self.folder)
            if isinstance(files, fs.LocalFileSystem):
                raw = np.memmap(f"{root}/{name}", np.uint8, "r")
            else:
                # The copy has no name any more once opened, and goes with the worker.
                with tempfile.TemporaryFile() as copy, files.open_input_stream(f"{root}/{name}", compression=None) as source:
                    while block := source.read(1 << 24):
                        copy.write(block)
                    copy.flush()
                    raw = np.memmap(copy, np.uint8, "r")
            out, at = {}, 0
            for column, kind in self.columns:
                width = np.dtype(kind).itemsize * size
                out[column] = raw[at : at + width].view(kind)
                at += width
            self.open[shard] = out
        return self.open[shard]

    def find(self, keys: np.ndarray, wanted: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Positions of sorted keys (-1 where absent) and their values in the wanted columns (else 0)."""
        position = np.full(len(keys), -1, np.int64)
        values = [np.zeros(len(keys), dict(self.columns)[w]) for w in wanted]
        ends = np.searchsorted(shard_of(keys, self.shards), np.arange(self.shards + 1))
        for shard, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a and shard in self.files:
                arrays = self.arrays(shard)
                own = arrays[self.columns[0][0]]
                at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
                hit = own[at] == keys[a:b]
                position[a:b] = np.where(hit, self.starts[shard] + at, -1)
                for value, column in zip(values, wanted):
                    value[a:b] = np.where(hit, arrays[column][at], 0)
        return position, values


def discounts(n: list[float]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from the numbers of counts 1 to 4."""
    n1, n2, n3, n4 = n
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.95, 1.9, 2.9])])


@dataclass
class Model:
    """The files and totals of a trained model."""

    words: SortedShards
    pairs: SortedShards
    tokens: int
    distinct: int
    pair_discount: np.ndarray
    word_discount: np.ndarray
    pair_kinds: int
    spare: float

    def score(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: known words, base score and model score, both in log10."""
        unique, where = np.unique(hashes, return_inverse=True)
        number, (count, before, backoff) = self.words.find(unique, ("count", "before", "backoff"))
        ends = np.cumsum(lengths)
        c = count[where].astype(float)
        base = np.log10((c + 1) / (self.tokens + self.distinct + 1))
        b = before.astype(float)
        lower = (np.maximum(b - self.word_discount[np.minimum(before, 3)], 0) / max(1, self.pair_kinds)
                 + self.spare / (self.distinct + 1))
        # Every text begins after an end.
        end = np.flatnonzero(unique == hashes[-1])[0]
        earlier = np.concatenate([[end], where[:-1]])
        own, context = number[where], number[earlier]
        known = (own >= 0) & (context >= 0)
        pair = ((context.astype(np.uint64) << np.uint64(32)) | own.astype(np.uint64)) * np.uint64(SCRAMBLE)
        rows = np.flatnonzero(known)
        rows = rows[np.argsort(pair[rows])]
        seen = np.zeros(len(hashes), np.int64)
        seen[rows] = self.pairs.find(pair[rows], ("count",))[1][0]
        total = np.maximum(count[earlier].astype(float), 1)
        direct = np.maximum(seen - self.pair_discount[np.minimum(seen, 3)], 0) / total
        share = np.where(context >= 0, backoff[earlier], 1.0)
        model = np.log10(direct + share * lower[where])
        starts = ends - lengths
        return (np.add.reduceat((c > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(model, starts))


def train(texts: DataFrame, min_pair: int = MIN_PAIR) -> Model:
    """Train on all rows of ``texts``, whose only used column, text, holds UTF-8 bytes."""
    spark = texts.sparkSession
    folder = workspace(spark, "ngrams")
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in batches:
            rows = batch["text"].tolist()
            for part in slabs(rows, SLAB):
                yield _by_shard(*np.unique(word_hashes(rows[part], memo)[0], return_counts=True), shards)

    def save_words(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(group)
        return pd.DataFrame({"shard": [key[0]], "file": [_save(folder, [keys, counts])], "size": [len(keys)],
                             "total": [int(counts.sum())]})

    packed = "shard long, keys binary, counts binary"
    listed = materialize(_dealt(texts.select("text").mapInPandas(words, packed), "shard", shards).groupBy("shard").applyInPandas(
        save_words, "shard long, file string, size long, total long"), "word-files").orderBy("shard").collect()
    vocabulary = SortedShards(folder, WORD_COLUMNS[:2], [(r["shard"], r["file"], r["size"]) for r in listed], shards)
    tokens, distinct = sum(r["total"] for r in listed), int(vocabulary.starts[-1])
    if distinct >= 2**32:
        raise ValueError("more than 2**32 distinct words")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in batches:
            rows = batch["text"].tolist()
            for part in slabs(rows, SLAB):
                unique, where = np.unique(word_hashes(rows[part], memo)[0], return_inverse=True)
                own = vocabulary.find(unique, ())[0].astype(np.uint64)[where]
                # Texts stand one after another, so each begins after the end of the one before.
                earlier = np.concatenate([own[-1:], own[:-1]])
                keys = ((earlier << np.uint64(32)) | own) * np.uint64(SCRAMBLE)
                yield _by_shard(*np.unique(keys, return_counts=True), shards)

    def save_pairs(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(group)
        kept = counts >= min_pair
        name = _save(folder, [keys[kept], counts[kept].astype(np.float32)])
        own = keys * np.uint64(RESTORE)
        earlier, later = (own >> np.uint64(32)).astype(np.int64), (own & np.uint64(2**32 - 1)).astype(np.int64)
        kinds = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]
        out = [(-1, key[0], name, int(kept.sum()), [*kinds.tolist(), len(keys)], None, None)]
        # Per word: how often it is followed by pairs of count 1, 2 and more, and how many words precede it.
        spot, number = np.unique(np.concatenate([earlier * 4 + np.minimum(counts, 3).astype(np.int64) - 1, later * 4 + 3]),
                                 return_counts=True)
        ends = np.searchsorted(spot, vocabulary.starts * 4)
        out += [(t, None, None, None, None, (spot[a:b] - vocabulary.starts[t] * 4).astype(np.uint32).tobytes(),
                 number[a:b].astype(np.uint32).tobytes())
                for t, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return pd.DataFrame(out, columns=["target", "shard", "file", "size", "kinds", "spots", "numbers"], dtype=object)

    merged = materialize(_dealt(texts.select("text").mapInPandas(pairs, packed), "shard", shards).groupBy("shard").applyInPandas(
        save_pairs, "target long, shard long, file string, size long, kinds array<long>, spots binary, numbers binary"), "pair-files")
    listed = merged.where("target = -1").select("shard", "file", "size", "kinds").orderBy("shard").collect()
    kinds = np.array([r["kinds"] for r in listed] or [[0] * 5]).sum(axis=0)
    pair_discount = discounts(kinds[:4].tolist())
    # Pairs that are not stored leave their whole count to the lower order.
    freed = np.array([c if c < min_pair else pair_discount[c] for c in (1, 2, 3)], float)
    if min_pair > 3:
        raise ValueError("pairs of count 3 and more are always stored")

    def save_backoffs(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        arrays = vocabulary.arrays(key[0])
        table = np.zeros(4 * len(arrays["hash"]), np.int64)
        for spots, numbers in zip(group["spots"], group["numbers"]):
            table[np.frombuffer(spots, np.uint32)] += np.frombuffer(numbers, np.uint32)
        table = table.reshape(-1, 4)
        loss = table[:, :3] * np.array([freed[0], freed[1], freed[2]])
        backoff = loss.sum(axis=1) / np.maximum(arrays["count"], 1)
        name = _save(folder, [arrays["hash"], arrays["count"], table[:, 3].astype(np.uint32), backoff.astype(np.float32)])
        return pd.DataFrame({"shard": [key[0]], "file": [name], "size": [len(table)],
                             "kinds": [np.bincount(np.minimum(table[:, 3], 5), minlength=6)[1:].tolist()]})

    parts = merged.where("target >= 0").select("target", "spots", "numbers")
    final = materialize(_dealt(parts, "target", shards).groupBy("target").applyInPandas(
        save_backoffs, "shard long, file string, size long, kinds array<long>"), "model-files").orderBy("shard").collect()
    lower = np.array([r["kinds"] for r in final] or [[0] * 5]).sum(axis=0)
    word_discount = discounts(lower[:4].tolist())
    pair_kinds = int(kinds[4])
    spare = float((word_discount[1:] * [lower[0], lower[1], lower[2:].sum()]).sum() / pair_kinds) if pair_kinds else 1.0
    return Model(SortedShards(folder, WORD_COLUMNS, [(r["shard"], r["file"], r["size"]) for r in final], shards),
                 SortedShards(folder, PAIR_COLUMNS, [(r["shard"], r["file"], r["size"]) for r in listed], shards),
                 tokens, distinct, pair_discount, word_discount, pair_kinds, spare)


def perplexity(docs: DataFrame, held_out: Column, min_pair: int = MIN_PAIR) -> DataFrame:
    """Scores of every text under a model of the texts that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one unigram) and score
    (the model), both the log10 probability of the whole text. Words are runs of bytes other than
    ASCII white space, with A-Z in lower case, and the end of a text counts as one. One row per input
    row; a NULL text counts as empty and has only its end; rows whose ``held_out`` is NULL count as
    training texts. With no training texts every word is equally unlikely.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model = train(rows.where("NOT held_out"), min_pair)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordHashes()
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slabs(texts):
                hashes, lengths = word_hashes(texts[part], memo)
                known, base, score = model.score(hashes, lengths)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "held_out": batch["held_out"].iloc[part],
                                    "n_tokens": lengths, "n_known": known, "train_tokens": model.tokens,
                                    "base_score": base, "score": score})

    return rows.mapInPandas(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
