"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of running text are single vocabulary entries. Before the job starts, every
vocabulary string is encoded alone; those that come out as one token are proven to count as one
wherever they stand as a pre-token, because merges never cross pre-tokens. Workers then count the
pre-tokens of many texts at once and run the merges only for the rest, each distinct one once.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of byte-level BPE, and the characters on which this process and the
# tokenizer's own, older Unicode tables are known to agree about letters and numbers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNCERTAIN = "[^\u0000-՗ -₎₠-ꟍ가-￿\U0001f000-\U0001ffff]"
MEMO = 400_000
OVER_LIMIT = 512


def _alphabet() -> dict[int, str]:
    """The printable stand-in of each byte: itself where it prints, else the next free code point from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class TokenCounter:
    """Counts tokens as the tokenizer described by ``spec`` (its JSON file's text) would."""

    def __init__(self, spec: str, whole: frozenset[str] | None = None):
        parts = json.loads(spec)
        split = parts["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) \
                or parts["normalizer"] or parts["model"]["type"] != "BPE":
            raise ValueError("only byte-level BPE without a normaliser or added space is supported")
        self.tokenizer = Tokenizer.from_str(spec)
        self.letters = _alphabet()
        self.split = regex.compile(PATTERN).findall
        self.uncertain = regex.compile(UNCERTAIN).search
        added = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.whole = self._single_tokens() if whole is None else whole
        self.merged: dict[str, int] = {}

    def _single_tokens(self) -> frozenset[str]:
        back = {c: b for b, c in self.letters.items()}
        found = set()
        for entry in self.tokenizer.get_vocab(with_added_tokens=False):
            if set(entry) <= back.keys() and len(self.tokenizer.model.tokenize(entry)) == 1:
                raw = bytes(back[c] for c in entry)
                text = raw.decode("utf-8", "ignore")
                if text.encode() == raw:
                    found.add(text)
        return frozenset(found)

    def _merge(self, piece: str) -> int:
        if piece not in self.merged:
            if len(self.merged) >= MEMO:
                self.merged.clear()
            mapped = "".join(map(self.letters.__getitem__, piece.encode()))
            self.merged[piece] = len(self.tokenizer.model.tokenize(mapped))
        return self.merged[piece]

    def count(self, text: str) -> int:
        """Tokens of the whole text; strings of special tokens in it count as that one token."""
        if self.uncertain(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts, special = [text], 0
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            special = len(parts) - 1
        pieces = Counter()
        for part in parts:
            pieces.update(self.split(part))
        whole, merge = self.whole, self._merge
        return special + sum(n if p in whole else n * merge(p) for p, n in pieces.items())


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = OVER_LIMIT) -> DataFrame:
    """Size of every text in bytes and tokens: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; it is read once by the
    driver and broadcast (its size does not depend on the data). One row per input row. A NULL
    text counts as empty, with 0 tokens; special strings inside a text are recognised, and
    nothing is added, cut or padded.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, TokenCounter(spec).whole))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(t) for t in batch["text"]]})

    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (sized.mapInPandas(counted, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
