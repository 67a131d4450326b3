"""Corpus operators on small invented rows: NULLs, empty texts, repeats, ties and brute-force comparison."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cytocohort.llm import (decontaminate, hashing, mixing, neardup, neighbours, perplexity, quality, tokencount,
                            toxicity, warc)

WORDS = [a + b for a in "ba ke li mo nu pra sti ver".split() for b in "dan fel gor hin jus kam lor mit".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows_of(texts):
    """Documents with a column that is named like one an operator uses inside."""
    return [(i, t, "en" if (i or 0) % 2 else None, None if (i or 0) % 5 == 4 else f"s{(i or 0) % 5}", len(t or ""), "extra")
            for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    texts = [(0, None), (1, ""), (2, ""), (3, base), (4, base), (5, base.replace(WORDS[3], "changed", 2)), (6, "one two"),
             (7, prose(2, 3000)), (7, prose(2, 3000)), (8, prose(3, 150) + " " + prose(9, 30) + " " + prose(4, 150)),
             (None, prose(5, 40)), *((i, prose(100 + i, 60)) for i in range(10, 40))]
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_tokenizer(spark, none):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [None, "", "plain words", "don't  stop\n\n now ", "a<|endoftext|> b", "naïve 漢字 😀 ՠ \x85", "x" * 5000, "12345 !?"]
    table = spark.createDataFrame(rows_of(enumerate(texts)), SCHEMA)
    tokenizer = tokencount.Tokenizer.from_file(file)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokencount.token_counts(table, file).collect()}
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 512)
    assert tokencount.token_counts(none, file).count() == 0


def test_quality_learns_and_keeps_without_labels(spark, none):
    good = [(i, prose(i, 80)) for i in range(200)]
    bad = [(i, " ".join([prose(i, 1)] * 80)) for i in range(200, 300)]
    table = spark.createDataFrame(rows_of([*good, *bad, (300, None)]), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)], "doc_id long, quality int")
    scored = quality.quality(table, labels).collect()
    assert sum(r.keep == (r.doc_id < 200) for r in scored if r.doc_id < 300) >= 295 and len(scored) == 301
    assert all(r.keep for r in quality.quality(table, labels.where("quality = 1")).collect())
    assert quality.quality(none, labels).count() == 0


def test_benchmark_items_are_found_inside_long_texts(spark, docs, none):
    items = spark.createDataFrame([(1, prose(9, 30)), (2, prose(77, 30)), (3, None), (4, "too short"), (1, prose(9, 30)),
                                   (5, prose(2, 3000)[9000:9400].partition(" ")[2])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(8, 1), (7, 5)}
    assert decontaminate.contaminated(none, items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    texts = [(i, prose(i, 20 + i % 30)) for i in range(3000)]
    many = spark.createDataFrame([(i, t, None, "big" if i % 3 else f"s{i % 7}", 0, "") for i, t in texts], SCHEMA)
    got = mixing.mix(many).collect()
    total = sum(r.size for r in got)
    assert abs(sum({r.source_size: r.target for r in got}.values()) - 1.5 * total) < 1e-6 * total
    taken = Counter()
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size, r.target] += r.taken
    assert all(abs(t - target) <= 50 for (_, target), t in taken.items())
    assert sorted(got) == sorted(mixing.mix(many.repartition(5)).collect())
    assert mixing.mix(docs).count() == docs.count() and mixing.mix(none).count() == 0
    times = Counter(r.doc_id for r in mixing.mixed(many).collect())
    assert times == Counter({r.doc_id: r.taken // r.size for r in got if r.taken})


def test_toxicity_folds_disguises_and_heeds_exceptions(spark, none):
    # An invented insult, "grobnik", in some texts, and a harmless longer word in others.
    texts = [(i, prose(i, 50) + (" grobnik " if i % 4 == 0 else " grobnikova street " if i % 4 == 1 else " ") + prose(i, 9))
             for i in range(400)]
    table = spark.createDataFrame(rows_of([*texts, (1000, None), (1001, prose(8, 30) + " GR0BN1K!! " + prose(9, 9))]), SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(table, labels).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(400) if got[i].held_out)
    assert got[1001].predicted == 1 and got[1000].predicted == 0
    assert {r.score for r in toxicity.toxicity(table, labels.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity(none, labels).count() == 0


def test_lexicon_keeps_every_entry_that_passes(spark):
    # Invented three-letter words stand for toxic ones.
    words = ["".join(w) for w in itertools.product("bcdfghjklmnpq", repeat=3)]
    rows = [(" ".join(words), 1)] * 3 + [(prose(i, 20), 0) for i in range(30)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {f" {w} " for w in words} <= set(lexicon.weights) and len(words) > 2000


def test_language_model_adds_up_to_one(spark, docs, none):
    text = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    model = perplexity.train(text)
    memo = hashing.WordHashes()
    vocabulary = sorted({w for r in text.collect() for w in bytes(r.text).lower().split()} | {b"unseen"})
    for context in (WORDS[0].encode(), b"one"):
        total = sum(10 ** model.score(*perplexity.word_hashes([t], memo))[2][0] for t in (context + b" " + w for w in vocabulary))
        whole = 10 ** model.score(*perplexity.word_hashes([context], memo))[2][0]
        # Summed over the second word, all divided by how each ends.
        assert 0 < total and 0 < whole < 1
    unique = [np.array([h]) for h in memo.of([*vocabulary, perplexity.END])]
    chance = []
    for h in unique:
        pair = np.concatenate([memo.of([WORDS[0].encode()]), h, memo.of([perplexity.END])])
        lead = np.concatenate([memo.of([WORDS[0].encode()]), memo.of([perplexity.END])])
        own = model.score(pair, np.array([1, 1, 1]))[2][1]
        chance.append(10**own)
        assert len(lead) == 2
    assert math.isclose(sum(chance), 1, rel_tol=1e-3)


def test_language_model_uses_pairs_seen_once(spark):
    texts = [prose(i, 30) for i in range(40)]
    model = perplexity.train(spark.createDataFrame([(t.encode(),) for t in texts], "text binary"))
    words = [w for t in texts for w in [*t.split(), " "]]
    count, pairs = Counter(words), Counter(zip([" ", *words], words))
    before = Counter(b for _, b in pairs)
    kinds = lambda counts: perplexity.discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
    off, off_word = kinds(pairs), kinds(before)
    freed = Counter()
    for (a, _), c in pairs.items():
        freed[a] += off[min(c, 3)]
    spare = sum(off_word[min(c, 3)] for c in before.values())

    def chance(a, b):
        lower = (before[b] - off_word[min(before[b], 3)] + spare / (len(count) + 1)) / len(pairs)
        return (max(pairs[a, b] - off[min(pairs[a, b], 3)], 0) + freed[a] * lower) / count[a]

    assert sum(c == 1 for c in pairs.values()) > len(pairs) / 2
    score = model.score(*perplexity.word_hashes([t.encode() for t in texts], hashing.WordHashes()))[2]
    for t, got in zip(texts, score):
        own = [*t.split(), " "]
        assert math.isclose(got, sum(math.log10(chance(a, b)) for a, b in zip([" ", *own], own)), rel_tol=1e-5)


def test_scores_count_words_exactly(spark, docs, none):
    got = perplexity.perplexity(docs, F.col("doc_id") % 3 == 0).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    split = lambda t: [*(t or "").encode().lower().split(), b" "]
    seen = Counter(w for i, t in rows if i is None or i % 3 for w in split(t))
    n, v = sum(seen.values()), len(seen)
    expected = Counter((i, len(split(t)), sum(w in seen for w in split(t)), n,
                        round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in split(t)), 6)) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(math.isfinite(r.score) for r in perplexity.perplexity(docs, F.lit(True)).collect())
    assert perplexity.perplexity(none, F.lit(False)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 16)).astype(np.float32)
    x[10:30] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [math.nan] * 16), (5003, [1.0]), (5004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 10).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(10, 3000, 50):
        d = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        d[q] = np.inf
        mine = [r for r in got if r.query_id == q]
        assert [r.rank for r in mine] == list(range(1, 11)) and all(math.isclose(r.score, d[r.vec_id]) for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(3000), d))[:10].tolist()))
    assert hits >= 0.9 * 600
    assert [r.vec_id for r in got if r.query_id == 10] == list(range(11, 21))
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 2 == 0).count() == 0


def test_near_duplicate_classes_match_brute_force(spark, docs, none):
    family = [(100 + i, " ".join(w if random.Random(i * 999 + j).random() > 0.012 else "edit" + str(i) for j, w in enumerate(prose(50, 150).split())))
              for i in range(40)]
    table = docs.union(spark.createDataFrame(rows_of(family), SCHEMA))
    texts = {r.doc_id: r.text for r in table.collect() if r.doc_id is not None}
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    cls = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            same = texts[a] is not None and texts[a] == texts[b]
            if a < b and (same or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                old, new = max(cls[a], cls[b]), min(cls[a], cls[b])
                cls = {k: new if c == old else c for k, c in cls.items()}
    got = {r.doc_id: r.class_id for r in neardup.duplicate_classes(table).collect()}
    assert got == cls and len(set(cls.values())) < len(cls) - 3
    assert neardup.duplicate_classes(none).count() == 0


def test_near_duplicates_may_repeat_a_passage_differently(spark):
    texts = []
    for i in range(0, 60, 2):
        passage, rest = prose(2000 + i, 90), prose(3000 + i, 210)
        texts += [(i, " ".join([passage] * 50 + [rest])), (i + 1, f"{passage} {rest.rsplit(' ', 24)[0]} {prose(4000 + i, 24)}")]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t in texts)]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.86 for a, b in zip(sets[::2], sets[1::2]))
    got = {r.doc_id: r.class_id for r in neardup.duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 for i in range(60)}


def test_archives_round_trip(spark, scratch):
    html = "<p>" + prose(1, 400) + "</p>"
    pages = [(1, "http://a.example/x y", html), (2, None, html), (9, "http://b.example/é", html), (3, "http://c.example", None),
             (4, "http://d.example", ""), (5, "http://e.example", "short"), (6, "http://f.example", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(table, f"{scratch}/warc", file_bytes=400)
    assert manifest.count() > 1 and manifest.agg(F.sum("records")).first()[0] == 7
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    for page, _, content in pages:
        data = (content or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    warc.write_archives(table.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_pipeline_judges_rows_with_repeated_or_missing_ids(spark, scratch):
    good, bad = lambda i: prose(i, 80), lambda i: " ".join([prose(i, 1)] * 80)
    leak = prose(900, 40) + " " + prose(903, 30) + " " + prose(901, 40)
    texts = [*((i, good(i)) for i in range(200)), *((i, bad(i)) for i in range(200, 300)),
             (5, good(1000)), (None, good(7)), (None, good(1001)), (None, bad(1002)), (None, leak)]
    rows = spark.createDataFrame(rows_of(texts), SCHEMA)
    (spark.createDataFrame([(i, int(i < 200)) for i in range(0, 300, 2)], "doc_id long, quality int")
     .write.parquet(f"{scratch}/labels.parquet"))
    spark.createDataFrame([(1, prose(903, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda stage: Counter((r.doc_id, r.text) for r in stages[stage](spark, rows, scratch).collect())
    every = Counter(texts)
    kept = left("quality")
    assert (None, bad(1002)) not in kept and (None, good(1001)) in kept
    assert every - left("benchmark_leaks") == Counter([(None, leak)])
    kept = left("near_duplicates")
    assert {(5, good(5)), (5, good(1000)), (7, good(7)), (None, good(1001))} <= set(kept) and (None, good(7)) not in kept


def test_pipeline_stages_keep_clean_documents(spark, docs, scratch):
    docs.drop("bucket").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(10, 1), (11, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(9, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    tables = dict(corpus_pipeline.STAGES)
    rows = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = tables["near_duplicates"](spark, rows, scratch)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 1, 3, 6, 7, 8, None, *range(10, 40)])
    clean = tables["benchmark_leaks"](spark, kept, scratch)
    assert {r.doc_id for r in kept.collect()} - {r.doc_id for r in clean.collect()} == {8}
    assert corpus_pipeline.run(spark, scratch).columns == rows.columns
