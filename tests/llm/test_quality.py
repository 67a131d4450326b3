"""Co-training over more documents than any one task or the driver should hold. All texts are invented."""

from __future__ import annotations

import random

import numpy as np

from cytocohort.llm import quality

WORDS = [a + b for a in "ba ke li mo nu pra sti ver".split() for b in "dan fel gor hin jus kam lor mit".split()]


def test_every_unlabelled_document_takes_part(spark):
    rnd = random.Random(2)
    good = lambda: " ".join(rnd.choices(WORDS, k=40)) + "."
    bad = lambda: "!! " + " ".join([rnd.choice(WORDS).upper()] * 40)
    rows = [(i, good() if i % 4 else bad(), "en", "news" if i % 4 else "ads", 200) for i in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(8)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 24_000, 31)], "doc_id long, quality int")
    table = quality.feature_table(docs, labels)
    views = quality._trained(table, rounds=3, calibration_rows=1000).views
    assert views.size == 24_000
    rows = table.toPandas()
    given, free = views.taught(views.inputs(quality._matrix(rows["x"])), rows["label"].to_numpy(float), rows["part"].to_numpy())
    for own in given:
        taught = own >= 0
        # Either view teaches a share of all documents in every round, and rightly so.
        assert taught.sum() > 0.05 * 24_000
        assert np.mean(own[taught] == (rows["doc_id"][taught] % 4 > 0)) > 0.99
    scored = quality.quality(docs, labels).toPandas()
    assert len(scored) == 24_000 and np.mean(scored["keep"] == (scored["doc_id"] % 4 > 0)) > 0.99
