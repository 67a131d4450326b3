"""Documents of a mix with columns named like those that mixing adds."""

from __future__ import annotations

from cytocohort.llm import mixing


def test_mixed_documents_keep_clashing_columns(spark):
    rows = [(i, "ab"[i % 2], "word " * (i % 7), f"s{i}", -i, None, i / 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_source string, mix_size long, "
                                       "mix_times string, `mix.row` double")
    taken = {r.doc_id: r.taken // r.size for r in mixing.mix(docs).collect() if r.taken}
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [r for r in rows for _ in range(taken.get(r[0], 0))]
