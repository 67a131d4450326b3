"""Nearest neighbours at very small, very large and mixed magnitudes."""

from __future__ import annotations

import numpy as np
import pytest

from cytocohort.llm import neighbours


@pytest.mark.parametrize("size,shift", [(1e-9, 0), (1e-7, 0), (1, 0), (1e6, 0), (1, 1e5), (None, 0)])
def test_recall_at_any_magnitude(size, shift):
    rng = np.random.default_rng(6)
    scale = 10.0 ** rng.uniform(-9, 6, (3000, 1)) if size is None else size
    vectors = rng.standard_normal((3000, 32)) * scale + shift
    vectors[100:130] = vectors[100]
    ids, asked = np.arange(3000), np.arange(0, 3000, 50)
    q, r, score = neighbours.search(ids, vectors, asked, vectors[asked], 10)
    found = 0
    for i, own in enumerate(asked):
        exact = np.sqrt(((vectors - vectors[own]) ** 2).sum(axis=1))
        exact[own] = np.inf
        want = np.lexsort((ids, exact))[:10]
        mine = r[q == i]
        assert len(mine) == 10 and np.array_equal(score[q == i], exact[mine])
        found += len({*want} & {*mine})
        if own == 100:
            assert list(mine) == list(range(101, 111))
    assert found >= 0.9 * 10 * len(asked)
