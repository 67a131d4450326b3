"""Stored counts of the language model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cytocohort.llm import perplexity


def test_pairs_seen_more_than_four_billion_times_keep_their_counts(scratch):
    keys, most = np.array([5, 9], np.uint64), np.array([2**32 - 1, 1], np.uint32)
    keys, counts = perplexity._merged(pd.DataFrame({"keys": [keys.tobytes()] * 3, "counts": [most.tobytes()] * 3}))
    name = perplexity._save(scratch, [keys, counts.astype(dict(perplexity.PAIR_COLUMNS)["count"])])
    stored = perplexity.SortedShards(scratch, perplexity.PAIR_COLUMNS, [(0, name, 2)], 1)
    position, (found,) = stored.find(np.array([5, 7, 9], np.uint64), ("count",))
    assert position.tolist() == [0, -1, 1]
    assert found.tolist() == pytest.approx([3 * (2**32 - 1), 0, 3], rel=1e-7)
