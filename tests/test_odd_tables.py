"""Every query runs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from cytocohort.plans import queries

QUERY_FUNCTIONS = sorted(
    name for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
    and name not in ("lines", "raw_lines", "tables", "table_stream", "export_lines_stream")
)


@pytest.mark.parametrize("name", QUERY_FUNCTIONS)
def test_runs_on_odd_tables(spark, data_root, name):
    d = f"{data_root}/odd"
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    df = getattr(queries, name)(spark, d)
    schema = df.schema
    df.collect()
    assert df.schema == schema
