"""Python workers run the exact test even when the package is importable only on the driver side."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from cytocohort.session import build_session
from cytocohort.plans import queries
spark = build_session("local[2]", shuffle_partitions=2)
print("rows", queries.mwu_p_exact(spark, {tables!r}).count(), queries.mwu_exact_distribution(spark, {tables!r}).count())
"""


def test_exact_test_runs_outside_the_repository(data_root, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(root=root, tables=f"{data_root}/sf0.01")
    out = subprocess.run([sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows" in out.stdout
