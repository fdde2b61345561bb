"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.conftest import data_dir


def test_runner_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "medians")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "galley", "plans.menu.median_profit_by_item", data_dir("sf0.001"), out],
        check=True, cwd=root, capture_output=True, timeout=600,
    )
    written = spark.read.parquet(out)
    assert written.columns == ["menu_item_name", "profit_usd"]
    assert written.count() > 0
