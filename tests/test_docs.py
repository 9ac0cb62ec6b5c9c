"""Smoke tests for the code examples in the documentation."""

from __future__ import annotations

import re
import runpy
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from footfall.sources.tables import read_table
from tests.support import data_dir

INPUTS = {
    "log": "activity_log",
    "payments": "payment_data",
    "ledger": "payment_ledger",
    "periods": "subscriptions",
}


@pytest.mark.parametrize("page", ["README.md", "docs/checks.md"])
def test_examples_run(spark, tmp_path, page):
    markdown = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    script.write_text(
        "\n".join(re.findall(r"```python\n(.*?)```", markdown, re.DOTALL))
    )
    inputs = {
        name: read_table(spark, data_dir("sf0.001"), table)
        for name, table in INPUTS.items()
    }
    namespace = runpy.run_path(str(script), inputs)
    results = [
        value.collect() for value in namespace.values() if isinstance(value, DataFrame)
    ]
    assert len(results) > len(inputs)
