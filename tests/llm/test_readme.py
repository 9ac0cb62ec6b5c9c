"""Test that the examples in the package README run."""

from __future__ import annotations

import re
import runpy
from importlib import resources

from tests.support import data_dir


def test_examples_run(spark, tmp_path):
    readme = (resources.files("footfall.llm") / "README.md").read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    script.write_text("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)))
    namespace = runpy.run_path(
        str(script), {"spark": spark, "folder": data_dir("sf0.001")}
    )
    assert (
        3000 < max(len(row.ids) for row in namespace["sequences"].collect()) / 4 <= 4096
    )
