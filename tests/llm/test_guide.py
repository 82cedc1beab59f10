"""Test that the README example runs as written."""

import re
from pathlib import Path

import stowage.llm

README_PATH = Path(stowage.llm.__file__).with_name("README.md")


def test_readme_example_runs(spark, test_data):
    namespace = {"spark": spark, "data_dir": test_data / "sf0.001"}
    (example,) = re.findall(r"```python\n(.*?)```", README_PATH.read_text(), re.DOTALL)
    exec(example, namespace)
    actual = namespace["tokens"].select("source", "round_trip").distinct().collect()
    assert sorted(actual) == [("src0", True), ("src1", True)]
