"""Check that the README's Python examples run as written."""

import re
from pathlib import Path

from tests.support import assert_rows_equal, collect_rows

README = Path(__file__).parents[1] / "README.md"


def test_readme_examples_run(spark, test_data, folder):
    namespace = {"spark": spark, "data_dir": test_data / "sf0.001", "work": folder}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    assert not namespace["customers"].isEmpty()
    assert_rows_equal(
        spark.table(namespace["stored"].table), collect_rows(namespace["fresh"])
    )
    assert "20200101" in namespace["dropped"]
