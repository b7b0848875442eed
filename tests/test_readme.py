"""Check that the README example runs as documented."""

import re
from pathlib import Path
from tests.support import records

REPO_ROOT = Path(__file__).parents[1]


def test_first_readme_example_produces_documented_result(spark):
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {}

    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)

    (machine,) = records(namespace["warehouse"].read("machines"))
    assert (machine["id"], machine["state"]) == ("a", "stopped")
    assert machine["tags"].startswith('{"owner":"Redacted | ')
