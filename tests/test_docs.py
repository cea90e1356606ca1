import re
from pathlib import Path

from orderlens.plans.catalog import all_queries

REPO_ROOT = Path(__file__).resolve().parent.parent


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^- `(\w+)`", (REPO_ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented_queries == list(all_queries())


def test_readme_python_example_runs(spark, sample_shop, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(example.replace("/data/results", sample_shop), {})
    stdout = capsys.readouterr().out
    assert "category_rank" in stdout and "actual" in stdout
