"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from tests.by_hand import posts_to_csv, post
from varve.plans.index import all_jobs

ROOT = Path(__file__).parent.parent


def test_all_jobs_are_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (ROOT / "docs" / "jobs.md").read_text().partition("\n## ")[2],
        re.MULTILINE,
    )
    assert sorted(documented) == sorted(all_jobs())


def test_readme_example_runs(spark, tmp_path, monkeypatch, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "drop.csv").write_text(
        posts_to_csv([post("a")]), encoding="utf-8"
    )
    monkeypatch.setattr("varve.runtime.session.build_session", lambda: spark)
    exec(example.replace('"/', f'"{tmp_path}/'), {})
    assert re.search(r"text\|\s+1\|\n[+-]+\s*$", capsys.readouterr().out)
