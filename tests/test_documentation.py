"""Tests that the documentation stays in sync with the code."""

import re
import shlex
from pathlib import Path

from tests.support import feed, make_raw_row
from tillstar.catalog import get_named_queries
from tillstar.cli import build_parser
from tillstar.model.measures import MEASURES

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_named_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (ROOT / "docs/queries.md").read_text().partition("\n## ")[2],
        re.MULTILINE,
    )
    assert sorted(documented_queries) == sorted(get_named_queries())


def test_every_measure_is_documented():
    assert [name for name in MEASURES if f"`{name}`" not in README] == []


def test_readme_example_commands_parse():
    commands = re.findall(
        r"^tillstar (.*)", README.split("```sh")[1].partition("```")[0], re.MULTILINE
    )
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command, comments=True))


def test_readme_python_example_runs(spark, tmp_path, capsys):
    feed(spark, [make_raw_row(2), make_raw_row(3, quantity="many")]).write.parquet(
        f"{tmp_path}/raw"
    )
    example = README.split("```python")[1].partition("```")[0]
    exec(re.sub(r'"(raw|star)/"', rf'"{tmp_path}/\1"', example), {})
    assert "Midham" in capsys.readouterr().out
