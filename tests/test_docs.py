"""Check that the docs cover every query, measure and command, and have no broken file links."""

import re
from pathlib import Path

import pytest

from dockledger.cli import COMMANDS
from dockledger.queries import named_queries
from dockledger.reports.measures import MEASURES

ROOT = Path(__file__).resolve().parents[1]


def extract_documented_names(doc_path: str) -> set[str]:
    return set(re.findall(r"`([\w-]+)", (ROOT / doc_path).read_text(encoding="utf-8")))


def test_every_query_and_measure_is_documented():
    assert {*named_queries(), *MEASURES} <= extract_documented_names("docs/queries.md")


def test_every_command_is_documented():
    assert {command.name for command in COMMANDS} <= extract_documented_names(
        "docs/operations.md"
    )


@pytest.mark.parametrize(
    "document", [ROOT / "README.md", *sorted(ROOT.glob("docs/*.md"))]
)
def test_link_targets_exist(document):
    for target in re.findall(r"\]\(([^)#]+)", document.read_text(encoding="utf-8")):
        assert (document.parent / target).exists(), target
