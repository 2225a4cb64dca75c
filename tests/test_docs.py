"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

import pytest

from cabyield.catalog import get_all_queries
from cabyield.functions.validity import validation_rules

ROOT = Path(__file__).resolve().parents[1]
PAGES = [ROOT / "README.md", *sorted((ROOT / "docs").glob("*.md"))]


def test_every_query_is_listed_with_its_description():
    page = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert (
            f"`{name}`" in page and " ".join(inspect.getdoc(query).split()) in page
        ), name


@pytest.mark.usefixtures("spark")
def test_every_validation_rule_is_documented():
    page = (ROOT / "docs" / "data_model.md").read_text(encoding="utf-8")
    assert all(f"`{rule}`" in page for rule in validation_rules())
