"""Fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_extract(city_extract: str) -> str:
    """Return the path to a corpus small enough for the slowest brute-force reference implementation."""
    return str(Path(city_extract).with_name("sf0.001"))
