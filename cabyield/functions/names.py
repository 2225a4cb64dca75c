"""Quoting for column names from source files, which may contain any character."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
