"""Small helpers for the NumPy and Arrow code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, one after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_bounds(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts among the flattened values, and its length."""
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def portions(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each closed by the item that takes its total size to ``limit``."""
    portion, total = [], 0
    for item in items:
        portion.append(item)
        total += size(item)
        if total >= limit:
            yield portion
            portion, total = [], 0
    if portion:
        yield portion


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """The strings of an Arrow array, decoded one at a time, with null as the empty text."""
    return (text.as_py() or "" for text in texts)
