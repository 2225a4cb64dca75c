"""Minimizer-based text segmentation, so suffixes with a long common prefix can be sorted in the same task.

A suffix's *prefix* is its first ``length`` bytes. A prefix's *anchor* is its minimizer, the position with
the lowest hash, so equal prefixes have equal anchors at equal offsets. Consecutive suffixes usually share
an anchor; each such run is a *segment*, represented by a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_SUFFIX_BATCH_SIZE = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
# The odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT = 2**63


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments based on prefixes of ``length`` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor size in bytes. Longer anchors give fewer false positives but produce more rows."""
        return max(1, self.length // 4)

    @property
    def offsets(self) -> int:
        """The number of possible anchor offsets within a prefix."""
        return self.length - self.anchor_bytes + 1

    def segments(self, content: bytes) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each segment's start, suffix count, anchor offset, anchor hash and content hash."""
        anchor_bytes = self.anchor_bytes
        overlap = self.length - 1
        for chunk_start in range(0, len(content) - overlap, _SUFFIX_BATCH_SIZE):
            chunk = content[chunk_start : chunk_start + _SUFFIX_BATCH_SIZE + overlap]
            anchors = self._anchors(chunk)
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            for start, end, anchor in zip(
                starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
            ):
                anchor_hash = (
                    xxh3_64_intdigest(chunk[anchor : anchor + anchor_bytes]) - _SIGN_BIT
                )
                content_hash = (
                    xxh3_64_intdigest(chunk[start : end + overlap]) - _SIGN_BIT
                )
                yield chunk_start + start, end - start, anchor - start, anchor_hash, content_hash

    def pieces(
        self, content: bytes, start: int, num_suffixes: int, offset: int, width: int
    ) -> Iterator[tuple[int, int, bytes]]:
        """Split a segment into bands of ``width`` anchor offsets and yield each piece's start, bucket and bytes.

        The bucket key hashes the bytes common to all prefixes in the band, so equal prefixes share a bucket.
        Narrower bands have more bytes in common; at width 1 the whole prefix is hashed.
        """
        anchor = start + offset
        for band in range((offset - num_suffixes + 1) // width, offset // width + 1):
            max_start = anchor - band * width
            min_start = anchor - min((band + 1) * width, self.offsets) + 1
            bucket = (
                xxh3_64_intdigest(content[max_start : min_start + self.length], band)
                - _SIGN_BIT
            )
            first_start = max(min_start, start)
            last_start = min(max_start, start + num_suffixes - 1)
            yield first_start, bucket, content[first_start : last_start + self.length]

    def _anchors(self, chunk: bytes) -> np.ndarray:
        """Return each prefix's leftmost minimum-hash position, hashing up to eight bytes per position."""
        num_positions = len(chunk) - self.anchor_bytes + 1
        words = np.ndarray(num_positions, "<u8", chunk + bytes(7), strides=1)
        words = words << np.uint64(8 * max(0, 8 - self.anchor_bytes))
        window_min = (words * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
            num_positions, dtype=np.uint64
        )
        window_size = 1
        while window_size < self.offsets:
            step = min(window_size, self.offsets - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size += step
        return window_min & _POSITION_MASK
