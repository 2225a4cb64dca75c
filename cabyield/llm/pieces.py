"""Per-task processing of text pieces: deduplicate identical pieces and suffix-sort the rest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from cabyield.llm.arrays import concat_ranges
from cabyield.llm.suffix_order import longest_previous_factors, suffix_array

_SORT_BATCH_SIZE = 256

Span = tuple[int, int, int, int]


class Piece(NamedTuple):
    """A byte range covering consecutive suffix prefixes in one bucket. ``content`` is ``None`` for a known repeat."""

    id_key: int
    text_key: int
    start: int
    end: int
    bucket: int
    content: bytes | None

    def as_repeat(self) -> Piece:
        """Return a repeat marker with no content, assigned to its own bucket to avoid adding to skew."""
        return self._replace(bucket=hash(self[:3]), content=None)


def deduplicate_pieces(pieces: Iterable[Piece], keep_first: bool) -> Iterator[Piece]:
    """Yield the earliest of identical pieces and mark the rest as repeats. Only distinct pieces are kept in memory."""
    first_by_content: dict[bytes, Piece] = {}
    duplicated_contents = set()
    for piece in pieces:
        if piece.content is None:
            yield piece
        elif (existing := first_by_content.setdefault(piece.content, piece)) != piece:
            first_by_content[piece.content], duplicate = sorted((existing, piece))
            duplicated_contents.add(piece.content)
            yield duplicate.as_repeat()
    yield from first_by_content.values()
    if not keep_first:
        yield from (
            piece.as_repeat()
            for content, piece in first_by_content.items()
            if content in duplicated_contents
        )


def find_repeated_spans(
    pieces: Iterable[Piece], length: int, keep_first: bool
) -> Iterator[Span]:
    """Yield the spans covered by repeated ``length``-byte prefixes. ``pieces`` must be grouped by bucket."""
    candidates: list[Piece] = []
    for _, bucket in groupby(pieces, attrgetter("bucket")):
        distinct = []
        for piece in deduplicate_pieces(bucket, keep_first):
            if piece.content is None:
                yield piece[:4]
            else:
                distinct.append(piece)
        if len(distinct) > 1:
            candidates += distinct
        if len(candidates) >= _SORT_BATCH_SIZE:
            yield from _match_repeated_prefixes(candidates, length, keep_first)
            candidates = []
    if candidates:
        yield from _match_repeated_prefixes(candidates, length, keep_first)


def _match_repeated_prefixes(
    pieces: list[Piece], length: int, keep_first: bool
) -> Iterator[Span]:
    """Return one span per piece with repeated prefixes. A piece's prefixes all overlap, so the span is contiguous."""
    *span_columns, _, contents = zip(*pieces)
    id_keys, text_keys, starts, ends = map(np.array, span_columns)
    sizes = ends - starts
    n_suffixes = sizes - length + 1
    content = np.frombuffer(b"".join(contents), np.uint8)
    order, lcp = suffix_array(
        content, concat_ranges(np.cumsum(sizes) - sizes, n_suffixes), length
    )

    piece_ids = np.repeat(np.arange(len(pieces)), n_suffixes)[order]
    offsets = concat_ranges(starts, n_suffixes)[order]
    rank_in_corpus = np.argsort(np.lexsort((starts, text_keys, id_keys)))
    match_lengths, match_indices = longest_previous_factors(
        rank_in_corpus[piece_ids] << 32 | offsets, lcp
    )
    is_repeated = match_lengths >= length
    if not keep_first:
        is_repeated[match_indices[is_repeated]] = True

    first, last = starts + n_suffixes, starts - 1
    np.minimum.at(first, piece_ids[is_repeated], offsets[is_repeated])
    np.maximum.at(last, piece_ids[is_repeated], offsets[is_repeated])
    return zip(
        *(
            column[first <= last].tolist()
            for column in (id_keys, text_keys, first, last + length)
        )
    )
