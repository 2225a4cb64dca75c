"""Exact substring deduplication using suffix arrays and longest previous factors.

A suffix whose longest previous factor is at least ``min_bytes`` starts a duplicate, and the suffix it
matches starts an earlier occurrence. Only suffixes with equal anchors (see ``segments``) can share such a
long prefix, so the corpus's suffix array is partitioned into buckets that are sorted independently:

1. Hash all segments in one scan. Drop those with a unique anchor, since they cannot match anything.
2. Deduplicate identical segments. They would be adjacent throughout the suffix order, so the first
   occurrence can represent the rest.
3. Extract each anchor's distinct segments from their texts, shuffle by bucket and sort the suffixes.
   Skewed anchors are split into narrower buckets to bound the distinct suffixes per bucket, and
   identical pieces are deduplicated before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cabyield.llm.arrays import portions
from cabyield.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    checkpoint_and_release_shuffles,
    spread,
    text_or_empty,
)
from cabyield.llm.pieces import Piece, deduplicate_pieces, find_repeated_spans
from cabyield.llm.segments import Segmenter

MIN_BYTES = 200
BUCKET_SUFFIXES = 2**19

_ROW_BATCH_SIZE = 2**13
_DEDUP_BATCH_SIZE = 2**16
_POSITION_FIELDS = [
    ("id_key", pa.int64()),
    ("text_key", pa.int32()),
    ("start", pa.int32()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("suffixes", pa.int32()),
        ("offset", pa.int32()),
        ("anchor", pa.int64()),
        ("variant", pa.int64()),
    ]
)
_SPAN_SCHEMA = pa.schema([*_POSITION_FIELDS, ("end", pa.int32())])
_PIECE_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("bucket", pa.int64()), ("content", pa.binary())]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Documents are ordered by id, nulls last. If ``keep_first`` is false, the first occurrence is removed too.
    Substrings are matched on the UTF-8 input; they may overlap within a document, but never span documents.
    Adds ``removed`` (maximal byte ranges, end exclusive), ``kept_bytes`` and ``kept_text``, in which
    partially removed characters become U+FFFD. Rows with the same id and text are duplicates of each other
    but tie for first occurrence, so they get the same result.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    spans = _find_spans_to_remove(
        docs, Segmenter(min_bytes), keep_first, bucket_suffixes
    )
    # Spans starting in the same bin overlap. Merging them keeps the list short even for one repeated character.
    binned_spans = spans.groupBy(*DOCUMENT_KEY, F.expr(f"start DIV {min_bytes}"))
    spans = binned_spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )
    content = text_or_empty().cast("binary")
    result = F.arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        F.when(F.col("removed").isNotNull(), content), "removed"
    )
    kept_bytes = F.coalesce(result["kept"], content)
    return join_on_document_key(docs, spans_by_doc).withColumns(
        {
            "removed": result["removed"],
            "kept_bytes": kept_bytes,
            "kept_text": F.make_valid_utf8(kept_bytes.cast("string")),
        }
    )


def _find_spans_to_remove(
    docs: DataFrame, segmenter: Segmenter, keep_first: bool, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union is exactly the bytes to remove."""

    def match_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            find_repeated_spans(
                map(Piece._make, _iter_rows(batches)), segmenter.length, keep_first
            ),
            _SPAN_SCHEMA,
        )

    segments = _segments_with_shared_anchors(docs, segmenter)
    position = F.struct(*DOCUMENT_KEY, "start")
    grouped_segments = segments.groupBy("anchor", "variant", "suffixes", "offset")
    variants = checkpoint_and_release_shuffles(
        grouped_segments.agg(
            F.min(position).alias("first"), F.count("*").alias("copies")
        )
    )

    pieces = _extract_pieces(docs, variants, segmenter, keep_first, bucket_suffixes)
    # Sorting by hash randomizes positions within a bucket, which keeps nearest-smaller-value searches short.
    buckets = pieces.repartition("bucket").sortWithinPartitions(
        "bucket", F.xxhash64(position)
    )
    matched_spans = buckets.mapInArrow(match_pieces, from_arrow_schema(_SPAN_SCHEMA))

    duplicates = segments.join(
        variants.where("copies > 1").select("anchor", "variant", "first"),
        ["anchor", "variant"],
    )
    if keep_first:
        duplicates = duplicates.where(position != F.col("first"))
    end = F.col("start") + F.col("suffixes") + (segmenter.length - 1)
    return matched_spans.unionByName(
        duplicates.select(*DOCUMENT_KEY, "start", end.alias("end"))
    )


def _segments_with_shared_anchors(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    def segment_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segment_rows = (
            (*key, *segment)
            for *key, content in _iter_rows(batches)
            for segment in segmenter.segments(content)
        )
        return _to_record_batches(segment_rows, _SEGMENT_SCHEMA)

    contents = spread(docs).select(
        *document_key(), text_or_empty().cast("binary").alias("content")
    )
    segments = checkpoint_and_release_shuffles(
        contents.mapInArrow(segment_documents, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    shared_anchors = checkpoint_and_release_shuffles(
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return checkpoint_and_release_shuffles(
        segments.join(shared_anchors, "anchor", "left_semi")
    )


def _extract_pieces(
    docs: DataFrame,
    variants: DataFrame,
    segmenter: Segmenter,
    keep_first: bool,
    bucket_suffixes: int,
) -> DataFrame:
    """Extract pieces from the first occurrence of each segment variant, for anchors with multiple variants."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            Piece(*key, start, start + len(piece_bytes), bucket, piece_bytes)
            for *key, content, segments in _iter_rows(batches)
            for segment in segments
            for start, bucket, piece_bytes in segmenter.pieces(content, *segment)
        )
        piece_batches = portions(pieces, lambda _: 1, _DEDUP_BATCH_SIZE)
        return _to_record_batches(
            (
                piece
                for batch in piece_batches
                for piece in deduplicate_pieces(batch, keep_first)
            ),
            _PIECE_SCHEMA,
        )

    width = F.greatest(
        F.lit(1),
        F.least(F.floor(bucket_suffixes / F.col("count")), F.lit(segmenter.offsets)),
    )
    widths = checkpoint_and_release_shuffles(
        variants.groupBy("anchor")
        .count()
        .where("count > 1")
        .select("anchor", width.alias("width"))
    )
    candidates = variants.join(widths, "anchor").select(
        "first.*", "suffixes", "offset", F.col("width").cast("int")
    )
    segments_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(
            F.collect_list(F.array("start", "suffixes", "offset", "width"))
        ).alias("segments")
    )
    source_docs = join_on_document_key(
        docs.select("doc_id", "text"), segments_by_doc, "inner"
    )
    source_docs = source_docs.select(
        *document_key(), F.col("text").cast("binary"), "segments"
    )
    # Sort for determinism: a retried task must deduplicate the same pieces as the original attempt.
    return source_docs.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        split_segments, from_arrow_schema(_PIECE_SCHEMA)
    )


def _remove_spans_batch(contents: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_spans(content.as_py(), doc_spans.values)
            for content, doc_spans in zip(contents, spans)
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(
    content: bytes | None, spans: pa.StructArray | None
) -> tuple[list[tuple[int, int]], bytes | None]:
    if spans is None:
        return [], None
    starts, ends = (np.sort(bound.to_numpy()) for bound in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    kept_bytes = b"".join(
        content[prev_end:next_start]
        for prev_end, next_start in zip([0, *ends], [*starts, len(content)])
    )
    return list(zip(starts, ends)), kept_bytes


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in portions(rows, lambda _: 1, _ROW_BATCH_SIZE):
        yield pa.record_batch(list(zip(*batch)), schema=schema)
