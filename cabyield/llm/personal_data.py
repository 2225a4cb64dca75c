"""Finding and masking personal data. Each text is handled where it is read, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cabyield.llm.arrays import iter_texts
from cabyield.llm.frames import spread
from cabyield.llm.recognisers import RECOGNISERS, Recogniser

MIN_SCORE = 0.5

Span = tuple[str, int, int, float]

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans follow the order of ``recognisers``, then
    start offset; spans of different kinds may overlap. Null or empty text has no spans. Long texts are not
    truncated, duplicate rows are each processed, and empty input returns no rows. An existing ``spans``
    column is replaced and all other columns pass through.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text, recognisers, min_score) for text in iter_texts(texts)],
            _SPANS_TYPE,
        )

    return spread(docs).withColumn("spans", detect_spans("text"))


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        results = [
            _mask_spans(text, find_spans(text, recognisers, min_score))
            for text in iter_texts(texts)
        ]
        return pa.array(results, pa.string(), mask=texts.is_null())

    return spread(docs).withColumn("text", mask_texts("text"))


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the validated spans in ``text`` that score at least ``min_score``."""
    matched_hints = {
        hint
        for hint in {recogniser.hint for recogniser in recognisers}
        if re.search(hint, text)
    }
    return [
        (recogniser.kind, start, end, score)
        for recogniser in recognisers
        if recogniser.hint in matched_hints
        for start, end, score in recogniser.find(text)
        if score >= min_score
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
