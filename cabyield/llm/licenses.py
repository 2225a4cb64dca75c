"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

A block of text matches a template if it contains at least ``min_containment`` of the template's distinct
words. Blocks are sliding windows two strides long. The stride is the smallest power of two, at least 8,
that fits the template, so a notice is always fully contained in some block. Words are ranked by ascending
corpus frequency, and three filters prune candidate pairs with no false negatives (Xiao et al., 2008):

- prefix: a block allowed to miss ``k`` of a template's words must contain one of its ``k + 1`` rarest;
- length: the block must contain at least the required number of template words;
- position: at least that many must remain, counting from the rarest shared word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabyield.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_and_release_shuffles,
    spread,
    text_or_empty,
)
from cabyield.llm.license_notices import PHRASES, TEMPLATES
from cabyield.operators.joins import MAX_BROADCAST_ROWS
from cabyield.sources.tables import values

MIN_CONTAINMENT = 0.9

LicenseNotices = Sequence[tuple[str, str]]

# Any non-alphanumeric ASCII character is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_STRIDE = 8


def scan_licenses(
    docs: DataFrame,
    templates: LicenseNotices = TEMPLATES,
    phrases: LicenseNotices = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan each row's ``text`` for license phrases and templates, ignoring case.

    Returns ``doc_id``, ``n_words``, ``phrases`` (the ``start`` word offset and ``label`` of each phrase
    occurrence), ``matches`` (``start``, ``label`` and ``containment`` of each matching block), the sorted
    ``labels`` of both, and ``score``: 1 if a phrase matches, otherwise the highest containment, or 0.

    Null text is treated as empty. Rows with a null or duplicate id are scored on their own text. All tied
    templates are reported. Long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    masked_docs = _mask_non_notice_words(docs, [*templates, *phrases])
    match = F.struct("start", "label", "containment")
    matches = _find_matching_blocks(masked_docs, templates, min_containment).groupBy(
        *DOCUMENT_KEY
    )
    matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))
    results = _with_phrases(masked_docs, phrases).join(
        matches, list(DOCUMENT_KEY), "left"
    )
    return results.withColumn("matches", F.coalesce("matches", F.array())).selectExpr(
        "doc_id",
        "n_words",
        "phrases",
        "matches",
        "sort_array(array_union(phrases.label, matches.label)) AS labels",
        "if(size(phrases) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def _mask_non_notice_words(docs: DataFrame, notices: LicenseNotices) -> DataFrame:
    """Blank out the words that do not appear in any notice. This is the only scan of the corpus."""
    vocabulary = sorted(
        {word for _, text in notices for word in _tokenize_notice(text)}
    )
    words = F.array_remove(F.split(F.lower(text_or_empty()), _SEPARATOR_PATTERN), "")
    tokenized = spread(docs).select(*document_key(), "doc_id", words.alias("words"))
    masked_text = F.array_join(
        F.transform("words", lambda word: F.when(word.isin(vocabulary), word)), " ", ""
    )
    return checkpoint_and_release_shuffles(
        tokenized.withColumns(
            {"n_words": F.size("words").cast("long"), "outline": masked_text}
        ).drop("words")
    )


def _with_phrases(masked_docs: DataFrame, phrases: LicenseNotices) -> DataFrame:
    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            rest_matches = (
                F.get("words", index + offset) == phrase[offset]
                for offset in range(1, len(phrase))
            )
            is_match = reduce(and_, rest_matches, word == phrase[0])
            return F.when(
                is_match,
                F.struct(
                    index.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )

        return F.array_compact(F.transform("words", match_at))

    phrases = [(label, _tokenize_notice(text)) for label, text in phrases]
    has_phrase = reduce(
        or_,
        (F.col("outline").contains(" ".join(phrase)) for _, phrase in phrases),
        F.lit(False),
    )
    tokenized = masked_docs.withColumn(
        "words", F.when(has_phrase, F.split("outline", " ")).otherwise(F.array())
    )
    empty_array = F.array().cast("array<struct<start: long, label: string>>")
    occurrences = F.concat(
        empty_array, *(find_occurrences(label, phrase) for label, phrase in phrases)
    )
    return tokenized.withColumn("phrases", F.sort_array(occurrences)).drop(
        "outline", "words"
    )


def _find_matching_blocks(
    masked_docs: DataFrame, templates: LicenseNotices, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"min_containment must be above 0 and at most 1, not {min_containment}"
        )
    # posexplode_outer stops Spark from splitting each text a second time just to check for an empty array.
    words = masked_docs.withColumn("words", F.split("outline", " "))
    words = words.select("*", F.posexplode_outer("words").alias("at", "word")).filter(
        "word != ''"
    )
    ranked_words = _sort_by_frequency(
        words, {word for _, text in templates for word in _tokenize_notice(text)}
    )
    ranks = _broadcast_lookup(
        masked_docs, list(enumerate(ranked_words)), "rank int, word string"
    )
    template_sets = _build_template_sets(templates, ranked_words, min_containment)
    template_sets = _broadcast_lookup(
        masked_docs,
        template_sets,
        "template int, label string, stride int, required int, wanted array<int>",
    )
    prefixes = template_sets.selectExpr(
        "template",
        "stride",
        "required",
        "explode(slice(wanted, 1, size(wanted) - required + 1)) AS rank",
    )

    blocks = _find_candidate_blocks(
        words, prefixes.join(ranks, "rank").select("word", "stride").distinct(), ranks
    )
    probes = blocks.select("*", F.posexplode("present").alias("passed", "rank"))
    length_filter = F.size("present") >= F.col("required")
    position_filter = F.size("present") - F.col("passed") >= F.col("required")
    candidates = probes.join(F.broadcast(prefixes), ["stride", "rank"]).filter(
        length_filter & position_filter
    )
    pairs = candidates.join(
        template_sets.select("template", "label", "wanted"), "template"
    )
    pairs = pairs.withColumn("shared", F.array_intersect("present", "wanted"))
    # Deduplicate pairs by keeping only the row for the rarest shared word.
    verified = pairs.filter("size(shared) >= required AND array_min(shared) = rank")
    return verified.withColumn("containment", F.size("shared") / F.size("wanted"))


def _sort_by_frequency(words: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency, breaking ties alphabetically."""
    vocabulary_df = _broadcast_lookup(
        words, [(word,) for word in vocabulary], "word string"
    )
    counts = dict(
        words.join(vocabulary_df, "word", "left_semi").groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_template_sets(
    templates: LicenseNotices, ranked_words: Sequence[str], min_containment: float
) -> list[tuple]:
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words)}
    rows = []
    for template_id, (label, text) in enumerate(templates):
        words = _tokenize_notice(text)
        ranks = sorted({rank_by_word[word] for word in words})
        stride = max(_MIN_STRIDE, 2 ** (len(words) - 1).bit_length())
        rows.append(
            (
                template_id,
                label,
                stride,
                math.ceil(Fraction(str(min_containment)) * len(ranks)),
                ranks,
            )
        )
    return rows


def _find_candidate_blocks(
    words: DataFrame, prefix_words: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Return the blocks containing a prefix word, with the sorted ranks of their template words in ``present``."""
    hits = words.join(F.broadcast(prefix_words), "word")
    block_starts = hits.withColumn(
        "start", F.expr("explode(array(at - at % stride, at - at % stride - stride))")
    )
    block_words = block_starts.filter("start >= 0").selectExpr(
        *DOCUMENT_KEY,
        "stride",
        "start",
        "explode(array_distinct(slice(words, start + 1, 2 * stride))) AS word",
    )
    blocks = block_words.join(ranks, "word").groupBy(*DOCUMENT_KEY, "stride", "start")
    return blocks.agg(F.sort_array(F.collect_set("rank")).alias("present"))


def _tokenize_notice(notice: str) -> list[str]:
    words = [word for word in re.split(_SEPARATOR_PATTERN, notice.lower()) if word]
    if not words:
        raise ValueError(f"the notice {notice!r} has no words")
    return words


def _broadcast_lookup(df: DataFrame, rows: Sequence[tuple], schema: str) -> DataFrame:
    if len(rows) > MAX_BROADCAST_ROWS:
        raise ValueError("too many templates or template words for one scan")
    return F.broadcast(values(df.sparkSession, rows, StructType.fromDDL(schema)))
