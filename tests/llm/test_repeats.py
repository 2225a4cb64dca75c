"""Test suffix-array deduplication against a brute-force index of every fixed-length substring."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from cabyield.llm import queries
from cabyield.llm.repeats import remove_repeats
from cabyield.llm.segments import Segmenter
from cabyield.llm.suffix_order import longest_previous_factors, suffix_array
from cabyield.session import changed_settings
from tests.comparing import rows
from tests.llm.corpus import MULTI_TASK_CONF, prose, stored, table, make_text_df


def remove_repeats_reference(corpus, length, keep_first):
    """Return the removed byte ranges and remaining bytes for each document."""
    contents = [(text or "").encode() for text in corpus]
    masks = [bytearray(len(content)) for content in contents]
    first_seen = {}
    for doc_id, content in enumerate(contents):
        for start in range(len(content) - length + 1):
            first = first_seen.setdefault(
                content[start : start + length], (doc_id, start)
            )
            if first != (doc_id, start):
                for match_doc_id, offset in (
                    [(doc_id, start)] if keep_first else [(doc_id, start), first]
                ):
                    masks[match_doc_id][offset : offset + length] = b"\1" * length
    spans = ([match.span() for match in re.finditer(b"\1+", mask)] for mask in masks)
    remaining = (
        bytes(byte for byte, is_removed in zip(*pair) if not is_removed)
        for pair in zip(contents, masks)
    )
    return list(zip(spans, remaining))


def collect_removal_results(result_df):
    return [
        ([tuple(span) for span in row.removed], row.kept_bytes)
        for row in sorted(result_df.collect())
    ]


def test_longest_previous_factors_match_brute_force():
    for seed in range(40):
        content, depth = (
            bytes(random.Random(seed).choices(b"\0a\xff", k=8 + 2 * seed)),
            8,
        )
        prefixes = [
            content[start : start + depth] for start in range(len(content) - depth + 1)
        ]

        order, lcp = suffix_array(
            np.frombuffer(content, np.uint8), np.arange(len(prefixes)), depth
        )
        factors, sources = longest_previous_factors(order, lcp)

        assert [prefixes[start] for start in order] == sorted(prefixes)
        for start, factor, source in zip(order, factors, sources):
            match_lengths = [
                len(commonprefix([prefixes[start], earlier]))
                for earlier in prefixes[:start]
            ]
            assert factor == max(match_lengths, default=0) and (
                factor == 0 or match_lengths[order[source]] == factor
            )


@pytest.mark.parametrize(
    ("length", "width"), [(1, 1), (5, 2), (40, 1), (40, 7), (40, 31)]
)
def test_segmenter_emits_each_suffix_once_and_buckets_equal_prefixes_together(
    length, width
):
    rng = random.Random(length)
    segmenter = Segmenter(length)
    content = b"".join(
        rng.choices([prose(9, seed).encode() for seed in range(4)] + [b"a" * 50], k=60)
    )
    buckets, starts = {}, []
    for start, suffixes, offset, *_ in segmenter.segments(content):
        for piece_start, bucket, piece in segmenter.pieces(
            content, start, suffixes, offset, width
        ):
            assert (
                content.startswith(piece, piece_start) and len(piece) - length < width
            )
            for pos in range(len(piece) - length + 1):
                starts.append(piece_start + pos)
                assert buckets.setdefault(piece[pos : pos + length], bucket) == bucket
    assert sorted(starts) == list(range(len(content) - length + 1))
    assert width > 1 or max(Counter(buckets.values()).values()) == 1


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket"),
    [(11, True, 40), (11, False, 10**6), (60, False, 200)],
)
def test_dense_repeat_removal_matches_reference_across_bucket_sizes(
    spark, length, keep_first, bucket
):
    rng = random.Random(length)
    shared = prose(14, "shared")
    corpus = ["".join(rng.choices("abé", k=rng.randrange(150))) for _ in range(40)]
    corpus += [f"{prose(5, n)}{shared[n % 30 :]}{prose(5, -n)}" for n in range(60)]
    corpus += [
        None,
        "",
        "z" * 300,
        "xy" * 90,
        *corpus[:3],
        shared[: length - 1],
        shared[:length],
    ]

    with changed_settings(spark, MULTI_TASK_CONF):
        result = collect_removal_results(
            remove_repeats(make_text_df(spark, corpus), length, keep_first, bucket)
        )

    assert result == remove_repeats_reference(corpus, length, keep_first)


def test_keeps_first_occurrence_and_matches_never_span_document_boundaries(spark):
    long_text = prose(25_000, 1)
    other = prose(60, 2, "west")[:300]
    corpus = [
        long_text,
        f"#{long_text[1000:]}",
        other[:150],
        other[150:],
        other,
        f"{other}!{other}",
    ]
    result = collect_removal_results(remove_repeats(make_text_df(spark, corpus)))
    assert [remaining.decode() for _, remaining in result] == [
        long_text,
        "#",
        other[:150],
        other[150:],
        other,
        "!",
    ]


def test_rows_with_duplicate_or_null_ids_remain_separate_documents(spark):
    records = [
        (1, "abcde"),
        (1, "abcde"),
        (1, "vwxyz"),
        (None, "-abcde"),
        (None, "12345"),
        (2, "123é"),
        (3, "123è"),
    ]
    result_df = remove_repeats(
        table(spark, records, "doc_id long, text string"), min_bytes=4
    )
    assert [
        text for _, text in rows(result_df, "doc_id", "kept_text")
    ] == "- 12345 abcde abcde vwxyz 123é �".split()


def test_repeated_passages_query_removes_every_occurrence(spark, small_extract):
    corpus = [row["text"] for row in stored(small_extract)]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (text, (spans, remaining)) in enumerate(
            zip(corpus, remove_repeats_reference(corpus, 200, keep_first=False))
        )
    ]
    assert rows(queries.repeated_passages(spark, small_extract)) == expected
