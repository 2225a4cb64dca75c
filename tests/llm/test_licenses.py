"""Test the license scanner's filtered join against a brute-force comparison of all blocks and templates."""

from __future__ import annotations

import random
import re

import pytest

from cabyield.llm import queries
from cabyield.llm.license_notices import PHRASES, TEMPLATES
from cabyield.llm.licenses import scan_licenses
from tests.comparing import rows
from tests.llm.corpus import prose, stored, make_text_df


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_reference_matches(text, templates, threshold):
    words, matches = split(text), set()
    for label, template in templates:
        template_words = set(split(template))
        stride = next(size for size in (8, 16, 32) if size >= len(split(template)))
        for start in range(0, len(words), stride):
            containment = len(
                template_words.intersection(words[start : start + 2 * stride])
            ) / len(template_words)
            if containment >= threshold:
                matches.add((start, label, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(0)

    def make_random_text(size):
        return " ".join(
            rng.choices(
                "abcdefghijklmnopqrst", [1 / rank for rank in range(1, 21)], k=size
            )
        )

    corpus = [make_random_text(size) for size in range(120)]
    templates = [(f"t{size}", make_random_text(size)) for size in range(1, 30, 2)]

    actual = sorted(
        scan_licenses(make_text_df(spark, corpus), templates, (), threshold).collect()
    )

    for row, text in zip(actual, corpus, strict=True):
        assert list(map(tuple, row.matches)) == find_reference_matches(
            text, templates, threshold
        )


def test_labels_notices_across_lines_and_at_end_of_long_texts(spark):
    labels_by_text = {
        None: [],
        "": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "ALL RIGHTS\n * RESERVED; cc, bye; écc by; cc other by": ["reserved"],
        "Released under the GPL license": [],
        "This is free and unencumbered code, released into the public domain.": [
            "unlicense"
        ],
        f"{prose(60_000, 0)} Released under the\nMIT License.": ["mit"],
    }
    actual = rows(
        scan_licenses(make_text_df(spark, list(labels_by_text))),
        "doc_id",
        "labels",
        "n_words",
        "round(score, 2)",
    )
    assert [row[1:3] for row in actual] == [
        (labels, len(split(text))) for text, labels in labels_by_text.items()
    ]
    assert [row[3] for row in actual] == [0, 0, 1, 1, 0, 0.91, 1]


def test_query_matches_brute_force_reference(spark, city_extract):
    expected = []
    for row in stored(city_extract):
        words = split(row["text"])
        phrases = [(label, split(phrase)) for label, phrase in PHRASES]
        label_by_position = {
            i: label
            for label, phrase_words in phrases
            for i in range(len(words))
            if words[i : i + len(phrase_words)] == phrase_words
        }
        phrase_labels = set(label_by_position.values())
        all_labels = phrase_labels | {
            label for _, label, _ in find_reference_matches(row["text"], TEMPLATES, 0.9)
        }
        span = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        label_strings = ",".join(sorted(phrase_labels)), ",".join(sorted(all_labels))
        expected.append(
            (row["doc_id"], len(words), len(label_by_position), *span, *label_strings)
        )
    assert rows(queries.license_labels(spark, city_extract).drop("score")) == expected
