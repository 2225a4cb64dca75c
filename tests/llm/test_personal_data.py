"""Test PII spans against reference regexes. All addresses and numbers are synthetic or published examples."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cabyield.llm import queries
from cabyield.llm.personal_data import mask_personal_data, find_spans
from cabyield.llm.recognisers import CORE_RECOGNISERS
from tests.comparing import rows
from tests.llm.corpus import stored, make_text_df


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_core_recognisers_match_reference_regexes_in_any_context():
    rng = random.Random(0)
    fragments = [
        *"a@.+- (0é🙂",
        "b@c.d",
        "25",
        "256",
        "1.2.",
        "4111 1111",
        "11111111",
        "+49 30",
        " version isbn git ",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert [span[:3] for span in find_spans(text, CORE_RECOGNISERS)] == plain_spans(
            text
        ), text
        seen_kinds.update(kind for kind, *_ in plain_spans(text))
    assert seen_kinds == set(REFERENCE_DETECTORS)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000", ["iban", "iban"]),
        ("pay GB83 WEST 1234 5698 7654 32", []),
        ("4111-1111-1111-1112", []),
        ("amex 3782 822463 10005", ["short_card"]),
        ("3782 822463 10005", []),
        ("call (202) 555-0143", ["local_phone"]),
        ("call +1 (202) 555-0143", ["phone"]),
        ("rows 202-555-0143", []),
        ("SSN 078-05-1120, SSN 000-05-1120", ["ssn"]),
        ("at 2001:db8::8a2e:7334 since 12:30:45, see a[::2]", ["ipv6"]),
    ],
)
def test_extended_recognisers_validate_checksums_and_context(text, kinds):
    assert [kind for kind, *_ in find_spans(text)] == kinds


def test_only_nearby_context_words_affect_score():
    prefixes = ("version ", "", "host" + " " * 60, "host ")
    assert [find_spans(f"{prefix}192.0.2.1")[0][3] for prefix in prefixes] == [
        0.5,
        0.75,
        0.75,
        1.0,
    ]


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 10**6}@ {'1' * 10**6} 1.2.3.{'0' * 10**4}7"
    assert [kind for kind, *_ in find_spans(text)] == ["ip"]


def test_masking_replaces_overlapping_spans_once(spark):
    texts = [
        "🙂 ann@example.org, 4111 1111 1111 1111.",
        "x@192.0.2.1",
        "clean",
        "",
        None,
    ]
    masked = [text for _, text in rows(mask_personal_data(make_text_df(spark, texts)))]
    assert masked == ["🙂 [EMAIL], [CARD].", "[EMAIL]", "clean", "", None]


def test_query_matches_reference_regexes(spark, city_extract):
    expected = []
    for row in stored(city_extract):
        spans = plain_spans(row["text"])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert rows(queries.personal_data_spans(spark, city_extract)) == expected
