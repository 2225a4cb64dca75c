"""The kinds of personal data: what each looks like, how it is confirmed and which words hint at it."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

CONTEXT_CHARACTERS = 48
CONTEXT_WEIGHT = 0.25

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


@dataclass(frozen=True)
class Recogniser:
    """A PII detector: ``pattern`` finds candidates, ``confirms`` validates them, and context words adjust ``score``.

    ``hint`` is a cheap prefilter pattern that every match contains; texts without it are skipped.
    ``opening`` is the repeated character class at the start of ``pattern``, if any. Matching only from
    the start of a run of those characters finds the same spans in linear time.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[str], bool] = bool
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    opening: str | None = None

    def find(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` for the leftmost non-overlapping matches. Invalid matches are not retried."""
        regex = re.compile(self.pattern)
        run_start_regex = (
            re.compile(f"(?<!{self.opening})(?:{self.pattern})")
            if self.opening
            else regex
        )
        end = 0
        while match := regex.match(text, end) or run_start_regex.search(text, end):
            start, end = match.span()
            if self.confirms(match.group()):
                yield start, end, self._score_in_context(text, start, end)

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        words = set(_WORD_PATTERN.findall(context.lower()))
        evidence = bool(words.intersection(self.supporting)) - bool(
            words.intersection(self.opposing)
        )
        return min(1.0, max(0.0, round(self.score + CONTEXT_WEIGHT * evidence, 6)))


def passes_luhn(number: str) -> bool:
    """Return whether the digits in ``number`` pass the Luhn (mod 10) checksum."""
    digits = reversed(_extract_digits(number))
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the ISO 7064 mod-97 checksum, ignoring spaces."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _extract_digits(span: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", span)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    # Avoid false positives: slices and scope operators in source code parse as addresses of one or two groups.
    return len(span.replace(":", " ").split()) >= 3


def _is_social_security_number(span: str) -> bool:
    area, group, serial = span.split("-")
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


_ADDRESS_WORDS = ("ip", "address", "host", "client", "server", "login")
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)
_CATALOGUE_WORDS = ("isbn", "serial", "order", "invoice", "tracking", "sku", "part")

# PII identifiable by format alone. These recognisers score at least 0.5 in any context.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        score=0.9,
        supporting=("email", "mail", "mailto", "contact", "courriel", "correo"),
        opposing=("git", "ssh", "npm"),
        opening="[A-Za-z0-9._%+-]",
    ),
    Recogniser(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        hint=r"\.[0-9]+\.[0-9]",
        score=0.75,
        confirms=_is_ipv4,
        supporting=_ADDRESS_WORDS,
        opposing=("version", "release", "build", "section"),
        opening="[0-9]",
    ),
    Recogniser(
        "card",
        "[0-9](?:[ -]?[0-9])+",
        hint="[0-9]",
        score=0.75,
        confirms=lambda span: 16 <= len(_extract_digits(span)) <= 19
        and passes_luhn(span),
        supporting=_CARD_WORDS,
        opposing=_CATALOGUE_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.75,
        confirms=lambda span: 8 <= len(_extract_digits(span)) <= 15,
        supporting=_PHONE_WORDS,
        opposing=_CATALOGUE_WORDS,
    ),
)

# Additional recognisers. Those with a base score below 0.5 need a supporting context word to be reported by default.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9][A-Z]?)?)\b",
        hint="[0-9]",
        score=0.85,
        confirms=lambda span: len(span.replace(" ", "")) >= 15 and passes_mod_97(span),
        supporting=("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
        opposing=_CATALOGUE_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        hint=":[0-9A-Fa-f]{0,4}:",
        score=0.6,
        confirms=_is_ipv6,
        supporting=_ADDRESS_WORDS,
        opposing=("fingerprint", "checksum"),
    ),
    Recogniser(
        "short_card",
        r"(?<![\w-])(?<![0-9] )[34](?:[ -]?[0-9]){12,14}(?![ -]?[0-9]|\w)",
        hint="[0-9]",
        score=0.4,
        confirms=passes_luhn,
        supporting=_CARD_WORDS,
        opposing=_CATALOGUE_WORDS,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9]|\w)",
        hint="[0-9]",
        score=0.4,
        supporting=_PHONE_WORDS,
        opposing=_CATALOGUE_WORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-",
        score=0.4,
        confirms=_is_social_security_number,
        supporting=("ssn", "social", "security", "taxpayer"),
        opposing=_CATALOGUE_WORDS,
    ),
)

RECOGNISERS = CORE_RECOGNISERS + EXTENDED_RECOGNISERS
