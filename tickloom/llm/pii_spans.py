"""Find PII spans in a single text: strict rule matches, and candidates for a model to classify.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
RULE_KINDS = KINDS[:4]

# Context words that indicate each kind of PII, followed by those that indicate a non-PII number.
CUES = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write",
        "reach",
        "courriel",
        "correo",
    ),
    "ip": ("ip", "ipv6", "address", "host", "client", "login", "connected"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ref",
    "tracking",
    "total",
    "price",
    "build",
    "sku",
)

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL_PATTERN)
_EMAIL_NEXT = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VERSION_SUFFIX = re.compile(r"@v?[0-9]++(?:\.[0-9]++){1,2}\Z")

# The domain part of an email address, including obfuscated forms such as "at example dot org".
_DOMAIN_LABEL = "[0-9A-Za-zÀ-ÖØ-öø-ɏ-]+"
_AT = r"(?:@ ?|[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?:\.| (?:dot|DOT) | ?[\[(](?:dot|DOT)[\])] ?)"
_DOMAIN = f"{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})+"
_LOOSE_DOMAIN = re.compile(_DOMAIN)
_REVERSED_LOCAL_PART = re.compile(r" ?[\w.%+'-]+")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[0-9]++(?:[ ()./ -]{1,3}+[0-9]++)*+")
_HEX_GROUPS = re.compile(r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]*+")
_HEX_GROUP = re.compile(r"[0-9A-Fa-f]{0,4}\Z")
_DEFANGED_IP = re.compile(r"[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
_DATE = re.compile(
    r"(?:19|20)[0-9]{2}([-/.])[01][0-9]\1[0-3][0-9]|[0-3][0-9]([-/.])[0-3][0-9]\2(?:19|20)[0-9]{2}"
)
_WORD = re.compile(r"[\w-]+")
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(12, 20),
    "ssn": range(9, 10),
}
_MAX_DIGITS = max(lengths[-1] for lengths in _DIGIT_COUNTS_BY_KIND.values())
_CONTEXT_CHARS = 40
_COUNTED_SUBSTRINGS = (
    " ",
    "-",
    ".",
    "/",
    "(",
    ")",
    "+",
    ":",
    "[",
    "@",
    "dot",
    " at ",
    "www",
)

# Text that does not match this pattern contains no rule matches or candidates. The syntax is RE2-compatible.
PREFILTER_PATTERN = rf"[0-9]|{_DOMAIN}|:[A-Fa-f]*:"


class Span(NamedTuple):
    """A half-open range of code points, [start, end). Spans sort by start, then by the order of `KINDS`."""

    start: int
    kind: int
    end: int


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    value = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _is_ipv4(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _DIGITS.findall(value)
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    position = 0
    while "@" in text and (
        match := _EMAIL_HERE.match(text, position) or _EMAIL_NEXT.search(text, position)
    ):
        yield match
        position = match.end()


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    All four octets of an IP address must be at most 255, a card number must have 12 to 19 digits and pass the Luhn
    check, and a phone number must start with + and have 9 to 15 digits.
    """
    matches_by_kind = (
        _find_emails(text),
        (m for m in _IP.finditer(text) if _is_ipv4(m[0])),
        (
            m
            for m in _CARD.finditer(text)
            if 12 <= len(digits := _extract_digits(m[0])) <= 19 and passes_luhn(digits)
        ),
        (m for m in _PHONE.finditer(text) if 9 <= len(_extract_digits(m[0])) <= 15),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )


def is_package_version(text: str, span: Span) -> bool:
    """Return whether a span is a package specifier like `name@1.2.3`, which the email rule also matches."""
    return KINDS[span.kind] == "email" and bool(
        _VERSION_SUFFIX.search(text, span.start, span.end)
    )


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield each run of consecutive digit groups once for every kind that allows its digit count."""
    for number in _NUMBER.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *number.span())]
        for first_index, (start, _) in enumerate(groups):
            num_digits = 0
            for group_start, end in groups[first_index : first_index + _MAX_DIGITS]:
                if (num_digits := num_digits + end - group_start) > _MAX_DIGITS:
                    break
                for kind, lengths in _DIGIT_COUNTS_BY_KIND.items():
                    if num_digits in lengths:
                        has_prefix = kind == "phone" and text[start - 1 : start] in (
                            "+",
                            "(",
                        )
                        yield Span(start - has_prefix, KINDS.index(kind), end)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all spans that might be PII. Candidates may overlap, and most are false positives."""
    yield from _find_number_spans(text)
    prev_domain_start = 0
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _REVERSED_LOCAL_PART.match(
            text[prev_domain_start : domain.start()][::-1]
        ):
            yield Span(
                domain.start() - local_part.end(), KINDS.index("email"), domain.end()
            )
        prev_domain_start = domain.start()
    for hex_groups in _HEX_GROUPS.finditer(text):
        start = _HEX_GROUP.search(
            text, max(0, hex_groups.start() - 4), hex_groups.start()
        ).start()
        yield Span(start, KINDS.index("ip"), hex_groups.end())
    for kind, pattern in (("ip", _DEFANGED_IP), ("iban", _IBAN)):
        yield from (
            Span(match.start(), KINDS.index(kind), match.end())
            for match in pattern.finditer(text)
        )


def _is_well_formed(kind: str, value: str, digits: str) -> bool:
    match kind:
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value) == 1
        case "ssn":
            return (
                "001" <= digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "email":
            tld = "".join(_WORD.findall(value)[-1:])
            return (
                tld.isalpha()
                and (tld.islower() or tld.isupper())
                and 2 <= len(tld) <= 4
            )
        case "ip":
            try:
                return (
                    len(value) > 6
                    and ipaddress.ip_address(value.replace("[.]", ".")) is not None
                )
            except ValueError:
                return False
    return value.count("(") == value.count(")")


def _adjacency_score(adjacent_chars: str) -> int:
    """Score a span boundary from 0 (standalone) to 4 (mid-token), given the two adjacent characters, nearest first."""
    if adjacent_chars[:1].isalnum():
        return 4
    if adjacent_chars[1:].isdigit():
        return 2 if adjacent_chars[0].isspace() else 3
    return int(adjacent_chars[:1] in ("$", "€", "#", "_", "/", "-", "=", "+"))


def extract_span_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's format and surrounding context as a feature vector of small integers."""
    kind = KINDS[span.kind]
    value = text[span.start : span.end]
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    group_sizes = [len(group) for group in groups] or [0]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    preceding_words = _WORD.findall(before.lower())[::-1]
    cue_distances = [
        next((i for i, word in enumerate(preceding_words) if word in cues), 9)
        for cues in (CUES[kind], NON_PII_CUES)
    ]
    return [
        *(span.kind == kind_index for kind_index in range(len(KINDS))),
        _is_well_formed(kind, value, digits),
        bool(_DATE.search(value)),
        len(value),
        len(digits),
        int(digits[:1] or 0),
        len(groups),
        group_sizes[0],
        group_sizes[len(group_sizes) // 2],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        *(value.lower().count(substring) for substring in _COUNTED_SUBSTRINGS),
        _adjacency_score(before[::-1][:2]),
        _adjacency_score(after[:2]),
        *cue_distances,
    ]
