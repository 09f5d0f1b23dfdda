"""Find spans in a single text that may contain a secret: strict rule matches and looser candidates.

Every pattern runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("assign", "access", "hex", "password", "token", "private_key")
RULE_KINDS = KINDS[:3]

# Keyword fragments that indicate a credential, in English, German, French and Spanish.
_SECRET_KEYWORDS = (
    "pass|pwd|secret|token|key|auth|credential|bearer|kennwort|contrase|clave"
)

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

# Matches a keyword, the rest of its identifier, and any separator before the value.
_KEYWORD_PATTERN = re.compile(
    rf"""(?ai:{_SECRET_KEYWORDS})[\w-]*+["']?(?: *+(?::=|=>|[:=>]) *+|(?: (?:is|was|ist|est|es))?:? ++)?["']?"""
)
_VALUE_PATTERN = re.compile(r"""[^\s"'<>]++""")
_QUOTED_VALUE_PATTERN = re.compile(r"""(?<=[ :=>])(["'])((?:\\.|(?!\1).)++)\1""")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_.-]{16,}+={0,2}")
_NON_WORD_PATTERN = re.compile(
    r"[A-Za-z][^A-Za-z0-9]?[0-9]|[0-9][^A-Za-z0-9]?[A-Za-z]|[a-z][A-Z]"
)
# Matches a code identifier of three or more words (e.g. camelCase or snake_case), with an optional numeric suffix.
_IDENTIFIER_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?=_))[_-]?){3,}+v?[0-9]*+"
)
# Matches a PEM block through its END line or, if it is truncated, through its last base64 line.
_PEM_BLOCK_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]++-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]++-----|(?:\s++[A-Za-z0-9+/=]{16,}+)++)"
)
_MIN_VALUE_LENGTH = 6
_FAR, _NEAR, _AFTER = 36, 14, 8

# Texts that don't match this pattern have no spans of any kind. The syntax is also RE2-compatible.
PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS})|[A-Za-z0-9+/_.-]{{16}}|://|-----BEGIN "


class Span(NamedTuple):
    """A half-open range [`start`, `end`) of code points. Spans sort by start and then by the order of `KINDS`."""

    start: int
    kind: int
    end: int

    @property
    def is_matched(self) -> bool:
        return self.kind < len(RULE_KINDS)


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, excluding those below its minimum length.

    The rules match a value of 6 or more characters assigned to a name such as `password` (the span starts at the
    name), an access key id of 20 or more characters, and 24 or more lower-case hexadecimal digits.
    """
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = (
        assignments,
        _ACCESS_KEY_PATTERN.finditer(text),
        _HEX_PATTERN.finditer(text),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )


def _find_keyword_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of the value after each keyword, minus trailing punctuation. Skip keywords inside a value.

    A quoted value extends to the closing quote on the same line, since passphrases contain spaces.
    """
    last_value_end = 0
    for keyword in _KEYWORD_PATTERN.finditer(text):
        if (
            keyword.end() >= last_value_end
            and text[keyword.end() - 1] in " :=>\"'"
            and (value := _VALUE_PATTERN.match(text, keyword.end()))
        ):
            last_value_end = value.end()
            quoted = _QUOTED_VALUE_PATTERN.match(text, keyword.end() - 1)
            if (
                length := len(quoted[2] if quoted else value[0].rstrip(".,;:)"))
            ) >= _MIN_VALUE_LENGTH:
                yield value.start(), value.start() + length


def _find_opaque_tokens(
    text: str, start: int, end: int, with_identifiers: bool
) -> Iterator[tuple[int, int]]:
    for match in _TOKEN_PATTERN.finditer(text, start, end):
        value = match[0].rstrip(".")
        if _NON_WORD_PATTERN.search(value) and (
            with_identifiers or not _IDENTIFIER_PATTERN.fullmatch(value)
        ):
            yield match.start(), match.start() + len(value)


def find_candidate_spans(text: str, with_identifiers: bool = False) -> Iterator[Span]:
    """Yield possible secrets beyond the strict rules. Most are harmless, and spans of different kinds may overlap.

    A `password` follows a keyword or the username in a URL. A `token` is a run of 16 or more characters that mixes
    letters with digits or capitals. A `private_key` is a PEM block, whose lines are not also reported as tokens.

    Identifiers such as `openFileHandler2` count as tokens only if `with_identifiers` is set. Training uses this to
    teach the network to distinguish words from random letters. After a keyword they always count as passwords.
    """
    password_kind, token_kind, private_key_kind = range(len(RULE_KINDS), len(KINDS))
    passwords = {
        *_find_keyword_values(text),
        *(match.span(1) for match in _URL_PASSWORD_PATTERN.finditer(text)),
    }
    yield from (Span(start, password_kind, end) for start, end in sorted(passwords))
    pem_blocks = [match.span() for match in _PEM_BLOCK_PATTERN.finditer(text)]
    yield from (Span(start, private_key_kind, end) for start, end in pem_blocks)
    for (_, gap_start), (gap_end, _) in zip(
        [(0, 0), *pem_blocks], [*pem_blocks, (len(text), 0)]
    ):
        tokens = _find_opaque_tokens(text, gap_start, gap_end, with_identifiers)
        yield from (
            Span(start, token_kind, end)
            for start, end in tokens
            if (start, end) not in passwords
        )


def extract_span_context(text: str, span: Span) -> tuple[str, str, str, str]:
    """Return the network's inputs for a span: wide left context, narrow left context, span text and right context."""
    left_context = text[max(0, span.start - _FAR) : span.start]
    return (
        left_context,
        left_context[-_NEAR:],
        text[span.start : span.end],
        text[span.end : span.end + _AFTER],
    )
