"""Generate synthetic training examples for the PII model, for corpora without labelled spans.

All values are generated from random digits and letters. PII values and non-PII hard negatives are embedded in
filler text, with or without a preceding cue word, and are sometimes adjacent to each other.
"""

from __future__ import annotations

import random
import string
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    iban_remainder,
    passes_luhn,
    find_rule_spans,
)
from tickloom.llm.planting import (
    FillerTextSampler,
    build_labelled_texts,
    sample_passages,
)

# Template placeholders: # is a digit, N a digit from 2 to 9, w a word, h a hex digit and U an uppercase letter.
_PII_TEMPLATES = {
    "email": (
        "w at w dot com",
        "w.w at w dot org",
        "w [at] w [dot] net",
        "w(at)w(dot)de",
        "w##[at]w.fr",
        "w @ w.es",
        "wéw@w.fr",
        "w.w@wüw.de",
        "w AT w DOT COM",
        "w.w (at) w.w.org",
    ),
    "ip": (
        "2001:hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
        "2a0#:hhhh::hhhh",
        "fe80::hhh:hhhh:hhhh",
        "1##[.]N#[.]#[.]N#",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "################",
        "#### #### #### ####",
        "4###.####.####.####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "0N## ### ####",
        "0N ## ## ## ##",
        "0N#/#######",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "00N# ### ######",
        "0N.##.##.##.##",
    ),
    "ssn": ("1##-N#-N###", "4##-#N-###N", "5## N# N###"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "GB00 UUUU #### #### #### ##",
    ),
}
# Ambiguous formats that count as PII only when preceded by a cue word.
_CUE_REQUIRED_TEMPLATES = {
    "email": ("w.w at w.com",),
    "card": ("4### #### #### ####",),
    "phone": ("N#########", "N##-####", "N## ### ###", "0N#########"),
    "ssn": ("2##N#N###",),
}
_NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/1#/20##",
    "20##-0N-1# 1#:3#:0#",
    "$N,###,###.##",
    "N ### ###",
    "N#.######",
    "N######",
    "N########",
    "N#########",
    "1############",
    "N###############",
    "978-#-###-#####-#",
    "N.#.####.#####",
    "19##-20##",
    "19## 19## 20## 20##",
    "N# N# # N## N# N#",
    "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
    f'"{"h" * 40}"',
    "1#:3#:0#",
    "w at w.com",
    "w at w.Uw",
    "w::w",
    "UU##UU######UUU",
    "N###-#####",
    "N#.###.###",
    "N#.####, -N#.####",
    "1##.N#.#.N#",
    "w_#########",
    "/w/N#######/",
    "N## ### ###",
    "N##-####",
    "N.## N.## N.## N.##",
    "#### #### #### ####",
    "w at www.w.org",
    "Uw at w.w.net",
    "w at w.w.io/w",
    "w at w-w.de",
    "w@N.#.##",
    "w-w@N.#",
    "w@vN.#.#-w",
    "## @ N.##",
    "w at N.##",
    "w at w.w.w.w",
)


def _fill_template(template: str, rng: random.Random, filler: FillerTextSampler) -> str:
    charsets = {
        "#": string.digits,
        "N": string.digits[2:],
        "h": string.hexdigits[:16],
        "U": string.ascii_uppercase,
    }
    return "".join(
        filler.word(rng) if char == "w" else rng.choice(charsets.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            card
            for card in candidates
            if passes_luhn("".join(filter(str.isdigit, card)))
        )
    return value


def _generate_value(
    rng: random.Random, filler: FillerTextSampler
) -> tuple[str | None, str, str]:
    """Return a random (kind, cue, value) tuple. The kind is None for non-PII values, and the cue may be empty."""
    if rng.random() < 0.5:
        return (
            None,
            rng.choice(NON_PII_CUES) if rng.random() < 0.3 else "",
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng, filler),
        )
    kind = rng.choice([*_PII_TEMPLATES, "phone", "card"])
    if kind in _CUE_REQUIRED_TEMPLATES and rng.random() < 0.2:
        return (
            kind,
            rng.choice(CUES[kind]),
            _fill_template(rng.choice(_CUE_REQUIRED_TEMPLATES[kind]), rng, filler),
        )
    value = _with_check_digits(
        kind, _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng, filler)
    )
    return kind, rng.choice(CUES[kind]) if rng.random() < 0.4 else "", value


def made_up_example(
    number: int, seed: int = 0, filler: FillerTextSampler = FillerTextSampler()
) -> dict:
    """Generate one synthetic text and the (kind, start, end) spans of its PII values."""
    rng = random.Random(f"{seed}/{number}")
    text = ""
    spans = []
    for _ in range(rng.randint(1, 3)):
        kind, cue, value = _generate_value(rng, filler)
        text += filler.phrase(rng)
        if cue:
            text += rng.choice([cue, cue.capitalize()]) + rng.choice(
                [" ", ": ", " is ", " number ", " me on "]
            )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
    return {"text": text, "spans": spans}


def generate_pii_examples(
    spark: SparkSession,
    count: int = 12_000,
    seed: int = 0,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Generate `count` rows with `made_up_example`, using `text` passages from `corpus` that match no rule as filler."""
    passages = (
        []
        if corpus is None
        else [
            passage
            for passage in sample_passages(corpus)
            if not find_rule_spans(passage)
        ]
    )
    return build_labelled_texts(
        spark,
        count,
        partial(made_up_example, seed=seed, filler=FillerTextSampler(passages)),
    )
