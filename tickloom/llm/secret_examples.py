"""Synthetic training examples for the secret scanner, for corpora that have no labels.

All values are randomly generated. Secrets and harmless look-alikes (hard negatives) are embedded in passages from
the corpus itself, so the network learns realistic context around a candidate.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.planting import (
    FillerTextSampler,
    build_labelled_texts,
    sample_passages,
)
from tickloom.llm.secret_spans import find_rule_spans

# Template syntax: <a20> is 20 characters from alphabet a, and <a20-40> is 20 to 40. <w> is a lower-case word, <W> a
# capitalised word and <C> an upper-case word. § marks where the value is inserted.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "l": string.ascii_lowercase + string.digits,
    "U": string.ascii_uppercase + string.digits,
    "h": string.hexdigits[:16],
    "H": string.hexdigits[:16].upper(),
    "d": string.digits,
    "s": string.ascii_lowercase,
    "p": "!#$%&*?@^_",
    "x": string.ascii_letters + string.digits + "!#$%&*?^_",
}
_PLACEHOLDER = re.compile(rf"<([wWC])>|<([{''.join(_ALPHABETS)}])(\d+)(?:-(\d+))?>")

# Tokens that are recognisable as secrets without any context.
_TOKEN_TEMPLATES = (
    "ghp_<a36>",
    "glpat-<u20>",
    "xoxb-<d12>-<d12>-<a24>",
    "sk_live_<a24>",
    "sk-<a48>",
    "AIza<u35>",
    "ASIA<U16>",
    "AKIA<U16>",
    "npm_<a36>",
    "SG.<u22>.<u43>",
    "eyJ<u17-33>.eyJ<u30-90>.<u43>",
    "<s2-5>_<a24-48>",
    "<s2-4>-<u24-48>",
    "<s2-5>_<s3-4>_<a20-40>",
    "<a32-64>",
)
# Values that may be secret or harmless, depending on the preceding context.
_OPAQUE_TEMPLATES = (
    "<h32>",
    "<h40>",
    "<h64>",
    "<H32>",
    "<H40>",
    "<H64>",
    "<b40>",
    "<b22>==",
    "<b43>=",
    "<l16-32>",
    "<U16-32>",
    "<a16-24>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
)
_PASSWORD_TEMPLATES = (
    "<W><d2-4><p1>",
    "<w><w><d2-4>",
    "<W><p1><w><d1-3>",
    "<x8-20>",
    "<a8-14>",
    "<W><W><d1-4>",
    "<l8-12><d1><p1>",
    "<W><d1><w><p1><d1-2>",
)
# Values that contain spaces and so appear in quotes: passphrases and UI messages.
_PASSPHRASE_TEMPLATES = (
    "<w> <w> <w> <w>",
    "<w> <w> <w> <w> <w>",
    "<w> <W> <w> <d1-4>",
    "<W><d1-2> <w><p1> <w>",
    "<x4> <x4-9>",
)
_MESSAGE_TEMPLATES = (
    "Enter your <w>",
    "Please <w> the <w> <w>.",
    "<W> <w> is required",
    "Invalid <w>",
    "<W> <w> <w> <w>?",
)
_SECRET_NAMES = (
    "password",
    "Password",
    "DB_PASSWORD",
    "passwd",
    "pwd",
    "<w>_pass",
    "passphrase",
    "secret",
    "client_secret",
    "SECRET_KEY",
    "<C>_SECRET",
    "token",
    "TOKEN",
    "access_token",
    "authToken",
    "<C>_TOKEN",
    "api_key",
    "apiKey",
    "X-Api-Key",
    "<w>_secret_access_key",
    "private_key",
    "auth",
    "credentials",
    "Passwort",
    "Kennwort",
    "mot de passe",
    "contraseña",
    "clave",
    "<w>_key",
    "<C>_KEY",
    "key",
)
_NON_SECRET_NAMES = (
    "commit",
    "revision",
    "sha256",
    "SHA1",
    "md5",
    "checksum",
    "digest",
    "etag",
    "id",
    "request_id",
    "uuid",
    "order",
    "trace-id",
    "fingerprint",
    "serial",
    "integrity",
    "build",
    "tracking number",
    "public_key",
    "cache_key",
    "<w>Id",
)
_ASSIGNMENT_TEMPLATES = (
    "{}=§",
    "{} = §",
    '{} = "§"',
    "{}='§'",
    "{}: §",
    '"{}": "§"',
    "{} => '§'",
    '{} := "§"',
    "export {}=§",
    "--{} §",
    "--{}=§",
    "the {} is §",
    "my {} was §",
    "{} §",
    "<{0}>§</{0}>",
)
_QUOTED_ASSIGNMENT_TEMPLATES = tuple(
    template for template in _ASSIGNMENT_TEMPLATES if template[-1] in "\"'"
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer §",
    "Authorization: Basic §",
    "https://<w>:§@<w>.com/<w>",
    "postgres://<w>:§@<w>:5432/<w>",
    "<s4-7>://<w>:§@<w>.<w>.net",
)
_DUMMY_VALUE_TEMPLATES = (
    "${<C>_<C>}",
    "$<C>_<C>",
    "{{<w>}}",
    "********",
    "xxxxxxxx",
    "XXXXXXXXXXXXXXXX",
    "YOUR_<C>_HERE",
    "your-<w>-here",
    "[REDACTED]",
    "os.environ[",
    "process.env.<C>",
    "<w>.<w>",
    "get<W>()",
    "self.<w>",
    "required",
    "expired",
    "invalid",
    "undefined",
    "<w><w>",
    "<w><w>",
    "<W><w>",
    "<w>-<w>",
)
_NON_SECRET_TEMPLATES = (
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<H8>-<H4>-<H4>-<H4>-<H12>",
    "<h40>",
    "/<w>/<w><d1>/<w>/<w>.<s3>",
    "<w><W><W><W><W>",
    "<W><W><W><W><d1-2>",
    "<w>_<w>_<w>_v<d1>",
    "<C>_<C>_<C>_<d2>",
    "https://www.<w>.com/<w>/<d4>/<w>-<w>-<w>",
    "https://<w>.org/watch?v=<u11>",
    "<w><w>.<d2>@<w><d1>.<w><w>.com",
    "<w>.<w><d2>@<w>.<w>.org",
    "IMG_<d8>_<d6>.jpg",
    "<w><d1-2>.<w><w>.<w>.net",
    "<w>-<d1>.<d2>.<d1>-linux-x86_64.tar.gz",
    "20<d2>-0<d1>-1<d1>T<d2>-<d2>-<d2>Z",
    "10.<d4>/<s1><d5>-<d3>-<d4>-<d1>",
    "org.<w>.<w>.<W><W><W>",
    "data:image/png;base64,iVBOR<b60-160>",
    "DE<d20>",
    "ssh-rsa AAAAB3<b60-160>",
    'integrity="sha384-<b64>"',
    "<w>-<w>-<w>-<w>-<d4>",
    "<W>-<W>-<d4>-<W>.pdf",
    "<w>-<h8-10>-<l5>",
    "the author <W><w>",
    "a key <w><w>",
    "passed <w><w>",
    "keywords: <w><w>",
    "passage <w><w><p3>",
    "authentication <w><w>",
    "tokens <C><C>!!",
    "secretary <W><w>",
)
# PEM block labels, mapped to whether the block's content is secret.
_PEM_LABEL_IS_SECRET = {
    "PRIVATE KEY": True,
    "RSA PRIVATE KEY": True,
    "OPENSSH PRIVATE KEY": True,
    "PGP PRIVATE KEY BLOCK": True,
    "PUBLIC KEY": False,
    "RSA PUBLIC KEY": False,
    "CERTIFICATE": False,
    "PGP SIGNATURE": False,
}


def fill_template(template: str, rng: random.Random, filler: FillerTextSampler) -> str:
    """Replace each placeholder in `template` with a random value."""

    def expand_placeholder(placeholder: re.Match) -> str:
        word_case, alphabet, min_length, max_length = placeholder.groups()
        if word_case:
            return {"w": str.lower, "W": str.capitalize, "C": str.upper}[word_case](
                filler.word(rng)
            )
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _sample_templates(rng: random.Random) -> tuple[str, str, bool]:
    """Return a random (context template, value template, is_secret) tuple."""

    def sample_assignment(
        names: Sequence[str], templates: Sequence[str] = _ASSIGNMENT_TEMPLATES
    ) -> str:
        return rng.choice(templates).format(rng.choice(names))

    pem_label = rng.choice(list(_PEM_LABEL_IS_SECRET))
    pem_ending = (
        f"<b8-60>\n-----END {pem_label}-----" if rng.random() < 0.75 else "<b16-60>"
    )
    pem_block = (
        f"-----BEGIN {pem_label}-----\n" + "<b64>\n" * rng.randint(1, 5) + pem_ending
    )
    weighted_options = (
        (3, "§", _TOKEN_TEMPLATES, True),
        (
            4,
            sample_assignment(_SECRET_NAMES),
            _OPAQUE_TEMPLATES + _TOKEN_TEMPLATES,
            True,
        ),
        (4, sample_assignment(_SECRET_NAMES), _PASSWORD_TEMPLATES, True),
        (
            1.5,
            sample_assignment(_SECRET_NAMES, _QUOTED_ASSIGNMENT_TEMPLATES),
            _PASSPHRASE_TEMPLATES,
            True,
        ),
        (
            2,
            rng.choice(_SECRET_CONTEXT_TEMPLATES),
            _PASSWORD_TEMPLATES + _OPAQUE_TEMPLATES,
            True,
        ),
        (2, "§", (pem_block,), _PEM_LABEL_IS_SECRET[pem_label]),
        (4, sample_assignment(_NON_SECRET_NAMES), _OPAQUE_TEMPLATES, False),
        (3, sample_assignment(_SECRET_NAMES), _DUMMY_VALUE_TEMPLATES, False),
        (
            1,
            sample_assignment(_SECRET_NAMES, _QUOTED_ASSIGNMENT_TEMPLATES),
            _MESSAGE_TEMPLATES,
            False,
        ),
        (1, rng.choice(_SECRET_CONTEXT_TEMPLATES), _DUMMY_VALUE_TEMPLATES, False),
        (7, "§", _NON_SECRET_TEMPLATES, False),
    )
    ((_, context_template, value_templates, is_secret),) = rng.choices(
        weighted_options, [weight for weight, *_ in weighted_options]
    )
    return context_template, rng.choice(value_templates), is_secret


def made_up_finding(number: int, filler: FillerTextSampler, seed: int = 0) -> dict:
    """Generate one synthetic example: a text and the (kind, start, end) spans of its secrets."""
    rng = random.Random(f"{seed}/{number}")
    text = ""
    spans = []
    for _ in range(rng.randint(1, 2)):
        context_template, value_template, is_secret = _sample_templates(rng)
        prefix, suffix = (
            fill_template(part, rng, filler) for part in context_template.split("§")
        )
        text += filler.phrase(rng) + prefix
        value = fill_template(value_template, rng, filler)
        if is_secret:
            spans.append(
                {"kind": "secret", "start": len(text), "end": len(text) + len(value)}
            )
        text += value + suffix + rng.choice([" ", " ", ". ", ", ", "\n"])
    return {"text": (text + filler.phrase(rng)).rstrip(), "spans": spans}


def generate_secret_examples(
    spark: SparkSession,
    count: int = 10_000,
    seed: int = 0,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Generate `count` rows with `made_up_finding`, using `corpus` passages that match no rule as filler text."""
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
        partial(made_up_finding, filler=FillerTextSampler(passages), seed=seed),
    )
