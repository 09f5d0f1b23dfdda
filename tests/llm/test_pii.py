"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tickloom.llm.boosting import LEVELS, fit_trees
from tickloom.llm.pii import fit_pii_model
from tickloom.llm.pii_examples import made_up_example, generate_pii_examples
from tickloom.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    find_candidate_spans,
    passes_luhn,
    find_rule_spans,
    extract_span_features,
)

FRAGMENTS = [
    *"@.-_+ ()09aé:",
    "a@b.c",
    "255.",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555",
    "0000",
]
FRAGMENTS += [" at ", " dot ", "%@×.×", "÷", "²", "٣", "::", "DE00 AB12 3456"]
fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_pii_examples(spark))


def reference_matches(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (kind, m)
        for kind, (pattern, is_valid) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted((match.start(), kind, match.end()) for kind, match in matches)


@settings(max_examples=2_000, deadline=None, database=None)
@given(fragment_texts)
def test_rule_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert find_rule_spans(text) == reference_matches(text)
    assert re.search(PREFILTER_PATTERN, text) or not (
        find_rule_spans(text) or list(find_candidate_spans(text))
    )


def test_pathological_inputs_run_in_linear_time():
    start = time.process_time()
    size = 500_000
    for text in (
        "a" * size + "@",
        "7" * size,
        "1." + "0" * size + ".1.1",
        "+1" + " " * size,
        "a@" * 100_000,
    ):
        find_rule_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start < 5


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (2_000, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    assert (
        (
            fit_trees(features[:1_500], labels[:1_500], 20).probabilities(
                features[1_500:]
            )
            > 0.5
        )
        == labels[1_500:]
    ).all()


def test_precision_and_recall_on_unseen_examples(model):
    examples = [made_up_example(i, seed=1) for i in range(1_500)]
    expected = {
        (i, span["kind"], span["start"], span["end"])
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    results = model.search([example["text"] for example in examples])
    detected = {
        (i, KINDS[span.kind], span.start, span.end): p
        for i, spans in enumerate(results)
        for span, p in spans
    }
    assert len(expected & detected.keys()) >= 0.9 * len(expected)
    assert (
        np.mean(
            [span in expected for span, probability in detected.items() if probability]
        )
        >= 0.93
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map("".join)
)
def test_search_handles_arbitrary_text_and_preserves_rule_spans(model, text):
    (detected,) = model.search([text])
    assert [
        span for span, probability in detected if probability is None
    ] == reference_matches(text)
    assert all(0 <= span.start < span.end <= len(text) for span, _ in detected)


def test_search_matches_per_candidate_scoring(model):
    def predict_probability(features):
        margin = 0
        for split_features, splits, leaves in zip(
            model.trees.features, model.trees.splits, model.trees.leaves
        ):
            node = 0
            while node < len(split_features):
                node = (
                    2 * node
                    + 1
                    + (min(features[split_features[node]], LEVELS - 1) > splits[node])
                )
            margin += leaves[node - len(split_features)]
        return 1 / (1 + np.exp(-margin))

    texts = [made_up_example(i, seed=2)["text"] for i in range(100)]
    for text, detected in zip(texts, model.search(texts)):
        rule_spans, selected = reference_matches(text), []
        for neg_prob, span in sorted(
            (-predict_probability(extract_span_features(text, span)), span)
            for span in find_candidate_spans(text)
        ):
            adds_coverage = any(
                all(not start <= i < end for start, _, end in rule_spans)
                for i in range(span.start, span.end)
            )
            is_disjoint = all(
                other.end <= span.start or span.end <= other.start for other in selected
            )
            selected += [span] * bool(
                adds_coverage
                and is_disjoint
                and -neg_prob >= model.thresholds[span.kind]
            )
        assert [span for span, _ in detected] == sorted(rule_spans + selected)


def test_candidates_fully_cover_spaced_phone_numbers_and_long_emails():
    for kind, text in {
        "phone": " ".join("5550102345"),
        "email": "é" * 90 + " at example dot org",
    }.items():
        assert (0, KINDS.index(kind), len(text)) in find_candidate_spans(text)


def test_unseen_hard_negatives_are_not_redacted(spark, model):
    texts = [
        "Published at www.example.com in May",
        "docs at docs.python.org",
        "lodash@4.17.21",
        "look at setup.py",
    ]
    texts += [
        "hosted at eu-west.example.co.uk",
        "uses: checkout@v4.1",
        "sold 300 @ 12.75",
        "thrown at java.util.Map",
    ]
    assert sorted(
        documents(spark, texts).select("doc_id", model.redacted("text")).collect()
    ) == list(enumerate(texts))


def test_redaction(spark, model):
    cases = {
        "😀 Write to jo.doe@example.org, or call +1 (555) 010-2345.": "😀 Write to [EMAIL], or call [PHONE].",
        "It is jo [at] example [dot] org and (555) 210-2345 by day": "It is [EMAIL] and [PHONE] by day",
        "seen from 10.20.30.173 4111111111111111 today": "seen from [IP] [CARD] today",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    }
    non_pii_texts = [
        "Order 4821930571 of 2024-03-15 cost $1,250,000.",
        "We met at noon. Version 2.0.",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, [*cases, *cases, *non_pii_texts]))
    rows = sorted(
        docs.select("doc_id", model.redacted("text"), model.spans("text")).collect()
    )
    assert [row[1] for row in rows] == [
        *cases.values(),
        *cases.values(),
        *non_pii_texts,
    ]
    assert [tuple(span) for span in rows[0][2]] == [
        ("email", 11, 29, True, None),
        ("phone", 39, 56, True, None),
    ]
    assert not any(row[2] for row in rows[-len(non_pii_texts) :])


def test_falls_back_to_rules_without_training_examples(spark):
    (spans,) = fit_pii_model(generate_pii_examples(spark, 0)).search(
        ["a@b.cd or (555) 210-2345"]
    )
    assert spans == [((0, 0, 6), None)]
