import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    reference_split_words,
)
from tickloom.llm.hidden_markov import HiddenMarkovModel, Training, score_documents


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 1]]
    likelihoods = []
    counts = np.zeros((3, 8))
    for symbols in sequences:
        path_probs = {}
        for path in itertools.product(range(3), repeat=len(symbols)):
            transition_prob = model.transitions[path[:-1], path[1:]].prod()
            path_probs[path] = (
                model.initial[path[0]]
                * transition_prob
                * model.emissions[path, symbols].prod()
            )
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            columns = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                counts,
                ([path[0], *path[:-1], *path], columns),
                probability / likelihoods[-1],
            )
    flat_symbols = np.concatenate(sequences)
    lengths = np.array([1, 5, 3])
    assert model.log10_likelihoods(flat_symbols, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    for chunk_size in (1, 2, 4, 5):
        assert model.log10_likelihoods(
            flat_symbols, lengths, chunk_size
        ) == pytest.approx(np.log10(likelihoods), rel=1e-12)
        assert model.expected_counts(
            flat_symbols, lengths, chunk_size
        ) == pytest.approx(counts, abs=1e-5)


def test_expected_counts_of_long_texts_are_independent_of_chunk_size():
    rng = np.random.default_rng(1)
    lengths = np.array([3_000, 1, 700, 256])
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 4), 0.96 * np.eye(4) + 0.01, rng.dirichlet([0.5] * 900, 4)
    )
    symbols = rng.integers(0, 900, lengths.sum())
    unchunked = model.expected_counts(symbols, lengths, 3_000)
    assert (unchunked[:, 0].sum(), unchunked[:, 1:5].sum()) == pytest.approx(
        (4, lengths.sum() - 4), rel=1e-4
    )
    for chunk_size in (7, 256):
        assert model.expected_counts(symbols, lengths, chunk_size) == pytest.approx(
            unchunked, rel=1e-3, abs=1e-4
        )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(spark):
    texts = [
        random_text(seed, 150, 40, "abc"[seed % 3]) + f" rare{seed % 50} own{seed}"
        for seed in range(200)
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs = with_conflicting_columns(documents(spark, texts))
    held_out = (F.col("doc_id") % 7 == 2) | (F.length("text") > 9_000)
    config = Training(own_symbols=100, block_tokens=2_000, bucket_tokens=1_000)
    rows = sorted(score_documents(docs, held_out, config).collect())

    tokenized = [[*reference_split_words(text), None] for text in texts]
    counts = Counter(
        token for row in rows if not row.held_out for token in tokenized[row.doc_id]
    )
    for row, tokens in zip(rows, tokenized, strict=True):
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        smoothed = [
            (counts[token] + 1) / (row.train_tokens + len(counts) + 1)
            for token in tokens
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, smoothed)))
        assert -math.inf < row.score < 0
    assert all(row.score > 0.9 * row.base_score for row in rows[:200] if row.held_out)


def test_single_state_model_matches_unigram_baseline_for_any_bucket_size(spark):
    docs = documents(spark, [random_text(seed, 400, 300) for seed in range(40)])
    held_out = F.lit(None)
    configs = [
        Training(1, 20, iterations=1, block_tokens=size, bucket_tokens=size)
        for size in (500, 1_000_000)
    ]
    scores = [
        sorted(score_documents(docs, held_out, config).collect()) for config in configs
    ]
    assert [row.score for row in scores[0]] == pytest.approx(
        [row.score for row in scores[1]]
    )
    assert [row.score for row in scores[0]] == pytest.approx(
        [row.base_score for row in scores[0]], rel=0.01
    )


def reference_forward_backward(initial, transitions, likelihoods):
    """Run the textbook forward-backward algorithm. It is unscaled, so it only suits short sequences."""
    forward = [initial * likelihoods[0]]
    backward = [np.ones(len(initial))]
    for forward_emission, backward_emission in zip(likelihoods[1:], likelihoods[:0:-1]):
        forward.append(forward[-1] @ transitions * forward_emission)
        backward.insert(0, transitions @ (backward_emission * backward[0]))
    return forward, backward


def reference_baum_welch(texts, config):
    """Run Baum-Welch token by token. Return the symbol-level HMM and a function of per-state word probabilities."""
    word_counts = Counter(token for text in texts for token in text)
    num_states = config.states
    top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
        : config.own_symbols
    ]

    def to_symbol(word):
        return (
            256 + top_words.index(word)
            if word in top_words
            else (b"\0" + word.encode())[-1]
        )

    symbol_counts = np.append(np.ones(256), np.zeros(len(top_words)))
    np.add.at(
        symbol_counts,
        [*map(to_symbol, word_counts)],
        [count + 1 for count in word_counts.values()],
    )
    background = symbol_counts / symbol_counts.mean() / num_states
    random_emissions = symbol_counts * np.random.default_rng(config.seed).lognormal(
        size=(num_states, len(symbol_counts))
    )
    start_counts, trans_counts, emit_counts = (
        np.zeros(num_states),
        10 * num_states * np.eye(num_states),
        random_emissions,
    )
    for _ in range(config.iterations):
        model = HiddenMarkovModel.from_counts(
            np.column_stack([start_counts, trans_counts, emit_counts]), background
        )
        start_counts, trans_counts, emit_counts, word_state_counts = (
            0 * start_counts,
            0 * trans_counts,
            0 * emit_counts,
            Counter(),
        )
        for text in texts:
            likelihoods = [model.emissions[:, to_symbol(word)] for word in text]
            forward, backward = reference_forward_backward(
                model.initial, model.transitions, likelihoods
            )
            total = forward[-1].sum()
            start_counts += forward[0] * backward[0] / total
            for t, word in enumerate(text):
                emit_counts[:, to_symbol(word)] += forward[t] * backward[t] / total
                word_state_counts[word] += forward[t] * backward[t] / total
                if t:
                    trans_counts += (
                        np.outer(forward[t - 1], likelihoods[t] * backward[t])
                        * model.transitions
                        / total
                    )
    model = HiddenMarkovModel.from_counts(
        np.column_stack([start_counts, trans_counts, emit_counts]), background
    )

    def smoothed_count(word, symbol):
        pseudocount = emit_counts[:, symbol] / max(emit_counts[:, symbol].sum(), 1)
        return (
            word_state_counts[word]
            + pseudocount
            + background[symbol] * (word_counts[word] + 1) / symbol_counts[symbol]
        )

    totals = [
        smoothed_count(None, symbol) * (symbol < 256)
        for symbol in range(len(symbol_counts))
    ]
    for word in word_counts:
        totals[to_symbol(word)] += smoothed_count(word, to_symbol(word))
    return (
        model,
        lambda word: model.emissions[:, to_symbol(word)]
        * smoothed_count(word, to_symbol(word))
        / totals[to_symbol(word)],
    )


@pytest.mark.parametrize("size", [150, 1_000_000])
def test_multi_state_scores_match_reference_for_any_partitioning(spark, size):
    texts = [
        random_text(seed, 30, 25, "abc"[seed % 3]) + f" né{seed % 9}"
        for seed in range(60)
    ] + [None, " ", "x x"] * 2
    config = Training(
        states=3,
        own_symbols=12,
        iterations=3,
        stretch=8,
        block_tokens=size,
        bucket_tokens=size,
    )
    rows = sorted(
        score_documents(
            documents(spark, texts), F.col("doc_id") % 4 == 2, config
        ).collect()
    )

    tokenized = [[*reference_split_words(text), ""] for text in texts]
    model, word_probs = reference_baum_welch(
        [
            tokens
            for tokens, row in zip(tokenized, rows, strict=True)
            if not row.held_out
        ],
        config,
    )
    forwards = [
        reference_forward_backward(
            model.initial, model.transitions, [*map(word_probs, tokens)]
        )[0]
        for tokens in tokenized
    ]
    assert [row.score for row in rows] == pytest.approx(
        [math.log10(forward[-1].sum()) for forward in forwards], rel=1e-4
    )


def test_rare_words_sharing_a_fallback_symbol_still_distinguish_states(spark):
    def make_text(frequent_word, rare_prefix, start):
        return " ".join(
            f"{frequent_word} {frequent_word} {rare_prefix}{(start + i) % 40}z"
            for i in range(20)
        )

    texts = [make_text(topic, topic, start) for start in range(40) for topic in "ab"]
    texts += [make_text("a", "a", 0), make_text("a", "b", 0)]
    scored_df = score_documents(
        documents(spark, texts),
        F.col("doc_id") >= 80,
        Training(states=4, own_symbols=3),
    )
    single_topic, mixed_topic = sorted(scored_df.filter("held_out").collect())
    assert single_topic.base_score == pytest.approx(mixed_topic.base_score)
    assert single_topic.score > mixed_topic.score + 10


def test_handles_empty_input_and_corpus_without_rare_words(spark):
    docs = documents(spark, ["a b", "b"])
    config = Training(iterations=1)
    assert score_documents(docs.limit(0), F.lit(False), config).collect() == []
    rows = sorted(score_documents(docs, F.lit(False), config).collect())
    assert [row[2:5] for row in rows] == [(3, 3, 5), (2, 2, 5)]


def test_handles_empty_training_set(spark):
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, None)], DOCUMENTS_SCHEMA
    )
    rows = (
        score_documents(docs, F.lit(True), Training(iterations=1))
        .orderBy("n_tokens")
        .collect()
    )
    assert [row[:6] for row in rows] == [
        (None, True, 1, 0, 0, 0.0),
        *[(1, True, 3, 0, 0, 0.0)] * 2,
    ]
    assert [row.perplexity for row in rows] == pytest.approx([256] * 3)
