import math
from bisect import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    reference_split_words,
)
from tickloom.llm.frames import word_count
from tickloom.llm.mixing import (
    allocate_copies,
    weights_by_name,
    round_robin_weights,
    mix_sources,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, words bigint"


def test_word_count(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count("text"))
    assert [size for _, size in sorted(counts_df.collect())] == [
        len(reference_split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_targets_are_capped_redistributed_and_approximately_met(spark):
    # In code point order the weights are 5, 2, 1, 5 and 2. Capping "B" pushes "a" over its cap as well.
    totals = {"B": 1_000, "a": 5_400, "é": 60_000, "😀": 0, None: 33_600}
    rows = [(f"{source}", source, 0) for source in totals]
    rows += [
        (None, source, size)
        for source, total in totals.items()
        for size in (5, 15, 30, 150) * (total // 200)
    ]
    docs = spark.createDataFrame(
        [(i, *row[1:]) for i, row in enumerate(rows)], SIZED_DOCS_SCHEMA
    )
    actual = allocate_copies(
        docs, F.col("words"), round_robin_weights(5, 2, 1)
    ).collect()

    targets = {"B": 3_000, "a": 16_200, "é": 80_800 / 3, "😀": 0, None: 80_800 * 2 / 3}
    assert {row.source: row.source_size for row in actual} == totals
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    for source, copies in {"B": {3}, "a": {3}, "é": {0, 1}, None: {1, 2}}.items():
        source_rows = [row for row in actual if row.source == source]
        assert {row.copies for row in source_rows} == copies
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], abs=75
        )
    assert sorted(
        allocate_copies(
            docs.repartition(3), F.col("words"), round_robin_weights(5, 2, 1)
        ).collect()
    ) == sorted(actual)


def test_documents_are_sampled_by_inclusion_odds(spark):
    docs = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source")
    )
    odds = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(0.25)
    mixed_df = mix_sources(
        docs, F.lit(1), weights_by_name({"only": 1}), odds, share=0.5
    )
    sample_counts = Counter(row.doc_id % 2 for row in mixed_df.collect())
    assert sample_counts.total() == 3_000
    assert sample_counts[0] / 3_000 == pytest.approx(0.8, abs=0.02)


def test_upsampling_preserves_all_input_columns(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "unlisted", 30),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SIZED_DOCS_SCHEMA))
    mixed_df = mix_sources(docs, F.col("words"), weights_by_name({"a": 1}))
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] + row[-1:] for row in mixed_df.collect()) == Counter(
        (*row, "mine") for row in rows[:4] * 2
    )


def test_stratified_sampling_selects_lowest_ranks_with_seed_independent_counts(spark):
    sizes = np.random.default_rng(0).lognormal(5, 1.2, 600).astype(int).tolist()
    docs = spark.createDataFrame(
        [(doc_id, "only", size) for doc_id, size in enumerate(sizes)], SIZED_DOCS_SCHEMA
    )
    strata = defaultdict(list)
    for doc_id, size in enumerate(sizes):
        strata[math.floor(8 * math.log2(size + 0.5))].append(doc_id)
    odds = [math.exp(doc_id % 3) for doc_id in range(len(sizes))]

    def inclusion_probs(factor, doc_ids):
        return np.array(
            [factor * odds[doc_id] / (1 + factor * odds[doc_id]) for doc_id in doc_ids]
        )

    counts = {}
    budget = 0.4 * sum(sizes)
    factors = np.exp(np.linspace(-20, 20, 1_000_001))
    for stratum, stratum_ids in sorted(strata.items(), reverse=True):
        remaining_ids = [
            doc_id
            for other, doc_ids in strata.items()
            if other <= stratum
            for doc_id in doc_ids
        ]
        factor = factors[
            bisect(
                factors[:-1],
                budget,
                key=lambda x: inclusion_probs(x, remaining_ids)
                @ np.take(sizes, remaining_ids),
            )
        ]
        counts[stratum] = round(inclusion_probs(factor, stratum_ids).sum())
        budget -= counts[stratum] * np.average(
            np.take(sizes, stratum_ids), weights=inclusion_probs(factor, stratum_ids)
        )

    for seed in (0, 1):
        allocation_df = allocate_copies(
            docs,
            F.col("words"),
            weights_by_name({"only": 1}),
            F.exp(docs.doc_id % 3),
            share=0.4,
            seed=seed,
        )
        row_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
        _, copies, hashes = zip(
            *sorted(allocation_df.select("doc_id", "copies", row_hash).collect())
        )
        uniform = [value % 2**64 / 2**64 for value in hashes]
        # Skip the strata of the shortest documents: they may round differently, as no shorter ones can compensate.
        for stratum, stratum_ids in sorted(strata.items())[4:]:
            ranked_ids = sorted(
                stratum_ids,
                key=lambda doc_id: uniform[doc_id]
                / (1 - uniform[doc_id])
                / odds[doc_id],
            )
            assert {doc_id for doc_id in stratum_ids if copies[doc_id]} == set(
                ranked_ids[: counts[stratum]]
            )
        assert np.dot(copies, sizes) == pytest.approx(0.4 * sum(sizes), rel=0.01)
