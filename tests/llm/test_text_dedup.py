import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_components,
    random_text,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import physical_plan, collect_sorted_rows
from tickloom.llm import linking, text_dedup
from tickloom.llm.linking import union_find
from tickloom.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickloom.scratch import materialize


def shingles(text, width):
    words = reference_split_words(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_dedup(texts, width):
    sets = [shingles(text, width) for text in texts]
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    component_ids = reference_components(range(len(sets)), edges)
    return [
        (i, len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width, block_rows", [(2, 512), (5, 8)])
def test_groups_match_brute_force(spark, width, block_rows):
    base = random_text(1, 200)
    chain_start = random_text(2, 120)
    passage = random_text(3, 80)
    texts = [apply_random_edits(base, seed % 14, seed) for seed in range(1, 70)] + [
        base,
        base.upper(),
        base.replace(" ", "\n "),
    ]
    texts += [
        *itertools.accumulate(
            range(25),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=chain_start,
        )
    ]
    texts += [
        f"{passage} {random_text(seed, seed % 30)}" for seed in range(100, 140)
    ] + EDGE_CASE_TEXTS * 2
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(width, block_rows=block_rows)
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_dedup(texts, width)


def test_verification_scales_linearly_for_texts_sharing_a_template(spark, monkeypatch):
    template = random_text(7, 172)
    original_link_tiles = linking._link_tiles
    tile_row_counts = []

    def spy_link_tiles(tiles, payloads, find_pairs):
        tile_row_counts[-1] += (
            tiles.count() if ("payload", "string") in payloads.dtypes else 0
        )
        return original_link_tiles(tiles, payloads, find_pairs)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    for num_texts in (100, 400):
        # Every pair has a Jaccard similarity of 0.75, and every tenth text also has a near-duplicate.
        texts = [
            f"{template} {random_text(seed, 29)}"
            for seed in range(100, 100 + num_texts)
        ]
        texts += [f"{text} again" for text in texts[::10]]
        tile_row_counts.append(0)
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(2, block_rows=16)
        )
        assert sorted(map(tuple, groups_df.collect())) == brute_force_dedup(texts, 2)
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_texts_are_shuffled_once_and_singleton_buckets_are_not_materialized(
    spark, monkeypatch
):
    original_link_tiles = linking._link_tiles
    text_plans = []
    band_entries = []

    def spy_materialize(df):
        if "payload" in df.columns:
            text_plans.append(physical_plan(df))
        if df.columns == ["group", "node"]:
            band_entries.extend(collect_sorted_rows(df, "node"))
        return materialize(df)

    def spy_link_tiles(tiles, payloads, find_pairs):
        edges = original_link_tiles(tiles, payloads, find_pairs)
        if ("payload", "string") in payloads.dtypes:
            text_plans.append(physical_plan(edges))
        return edges

    monkeypatch.setattr(text_dedup, "materialize", spy_materialize)
    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    texts = [
        f"{random_text(1, 60)} more",
        *[random_text(seed, 60) for seed in range(1, 20)],
    ]

    assert collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, texts).checkpoint())
    ) == brute_force_dedup(texts, 5)
    assert [plan.count("Exchange hashpartitioning") for plan in text_plans] == [0, 1]
    assert "Join" not in text_plans[1]
    assert set(band_entries) == {(0,), (1,)}


@pytest.mark.parametrize("hot_members", [5, 1_000])
def test_hot_buckets_skip_the_shuffle_without_changing_results(
    spark, monkeypatch, hot_members
):
    monkeypatch.setattr(text_dedup, "_HOT_MEMBERS", hot_members)
    node = F.col("id")
    # A third of the rows share one signature, two other rows share a second, and the rest are unique.
    signature_key = (
        F.when(node % 3 == 0, 0).when(node < 3, 1).otherwise(node).cast("string")
    )
    signature = F.repeat(F.sha2(signature_key, 512), 2).cast("binary")
    signatures_df = spark.range(0, 6_000, numPartitions=6).select(
        node.alias("node"), signature.alias("signature")
    )
    collisions = collect_sorted_rows(
        text_dedup._find_band_collisions(signatures_df, text_dedup.SLOTS).select(
            "node", F.spark_partition_id()
        )
    )

    assert [node_id for node_id, _ in collisions] == [0, 1, 2, *range(3, 6_000, 3)]
    assert len(
        {partition_id for node_id, partition_id in collisions if node_id > 2}
    ) == (6 if hot_members == 5 else 1)


def test_duplicate_id_links_through_all_its_texts_and_verifies_each_once(
    spark, monkeypatch
):
    original_link_tiles = linking._link_tiles
    verified_counts = []

    def spy_link_tiles(tiles, payloads, find_pairs):
        if ("payload", "string") in payloads.dtypes:
            verified_counts.append(max(tiles.count(), payloads.count()))
        return original_link_tiles(tiles, payloads, find_pairs)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    text_a = random_text(1, 60)
    text_b = random_text(2, 60)
    rows = [
        (1, f"{text_a} more"),
        *[(2, text_a)] * 30,
        (2, text_b),
        (2, None),
        (3, f"{text_b} more"),
        (4, ""),
        (None, text_a),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        "doc_id",
        "component_id",
        "kept",
    )

    assert actual == [
        (None, None, True),
        (1, 1, True),
        *[(2, 1, False)] * 31,
        (2, 2, True),
        (3, 1, False),
        (4, 4, True),
    ]
    assert verified_counts == [5]


def test_pairs_match_at_the_similarity_threshold_but_not_below():
    texts = pa.array(
        [
            "a b c d",
            "a b c d e",
            " ".join(map(str, range(79))),
            " ".join(map(str, range(99))),
        ]
    )
    assert np.transpose(
        text_dedup._find_verified_pairs(texts, SimilarityConfig(1))
    ).tolist() == [[0, 1]]


def test_signatures_are_unbiased_with_lower_variance_than_independent_hashes():
    texts = [
        " ".join(f"{trial}.{i}" for i in range(shift, shift + 45))
        for trial in range(400)
        for shift in (0, 15)
    ]
    signatures = text_dedup.compute_signatures(
        text_dedup.compute_shingle_sets(pa.array(texts), 1),
        text_dedup.build_permutation_bank(),
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / text_dedup.SLOTS


def test_union_find_merges_a_long_shuffled_chain():
    chain = np.random.default_rng(0).permutation(5_000)
    assert not union_find(5_000, chain[:-1], chain[1:]).any()


def test_drop_near_duplicates_keeps_columns_blank_texts_and_one_row_per_duplicate(
    spark,
):
    text = random_text(4, 60)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, "z"),
        (3, random_text(5, 60)),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row[0] or 0, row[1], row[-1]) for row in deduplicated_df.collect()
    ) == [
        (0, text, "mine"),
        (1, None, "mine"),
        (2, "", "mine"),
        (3, random_text(5, 60), "mine"),
        (5, text, "mine"),
    ]
