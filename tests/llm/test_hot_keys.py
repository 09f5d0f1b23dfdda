"""Test the plans for tables too large to broadcast, forced on small skewed data where a third of rows share a key."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, random_text
from tests.llm.test_text_dedup import brute_force_dedup, apply_random_edits
from tickloom.llm import frames, mixing
from tickloom.llm.text_dedup import SimilarityConfig, find_near_duplicate_groups
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tickloom.llm.vector_dedup import find_near_duplicate_vectors
from tickloom.operators import grouping
from tickloom.session import temporary_settings


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Return a runner that collects a job's rows with broadcast joins and AQE off and a hot-key threshold of 10."""

    def run(job):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
        with monkeypatch.context() as patched, temporary_settings(spark, settings):
            patched.setattr(frames, "BROADCAST_ROWS", -1)
            patched.setattr(grouping, "ROWS_PER_KEY", 10)
            return sorted(map(tuple, job().collect()))

    return run


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_spreads_hot_key_across_partitions(spark, at_scale, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(0, 600, numPartitions=6).select(
        "id", join_key.alias("group")
    )
    lookup_df = spark.range(300).select(
        F.col("id").alias("group"), (-F.col("id")).alias("value")
    )

    def run_join():
        return frames.broadcast_or_skew_join(
            skewed_df, lookup_df, ["group"], how
        ).select("id", "value", F.spark_partition_id())

    actual = at_scale(run_join)
    assert [row[:2] for row in actual] == sorted(
        skewed_df.join(lookup_df, "group", how).select("id", "value").collect()
    )
    assert len({partition_id for _, value, partition_id in actual if value == 0}) == 6


def test_text_dedup_handles_large_groups_of_exact_and_near_duplicates(spark, at_scale):
    duplicate_text = random_text(1, 60)
    base_text = random_text(2, 200)
    texts = (
        [duplicate_text] * 30
        + [apply_random_edits(base_text, 1 + seed % 12, seed) for seed in range(30)]
        + [None, ""] * 8
    )
    actual = at_scale(
        lambda: find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(5, block_rows=8)
        )
    )
    assert actual == brute_force_dedup(texts, 5)


def test_vector_dedup_handles_large_groups_of_identical_similar_and_null_vectors(
    spark, at_scale
):
    noise = np.random.default_rng(0).normal(0, 0.01, 20).tolist()
    vectors = (
        [[1.0, zero, 0.0] for zero in (0.0, -0.0)] * 10
        + [[0.0, 1.0, x] for x in noise]
        + [None] * 20
    )
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
    )
    duplicates = [(i, 19, i // 20 * 20, i % 20 == 0) for i in range(40)]
    singletons = [(i, 0, i, True) for i in range(40, 60)]
    assert (
        at_scale(lambda: find_near_duplicate_vectors(embeddings_df, block_rows=8))
        == duplicates + singletons
    )


def test_url_scores_are_unaffected_by_hot_urls_and_ngrams(spark, at_scale):
    urls = [
        f"http://{random_text(i, 1)}.{('good', 'evil', 'info')[i % 3]}/"
        for i in range(60)
    ] + ["http://a.info/"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")

    def score_urls():
        return classify_urls(
            pages, [UrlRule(ALLOW, "good"), UrlRule(BLOCK, "evil")], order=2
        ).select("page_id", "score")

    assert dict(at_scale(score_urls)) == pytest.approx(dict(score_urls().collect()))


def test_mix_is_unaffected_by_hot_source(spark, at_scale):
    source = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 20).cast("string")
    )
    docs = spark.range(300).select(F.col("id").alias("doc_id"), source.alias("source"))

    def compute_copies():
        allocation_df = mixing.allocate_copies(
            docs, F.col("doc_id") % 17, mixing.round_robin_weights(5, 2, 1)
        )
        return allocation_df.select("doc_id", "copies")

    assert at_scale(compute_copies) == sorted(compute_copies().collect())
