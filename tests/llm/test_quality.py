import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickloom.llm import frames, queries
from tickloom.llm.quality import (
    STATISTICS,
    ClassDensity,
    document_statistics,
    fit_quality,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_document_statistics_match_hand_computed_values():
    row = dict(
        zip(STATISTICS, document_statistics(pa.array(["", "Go on go on ## 12345"]))[1])
    )
    ratios = {
        "upper": 1 / 20,
        "digit": 5 / 20,
        "symbol": 2 / 20,
        "short_words": 5 / 6,
        "letterless_words": 1 / 6,
    }
    ratios |= {"top_word": 1 / 6, "distinct_words": 4 / 6, "repeated_pairs": 1 / 6}
    assert {name: np.sin(row[name]) ** 2 for name in ratios} == pytest.approx(ratios)
    assert np.expm1([row["words"], row["word_length"]]) == pytest.approx([6, 2.5])


def test_cholesky_log_density_matches_gaussian_formula():
    points = np.random.default_rng(0).normal(size=(9, 3))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    mahalanobis_sq = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = np.log(0.3) - np.linalg.slogdet(covariance)[1] / 2 - mahalanobis_sq / 2
    assert ClassDensity.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_held_out_accuracy(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.95


def test_handles_edge_case_texts_and_labels(spark):
    texts = (
        [random_text(seed, 80) for seed in range(20)]
        + ["BUY!! NOW!! " * (10 + i) for i in range(10)]
        + EDGE_CASE_TEXTS
    )
    docs = with_conflicting_columns(documents(spark, texts))
    labels = [(i, int(i < 20)) for i in range(30)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[30] == scores[31]
    )
    filtered_df = model.keep_good(docs.filter("doc_id < 30"))
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == list(range(20))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, ["a b", "c", None])
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row[0] for row in docs.select(model.score("text")).collect()
    ] == pytest.approx([score] * 3)


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, -1], ids=["few labels", "many labels"]
)
def test_scores_match_reference_discriminant_analysis(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = [random_text(seed, 20 + seed, 30 + 9 * (seed % 3)) for seed in range(60)]
    labels = np.arange(40) % 3 > 0
    features = document_statistics(pa.array(texts))
    class_features = [features[:40][labels == label] for label in (False, True)]
    class_covariances = [np.cov(rows.T, bias=True) for rows in class_features]
    pooled = sum(class_covariances) / 2
    diagonal = np.diag(
        np.diag(pooled)
        + np.var([rows.mean(axis=0) for rows in class_features], axis=0)
        + 1e-4
    )
    log_densities = []
    for rows, covariance in zip(class_features, class_covariances):
        covariance = 0.9 * (0.2 * covariance + 0.8 * pooled) + 0.1 * diagonal
        centered = features - rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_densities.append(
            np.log(len(rows) + 1)
            - np.linalg.slogdet(covariance)[1] / 2
            - mahalanobis_sq / 2
        )

    docs = documents(spark, texts)
    model = fit_quality(
        docs, spark.createDataFrame(list(enumerate(map(int, labels))), LABELS_SCHEMA)
    )
    scores = [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(log_densities[0] - log_densities[1])), abs=1e-6
    )
