"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Covariance shrinkage follows Friedman, "Regularized Discriminant Analysis" (1989). Training needs only per-class
sums and cross-products, so it uses every labelled document without sampling.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import frames
from tickloom.llm.arrays import (
    SLICE_BYTES,
    byte_lengths,
    sizes_to_offsets,
    parent_indices,
    chunk_by_size,
    split_words,
    unpack_bytes,
)
from tickloom.llm.frames import sanitize_text
from tickloom.scratch import materialize

# Non-ASCII bytes count as lower-case letters. Any other unlisted byte counts as a symbol.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "blank": " \t\v\f\r",
    "line_feed": "\n",
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "symbol",
    "short_words",
    "letterless_words",
    "top_word",
    "distinct_words",
    "repeated_pairs",
    "words",
    "word_length",
)


def _byte_shares(texts: pa.Array) -> np.ndarray:
    class_by_byte = np.full(256, len(_BYTE_CLASSES), np.int32)
    class_by_byte[0x80:] = 0
    for class_index, chars in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(chars.encode())] = class_index
    data, offsets = unpack_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    sizes = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32) * num_classes, sizes
    ) + class_by_byte.take(data)
    return (
        np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _compute_raw_statistics(texts: pa.Array) -> np.ndarray:
    words, num_docs = split_words(texts), len(texts)
    doc_indices = parent_indices(words.counts)
    doc_sizes = np.maximum(words.counts, 1)
    vocab_size = max(1, len(words.vocabulary))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_no_alnum = ~pc.match_substring_regex(words.vocabulary, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )

    doc_term_keys = doc_indices * vocab_size + words.codes
    unique_keys, term_freqs = np.unique(doc_term_keys, return_counts=True)
    term_docs, term_codes = np.divmod(unique_keys, vocab_size)
    max_term_freq = np.ones(num_docs, np.int64)
    np.maximum.at(max_term_freq, term_docs, term_freqs)
    bigram_keys = np.sort(
        (doc_term_keys[1:] * vocab_size + words.codes[:-1])[np.diff(doc_indices) == 0]
    )
    repeated_bigrams = np.bincount(
        bigram_keys[1:][np.diff(bigram_keys) == 0] // vocab_size**2, minlength=num_docs
    )

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(term_docs, term_freqs * values[term_codes], num_docs)
            / doc_sizes
        )

    distinct_counts = np.bincount(term_docs, minlength=num_docs)
    ratios = [
        mean_per_doc(word_lengths <= 3),
        mean_per_doc(has_no_alnum),
        (max_term_freq - 1) / doc_sizes,
        distinct_counts / doc_sizes,
        repeated_bigrams / doc_sizes,
    ]
    ratios = np.arcsin(
        np.sqrt(np.clip(np.column_stack([_byte_shares(texts), *ratios]), 0, 1))
    )
    return np.column_stack(
        [ratios, np.log1p(words.counts), np.log1p(mean_per_doc(word_lengths))]
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with arcsin(sqrt) on ratios and log on sizes to approximate normality."""
    chunks = [
        _compute_raw_statistics(texts[start:stop])
        for start, stop in chunk_by_size(byte_lengths(texts) + 64, SLICE_BYTES // 4)
    ]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *chunks])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. The covariance is stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        mahalanobis = (((statistics - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return self.log_weight - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: ClassDensity
    good: ClassDensity

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(statistics) - self.good.log_density(statistics)
            )
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability (0 to 1) that the full text is good quality. Null is scored as an empty string."""

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(document_statistics(texts)))

        return F.arrow_udf(score, "double")(sanitize_text(text))

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.3, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows whose text scores at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self.score(text_column) >= threshold)


def model_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Build a model from each class's summed outer products of the vector (1, statistics)."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *[
                ClassDensity.of(np.zeros(len(STATISTICS)), np.eye(len(STATISTICS)), p)
                for p in priors
            ]
        )
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    # Weight both classes equally in the shrinkage target, regardless of class imbalance.
    pooled_cov = class_covs.mean(axis=0)
    diagonal_cov = np.diag(np.diag(pooled_cov) + means.var(axis=0) + 1e-4)
    covariances = (1 - shrinkage) * (
        (1 - pooling) * class_covs + pooling * pooled_cov
    ) + shrinkage * diagonal_cov
    return QualityModel(*map(ClassDensity.of, means, covariances, priors))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    *,
    pooling: float = 0.8,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the classifier on all documents labelled 0 (bad) or 1 (good).

    If the labels are small enough to broadcast, features are computed only for labelled texts. Otherwise they are
    computed for all texts, so the join shuffles features instead of raw text. Only the named columns are used.

    Each class covariance is shrunk towards the mean of both by `pooling`, then towards a diagonal by `shrinkage`.
    Other label values and null ids are ignored, and duplicate document rows each count. If a class has no examples,
    every text is scored with the smoothed prior of the good class, which is 0.5 without any labels or documents.
    """
    num_features = len(STATISTICS) + 1

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = np.insert(document_statistics(texts), 0, 1, axis=1)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.full(len(rows), num_features)).astype(np.int32),
            rows.ravel(),
        )

    features = F.arrow_udf(extract_features, "array<double>")(
        sanitize_text("text")
    ).alias("row")
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = materialize(
        valid_labels.filter(F.col("label").isin(0, 1)).distinct()
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if valid_labels.count() <= frames.BROADCAST_ROWS:
        examples = texts.join(F.broadcast(valid_labels), "id").select("label", features)
    else:
        examples = texts.select("id", features).join(valid_labels, "id")
    # With an inner explode, Spark would evaluate the UDF a second time to filter out null and empty arrays.
    exploded = examples.select(
        "label", "row", F.posexplode_outer("row").alias("index", "factor")
    )
    sums = exploded.groupBy("label", "index").agg(
        *[F.sum(F.col("factor") * F.col("row")[j]) for j in range(num_features)]
    )
    moments = np.zeros((2, num_features, num_features))
    for label, index, *products in sums.collect():
        moments[label, index] = products
    return model_from_moments(moments, pooling, shrinkage)
