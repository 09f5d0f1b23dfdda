"""Detect passwords, tokens and keys using strict rules plus candidates classified by a character-level CNN.

The network scores each candidate together with its surrounding text. Scores are calibrated to probabilities on
held-out examples, which also set each kind's threshold as high as the target recall allows, up to 0.5. The model
is a few hundred kilobytes and is serialized with the tasks, so texts are never shuffled.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.char_cnn import CharCNN, EncodedStrings, sigmoid, train_network
from tickloom.llm.frames import in_fold, sanitize_text
from tickloom.llm.secret_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_span_context,
    find_rule_spans,
)
from tickloom.scratch import materialize
from tickloom.sources import files

REDACTION_MARKER = "[SECRET]"

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, proven: boolean, probability: double>>"
_SCORING_BATCH_SIZE = 2_000
# Histogram of held-out scores: the bin width in log odds, and the number of bins on each side of 0.
_STEP, _STEPS = 0.125, 320


def _find_all_spans(text: str, with_identifiers: bool = False) -> Iterator[Span]:
    return itertools.chain(
        find_rule_spans(text), find_candidate_spans(text, with_identifiers)
    )


def _drop_redundant_spans(
    text: str, scored_spans: list[tuple[Span, float | None]]
) -> list[tuple[Span, float | None]]:
    """Return all rule matches plus any span not fully covered by rule matches and longer spans, in sorted order."""
    covered, retained = bytearray(len(text)), []
    for span, probability in sorted(
        scored_spans,
        key=lambda item: (not item[0].is_matched, item[0].start - item[0].end),
    ):
        if span.is_matched or covered.find(0, span.start, span.end) >= 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            retained.append((span, probability))
    return sorted(retained)


def _build_network(layers: Sequence[Sequence]) -> CharCNN | None:
    """Build a network from (shape, values) pairs, or return None if there are no layers."""
    return (
        CharCNN(
            *(np.array(values, np.float32).reshape(shape) for shape, values in layers)
        )
        if layers
        else None
    )


def _count_overlapping_spans(spans: Column, others: Column) -> Column:
    """Count the `spans` that overlap at least one span in `others`."""

    def overlaps_any(span: Column) -> Column:
        return F.exists(
            others,
            lambda other: (span["start"] < other["end"])
            & (other["start"] < span["end"]),
        )

    return F.array_size(F.filter(spans, overlaps_any))


@dataclass(frozen=True)
class SecretModel:
    """A secret detector: the network, its Platt scaling parameters, and a probability threshold for each of `KINDS`.

    Without a network only the rules apply, and probabilities are null.
    """

    network: CharCNN | None = None
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: tuple[float, ...] = (0.5,) * len(KINDS)

    def probabilities(self, contexts: Sequence[Sequence[str]]) -> np.ndarray:
        return sigmoid(
            self.slope
            * self.network.log_odds(EncodedStrings.of(contexts)).astype(float)
            + self.intercept
        )

    def search(self, texts: list[str]) -> list[list[tuple[Span, float | None]]]:
        """Return each text's sorted spans with their probabilities. Rule matches are kept regardless of probability."""
        if self.network is None:
            return [[(span, None) for span in find_rule_spans(text)] for text in texts]
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in _find_all_spans(text)
        )
        for batch in itertools.batched(candidates, _SCORING_BATCH_SIZE):
            probabilities = self.probabilities(
                [extract_span_context(texts[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if span.is_matched or probability >= self.thresholds[span.kind]:
                    accepted[row].append((span, probability))
        return [
            scored_spans and _drop_redundant_spans(text, scored_spans)
            for text, scored_spans in zip(texts, accepted)
        ]

    def _search_batch(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, float | None]]]]:
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        for batch_rows in itertools.batched(candidate_rows.tolist(), 256):
            batch_texts = texts.take(list(batch_rows)).to_pylist()
            yield from zip(batch_rows, batch_texts, self.search(batch_texts))

    def spans(self, text: str | Column) -> Column:
        """Return all spans in the text as (kind, start, end, proven, probability), sorted by start and then kind.

        `proven` marks rule matches. Offsets are code points, with an exclusive end. Null or empty text has no spans.
        As a single-column expression, it gives duplicate rows the same result, returns no rows for an empty table
        and leaves other columns untouched.
        """

        def find(texts: pa.Array) -> pa.Array:
            spans_by_row = [[]] * len(texts)
            for row, _, spans in self._search_batch(texts):
                spans_by_row[row] = [
                    (KINDS[span.kind], span.start, span.end, span.is_matched, p)
                    for span, p in spans
                ]
            fields = {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "proven": pa.bool_(),
            }
            return pa.array(
                spans_by_row,
                pa.list_(pa.struct(fields | {"probability": pa.float64()})),
            )

        return F.arrow_udf(find, _SPANS_SCHEMA)(sanitize_text(text))

    def redacted(self, text: str | Column) -> Column:
        """Replace each group of overlapping spans with one `REDACTION_MARKER`. Null or span-free text is unchanged."""

        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [None] * len(texts)
            for row, row_text, spans in self._search_batch(texts):
                segments, position = [], 0
                for span, _ in spans:
                    if span.start >= position:
                        segments.append(row_text[position : span.start])
                    position = max(position, span.end)
                redacted_texts[row] = (
                    REDACTION_MARKER.join([*segments, row_text[position:]])
                    if spans
                    else None
                )
            return pa.array(redacted_texts, pa.string())

        return F.coalesce(F.arrow_udf(redact, "string")(sanitize_text(text)), text)

    def accuracy(self, examples: DataFrame) -> DataFrame:
        """Evaluate the model on labelled rows of `text` and secret `spans`, returning one row of metrics.

        `recall` is the fraction of `secrets` that were `caught` by any span. Unlike the recall used to set the
        thresholds, it includes secrets that never became candidates. `precision` is the fraction of non-rule spans
        (`added`) that are true positives (`right`). Null spans are ignored, and a zero denominator gives null.
        """
        true_spans = F.filter("spans", lambda span: span["start"] < span["end"])
        predictions = examples.select(
            true_spans.alias("marked"), self.spans("text").alias("found")
        )
        model_spans = F.filter("found", lambda span: ~span["proven"])
        counts = {
            "secrets": F.array_size("marked"),
            "caught": _count_overlapping_spans(F.col("marked"), F.col("found")),
            "added": F.array_size(model_spans),
            "right": _count_overlapping_spans(model_spans, F.col("marked")),
        }
        totals = predictions.agg(
            *[
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in counts.items()
            ]
        )
        metrics = {
            "recall": F.try_divide("caught", "secrets"),
            "precision": F.try_divide("right", "added"),
        }
        return totals.withColumns(metrics)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so later scans are reproducible without retraining."""
        layers = [(layer.shape, layer.ravel().tolist()) for layer in self.network or ()]
        fields = {
            "layers": layers,
            "slope": self.slope,
            "intercept": self.intercept,
            "thresholds": self.thresholds,
        }
        if not files.create_if_absent(spark, path, json.dumps(fields)):
            raise FileExistsError(f"{path} exists already")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretModel:
        """Load a model written by `save`."""
        fields = json.loads(files.read_text(spark, path))
        return cls(
            _build_network(fields["layers"]),
            fields["slope"],
            fields["intercept"],
            tuple(fields["thresholds"]),
        )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = {
        "held_out": pa.bool_(),
        "kind": pa.int32(),
        "context": pa.list_(pa.string()),
        "label": pa.bool_(),
    }

    def iter_labelled_rows() -> Iterator[tuple]:
        for text, true_spans, held_out in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            is_secret = np.zeros(len(text), bool)
            for true_span in true_spans or ():
                if (
                    true_span
                    and true_span["start"] is not None
                    and true_span["end"] is not None
                ):
                    is_secret[true_span["start"] : true_span["end"]] = True
            for span in _find_all_spans(text, with_identifiers=True):
                yield held_out, span.kind, list(extract_span_context(text, span)), bool(
                    is_secret[span.start : span.end].any()
                )

    for rows in itertools.batched(iter_labelled_rows(), _SCORING_BATCH_SIZE):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(columns)))


def _train_network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on a sample and yield the layers. NumPy is single-threaded in a task, which suits these small matrices."""
    if sample := sorted(
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        contexts, labels = zip(*sample)
        network = train_network(EncodedStrings.of(contexts), np.array(labels))
        yield pa.record_batch(
            {
                "shape": [layer.shape for layer in network],
                "values": [layer.ravel() for layer in network],
            }
        )


def _compute_score_histogram(held_out: DataFrame, network: CharCNN) -> np.ndarray:
    """Count candidates by label, kind and log-odds bin."""

    def assign_bins(contexts: pa.Array) -> pa.Array:
        bins = np.floor(
            network.log_odds(EncodedStrings.of(contexts.to_pylist())) / _STEP
        )
        return pa.array((np.clip(bins, -_STEPS, _STEPS - 1) + _STEPS).astype(np.int32))

    histogram = np.zeros((2, len(KINDS), 2 * _STEPS))
    bin_counts = held_out.groupBy(
        "label", "kind", F.arrow_udf(assign_bins, "int")("context")
    ).count()
    for label, kind, bin_index, count in bin_counts.collect():
        histogram[int(label), kind, bin_index] = count
    return histogram


def fit_platt_scaling(
    scores: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map `scores` to log odds, given the negative and positive counts per score.

    As in Platt, "Probabilistic Outputs for Support Vector Machines" (1999), targets are smoothed away from 0 and 1
    so that separable classes still give finite coefficients. Uninformative scores get the identity mapping.
    """
    if not (negatives.any() and positives.any()):
        return 1.0, 0.0
    inputs = np.stack([scores, np.ones_like(scores)], axis=1)
    total = negatives + positives
    target = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (total * fitted * (1 - fitted))) @ inputs + 1e-6 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, inputs.T @ (target - total * fitted))
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, 0.0)
    )


def _calibrate_model(
    network: CharCNN, held_out: DataFrame, recall: float
) -> SecretModel:
    negatives, positives = _compute_score_histogram(held_out, network)
    bin_edges = np.arange(-_STEPS, _STEPS) * _STEP
    slope, intercept = fit_platt_scaling(
        bin_edges + _STEP / 2, negatives.sum(axis=0), positives.sum(axis=0)
    )
    # The lowest bin has no lower bound, so its threshold is 0.
    probabilities = np.append(0, sigmoid(slope * bin_edges[1:] + intercept))
    cumulative_positives = positives[:, ::-1].cumsum(axis=1)[:, ::-1]
    max_thresholds = [
        probabilities[counts >= recall * counts[0]].max()
        for counts in cumulative_positives
    ]
    return SecretModel(
        network,
        slope,
        intercept,
        tuple(float(min(threshold, 0.5)) for threshold in max_thresholds),
    )


def fit_secret_model(
    examples: DataFrame,
    *,
    recall: float = 0.98,
    sample_rows: int = 14_000,
    sample_length: int = 4_000,
) -> SecretModel:
    """Fit a model on rows of `text` and secret `spans` (start, end), such as those from `generate_secret_examples`.

    A candidate is positive if it overlaps a labelled span; null spans are ignored. The network is trained on a
    sample from 75% of the texts: up to `sample_rows` distinct candidates, selected by hash, each at most
    `sample_length` characters including context. All candidates from the other 25% are used for calibration. Each
    kind's threshold is 0.5, which minimises errors, or lower if needed to reach `recall` on the held-out
    candidates. If there are no training candidates, the model uses only the rules.
    """
    texts = examples.select(
        sanitize_text("text").alias("text"),
        "spans",
        in_fold("text", 4, 0).alias("held_out"),
    )
    schema = "held_out boolean, kind int, context array<string>, label boolean"
    candidates = materialize(texts.mapInArrow(_label_candidates, schema))
    within_max_length = F.length(F.array_join("context", "")) <= sample_length
    training = (
        candidates.filter(~F.col("held_out") & within_max_length)
        .select("context", "label")
        .distinct()
    )
    sample = (
        training.orderBy(F.xxhash64("context", "label")).limit(sample_rows).coalesce(1)
    )
    layers = sample.mapInArrow(
        _train_network, "shape array<bigint>, values array<float>"
    ).collect()
    return (
        _calibrate_model(_build_network(layers), candidates.filter("held_out"), recall)
        if layers
        else SecretModel()
    )
