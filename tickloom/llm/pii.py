"""Detect and redact PII using strict rules and a boosted-tree classifier.

High-recall patterns generate overlapping candidate spans, which the classifier scores on format and context features.
Candidates are accepted using per-kind thresholds calibrated on held-out examples. Text is never shuffled.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import lists_to_matrix
from tickloom.llm.boosting import BoostedTrees, fit_trees
from tickloom.llm.frames import in_fold, sanitize_text
from tickloom.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    is_package_version,
    find_rule_spans,
    extract_span_features,
)
from tickloom.scratch import materialize

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, proven: boolean, probability: double>>"
_SCORING_BATCH_SIZE = 20_000
_NUM_BINS = 100


def _coverage_mask(text: str, spans: list[Span]) -> bytearray:
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return mask


def _redact(text: str, spans: list[Span]) -> str:
    """Replace each span with a [KIND] placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{KINDS[span.kind].upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier and the minimum probability for accepting a candidate of each kind in `KINDS`."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def search(self, texts: list[str]) -> list[list[tuple[Span, float | None]]]:
        """Return each text's sorted spans, paired with the model's probability or None for rule matches.

        When accepted candidates overlap, the most probable is kept. Candidates fully covered by rule matches are dropped.
        """
        rule_spans = [find_rule_spans(text) for text in texts]

        def iter_candidates() -> Iterator[tuple[int, Span]]:
            for index, text in enumerate(texts):
                covered = _coverage_mask(text, rule_spans[index])
                yield from (
                    (index, span)
                    for span in find_candidate_spans(text)
                    if 0 in covered[span.start : span.end]
                )

        accepted = [[] for _ in texts]
        for batch in itertools.batched(iter_candidates(), _SCORING_BATCH_SIZE):
            probabilities = self.trees.probabilities(
                np.array(
                    [extract_span_features(texts[index], span) for index, span in batch]
                )
            )
            for (index, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[index].append((span, probability))

        results = []
        for text, rule_matches, model_matches in zip(texts, rule_spans, accepted):
            occupied = bytearray(len(text) if model_matches else 0)
            spans = [(span, None) for span in rule_matches]
            for span, probability in sorted(
                model_matches, key=lambda pair: (-pair[1], pair[0])
            ):
                if 1 not in occupied[span.start : span.end]:
                    occupied[span.start : span.end] = b"\1" * (span.end - span.start)
                    spans.append((span, probability))
            results.append(sorted(spans, key=lambda pair: pair[0]))
        return results

    def _search_batch(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, float | None]]]]:
        indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        )
        for batch_indices in itertools.batched(indices.tolist(), 256):
            batch_texts = texts.take(list(batch_indices)).to_pylist()
            yield from zip(batch_indices, batch_texts, self.search(batch_texts))

    def spans(self, text: str | Column) -> Column:
        """Return an array column of all PII spans (kind, start, end, proven, probability), sorted by start and kind.

        Offsets are in code points and the end is exclusive. Null or empty text has no spans. As a single-column
        expression, it gives duplicate rows the same result, adds no rows to empty input and affects no other column.
        """

        def find_spans(texts: pa.Array) -> pa.Array:
            results = [[]] * len(texts)
            for index, _, spans in self._search_batch(texts):
                results[index] = [
                    (KINDS[span.kind], span.start, span.end, p is None, p)
                    for span, p in spans
                ]
            fields = {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "proven": pa.bool_(),
            }
            return pa.array(
                results, pa.list_(pa.struct(fields | {"probability": pa.float64()}))
            )

        return F.arrow_udf(find_spans, _SPANS_SCHEMA)(sanitize_text(text))

    def redacted(self, text: str | Column) -> Column:
        """Replace each span with a placeholder such as [EMAIL]. Null text and text without spans are unchanged.

        Package specifiers like `name@1.2.3` are preserved: `spans` reports them because they match the email rule,
        but no real domain ends in digits.
        """

        def redact(texts: pa.Array) -> pa.Array:
            redacted_texts = [None] * len(texts)
            for index, original_text, spans in self._search_batch(texts):
                if pii_spans := [
                    span
                    for span, _ in spans
                    if not is_package_version(original_text, span)
                ]:
                    redacted_texts[index] = _redact(original_text, pii_spans)
            return pa.array(redacted_texts, pa.string())

        return F.coalesce(F.arrow_udf(redact, "string")(sanitize_text(text)), text)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = {
        "held_out": pa.bool_(),
        "kind": pa.int32(),
        "features": pa.list_(pa.int32()),
        "label": pa.bool_(),
    }
    for batch in batches:
        rows = []
        for text, spans, held_out in zip(*batch.to_pydict().values()):
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            checksum = zlib.crc32(text.encode())
            for span in find_candidate_spans(text):
                features = list(map(int, extract_span_features(text, span)))
                sampling_hash = zlib.crc32(repr(span).encode(), checksum)
                rows.append(
                    (
                        held_out,
                        span.kind,
                        features,
                        (KINDS[span.kind], span.start, span.end) in true_spans,
                        sampling_hash,
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(fields | {"lot": pa.int64()}))
        )


def _calibrate_thresholds(
    held_out: DataFrame, trees: BoostedTrees, recall_weight: float
) -> tuple[float, ...]:
    """Return each kind's median threshold among those maximizing the F-score, or 0.5 if it has no positive examples."""

    def predict_bins(features: pa.Array) -> pa.Array:
        return pa.array(
            np.minimum(
                trees.probabilities(lists_to_matrix(features)) * _NUM_BINS,
                _NUM_BINS - 1,
            ).astype(np.int32)
        )

    counts = np.zeros((2, len(KINDS), _NUM_BINS))
    scored = held_out.withColumn("bin", F.arrow_udf(predict_bins, "int")("features"))
    for label, kind, bin_index, count in (
        scored.groupBy("label", "kind", "bin").count().collect()
    ):
        counts[int(label), kind, bin_index] = count
    false_positives, true_positives = counts[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    scores = true_positives / np.maximum(
        recall_weight**2 * true_positives[:, :1] + true_positives + false_positives, 1
    )
    return tuple(
        (
            float(
                np.median(np.flatnonzero(kind_scores == kind_scores.max()) / _NUM_BINS)
            )
            if kind_scores.any()
            else 0.5
        )
        for kind_scores in scores
    )


def fit_pii_model(
    examples: DataFrame, *, sample_rows: int = 20_000, recall_weight: float = 1.0
) -> PiiModel:
    """Fit a model on rows of `text` and ground-truth `spans` (kind, start, end), e.g. from `generate_pii_examples`.

    A candidate is labelled positive if it exactly matches a ground-truth span. The trees are fitted on at most
    `sample_rows` candidates, sampled by hash from 75% of the texts. All candidates from the held-out 25% are used to
    calibrate the thresholds, with recall weighted `recall_weight` times as much as precision. If there are no training
    candidates, the model applies only the rules.
    """
    texts = examples.select(
        sanitize_text("text").alias("text"),
        "spans",
        in_fold("text", 4, 0).alias("held_out"),
    )
    schema = (
        "held_out boolean, kind int, features array<int>, label boolean, lot bigint"
    )
    candidates = materialize(texts.mapInArrow(_label_candidates, schema))
    training = candidates.filter(~F.col("held_out")).select("features", "label", "lot")
    sample = (
        training.orderBy(F.xxhash64("features", "label", "lot"))
        .limit(sample_rows)
        .toArrow()
    )
    if not len(sample):
        return PiiModel(
            BoostedTrees(*np.zeros((3, 0, 0))), (float("inf"),) * len(KINDS)
        )
    trees = fit_trees(
        lists_to_matrix(sample["features"].combine_chunks()), sample["label"].to_numpy()
    )
    return PiiModel(
        trees,
        _calibrate_thresholds(candidates.filter("held_out"), trees, recall_weight),
    )
