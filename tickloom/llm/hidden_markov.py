"""Score texts with a hidden Markov language model trained on the same corpus using Baum-Welch.

Every training word has its own emission probability in every state. The most frequent words each get a dedicated
symbol, and their probabilities are sent to all tasks. Emissions of the remaining (rare) words are factored into
P(class | state) * P(word | class, state), where the class is the word's last byte. Their per-state counts stay
distributed across the cluster (see `word_counts`). Earlier iterations tie the second factor across states, so
they shuffle only a small table. The final iteration unties it for each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickloom.llm.arrays import (
    TokenizedTexts,
    get_column_array,
    rebatch,
    sizes_to_offsets,
    parent_indices,
    pack_bytes,
    concat_ranges,
    release_memory,
    split_batches,
    split_words,
    unpack_bytes,
)
from tickloom.llm.frames import stored_meanwhile, sanitize_text
from tickloom.llm.word_counts import (
    WORD_BUCKET_SCHEMA,
    BlockVocabulary,
    WordCounts,
    assemble_block_counts,
    aggregate_corpus_counts,
    join_words,
)
from tickloom.scratch import materialize
from tickloom.session import temporary_settings

# End-of-text token. It cannot collide with a word because words are never empty.
END = ""

_NUM_WORD_CLASSES = 256
_COUNT_BATCH_BYTES = 16 << 20
_ENCODE_BATCH_BYTES = 8 << 20
_TRAIN_BATCH_BYTES = 2 << 20
# Segment length multiplier for scoring, which has no backward pass and so can afford fewer, longer segments.
_SCORING_SEGMENTS = 4
_CELL_SCHEMA = "cell bigint, count double"


@dataclass(frozen=True)
class Training:
    """Training config: `states` hidden states, `iterations` passes, and `own_symbols` words with dedicated symbols.

    The size settings only control how work is partitioned. Long texts are split into segments of `stretch` tokens
    that are processed in parallel. Words are counted in blocks of whole texts with up to `block_tokens` tokens,
    then aggregated in buckets that each cover about `bucket_tokens` tokens.
    """

    states: int = 8
    own_symbols: int = 8192
    iterations: int = 8
    stretch: int = 768
    block_tokens: int = 1 << 22
    bucket_tokens: int = 1 << 20
    seed: int = 0


class _Segments(NamedTuple):
    """Sequence segments, sorted longest first, with their boundary conditions stored as one column per segment.

    `predicted` is the distribution of the segment's first state given the preceding symbols. `ahead` is the
    relative likelihood of all subsequent symbols given the state that follows the segment.
    """

    starts: np.ndarray
    sizes: np.ndarray
    is_first: np.ndarray
    is_followed: np.ndarray
    predicted: np.ndarray
    ahead: np.ndarray


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial state, transition and emission probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        predicted: np.ndarray,
    ):
        """Run the forward pass, yielding (symbols, emission likelihoods, filtered states, scales) at each step.

        Each step covers only the sequences that are still active, so they must be sorted longest first. `predicted`
        holds one column of initial state probabilities per sequence, and its dtype is used throughout. Each step
        is scaled to sum to 1 to prevent underflow.
        """
        transitions_t = self.transitions.T.astype(predicted.dtype)
        emissions = np.asarray(self.emissions, predicted.dtype)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            observed = symbols[starts[:num_active] + step].astype(np.intp)
            likelihood = emissions.take(observed, axis=1)
            state_probs = predicted[:, :num_active] * likelihood
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            yield observed, likelihood, state_probs, scale
            predicted = transitions_t @ state_probs

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Return each segment's transfer matrix: P(symbols, next state | first state), up to a constant factor."""
        order = np.argsort(-lengths, kind="stable")
        num_states = len(self.initial)
        transitions_t = self.transitions.T.astype(dtype)
        emissions = self.emissions.astype(dtype, copy=False)
        starts = starts[order]
        products = np.repeat(
            np.eye(num_states, dtype=dtype)[:, :, None], len(order), axis=2
        )
        transfers = np.empty((len(order), num_states, num_states))
        for step, num_continuing in enumerate(
            np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1))
        ):
            num_active = products.shape[2]
            likelihood = emissions.take(
                symbols[starts[:num_active] + step].astype(np.intp), axis=1
            )
            products *= (likelihood / products.sum(axis=(0, 1)))[:, None]
            products = (transitions_t @ products.reshape(num_states, -1)).reshape(
                products.shape
            )
            if num_continuing < num_active:
                transfers[order[num_continuing:num_active]] = products[
                    :, :, num_continuing:
                ].transpose(2, 0, 1)
                products = products[:, :, :num_continuing]
        return transfers

    def _stretches(
        self, symbols: np.ndarray, lengths: np.ndarray, segment_length: int, dtype: type
    ) -> _Segments:
        """Split concatenated sequences into segments and propagate forward and backward messages between them."""
        num_segments = -(-lengths // segment_length)
        seq_ids = parent_indices(num_segments)
        positions = concat_ranges(np.zeros_like(num_segments), num_segments)
        sizes = np.minimum(
            segment_length, lengths[seq_ids] - positions * segment_length
        )
        starts = sizes_to_offsets(sizes)[:-1]
        split_rows = np.flatnonzero(num_segments[seq_ids] > 1)
        transfers = self._transfers(
            symbols, starts[split_rows], sizes[split_rows], dtype
        )
        predicted = np.tile(self.initial, (len(sizes), 1))
        backward = np.ones((len(sizes), len(self.initial)))
        for row, transfer in zip(split_rows, transfers):
            if positions[row] + 1 < num_segments[seq_ids[row]]:
                predicted[row + 1] = _normalize(transfer @ predicted[row])
        for row, transfer in zip(split_rows[::-1], transfers[::-1]):
            if positions[row]:
                backward[row - 1] = _normalize(backward[row] @ transfer)
        order = np.argsort(-sizes, kind="stable")
        columns = (
            starts,
            sizes,
            positions == 0,
            positions + 1 < num_segments[seq_ids],
            predicted,
            backward,
        )
        return _Segments(*(column[order].T for column in columns))

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        segment_length: int = Training.stretch,
    ) -> np.ndarray:
        """Return the exact log10 probability of each of the concatenated sequences."""
        segments = self._stretches(symbols, lengths, segment_length, np.float64)
        totals = np.zeros(len(segments.sizes))
        for _, _, _, scale in self._forward(
            symbols, segments.starts, segments.sizes, segments.predicted
        ):
            totals[: len(scale)] += np.log10(scale)
        return np.bincount(
            np.searchsorted(np.cumsum(lengths), segments.starts, "right"),
            totals,
            len(lengths),
        )

    def expected_counts(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        segment_length: int = Training.stretch,
    ) -> np.ndarray:
        """Run the E-step, returning one row per state of expected initial, transition and emission counts."""
        segments = self._stretches(symbols, lengths, segment_length, np.float32)
        steps = list(
            self._forward(
                symbols,
                segments.starts,
                segments.sizes,
                segments.predicted.astype(np.float32, order="C"),
            )
        )
        transitions = self.transitions.astype(np.float32)
        transition_sums = np.zeros(self.transitions.shape)
        next_message = np.zeros((len(self.initial), 0), np.float32)
        for _, likelihood, state_probs, scale in reversed(steps):
            num_continuing = next_message.shape[1]
            ending = slice(next_message.shape[1], len(scale))
            transition_sums += state_probs[:, :num_continuing] @ next_message.T
            backward = transitions @ next_message
            if segments.is_followed[ending].any():
                boundary = segments.ahead[:, ending]
                boundary = boundary / (
                    state_probs[:, ending] * (transitions @ boundary)
                ).sum(axis=0)
                transition_sums += (
                    state_probs[:, ending] * segments.is_followed[ending]
                ) @ boundary.T
                backward = np.hstack(
                    [backward, (transitions @ boundary).astype(np.float32)]
                )
            # Convert the filtered state probabilities to smoothed ones in place.
            state_probs[:, : backward.shape[1]] *= backward
            likelihood[:, : backward.shape[1]] *= backward
            next_message = np.divide(likelihood, scale, out=likelihood)
        observed = np.concatenate([step[0] for step in steps])
        emission_counts = [
            np.bincount(
                observed,
                np.concatenate([step[2][state] for step in steps]),
                self.emissions.shape[1],
            )
            for state in range(len(self.initial))
        ]
        initial_probs = steps[0][2][:, segments.is_first]
        return np.column_stack(
            [
                initial_probs.sum(axis=1, dtype=float),
                transition_sums * self.transitions,
                emission_counts,
            ]
        )

    def with_words(
        self, classes: np.ndarray, within_class: np.ndarray | float = 1.0
    ) -> HiddenMarkovModel:
        """Return a copy with one extra symbol per word, emitted with its class's probability times `within_class`."""
        return replace(
            self,
            emissions=np.hstack(
                [self.emissions, self.emissions.take(classes, axis=1) * within_class]
            ),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, background: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the M-step on `expected_counts`, smoothing each state's emissions towards the `background` counts."""
        num_states = len(counts)
        smoothed = (
            counts[:, :1].T + 1,
            counts[:, 1 : num_states + 1] + 1,
            counts[:, num_states + 1 :] + background,
        )
        initial, transitions, emissions = (
            rows / rows.sum(axis=1, keepdims=True) for rows in smoothed
        )
        return cls(initial[0], transitions, emissions)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    vocabulary = pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END])])
    return TokenizedTexts(
        np.insert(words.codes, np.cumsum(words.counts), len(vocabulary) - 1),
        vocabulary,
        words.counts + 1,
    )


def _word_classes(words: pa.Array) -> np.ndarray:
    """Return each word's class: its last byte, or 0 for the end-of-text token."""
    data, offsets = unpack_bytes(words)
    return np.where(np.diff(offsets) > 0, np.append(data, 0)[offsets[1:] - 1], 0)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


@dataclass(frozen=True)
class _Lexicon:
    """The words with dedicated symbols, their training counts, and the add-one smoothed mass of each word class."""

    words: pa.Array
    counts: np.ndarray
    class_masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, texts: DataFrame, max_words: int) -> _Lexicon:
        partial_counts = texts.mapInArrow(_count_tokens, "word string, count bigint")
        count_bin = F.floor(F.log2("count"))
        last_byte = F.conv(
            F.hex(F.substring(F.col("word").cast("binary"), -1, 1)), 16, 10
        ).try_cast("int")
        with stored_meanwhile(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ) as counts:
            # Safe to collect: at most 63 count bins times 256 classes, regardless of corpus size.
            histogram = counts.groupBy(count_bin, F.coalesce(last_byte, F.lit(0))).agg(
                F.count("*"), F.sum("count")
            )
            bins, classes, num_distinct, num_tokens = (
                np.array(histogram.collect(), np.int64).reshape(-1, 4).T
            )
            min_bin = (
                int(
                    np.count_nonzero(
                        np.cumsum(np.bincount(bins, num_distinct)[::-1]) >= max_words
                    )
                )
                - 1
            )
            top_rows = (
                counts.where(count_bin >= min_bin)
                .orderBy(F.desc("count"), "word")
                .limit(max_words)
                .collect()
            )
        words = pa.array([row[0] for row in top_rows], pa.string())
        top_counts = np.array([row[1] for row in top_rows], np.int64)
        top_masses = np.bincount(
            _word_classes(words), top_counts + 1, _NUM_WORD_CLASSES
        )
        # Reserve a count of 1 in each class for out-of-vocabulary words.
        class_masses = (
            np.bincount(classes, num_tokens + num_distinct, _NUM_WORD_CLASSES)
            - top_masses
            + 1
        )
        return cls(
            words,
            top_counts,
            class_masses,
            int(num_tokens.sum()),
            int(num_distinct.sum()),
        )

    @property
    def symbol_masses(self) -> np.ndarray:
        return np.concatenate([self.class_masses, self.counts + 1])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each text as `symbols`. Rare words are encoded as their class and also listed in `others`."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
                tokens = _tokenize(batch["text"])
                word_index = (
                    pc.index_in(tokens.vocabulary, self.words).fill_null(-1).to_numpy()
                )
                symbols = np.where(
                    word_index < 0,
                    _word_classes(tokens.vocabulary),
                    _NUM_WORD_CLASSES + word_index,
                ).astype("<u2")[tokens.codes]
                offsets = sizes_to_offsets(tokens.counts)
                is_rare = symbols < _NUM_WORD_CLASSES
                rare_offsets = sizes_to_offsets(is_rare)[offsets]
                new_columns = {
                    "symbols": pack_bytes(symbols, offsets),
                    "others": join_words(
                        tokens.vocabulary, tokens.codes[is_rare], rare_offsets
                    ),
                    "n_others": np.diff(rare_offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "held_out": batch["held_out"],
                        **new_columns,
                    }
                )

        schema = f"{docs.drop('text').schema.toDDL()}, symbols binary, others binary, n_others bigint"
        return docs.mapInArrow(encode_batches, schema)


def _unpack_sequences(
    encoded: pa.Array, dtype: str = "<u2"
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(encoded)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
    )


def _sum_partial_counts(
    partial_counts: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    cells, values = partial_counts.groupBy("cell").sum("count").toArrow().columns
    return np.bincount(cells.to_numpy(), values.to_numpy(), math.prod(shape)).reshape(
        shape
    )


def baum_welch_pass(
    sequences: DataFrame, model: HiddenMarkovModel, segment_length: int
) -> np.ndarray:
    """Sum `expected_counts` over the `symbols` column, first within each partition and then across partitions."""
    shape = len(model.initial), 1 + len(model.initial) + model.emissions.shape[1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in split_batches(batches, "symbols", _TRAIN_BATCH_BYTES):
            symbols, lengths = _unpack_sequences(batch["symbols"])
            sums += model.expected_counts(symbols, lengths, segment_length)
        yield _to_sparse_counts(sums)

    return _sum_partial_counts(
        sequences.select("symbols").mapInArrow(count_partition, _CELL_SCHEMA), shape
    )


def _count_block(
    block: pa.RecordBatch,
    model: HiddenMarkovModel,
    num_buckets: int,
    segment_length: int,
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Return a block's texts with a symbol for every word, its bucketed rare-word counts, and its model counts."""
    block_id = block["row"][0].as_py()
    vocabulary = BlockVocabulary.of(block["others"], num_buckets)
    (num_states, word_offset), (tied_symbols, lengths) = (
        model.emissions.shape,
        _unpack_sequences(block["symbols"]),
    )
    is_rare = tied_symbols < _NUM_WORD_CLASSES
    symbols = tied_symbols.astype("<u4")
    classes = np.empty(len(vocabulary.words), np.uint8)
    symbols[is_rare], classes[vocabulary.codes] = (
        word_offset + vocabulary.codes,
        tied_symbols[is_rare],
    )
    new_columns = {
        "block": np.full(len(block), block_id),
        "symbols": pack_bytes(symbols, sizes_to_offsets(lengths)),
    }
    texts = pa.record_batch(
        {"doc_id": block["doc_id"], "held_out": block["held_out"], **new_columns}
    )

    untied_model = model.with_words(classes)
    counts = np.zeros(word_offset + len(classes), np.int64)
    expected = np.zeros((num_states, 1 + num_states + len(counts)))
    for batch in split_batches(
        [texts.filter(pc.invert(texts["held_out"]))], "symbols", 2 * _TRAIN_BATCH_BYTES
    ):
        batch_symbols, batch_lengths = _unpack_sequences(batch["symbols"], "<u4")
        counts += np.bincount(batch_symbols, minlength=len(counts))
        expected += untied_model.expected_counts(
            batch_symbols, batch_lengths, segment_length
        )
    model_counts, word_counts = np.hsplit(expected, [1 + num_states + word_offset])
    model_counts[:, 1 + num_states :][:, :_NUM_WORD_CLASSES] += [
        np.bincount(classes, row, _NUM_WORD_CLASSES) for row in word_counts
    ]
    return (
        texts,
        vocabulary.parcels(
            block_id, WordCounts(classes, counts[word_offset:], word_counts)
        ),
        model_counts,
    )


def _run_final_pass(
    encoded: DataFrame, model: HiddenMarkovModel, training: Training
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Run a Baum-Welch pass that also collects per-word counts, by applying `_count_block` to the whole corpus."""
    num_buckets = (
        1 + (encoded.agg(F.sum("n_others")).first()[0] or 0) // training.bucket_tokens
    )
    shape = len(model.initial), 1 + len(model.initial) + model.emissions.shape[1]
    text_schema = f"{encoded.select('doc_id', 'held_out').schema.toDDL()}, block bigint, symbols binary"
    record_schemas = {
        "text": text_schema,
        "parcel": WORD_BUCKET_SCHEMA,
        "cell": _CELL_SCHEMA,
    }
    schema = StructType(
        [
            StructField(kind, StructType.fromDDL(ddl))
            for kind, ddl in record_schemas.items()
        ]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def wrap_records(kind: str, rows: pa.RecordBatch) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(rows), field.type) for field in arrow_schema
        }
        return pa.record_batch(null_columns | {kind: rows.to_struct_array()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in rebatch(batches, "symbols", 2 * training.block_tokens):
            texts, word_buckets, model_counts = _count_block(
                block, model, num_buckets, training.stretch
            )
            sums += model_counts
            yield from (
                wrap_records("text", texts),
                wrap_records("parcel", word_buckets),
            )
        yield wrap_records("cell", _to_sparse_counts(sums))

    # The same task writes a block's texts and its counts, so they stay consistent even if the task is retried.
    with temporary_settings(
        encoded.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        records = materialize(encoded.mapInArrow(count_partition, schema))
    texts, word_buckets, cells = (
        records.where(F.col(kind).isNotNull()).select(f"{kind}.*")
        for kind in record_schemas
    )
    return texts, word_buckets, _sum_partial_counts(cells, shape)


class _TrainedCounts(NamedTuple):
    """The expected `counts` from the final pass, and the masses used to smooth them."""

    counts: np.ndarray
    background: np.ndarray
    class_masses: np.ndarray

    def model_for(self, words: WordCounts) -> HiddenMarkovModel:
        """Return the trained model extended with symbols for `words`, given their corpus-wide counts.

        Each word gets one pseudocount, split across states in the same proportions as its class, plus its share of
        the background. In every state, the probabilities of a class's words and its one unseen word then sum to 1.
        """
        class_counts = self.counts[:, 1 + len(self.counts) :][:, :_NUM_WORD_CLASSES]
        state_shares = class_counts / np.maximum(class_counts.sum(axis=0), 1)
        background = self.background[:_NUM_WORD_CLASSES]
        within_class = words.by_state + state_shares.take(words.classes, axis=1)
        within_class += (background / self.class_masses)[words.classes] * (
            words.counts + 1
        )
        within_class /= (state_shares * self.class_masses + background).take(
            words.classes, axis=1
        )
        return HiddenMarkovModel.from_counts(self.counts, self.background).with_words(
            words.classes, within_class
        )


def _train(
    encoded: DataFrame, masses: np.ndarray, training: Training
) -> tuple[DataFrame, DataFrame, _TrainedCounts]:
    """Initialize with a self-transition bias and randomly perturbed emissions, then run Baum-Welch."""
    num_states = training.states
    background = masses / masses.sum() * len(masses) / training.states
    initial_emissions = masses * np.random.default_rng(training.seed).lognormal(
        size=(num_states, len(masses))
    )
    counts = np.column_stack(
        [np.zeros(num_states), 10 * num_states * np.eye(num_states), initial_emissions]
    )
    sequences = encoded.where(~F.col("held_out"))
    for _ in range(training.iterations - 1):
        counts = baum_welch_pass(
            sequences,
            HiddenMarkovModel.from_counts(counts, background),
            training.stretch,
        )
    texts, word_buckets, counts = _run_final_pass(
        encoded, HiddenMarkovModel.from_counts(counts, background), training
    )
    return (
        texts,
        word_buckets,
        _TrainedCounts(counts, background, masses[:_NUM_WORD_CLASSES]),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    training: Training = Training(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that aren't `held_out`, then score the full text of every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Returns
    doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (log10
    probability under an add-one unigram model), score (log10 probability under the HMM) and its perplexity.

    A null or blank text contains only the end-of-text token. Rows are used for training and scoring regardless of
    their id, and a null `held_out` is treated as false. Without training rows, base_score is 0 and all word classes
    are equally likely. Other columns are ignored, and empty input produces empty output.
    """
    if (
        not 0 <= training.own_symbols <= 2**16 - _NUM_WORD_CLASSES
        or training.iterations < 1
    ):
        raise ValueError(
            f"Training needs a pass, and can untie at most {2**16 - _NUM_WORD_CLASSES} words from the start"
        )
    docs = docs.select(
        F.col(id_column), F.coalesce(held_out, F.lit(False)), sanitize_text(text_column)
    )
    docs = docs.toDF("doc_id", "held_out", "text")
    lexicon = _Lexicon.of(
        docs.where(~F.col("held_out")).select("text"), training.own_symbols
    )
    with stored_meanwhile(
        lexicon.encode(docs).withColumn("row", F.monotonically_increasing_id())
    ) as encoded:
        texts, word_buckets, trained = _train(encoded, lexicon.symbol_masses, training)
    log_total = math.log10(lexicon.tokens + lexicon.distinct + 1)

    def score_block(block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        release_memory()
        words = assemble_block_counts(corpus_counts, training.states)
        counts = np.concatenate(
            [np.zeros(_NUM_WORD_CLASSES), lexicon.counts, words.counts]
        )
        symbols, lengths = _unpack_sequences(get_column_array(block, "symbols"), "<u4")
        starts = sizes_to_offsets(lengths)[:-1]
        scores = {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[symbols], starts, dtype=np.int64),
            "train_tokens": np.full(len(block), lexicon.tokens),
            "base_score": np.add.reduceat(np.log10(counts + 1)[symbols], starts)
            - lengths * log_total,
            "score": trained.model_for(words).log10_likelihoods(
                symbols, lengths, _SCORING_SEGMENTS * training.stretch
            ),
        }
        return pa.table(
            {"doc_id": block["doc_id"], "held_out": block["held_out"], **scores}
        )

    score_schema = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    blocks = texts.groupBy("block").cogroup(
        aggregate_corpus_counts(word_buckets, training.states).groupBy("block")
    )
    scored = blocks.applyInArrow(
        score_block,
        f"{texts.select('doc_id', 'held_out').schema.toDDL()}, {score_schema}",
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
