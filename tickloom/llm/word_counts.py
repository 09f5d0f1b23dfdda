"""Distributed counts per word and hidden state, for a vocabulary too large to fit on one machine.

Each block of texts pre-aggregates its word counts and emits one packed row per hash bucket. Each bucket sums the
partial counts from all blocks and returns the corpus totals for every input row, in the same word order. A word is
shuffled once per block regardless of its frequency, and the number of buckets is chosen to keep each one small.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import (
    get_column_array,
    pack_bytes,
    concat_ranges,
    release_memory,
    splitmix64,
    unpack_bytes,
)

_COUNTS_SCHEMA = (
    "block bigint, bucket bigint, classes binary, counts binary, shares binary"
)
WORD_BUCKET_SCHEMA = f"{_COUNTS_SCHEMA}, words binary"

# Word counts are serialized exactly; each state's share of a count is quantized to this many steps.
_SHARE_QUANTIZATION_STEPS = 2**16 - 1


class WordCounts(NamedTuple):
    """Each word's one-byte class, total count and per-state counts (one `by_state` column per word)."""

    classes: np.ndarray
    counts: np.ndarray
    by_state: np.ndarray

    def packed(
        self, offsets: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> dict[str, pa.Array]:
        """Serialize the entries at `indices` to binary columns, with one row per pair of consecutive offsets."""
        shares = np.rint(
            self.by_state * (_SHARE_QUANTIZATION_STEPS / np.maximum(self.counts, 1))
        ).T.astype("<u2", order="C")
        return {
            "classes": pack_bytes(self.classes.astype(np.uint8)[indices], offsets),
            "counts": pack_bytes(self.counts.astype("<i8")[indices], offsets),
            "shares": pack_bytes(shares[indices].ravel(), offsets * len(self.by_state)),
        }

    @classmethod
    def unpacked(cls, table: pa.Table, num_states: int) -> WordCounts:
        classes, counts, shares = (
            unpack_bytes(get_column_array(table, name))[0]
            for name in ("classes", "counts", "shares")
        )
        counts = counts.view("<i8")
        by_state = shares.view("<u2").reshape(-1, num_states).T.astype(float, order="C")
        by_state *= counts / _SHARE_QUANTIZATION_STEPS
        return cls(classes, counts, by_state)


def join_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode the codes between consecutive offsets into one binary value of space-terminated words."""
    data, starts = unpack_bytes(
        pc.binary_join_element_wise(vocabulary, "", " ").take(codes)
    )
    return pack_bytes(data, starts[offsets])


def _dictionary_encode_words(joined_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `join_words` output into codes and distinct words. Words keep their trailing space."""
    data, _ = unpack_bytes(joined_words)
    encoded = pack_bytes(
        data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


class BlockVocabulary(NamedTuple):
    """A block's dictionary-encoded words: `codes` index the distinct `words`, which are sorted by `buckets`."""

    codes: np.ndarray
    words: pa.Array
    buckets: np.ndarray

    @classmethod
    def of(cls, joined_words: pa.Array, num_buckets: int) -> BlockVocabulary:
        codes, words = _dictionary_encode_words(joined_words)
        data, offsets = unpack_bytes(words)
        byte_positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
        hashes = np.add.reduceat(
            splitmix64((byte_positions * 256 + data).astype(np.uint64)), offsets[:-1]
        )
        bucket_ids = (hashes % np.uint64(num_buckets)).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        return cls(np.argsort(order)[codes], words.take(order), bucket_ids[order])

    def parcels(self, block_id: int, counts: WordCounts) -> pa.RecordBatch:
        """Pack this block's words and counts into one `WORD_BUCKET_SCHEMA` row per non-empty bucket."""
        bucket_ids, bucket_starts = np.unique(self.buckets, return_index=True)
        offsets, (data, starts) = np.append(
            bucket_starts, len(self.words)
        ), unpack_bytes(self.words)
        key_columns = {
            "block": np.full(len(bucket_ids), block_id, np.int64),
            "bucket": bucket_ids,
        }
        return pa.record_batch(
            {
                **key_columns,
                **counts.packed(offsets),
                "words": pack_bytes(data, starts[offsets]),
            }
        )


def aggregate_corpus_counts(block_counts: DataFrame, num_states: int) -> DataFrame:
    """Replace each row's partial counts with the totals across all blocks, and drop the `words` column."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        partials, (codes, words) = WordCounts.unpacked(
            bucket, num_states
        ), _dictionary_encode_words(get_column_array(bucket, "words"))
        classes = np.empty(len(words), np.uint8)
        classes[codes] = partials.classes
        by_state = np.stack(
            [np.bincount(codes, counts) for counts in partials.by_state]
        )
        totals = WordCounts(classes, np.bincount(codes, partials.counts), by_state)
        _, offsets = unpack_bytes(get_column_array(bucket, "classes"))
        return pa.table(
            {
                "block": bucket["block"],
                "bucket": bucket["bucket"],
                **totals.packed(offsets, codes),
            }
        )

    return block_counts.groupBy("bucket").applyInArrow(aggregate_bucket, _COUNTS_SCHEMA)


def assemble_block_counts(bucket_totals: pa.Table, num_states: int) -> WordCounts:
    """Deserialize one block's `aggregate_corpus_counts` output in the word order of its `BlockVocabulary`."""
    return WordCounts.unpacked(bucket_totals.sort_by("bucket"), num_states)
