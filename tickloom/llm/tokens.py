"""Encode whole texts into token ids and character spans using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import (
    byte_lengths,
    sizes_to_offsets,
    pack_bytes,
    concat_ranges,
    chunk_by_size,
    unpack_bytes,
)

# Larger batches contain more repeated words, which only need to be encoded once.
ENCODE_BATCH_BYTES = 40 << 20

_STEP_BYTES = 1 << 20
_CHUNKS_PER_CALL = 128
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that executors need no local copy. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TokenSpans(NamedTuple):
    """Token spans for `texts` consecutive texts, as code point ranges in the concatenation of those texts."""

    texts: int
    starts: np.ndarray
    ends: np.ndarray


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that byte-level BPE never merges across, regardless of context.

    The pre-tokenizer splits where whitespace follows non-whitespace and where punctuation follows a letter.
    Only boundaries that can be proven from the neighboring bytes are marked.
    """
    is_whitespace = (data == 0x20) | (data == 0x0A)
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters with a lead byte from 0xC3 to 0xDF are never whitespace.
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce(
        [data == ord(character) for character in _PUNCTUATION]
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_whitespace[1:] & is_non_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return is_boundary


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    For plain byte-level BPE, texts are split into independent chunks of roughly one word, and each distinct
    chunk is encoded only once, which is several times faster. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = self._byte_level_lengths(json.loads(tokenizer_json))

    @staticmethod
    def _byte_level_lengths(config: dict) -> np.ndarray | None:
        """Return each token's byte length by id, or None if splitting at `_find_chunk_boundaries` is unsafe."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if not (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer["add_prefix_space"]
                or config["normalizer"]
                or config["post_processor"]
            )
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"]) & set(f" \n{_PUNCTUATION}")
                for token in added_tokens
            )
        ):
            return None
        lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
        lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and each chunk's offset into them."""
        sizes = byte_lengths(chunks)
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, np.int64)]
        for start, stop in chunk_by_size(sizes, _STEP_BYTES // 8):
            batches = list(
                itertools.batched(
                    chunks[start:stop].cast(pa.string()).to_pylist(), _CHUNKS_PER_CALL
                )
            )
            encodings = self.tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    itertools.chain.from_iterable(
                        encoding.ids for encoding in encodings
                    ),
                    np.uint32,
                )
            )
            token_offsets = sizes_to_offsets(self.token_bytes[ids[-1]])
            counts.append(
                np.diff(
                    np.searchsorted(token_offsets, sizes_to_offsets(sizes[start:stop]))
                )
            )
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

    def _encode_bytes(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the bytes, concatenated token ids and per-text id offsets for each batch of consecutive texts."""
        data, offsets = unpack_bytes(texts)
        batches = list(chunk_by_size(np.diff(offsets), _STEP_BYTES))
        chunk_arrays, first_chunks_by_batch = [], []
        for start, stop in batches:
            values = data[offsets[start] : offsets[stop]]
            text_offsets = offsets[start : stop + 1] - offsets[start]
            is_boundary = np.append(_find_chunk_boundaries(values), True)
            is_boundary[text_offsets] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            chunk_arrays.append(pack_bytes(values, chunk_offsets))
            first_chunks_by_batch.append(np.searchsorted(chunk_offsets, text_offsets))
        # All parts share one dictionary. Batches with only empty texts produce no part.
        parts = pa.chunked_array(chunk_arrays, pa.binary()).dictionary_encode().chunks
        del chunk_arrays
        pa.default_memory_pool().release_unused()
        lookup_ids, lookup_offsets = self._encode_chunks(
            parts[0].dictionary if parts else pa.array([], pa.binary())
        )
        codes = (part.indices.to_numpy() for part in parts if len(part))
        for (start, stop), first_chunks in zip(batches, first_chunks_by_batch):
            values = next(codes) if first_chunks[-1] else np.zeros(0, np.int32)
            counts = lookup_offsets[values + 1] - lookup_offsets[values]
            ids = lookup_ids[concat_ranges(lookup_offsets[values], counts)]
            yield data[offsets[start] : offsets[stop]], ids, sizes_to_offsets(counts)[
                first_chunks
            ]

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        if self.token_bytes is None:
            for text in texts:
                yield np.array(
                    self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                    np.uint32,
                )
            return
        for _, ids, offsets in self._encode_bytes(texts):
            yield from np.split(ids, offsets[1:-1])

    def spans(self, texts: pa.Array) -> Iterator[TokenSpans]:
        """Yield the character spans of all tokens. A token covering part of a character spans the whole character."""
        if self.token_bytes is None:
            for text in texts:
                offsets = self.tokenizer.encode(
                    text.as_py(), add_special_tokens=False
                ).offsets
                yield TokenSpans(1, *np.array(offsets, np.int64).reshape(-1, 2).T)
            return
        for data, ids, offsets in self._encode_bytes(texts):
            char_counts = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
            byte_offsets = sizes_to_offsets(self.token_bytes[ids])
            yield TokenSpans(
                len(offsets) - 1,
                char_counts[byte_offsets[:-1]] - 1,
                char_counts[byte_offsets[1:] - 1],
            )
