"""Pack documents into training sequences using online, bounded-space best-fit bin packing.

Each partition is tokenized and packed in a single pass with a fixed number of open windows (bins). Only the windows
still open at the end of a partition are shuffled, so they can be merged with those from other partitions.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import rebatch, release_memory
from tickloom.llm.frames import materialize_in_small_batches, sanitize_text
from tickloom.llm.tokens import ENCODE_BATCH_BYTES, Encoder, broadcast_tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, padded_length bigint, tokens binary,"
    f" pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>, is_open boolean"
)
_SEQUENCES_PER_BATCH = 1024


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of up to `length` tokens, with at most `open_windows` windows open at a time.

    `end_id` is appended to each document. If a window must be closed with more than `max_gap` unused positions, it is
    first filled by splitting the piece that did not fit. When `max_gap` equals `length`, only documents longer than
    a sequence are split.
    """

    length: int = 1024
    open_windows: int = 128
    max_gap: int = 8
    end_id: int = 0
    pad_id: int = 0


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        self.pieces.append(piece)
        self.room -= piece.length
        return self


def _remaining_capacity(window: Window) -> int:
    return window.room


class BestFitPacker:
    """Best-fit bin packer that keeps its open windows sorted by remaining capacity, fullest first."""

    def __init__(self, config: PackingConfig) -> None:
        self.packing = config
        self.open: list[Window] = []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece (at most one sequence long) to the fullest window it fits in, and yield any closed windows."""
        while (
            best_index := bisect.bisect_left(
                self.open, piece.length, key=_remaining_capacity
            )
        ) == len(self.open):
            if (
                len(self.open) < self.packing.open_windows
                or piece.length == self.packing.length
            ):
                self.open.append(Window(self.packing.length))
                continue
            fullest = self.open.pop(0)
            if fullest.room > self.packing.max_gap:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        window = self.open.pop(best_index).add(piece)
        if window.room:
            bisect.insort(self.open, window, key=_remaining_capacity)
        else:
            yield window

    def drain(self) -> Iterator[Window]:
        """Close and yield all windows, fullest first, filling their gaps with pieces from the emptiest window."""
        while self.open:
            fullest = self.open.pop(0)
            while self.open and fullest.room > self.packing.max_gap:
                piece = self.open[-1].pieces.pop()
                if piece.length > fullest.room:
                    piece, remainder = piece.cut(fullest.room)
                    self.open[-1].pieces.append(remainder)
                self.open[-1].room += piece.length
                fullest.add(piece)
                if not self.open[-1].pieces:
                    self.open.pop()
            yield fullest


def _build_sequence_batch(
    windows: Iterable[Window],
    sequence_ids: Iterator[int],
    config: PackingConfig,
    is_open: bool,
) -> pa.RecordBatch:
    pad_token = config.pad_id.to_bytes(ID_BYTES, "little")
    rows = []
    for window in windows:
        offsets = list(
            itertools.accumulate((piece.length for piece in window.pieces), initial=0)
        )
        n_tokens = offsets[-1]
        padded_length = n_tokens if n_tokens.bit_count() == 1 else config.length
        tokens = b"".join(piece.ids for piece in window.pieces) + pad_token * (
            padded_length - n_tokens
        )
        pieces = [
            (p.doc_id, p.start, p.length, p.doc_tokens, offset)
            for p, offset in zip(window.pieces, offsets)
        ]
        rows.append(
            (next(sequence_ids), n_tokens, padded_length, tokens, pieces, is_open)
        )
    pieces_type = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
    fields = [
        ("sequence_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("padded_length", pa.int64()),
    ]
    fields += [
        ("tokens", pa.binary()),
        ("pieces", pieces_type),
        ("is_open", pa.bool_()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def _iter_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, config: PackingConfig
) -> Iterator[Piece]:
    end_token = config.end_id.to_bytes(ID_BYTES, "little")
    sequence_bytes = config.length * ID_BYTES
    for batch in rebatch(batches, "text", ENCODE_BATCH_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.ids(batch["text"])
        ):
            serialized = (
                token_ids.astype(np.dtype("<u4"), copy=False).tobytes() + end_token
            )
            for start in range(0, len(serialized), sequence_bytes):
                yield Piece(
                    doc_id,
                    start // ID_BYTES,
                    len(token_ids) + 1,
                    serialized[start : start + sequence_bytes],
                )
        del batch


def _repack_open_windows(open_windows: pa.Table, config: PackingConfig) -> pa.Table:
    """Repack the pieces from a group of open windows, longest first, and close all resulting windows."""
    pieces = []
    for row in open_windows.sort_by("sequence_id").to_pylist():
        for piece in row["pieces"]:
            token_bytes = row["tokens"][piece["offset"] * ID_BYTES :][
                : piece["length"] * ID_BYTES
            ]
            pieces.append(
                Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], token_bytes)
            )
    packer = BestFitPacker(config)
    closed_windows = [
        window
        for piece in sorted(pieces, key=lambda piece: -piece.length)
        for window in packer.place(piece)
    ]
    sequence_ids = itertools.count((2 * open_windows["merge"][0].as_py() + 1) << 32)
    return pa.table(
        _build_sequence_batch(
            [*closed_windows, *packer.drain()], sequence_ids, config, is_open=False
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: sequence_id, n_tokens, padded_length, tokens and pieces.

    `tokens` holds `padded_length` token ids of `ID_BYTES` bytes each. A sequence is padded to the full length unless
    its length is a power of two. Each piece has doc_id, start (within its document), length, doc_tokens and offset
    (within its sequence). Every input token belongs to exactly one piece. Sequence ids are unique but not consecutive.

    Null or empty text produces only the end token. Duplicate rows are packed separately, and null ids are preserved.
    Other columns are ignored, and empty input returns no sequences.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(config)
        sequence_ids = itertools.count((2 * TaskContext.get().partitionId()) << 32)
        pieces = _iter_pieces(batches, Encoder(tokenizer_broadcast.value), config)
        closed_windows = (window for piece in pieces for window in packer.place(piece))
        for window_batch in itertools.batched(closed_windows, _SEQUENCES_PER_BATCH):
            yield _build_sequence_batch(
                window_batch, sequence_ids, config, is_open=False
            )
        yield _build_sequence_batch(packer.open, sequence_ids, config, is_open=True)
        release_memory()

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    packed = materialize_in_small_batches(
        texts.mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    )
    open_windows = packed.filter("is_open")
    num_groups = max(1, math.ceil(open_windows.count() / config.open_windows))
    grouped = open_windows.withColumn(
        "merge", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    ).groupBy("merge")
    merged = grouped.applyInArrow(
        lambda windows: _repack_open_windows(windows, config), _SEQUENCES_SCHEMA
    )
    return packed.filter(~F.col("is_open")).unionByName(merged).drop("is_open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its five fields, its sequence_id and its token `ids`."""
    pieces = sequences.select("sequence_id", "tokens", F.inline("pieces"))
    token_ids = F.substring(
        "tokens",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return pieces.select(*_PIECE_FIELDS, "sequence_id", token_ids.alias("ids"))
