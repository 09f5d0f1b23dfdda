"""Token counts per section or field, attributed from a single encoding of the whole document.

Encoding each section separately miscounts, because tokens merge across section boundaries. This module joins token
character spans with section spans instead, so a document's section counts always sum to its true token count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    byte_lengths,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)
from tickloom.llm.frames import sanitize_text
from tickloom.llm.tokens import (
    ENCODE_BATCH_BYTES,
    Encoder,
    TokenSpans,
    broadcast_tokenizer,
)

ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTION_COUNTS_SCHEMA = "section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint, token_share double"


def split_lines(column: str | Column) -> Column:
    """Split a text into one section per line, keeping trailing newlines."""
    return F.regexp_extract_all(
        sanitize_text(column), F.lit(r"[^\n]*\n|[^\n]+"), F.lit(0)
    )


def attribute_tokens(
    spans: TokenSpans, lengths: np.ndarray, rule: str
) -> dict[str, np.ndarray]:
    """Join token spans with consecutive sections of the given lengths and count the tokens per section."""
    offsets = sizes_to_offsets(lengths)
    n_sections = len(lengths)
    starts = np.minimum(spans.starts, offsets[-1] - 1)
    ends = np.maximum(spans.ends, starts + 1)
    first_section = np.searchsorted(offsets, starts, "right") - 1
    is_crossing = ends > offsets[first_section + 1]
    n_contained = np.bincount(first_section[~is_crossing], minlength=n_sections)

    starts = starts[is_crossing]
    ends = ends[is_crossing]
    first_section = first_section[is_crossing]
    n_spanned = np.searchsorted(offsets, ends, "left") - first_section
    token = parent_indices(n_spanned)
    section = concat_ranges(first_section, n_spanned)
    overlap = np.minimum(ends[token], offsets[section + 1]) - np.maximum(
        starts[token], offsets[section]
    )
    sort_key = {"majority": -overlap, "first": section, "last": -section}[rule]
    assigned_sections = section[
        np.lexsort((section, sort_key, token))[sizes_to_offsets(n_spanned)[:-1]]
    ]
    return {
        "n_tokens": n_contained + np.bincount(assigned_sections, minlength=n_sections),
        "n_crossing": np.bincount(section[overlap > 0], minlength=n_sections),
        "token_share": n_contained
        + np.bincount(section, overlap / (ends - starts)[token], n_sections).astype(
            float
        ),
    }


def _count_batch_tokens(
    doc_ids: pa.Array, sections: pa.Array, spans: TokenSpans, rule: str
) -> pa.RecordBatch:
    sections_per_doc = pc.list_value_length(sections).to_numpy()
    doc_index = parent_indices(sections_per_doc)
    first_sections = sizes_to_offsets(sections_per_doc)[:-1]
    lengths = pc.utf8_length(sections.flatten()).to_numpy()
    offsets = sizes_to_offsets(lengths)
    counts = attribute_tokens(spans, lengths, rule)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "section": (np.arange(len(doc_index)) - first_sections[doc_index]).astype(
                np.int32
            ),
            "start": offsets[:-1] - offsets[first_sections][doc_index],
            "end": offsets[1:] - offsets[first_sections][doc_index],
            **counts,
            "doc_tokens": np.add.reduceat(counts["n_tokens"], first_sections)[
                doc_index
            ],
        }
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: str = "majority",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return one row per section: doc_id, section (0-based), start, end, n_tokens, n_crossing, token_share, doc_tokens.

    `sections` is an array of strings that concatenate to the document, such as `split_lines("text")` or
    `array("title", "body")`. `start` and `end` are code point offsets. A token that crosses a boundary counts toward
    `n_crossing` in every section it overlaps, and toward `n_tokens` in the one chosen by `rule`: the section with the
    "majority" of its characters (the earliest on a tie), or the one with its "first" or "last" character.
    `token_share` instead splits such a token in proportion to its characters.

    A null section is treated as empty, and a document with no sections gets one empty section. Each row is counted
    independently, regardless of its id or length. Other columns are ignored, empty input returns no rows, and no
    shuffle is needed.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            texts = pc.binary_join(
                batch["sections"], pa.scalar("", batch["sections"].type.value_type)
            )
            for start, stop in chunk_by_size(byte_lengths(texts), ENCODE_BATCH_BYTES):
                for spans in encoder.spans(texts[start:stop]):
                    rows = batch.slice(start, spans.texts)
                    yield _count_batch_tokens(
                        rows["doc_id"], rows["sections"], spans, rule
                    )
                    start += spans.texts

    sanitized = docs.select(
        id_column, F.transform(sections, lambda part: sanitize_text(part))
    ).toDF("doc_id", "parts")
    sections_or_default = F.when(F.size("parts") > 0, F.col("parts")).otherwise(
        F.array(F.lit(""))
    )
    schema = f"doc_id {sanitized.schema['doc_id'].dataType.simpleString()}, {_SECTION_COUNTS_SCHEMA}, doc_tokens bigint"
    return sanitized.select("doc_id", sections_or_default.alias("sections")).mapInArrow(
        count_tokens, schema
    )
