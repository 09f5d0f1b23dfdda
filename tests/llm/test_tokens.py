from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickloom.llm.arrays import rebatch
from tickloom.llm.packing import (
    BestFitPacker,
    PackingConfig,
    Piece,
    pack_documents,
    explode_pieces,
)
from tickloom.llm.token_counts import count_section_tokens, split_lines
from tickloom.llm.tokens import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *" \n\t\r.,!?':;aZ09é日😀\u00a0\u2003\u0085\x00",
    "  ",
    "'s",
    "'ll",
    " the",
]
FRAGMENTS += ["<|endoftext|>", "...", "×"]


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return Encoder(Path(byte_tokenizer).read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.token_bytes is not None
    encodings = [
        encoder.tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == [
        encoding.ids for encoding in encodings
    ]
    (spans,) = encoder.spans(pa.array(texts))
    shifts = np.cumsum([0, *map(len, texts)])
    offsets = [
        (start + shift, end + shift)
        for encoding, shift in zip(encodings, shifts)
        for start, end in encoding.offsets
    ]
    assert list(zip(spans.starts, spans.ends)) == offsets


def reference_attribution(tokenizer, parts, rule):
    parts = [part or "" for part in parts or [""]]
    bounds = np.cumsum([0, *map(len, parts)]).tolist()
    offsets = tokenizer.encode("".join(parts), add_special_tokens=False).offsets
    rows = [
        [i, bounds[i], bounds[i + 1], 0, 0, 0.0, len(offsets)]
        for i in range(len(parts))
    ]
    for start, end in offsets:
        overlaps = {
            row[0]: size
            for row in rows
            if (size := min(end, row[2]) - max(start, row[1])) > 0
        }
        rows[
            {
                "first": min(overlaps),
                "last": max(overlaps),
                "majority": max(overlaps, key=overlaps.get),
            }[rule]
        ][3] += 1
        for section, size in overlaps.items():
            rows[section][4] += len(overlaps) > 1
            rows[section][5] += size / (end - start)
    return rows


@pytest.mark.parametrize(
    "name, rule",
    [
        ("byte_bpe_50k.json", "majority"),
        ("byte_bpe_50k.json", "last"),
        ("word_bpe_49k.json", "first"),
    ],
)
def test_section_token_counts_match_reference_implementation(spark, name, rule):
    cases = [
        ["Inter", "", "nation", "al trade ", "news"],
        ["th", "e", None, " é", "日本😀"],
        ["t", "o"],
        [],
        None,
    ]
    cases += [[text, " end"] for text in EDGE_CASE_TEXTS]
    docs_df = spark.createDataFrame(
        list(enumerate(cases)), "doc_id bigint, parts array<string>"
    )
    counts_df = count_section_tokens(
        with_conflicting_columns(docs_df),
        F.col("parts"),
        resolve_tokenizer_path(name),
        rule,
    )
    actual = sorted(counts_df.collect())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        [i, *row]
        for i, parts in enumerate(cases)
        for row in reference_attribution(tokenizer, parts, rule)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_line_token_counts_include_duplicate_and_null_id_rows(spark, byte_tokenizer):
    docs_df = spark.createDataFrame(
        [(1, "a\n\n\nb"), (1, "a\n\n\nb"), (None, None)], DOCUMENTS_SCHEMA
    )
    counts_df = count_section_tokens(
        docs_df, split_lines("text"), byte_tokenizer
    ).select("doc_id", "start", "end", "n_tokens")
    expected_lines = [(1, 0, 2, 2), (1, 2, 3, 0), (1, 3, 4, 1), (1, 4, 5, 1)]
    assert list(map(tuple, counts_df.collect())) == [
        *expected_lines,
        *expected_lines,
        (None, 0, 0, 0),
    ]


def test_best_fit_closes_the_fullest_window_when_none_fits():
    packer = BestFitPacker(PackingConfig(length=10, open_windows=2, max_gap=10))
    closed_windows = [
        w
        for size in (6, 7, 2, 5, 4)
        for w in packer.place(Piece(size, 0, size, bytes(4 * size)))
    ]
    assert [[piece.doc_id for piece in window.pieces] for window in closed_windows] == [
        [7, 2],
        [6, 4],
    ]
    assert [window.room for window in packer.open] == [5]


@pytest.mark.parametrize(
    "packing",
    [
        PackingConfig(),
        PackingConfig(length=100, open_windows=3, max_gap=1, end_id=7, pad_id=9),
    ],
)
def test_packing_round_trip(spark, byte_tokenizer, packing):
    texts = [random_text(seed, seed * 7 % 500) for seed in range(200)] + EDGE_CASE_TEXTS
    sequences_df = pack_documents(
        with_conflicting_columns(documents(spark, texts, 5)), byte_tokenizer, packing
    )
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        n_tokens = row.n_tokens
        lengths = [piece.length for piece in row.pieces]
        assert [*(piece.offset for piece in row.pieces), n_tokens] == np.cumsum(
            [0, *lengths]
        ).tolist()
        assert (
            n_tokens
            <= row.padded_length
            == (n_tokens if n_tokens.bit_count() == 1 else packing.length)
            <= packing.length
        )
        assert np.frombuffer(row.tokens, "<u4")[n_tokens:].tolist() == [
            packing.pad_id
        ] * (row.padded_length - n_tokens)
    assert sum(row.n_tokens for row in rows) > 0.985 * len(rows) * packing.length

    restored = defaultdict(list)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    expected = {
        i: [*encoding.ids, packing.end_id] for i, encoding in enumerate(encodings)
    }
    for piece in sorted(explode_pieces(sequences_df).collect()):
        assert (piece.start, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored == expected


def test_packing_includes_duplicate_and_null_id_rows(spark, byte_tokenizer):
    docs_df = spark.createDataFrame(
        [(1, "one two"), (1, "one two"), (None, "three")], DOCUMENTS_SCHEMA
    )
    (sequence,) = pack_documents(docs_df, byte_tokenizer).collect()
    assert (sequence.n_tokens, sequence.padded_length) == (8, 8)
    assert [piece.doc_id for piece in sequence.pieces] == [1, 1, None]


def test_encodes_empty_texts_between_texts_too_long_to_batch_together(encoder):
    texts = ["", " one" * 300_000, "", " two" * 300_000, ""]
    one_id, two_id = encoder.tokenizer.encode(" one two", add_special_tokens=False).ids
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == [
        [],
        [one_id] * 300_000,
        [],
        [two_id] * 300_000,
        [],
    ]


def test_rebatch_splits_and_merges_batches_up_to_the_size_limit():
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["a"], ["bb", "c"], ["dddddd", "e"], ["f"])
    ]
    actual = [batch["text"].to_pylist() for batch in rebatch(batches, "text", 4)]
    assert actual == [["a", "bb", "c"], ["dddddd"], ["e", "f"]]
