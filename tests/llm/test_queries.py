import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tickloom.llm import queries
from tickloom.llm.arrays import SLICE_BYTES
from tickloom.llm.frames import SMALL_BATCHES, use_small_batches
from tickloom.scratch import materialize
from tickloom.session import temporary_settings

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "pages": "page_id bigint, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_data_dir(spark, data_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job",
    [
        queries.line_token_counts,
        queries.url_verdicts,
        queries.best_matches,
        queries.embedding_duplicates,
    ]
    + [
        queries.quality_scores,
        queries.language_model_scores,
        queries.personal_data,
        queries.source_mix,
    ]
    + [queries.text_duplicates, queries.packed_pieces],
)
def test_empty_tables_return_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pipeline_handles_empty_input_and_restores_session_config(spark, empty_dir):
    original_conf = [spark.conf.get(name) for name in SMALL_BATCHES]
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
    assert (
        [spark.conf.get(name) for name in SMALL_BATCHES]
        == original_conf
        != list(SMALL_BATCHES.values())
    )


def test_small_batches_limit_arrow_udf_batch_size(spark):
    session, text_bytes = spark.newSession(), 100_000
    use_small_batches(session)
    batch_size_udf = F.arrow_udf(
        lambda texts: pa.array([len(texts)] * len(texts)), "bigint"
    )
    texts_df = session.range(0, 200, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), text_bytes, "x")
    )
    assert (
        texts_df.agg(F.max(batch_size_udf(texts_df[0]))).first()[0]
        <= SLICE_BYTES // text_bytes + 1
    )


def test_pii_and_packing_checksums(spark, tmp_path):
    # The address is synthetic.
    data_dir = write_data_dir(
        spark,
        tmp_path,
        documents=[(1, "é a@b.cd 1.2.3.4", None, None, None), (2, *[None] * 4)],
    )
    spans = "email:2:8,ip:9:16"
    assert sorted(map(tuple, queries.personal_data(spark, data_dir).collect())) == [
        (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
    (piece,) = queries.packed_pieces(spark, data_dir).filter("doc_id = 2").collect()
    assert piece[:5] == (2, 0, 1, zlib.crc32(bytes(4)), 1)


def test_pipeline_stages_end_to_end(spark, tmp_path):
    digits_to_letters = str.maketrans("0123456789", "aeioubdfgk")
    clean_texts = [
        random_text(seed, 100 + seed, prefix="word").translate(digits_to_letters)
        for seed in range(60)
    ]
    spam_texts = [f"BUY!! NOW!! {'###' * size} " * 40 for size in range(12)]
    # The address is synthetic.
    pii_text = f"{clean_texts[2][:400]} jo@example.org {clean_texts[3][:400]}"
    texts = [
        *clean_texts,
        *spam_texts,
        clean_texts[0],
        clean_texts[1] + " again",
        pii_text,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (i, text, None, (None, "a", "b")[i % 3], text and len(text) or None)
        for i, text in enumerate(texts)
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        documents=rows + rows[5:6],
        labels=[(i, int(i < 60)) for i in range(72)],
    )
    docs = queries.read_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS size", "2 AS key"
    )

    results = []
    with temporary_settings(spark, SMALL_BATCHES):
        for _, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, data_dir))
            results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, sequences = results
    assert all(
        stage_rows[0].asDict().keys() == filtered[0].asDict().keys()
        for stage_rows in results[:-1]
    )
    assert sorted(row.doc_id for row in filtered if row.doc_id < 75) == sorted(
        [*range(60), 5, 72, 73, 74]
    )
    assert sorted(row.doc_id for row in deduplicated if row.doc_id < 75) == [
        *range(60),
        74,
    ]
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (changed_row.doc_id, changed_row.n_chars) == (
        74,
        len(changed_row.text),
    ) and "[EMAIL]" in changed_row.text
    word_counts = [
        sum(len((row.text or "").split()) for row in mixed if row.source == source)
        for source in ("a", "b", None)
    ]
    assert set(mixed) < set(redacted) and np.divide(
        word_counts, sum(word_counts)
    ) == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)
    packed_doc_ids = [
        piece.doc_id
        for sequence in sequences
        for piece in sequence.pieces
        if piece.start == 0
    ]
    assert sorted(packed_doc_ids) == sorted(row.doc_id for row in mixed)
