"""Corpus operators exposed as functions of (spark, data_dir), each run on a full table with production settings.

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages`
(page_id, url) and `embeddings` (vec_id, embedding), each stored as `<table>.parquet`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    hidden_markov,
    mixing,
    packing,
    pii_spans,
    secret_spans,
    text_dedup,
    token_counts,
    top_k,
    url_filter,
    vector_dedup,
)
from tickloom.llm.frames import in_fold, word_count
from tickloom.llm.pii import fit_pii_model
from tickloom.llm.pii_examples import generate_pii_examples
from tickloom.llm.quality import QualityModel, fit_quality
from tickloom.llm.secret_examples import generate_secret_examples
from tickloom.llm.secret_scan import fit_secret_model
from tickloom.llm.tokens import resolve_tokenizer_path
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from tickloom.scratch import materialize

TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier for `docs` on 80% of the labels, holding out the rest for evaluation."""
    return fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 5, 0))
    )


def length_weighted_odds(size: Column) -> Column:
    """Return inclusion odds that grow logarithmically with length, so short fragments are dropped from a mix first."""
    return F.log1p(size)


def _build_span_report(
    docs: DataFrame, spans: Column, rule_kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts and a digest of the rule-matched spans, plus all spans as kind:start:end."""
    rule_spans = F.filter("found", lambda span: span["proven"])

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    doc_spans = docs.select("doc_id", spans.alias("found"))
    return doc_spans.select(
        "doc_id",
        *map(count_kind, rule_kinds),
        digest,
        format_spans(F.col("found")).alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the rule-matched spans, plus all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_pii_model(generate_pii_examples(spark, corpus=docs))
    return _build_span_report(docs, model.spans("text"), pii_spans.RULE_KINDS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect passwords, tokens and keys per document, returning counts and a digest of rule matches, plus all spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_secret_model(generate_secret_examples(spark, corpus=docs))
    return _build_span_report(docs, model.spans("text"), secret_spans.RULE_KINDS)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line of each document. A token that spans lines is assigned to the line it overlaps most."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_section_tokens(
        docs, token_counts.split_lines("text"), resolve_tokenizer_path(TOKENIZER)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by `URL_RULES`, falling back on similarity to the rule-matched URLs."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, quantized to 8 fractional bits."""
    quantized = top_k.quantize_vector(F.col("embedding"), 256)
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantized.alias("terms")
    )
    return top_k.search_top_k(
        vectors.filter(F.col("id") % 50 == 0), vectors, 5
    ).withColumnRenamed("id", "vec_id")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.9), its group, and whether to keep it."""
    return vector_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with round-robin `SOURCE_WEIGHTS`."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    size = F.col("size")
    weights = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    mix = mixing.allocate_copies(
        materialize(sizes), size, weights, length_weighted_odds(size)
    )
    sampled_words = (size * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (word bigram similarity >= 0.8) and whether to keep it."""
    similarity = text_dedup.SimilarityConfig(shingle_words=2, threshold=0.8)
    return text_dedup.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.explode_pieces(
        packing.pack_documents(docs, resolve_tokenizer_path(TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on 6/7 of the documents."""
    return hidden_markov.score_documents(
        read_table(spark, data_dir, "documents"), in_fold("doc_id", 7, 2)
    )
