"""Turn raw documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet on the cluster's
shared storage, so losing an executor recomputes at most part of one stage. Calling a stage directly leaves the
small-batch settings on the session, because evaluation is lazy and the texts are only read when the caller writes
the result.

Every stage returns no rows for empty input. All but the last pass extra columns through unchanged, whatever their
names. Duplicate rows are scored, redacted, sampled and packed identically, except that deduplication keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import mixing, packing, queries, text_dedup
from tickloom.llm.frames import SMALL_BATCHES, use_small_batches, word_count
from tickloom.llm.pii import fit_pii_model
from tickloom.llm.pii_examples import generate_pii_examples
from tickloom.llm.tokens import resolve_tokenizer_path
from tickloom.scratch import materialize
from tickloom.session import temporary_settings


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null text is scored as an empty string."""
    use_small_batches(spark)
    return queries.train_quality_model(spark, docs, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest id per group and all blank texts."""
    use_small_batches(spark)
    return text_dedup.drop_near_duplicates(
        docs, text_dedup.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL]. If n_chars is present, update it for the texts that changed."""
    use_small_batches(spark)
    redacted_text = fit_pii_model(generate_pii_examples(spark, corpus=docs)).redacted(
        "text"
    )
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", redacted_text)
    n_chars = F.when(
        redacted_text.eqNullSafe(F.col("text")), F.col("n_chars")
    ).otherwise(F.length(redacted_text))
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source, including null, gets its weighted share of the words."""
    use_small_batches(spark)
    size = word_count("text")
    weights = mixing.round_robin_weights(*queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, size, weights, queries.length_weighted_odds(size))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates, into 1,024-token sequences. Null text becomes a single EOS token."""
    use_small_batches(spark)
    return packing.pack_documents(docs, resolve_tokenizer_path(queries.TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the `documents` table in `sf_dir`. An empty table yields no rows."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with temporary_settings(spark, SMALL_BATCHES):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
