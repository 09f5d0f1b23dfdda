"""Rebuild a file store from the snapshot archive and report its storage usage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import csv_text, documents
from tickloom.operators import snapshots
from tickloom.scratch import materialize
from tickloom.sinks.journal import RAW
from tickloom.sinks.store import PriceStore


def replay_snapshots(batches: Iterable[DataFrame], store: PriceStore) -> DataFrame:
    """Replay batches in order, storing each batch's latest valid snapshot per symbol as a document and as CSV.

    The daily job can continue from the resulting store. Returns (symbol, bar_count) for every document written.
    """
    written = store.spark.createDataFrame([], "symbol string, bar_count bigint")
    for batch in batches:
        latest = snapshots.newest_snapshots(batch.withColumn("about", F.col("meta")))
        bar_count = documents.bar_count(F.col("timestamp"), F.col("indicators.quote"))
        column_mapping = {
            "about": "meta",
            "fetched_at": "version",
            "snapshot_id": "response_id",
        }
        records = materialize(
            latest.withColumnsRenamed(column_mapping).withColumn("bar_count", bar_count)
        )
        store.put_documents(records.withColumn("document", snapshots.document_json()))
        store.put_bars(records)
        store.mark_formatted(records)
        written = written.union(records.select(*written.columns))
    return written


def build_storage_report(written: DataFrame, store: PriceStore) -> DataFrame:
    """Report each symbol's `writes` from `replay_snapshots` and the data retained in all files under the store root."""
    is_document = F.col("area") == RAW
    retained = (
        store.all_files()
        .groupBy("symbol")
        .agg(
            F.count_if(is_document).alias("kept_documents"),
            F.sum(
                F.when(is_document, 0).otherwise(
                    csv_text.count_data_lines(F.col("content"))
                )
            ).alias("kept_lines"),
        )
    )
    totals = written.groupBy("symbol").agg(
        F.count("*").alias("writes"), F.sum("bar_count").alias("lines")
    )
    report = (
        totals.join(store.versions(), "symbol", "left")
        .join(retained, "symbol", "left")
        .fillna(0, retained.columns[1:])
    )
    return report.select(
        "symbol",
        "writes",
        F.col("response_id").alias("snapshot_id"),
        "kept_documents",
        "kept_lines",
        (F.col("lines") - F.col("kept_lines")).alias("freed_lines"),
    )
