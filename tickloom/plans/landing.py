"""Ingest documents into the store from the provider or a bucket, or restore them from tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import documents, object_keys
from tickloom.operators import flatten, inventory, snapshots
from tickloom.operators.grouping import max_row_per_key
from tickloom.operators.responses import (
    is_valid,
    parse_and_validate_responses,
    with_response_symbol,
    deduplicate_usable_responses,
)
from tickloom.plans.loading import audited_bars
from tickloom.scratch import checkpoint, materialize
from tickloom.sinks.reports import write_report
from tickloom.sinks.store import PriceStore
from tickloom.sources.bucket import scan_bucket


def _now() -> Column:
    return F.lit(datetime.now(timezone.utc))


def validate_responses(responses: DataFrame, root: str) -> DataFrame:
    """Return the validation result for each distinct response, and quarantine invalid ones with their body."""
    validated = parse_and_validate_responses(responses).withColumn(
        "body", F.when(~is_valid(), F.col("body"))
    )
    validation_results = checkpoint(
        validated.select(
            "response_id", "requested_symbol", "symbol", "verdict", "bar_count", "body"
        ).distinct()
    )
    write_report(validation_results.filter(~is_valid()), root, "invalid_responses")
    return validation_results.drop("body")


def store_responses(responses: DataFrame, store: PriceStore) -> DataFrame:
    """Store each response's document and return the journal entries. Expects one response per `symbol`."""
    return store.put_documents(
        responses.withColumns(
            {"version": _now(), "document": documents.response_text(F.col("body"))}
        )
    )


def land_responses(responses: DataFrame, store: PriceStore) -> DataFrame:
    """Store each symbol's latest document, even if invalid. Return a report of responses with no symbol."""
    deduplicated = checkpoint(
        deduplicate_usable_responses(
            with_response_symbol(responses), F.col("symbol").isNotNull()
        )
    )
    store_responses(deduplicated.filter("usable"), store)
    return write_report(
        deduplicated.filter(~F.col("usable")).select(*responses.columns),
        store.root,
        "unstored_responses",
    )


def restore_documents(bars: DataFrame, store: PriceStore) -> DataFrame:
    """Rebuild every symbol's raw document from warehouse rows, and return the packed arrays."""
    packed = checkpoint(flatten.pack_bars(bars))
    store.put_documents(
        flatten.serialize_packed_bars(packed).withColumn("version", _now())
    )
    return packed


def store_snapshots(archive: DataFrame, store: PriceStore) -> None:
    """Rebuild the raw store from each symbol's latest archived snapshot, even if invalid."""
    with_symbol = archive.withColumn("symbol", F.col("meta.symbol")).filter(
        F.col("symbol") != ""
    )
    latest = checkpoint(max_row_per_key(with_symbol, ["symbol"], snapshots.FETCH_ORDER))
    store.put_documents(
        latest.select(
            "symbol",
            _now().alias("version"),
            snapshots.document_json().alias("document"),
        )
    )


def locate_files(
    spark: SparkSession, root: str, symbols: DataFrame | None = None
) -> DataFrame:
    """List the files in the bucket or store at `root`, in the format returned by `scan_bucket`.

    If `symbols` is given, only their documents and output directories are scanned, however many others exist.
    """
    store = PriceStore(spark, root)
    if store.exists():
        return store.objects(None if symbols is None else symbols.select("symbol"))
    if symbols is None:
        return scan_bucket(spark, root)
    scan_paths = F.array(
        object_keys.raw_key(F.col("symbol")), object_keys.output_prefix(F.col("symbol"))
    )
    return scan_bucket(spark, root, symbols.select(F.explode(scan_paths)).distinct())


def import_documents(objects: DataFrame, store: PriceStore) -> None:
    """Copy a bucket's raw documents into the store unchanged, flagging those that aren't JSON objects."""
    store.put_document_files(
        inventory.raw_documents(objects).withColumnRenamed("modified_at", "version")
    )


def import_outputs(
    objects: DataFrame, store: PriceStore, source: str | None = None
) -> None:
    """Copy the CSV outputs in a bucket listing into the store. `source` is the optional bucket path."""
    store.put_csv_files(inventory.filter_csv_outputs(objects), source)


def import_outputs_at(
    source: str, store: PriceStore, symbols: DataFrame | None = None
) -> DataFrame:
    """Copy CSV outputs from the bucket or store at `source`, optionally only for `symbols`. Return their entries."""
    # A store's object keys are not file paths, so its files are copied from their content instead of streamed.
    stream_source = None if PriceStore(store.spark, source).exists() else source
    return store.put_csv_files(
        inventory.filter_csv_outputs(locate_files(store.spark, source, symbols)),
        stream_source,
    )


def import_bucket(
    objects: DataFrame, store: PriceStore, source: str | None = None
) -> None:
    """Copy an entire bucket into the store: documents, CSV outputs and completion markers."""
    import_documents(objects, store)
    import_outputs(objects, store, source)
    markers = objects.select(
        object_keys.symbol_from_marker_key(F.col("object_key")).alias("symbol"),
        F.col("modified_at").alias("version"),
    )
    store.mark_formatted(markers.dropna(subset=["symbol"]))


def adopt_bucket(source: str | DataFrame, store: PriceStore) -> DataFrame:
    """Migrate a bucket, given as a path or an inventory, and reconcile each of its symbols against the store.

    Returns the document's `raw_bytes`, `has_output`, `csv_lines` (data lines), whether the output is `finished`
    and the number of `source_objects`. A row with a null symbol counts the unrecognised files, which are also written
    to a report. The source is never modified. Data fetched by the daily job since an earlier migration is preserved.
    """
    objects, path = (
        (scan_bucket(store.spark, source), source)
        if isinstance(source, str)
        else (source, None)
    )
    key = F.col("object_key")
    symbol = F.when(
        object_keys.kind(key) != "other",
        F.coalesce(object_keys.raw_symbol(key), object_keys.owner(key)),
    )
    with_symbol = objects.withColumn("symbol", symbol)
    write_report(
        with_symbol.filter(F.col("symbol").isNull()).select(
            "object_key", "modified_at"
        ),
        store.root,
        "left_behind",
    )
    fetched = materialize(
        store.versions().dropna(subset=["response_id"]).select("symbol")
    )
    import_bucket(
        with_symbol.dropna(subset=["symbol"])
        .join(fetched, "symbol", "left_anti")
        .drop("symbol"),
        store,
        path,
    )

    sizes = store.read_texts().select(
        "symbol", F.octet_length("document").cast("bigint").alias("raw_bytes")
    )
    line_counts = audited_bars(store)[1].select("symbol", "lines")
    object_counts = with_symbol.groupBy("symbol").agg(
        F.count("*").alias("source_objects")
    )
    symbol_stats = object_counts.join(sizes, "symbol", "left").join(
        line_counts, "symbol", "left"
    )
    has_symbol = F.col("symbol").isNotNull()
    return symbol_stats.join(
        store.versions(with_bare_marks=True), "symbol", "left"
    ).select(
        "symbol",
        "raw_bytes",
        F.when(has_symbol, F.col("lines").isNotNull()).alias("has_output"),
        F.when(has_symbol, F.coalesce("lines", F.lit(0))).alias("csv_lines"),
        F.when(has_symbol, F.coalesce("finished", F.lit(False))).alias("finished"),
        "source_objects",
    )
