"""Convert stored documents to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.responses import is_valid
from tickloom.scratch import materialize
from tickloom.sinks.reports import write_report
from tickloom.sinks.store import PriceStore


def format_documents(store: PriceStore, versions: DataFrame) -> DataFrame:
    """Write CSV output for the given stored (symbol, version) pairs, and report invalid documents.

    Returns each symbol's `verdict`, `bar_count` and the `write` containing its CSV. A symbol with an invalid document
    keeps its existing output. Completion markers are written last, so an interrupted run leaves symbols unfinished.
    """
    # Parse the files twice, once for validation and once for the bars, to avoid persisting their arrays.
    parsed = store.read_documents(versions)
    validated = versions.select("symbol", "version").join(parsed, "symbol", "left")
    validated = validated.select("symbol", "version", "verdict", "bar_count").fillna(
        {"verdict": "no_document"}
    )
    outcomes = write_report(validated, store.root, "document_verdicts")
    written = store.put_bars(parsed.filter(is_valid()), outcomes.filter(is_valid()))
    store.mark_formatted(outcomes.filter(is_valid()))
    return outcomes.drop("version").join(
        written.select("symbol", "write"), "symbol", "left"
    )


def format_store(store: PriceStore, skip_finished: bool = False) -> DataFrame:
    """Format every symbol in the store, and report its `action`: "formatted", "rejected" or "skipped".

    Set `skip_finished` to resume an interrupted run by skipping symbols whose latest document has already
    been formatted.
    """
    is_skipped = F.col("finished") & F.lit(skip_finished)
    versions = materialize(store.versions())
    outcomes = format_documents(store, versions.filter(F.col("readable") & ~is_skipped))
    action = (
        F.when(is_skipped, "skipped")
        .when(is_valid(), "formatted")
        .otherwise("rejected")
    )
    verdict = F.when(F.col("readable") | is_skipped, F.col("verdict")).otherwise(
        "not_json"
    )
    report = versions.join(outcomes, "symbol", "left").select(
        "symbol", action.alias("action"), "bar_count", verdict.alias("verdict")
    )
    return write_report(report, store.root, "formatting")
