"""Job reports and quarantined rows, stored for manual review."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tickloom.scratch import generate_unique_name, materialize_to_parquet

log = logging.getLogger(__name__)


def write_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write `df` as Parquet to a new directory under `<root>/reports/<name>` and read it back."""
    report_dir = f"{root}/reports/{name}/run={generate_unique_name()}"
    log.info("Writing the report %s to %s", name, report_dir)
    return materialize_to_parquet(df, report_dir)
