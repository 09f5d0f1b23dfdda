"""Intermediate results, stored in the cluster's shared scratch directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TIME_IN_NAMES = "%Y%m%d_%H%M%S_%f"
# A write still uncommitted after this long is considered abandoned rather than slow.
_STOPPED_AFTER = timedelta(days=2)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def generate_unique_name() -> str:
    """Return a unique name that is safe in paths and SQL and sorts by creation time."""
    return f"{datetime.now(timezone.utc):{_TIME_IN_NAMES}}_{uuid.uuid4().hex[:8]}"


def parse_creation_time(name: str) -> datetime:
    """Parse the UTC creation time from a name returned by `generate_unique_name`."""
    return datetime.strptime(name.rpartition("_")[0], _TIME_IN_NAMES).replace(
        tzinfo=timezone.utc
    )


def is_write_expired(name: str) -> bool:
    """Return whether a write has exceeded the commit timeout, given its name from `generate_unique_name`."""
    return parse_creation_time(name) < datetime.now(timezone.utc) - _STOPPED_AFTER


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{purpose}_{generate_unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this allows column pruning and gives Spark accurate
    size statistics, so it chooses a broadcast join exactly when the data is small enough.
    """
    return materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))
