"""Distributed listing of all files in a bucket.

Spark's built-in listing skips empty files and names that start with `_` or `.`, which would drop success markers
and symbols such as `.DJI`. This module uses Arrow's file systems instead, which support mounted directories,
HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import errno
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.scratch import checkpoint
from tickloom.sources import files

_ENTRIES = "object_key string, modified_at timestamp, size_bytes bigint"
_ENTRIES_PER_BATCH = 10_000
# Keys with a NUL or an empty, `.` or `..` segment never appear in a listing and could allow path traversal.
_NO_PATH = r"\x00|(?:\A|/)(?:/|\.\.?(?:/|\z))"


def open_bucket(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and the path within it."""
    scheme, _, path = files.qualify_path(spark, root).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.strip("/")
    if scheme == "s3a":
        conf_keys = {
            "endpoint_override": "endpoint",
            "access_key": "access.key",
            "secret_key": "secret.key",
        }
        options = {
            option: spark.conf.get(f"spark.hadoop.fs.s3a.{key}", None)
            for option, key in conf_keys.items()
        }
        return fs.S3FileSystem(**options), path.strip("/")
    return fs.FileSystem.from_uri(f"{scheme}:{path}")


def _look_at(file_system: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List a directory if `path` ends in a slash, otherwise stat a single file. Return an empty list if not found."""
    try:
        if path.endswith("/"):
            return file_system.get_file_info(fs.FileSelector(path.rstrip("/")))
        return [entry for entry in file_system.get_file_info([path]) if entry.is_file]
    except OSError as exc:
        if (
            isinstance(exc, (FileNotFoundError, NotADirectoryError))
            or exc.errno == errno.ENAMETOOLONG
        ):
            return []
        raise


def scan_bucket(
    spark: SparkSession, root: str, prefixes: DataFrame | None = None
) -> DataFrame:
    """Return the files under `root` as (object_key, modified_at, size_bytes, content), with keys relative to `root`.

    `prefixes` is a single-column DataFrame of directory prefixes (ending in a slash) and file keys. If given, only
    those paths are scanned and the root itself is never listed. A prefix with no matches produces no rows.

    Each directory level is listed in parallel across tasks. Sizes come from the listing; files are opened only
    when a query uses `content`.
    """
    file_system, base_path = open_bucket(spark, root)
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no bucket at {root}")

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (key for batch in batches for key in batch["object_key"].to_pylist())
        entries = (
            entry
            for key in keys
            for entry in _look_at(file_system, f"{base_path}/{key}")
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            object_keys = [
                entry.path[len(base_path) + 1 :]
                + "/" * (entry.type == fs.FileType.Directory)
                for entry in chunk
            ]
            yield pa.record_batch(
                {
                    "object_key": pa.array(object_keys, pa.string()),
                    "modified_at": pa.array(
                        [entry.mtime for entry in chunk], pa.timestamp("us", "UTC")
                    ),
                    "size_bytes": pa.array([entry.size for entry in chunk], pa.int64()),
                }
            )

    def read_contents(keys: pa.Array) -> pa.Array:
        def read_object(key: str) -> bytes:
            with file_system.open_input_stream(
                f"{base_path}/{key}", compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_object, keys.to_pylist()), pa.binary(), size=len(keys))

    key_col = F.col("object_key")
    num_partitions = spark.sparkContext.defaultParallelism
    start_keys = (
        spark.range(1).select(F.lit("")) if prefixes is None else prefixes
    ).toDF("object_key")
    levels = []
    pending = start_keys.filter(~key_col.rlike(_NO_PATH))
    while not levels or not pending.isEmpty():
        levels.append(
            checkpoint(
                pending.repartition(num_partitions, key_col)
                .distinct()
                .mapInArrow(list_entries, _ENTRIES)
            )
        )
        pending = levels[-1].filter(key_col.endswith("/")).select(key_col)
    listing = reduce(DataFrame.union, levels).filter(~key_col.endswith("/"))
    if prefixes is not None:
        # Deduplicate, since prefixes may overlap.
        listing = listing.repartition(num_partitions, key_col).distinct()
    return listing.withColumn(
        "content", F.arrow_udf(read_contents, "binary")(key_col).cast("string")
    )
