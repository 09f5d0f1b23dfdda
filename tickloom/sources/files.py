"""File and directory utilities for any Hadoop file system."""

from __future__ import annotations

import os
import uuid
from contextlib import AbstractContextManager, closing
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tickloom.scratch import generate_unique_name
from tickloom.session import temporary_settings

# Directory paths generated by this process. These are the only directories it will delete.
_own_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a mounted file system, which tasks can access without Hadoop."""
    return qualify_path(spark, path).startswith("file:")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern. Intended for a small number of directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _link_if_absent(path: Path, text: str) -> bool:
    # On a mounted file system, a rename would overwrite an existing file, whereas a hard link fails.
    temp_path = path.with_name(f".{uuid.uuid4().hex}")
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(text, "utf-8")
    try:
        os.link(temp_path, path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a file containing `text` if it does not exist. Only the caller that creates it gets True.

    This guarantee holds on mounted file systems, on file systems such as HDFS where a rename never overwrites, and
    on S3 stores that support conditional writes.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(target).toUri()
    if uri.getScheme() == "file":
        return _link_if_absent(Path(uri.getPath()), text)
    if uri.getScheme() == "s3a":
        try:
            conditional_create = file_system.createFile(target).must(
                "fs.option.create.conditional.overwrite", True
            )
            with closing(conditional_create.build()) as stream:
                stream.write(text.encode())
        except Py4JJavaError:
            if not file_system.exists(target):
                raise
            return False
        return True
    temp_path = target.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.rename(temp_path, target):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(target):
        raise OSError(f"Could not create {path}")
    return False


def new_owned_path(prefix: str) -> str:
    """Generate and register a unique path starting with `prefix`. `remove_own` deletes only registered paths."""
    folder = prefix + generate_unique_name()
    _own_folders.add(folder)
    return folder


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if this process registered it via `new_owned_path`. Return whether it was registered."""
    if folder not in _own_folders:
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    _own_folders.discard(folder)
    return True


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery parallelism so each task lists many directories, rather than the default of one."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return temporary_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )
