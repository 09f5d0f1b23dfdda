"""Write files byte for byte from the executors. Spark's writers would append a newline and choose the file names."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from tickloom.sources.bucket import open_bucket

# These stores make an object visible only once it is fully written, and need no parent directories.
_OBJECT_STORE_TYPES = ("s3", "gcs")
_CONTROL_COLUMNS = ("object_key", "content", "target", "target_if_unended")


@contextmanager
def _open_atomic_output(
    file_system: fs.FileSystem, path: str
) -> Iterator[pa.NativeFile]:
    """Open an output stream that publishes the file atomically, making task retries safe."""
    parent_dir = path.rpartition("/")[0]
    write_path = path
    if file_system.type_name not in _OBJECT_STORE_TYPES:
        file_system.create_dir(parent_dir)
        write_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        file_system.move(write_path, path)


def write_objects(
    df: DataFrame, output_dir: str, source_bucket: str | None = None
) -> DataFrame:
    """Write one file per row at the key `target` under the new `output_dir`, and return the non-control columns.

    Each file contains the row's `content` or, if `source_bucket` is set, a copy of `object_key` in that bucket, which
    is streamed and may be any size. A non-empty file with no trailing newline goes to `target_if_unended` instead,
    if that column exists. Files are written lazily when the result is evaluated, so materialize it once.
    """
    file_system, base_path = open_bucket(df.sparkSession, output_dir)
    source_fs, source_base_path = (
        open_bucket(df.sparkSession, source_bucket) if source_bucket else (None, None)
    )
    passthrough_schema = df.drop(*_CONTROL_COLUMNS).schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fallback_column = (
                "target_if_unended"
                if "target_if_unended" in batch.column_names
                else "target"
            )
            for row_index, value in enumerate(
                batch["object_key" if source_fs else "content"]
            ):
                source_file = source_fs and source_fs.open_input_file(
                    f"{source_base_path}/{value.as_py()}"
                )
                with source_file or pa.BufferReader(value.as_buffer()) as content:
                    is_terminated = (
                        content.size() == 0
                        or content.read_at(1, content.size() - 1) == b"\n"
                    )
                    content.seek(0)
                    target = batch["target" if is_terminated else fallback_column][
                        row_index
                    ].as_py()
                    with _open_atomic_output(
                        file_system, f"{base_path}/{target}"
                    ) as stream:
                        shutil.copyfileobj(content, stream)
            yield batch.select(passthrough_schema.names)

    return df.drop("content" if source_bucket else "object_key").mapInArrow(
        write_partition, passthrough_schema
    )


def write_text_files(df: DataFrame, output_dir: str, header: str = "") -> None:
    """Write one file per `target` key under the new `output_dir`, containing `header` and then each row's `text`.

    A file's rows must be contiguous within one partition, as rows exploded from a single row are. They are
    streamed, so nothing is sorted or shuffled and no file has to fit in memory.
    """
    file_system, base_path = open_bucket(df.sparkSession, output_dir)

    def concat_by_target(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
        runs = pc.run_end_encode(batch["target"])
        texts = batch["text"].cast(pa.large_binary())
        grouped = pa.LargeListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts)
        joined = pc.binary_join(grouped, pa.scalar(b"", pa.large_binary()))
        return zip(runs.values.to_pylist(), (text.as_buffer() for text in joined))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for target, chunks in groupby(
            (chunk for batch in batches for chunk in concat_by_target(batch)),
            itemgetter(0),
        ):
            with _open_atomic_output(file_system, f"{base_path}/{target}") as stream:
                stream.write(header.encode())
                for _, text in chunks:
                    stream.write(text)
        yield from ()

    df.select("target", "text").mapInArrow(
        write_partition, "target string"
    ).write.format("noop").mode("append").save()
