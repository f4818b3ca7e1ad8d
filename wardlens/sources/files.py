"""Read source files as rows of ``file_name`` and ``file_bytes``.

Every loader accepts this schema, whether the files come from a directory or a Parquet archive table.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    substring_index,
    try_url_decode,
    when,
)

from wardlens.filesystem import ClusterPath
from wardlens.session import clone_session

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A name is unsafe if Spark would treat it as hidden, it allows path traversal or the file system would reject it.
# Unsafe names are percent-encoded on restore and marked with this suffix.
_ENCODED_SUFFIX = ".percent-encoded"
_UNSAFE_NAME_PATTERN = re.compile(
    rf"\A[._]|[/:\0]|(\A|\._COPYING_|\{_ENCODED_SUFFIX})\Z"
)


def read_folder(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """Read the files in ``input_dir`` that match a glob. As usual, Spark skips names starting with ``.`` or ``_``."""
    return _select_name_and_bytes(
        small_file_session(spark)
        .read.format("binaryFile")
        .load(input_dir, pathGlobFilter=pattern)
    )


def read_folder_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Read ``input_dir`` as a stream that emits each file once."""
    reader = (
        small_file_session(spark)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _select_name_and_bytes(
        reader.options(**stream_options(files_per_batch)).load(input_dir)
    )


def stream_options(files_per_batch: int) -> dict[str, object]:
    """Return file stream options that limit the batch size and accept old files.

    By default a stream ignores files over a week older than the newest, and copied files often keep their timestamps.
    """
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the name and content of each file in ``batches``. Runs on the executors."""
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["file_bytes"]):
            yield name.as_py(), content.as_py()


def restore_folder(archive_df: DataFrame, output_dir: str) -> None:
    """Restore archived files to ``output_dir``, writing each from the task that reads it.

    All names round-trip through ``read_folder``, including those that are not valid file names.
    """
    target_dir = ClusterPath(archive_df.sparkSession, output_dir).qualified()
    target_dir.make_folder()
    uri = str(target_dir)

    def restore_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for name, content in iter_files(batches):
            # Write to a hidden temp file first so that a failed task leaves no visible partial file.
            temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, posixpath.join(root, _encode_file_name(name)))
        yield from ()

    archive_df.select("file_name", "file_bytes").mapInArrow(
        restore_partition, "done int"
    ).write.format("noop").mode("append").save()


def small_file_session(spark: SparkSession) -> SparkSession:
    """Return a cloned session whose scans pack small files into partitions by size, avoiding a shuffle.

    By default Spark uses one listing task per file and packs at most 32 files into a partition, however small they are.
    """
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 16 * 1024,
        # Limit the size of each batch sent to a Python worker. A larger file is still sent whole.
        "spark.sql.execution.arrow.maxBytesPerBatch": 2 * 1024 * 1024,
    }
    return clone_session(spark, conf)


def _encode_file_name(name: str) -> str:
    if not _UNSAFE_NAME_PATTERN.search(name):
        return name
    return (
        "-"
        + re.sub(r"[/:\0%+]", lambda match: f"%{ord(match[0]):02X}", name)
        + _ENCODED_SUFFIX
    )


def _select_name_and_bytes(binary_files_df: DataFrame) -> DataFrame:
    basename = substring_index("path", "/", -1)
    decoded_name = try_url_decode(
        basename.substr(lit(2), length(basename) - len(_ENCODED_SUFFIX) - 1)
    )
    name = coalesce(when(basename.endswith(_ENCODED_SUFFIX), decoded_name), basename)
    return binary_files_df.select(
        name.alias("file_name"), col("content").alias("file_bytes")
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
