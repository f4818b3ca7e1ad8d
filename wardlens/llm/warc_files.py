"""Write records to standard ``.warc.gz`` files, with an index for random access."""

import gzip
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.filesystem import ClusterPath
from wardlens.sources.files import restore_folder
from wardlens.staging import materialize, materialize_with_cleanup

TARGET_FILE_BYTES = 16 << 20


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write each ``record`` into a new or empty folder; return ``record_id``, ``file_name``, ``offset`` and ``length``.

    Each record is a separate gzip member, so its byte range can be read and decompressed independently. There is no
    shuffle: a task rolls over to a new file once the current one reaches ``file_bytes``, and never splits a record.
    File contents are materialized before any file is written, so task retries are idempotent.

    Duplicate rows are preserved, IDs may be null, null records are dropped, and other columns are ignored. Empty input
    produces an empty folder.
    """
    if ClusterPath(records.sparkSession, folder).child_names():
        raise FileExistsError(f"{folder} is not empty")
    records = records.select("record_id", "record").where(isnotnull("record"))
    entry_type = (
        f"struct<record_id: {records.dtypes[0][1]}, offset: long, length: long>"
    )
    schema = StructType.fromDDL(
        f"file_name string, file_bytes binary, entries array<{entry_type}>"
    )

    def build_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, (content, entries) in enumerate(
            _iter_file_contents(batches, file_bytes)
        ):
            file_name = (
                f"{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
            )
            yield pa.record_batch(
                [[file_name], [content], [entries]], schema=to_arrow_schema(schema)
            )

    def write_and_index() -> DataFrame:
        files = materialize(records.mapInArrow(build_files, schema))
        restore_folder(files, folder)
        return files.select("file_name", inline("entries")).select(
            "record_id", "file_name", "offset", "length"
        )

    return materialize_with_cleanup(write_and_index)


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each file's content along with the (ID, offset, length) index entries for its records."""
    content, entries = bytearray(), []
    for batch in batches:
        for record_id, record in zip(*batch.columns):
            gzip_member = gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            entries.append((record_id.as_py(), len(content), len(gzip_member)))
            content += gzip_member
            if len(content) >= file_bytes:
                yield bytes(content), entries
                content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries
