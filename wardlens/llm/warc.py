"""A content-addressed web archive: every payload is stored once, and every record can be rebuilt byte for byte."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.joins import broadcast_if_small, join_lookup, join_materialized_lookup
from wardlens.llm.warc_records import (
    TRAILER,
    payload_digest,
    iter_records,
    build_response_record,
    build_revisit_record,
    split_record,
)
from wardlens.staging import materialize, temporary_stages

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_BYTES_PER_BATCH = 4 << 20


def pages_to_records(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Build a response ``record`` from each row's ``page_id``, ``url`` and ``html``, with the page ID as ``record_id``.

    The payload is the full HTML encoded as UTF-8, or empty if the HTML is null. A null or empty URL is written as
    ``about:blank``. Whitespace and control characters in a URL are percent-encoded, and its invalid UTF-8 bytes are
    replaced. Other columns are ignored.
    """

    def build_record(page_id, url: str | None, html: bytes | None) -> Iterator[tuple]:
        yield page_id, build_response_record(str(page_id), url, html or b"", date)

    input_df = pages.select(
        "page_id",
        make_valid_utf8(col("url").cast("string")),
        col("html").cast("binary"),
    )
    return _flat_map(
        input_df, build_record, f"record_id {input_df.dtypes[0][1]}, record binary"
    )


def read_warc_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files under 2 GB into one row per ``record``.

    ``record_id`` combines the file path and record index. If decompression fails partway through a file, a single null
    record represents the remainder, and ``WarcArchive.faults`` reports it.
    """

    def parse_file(file_path: str, content: bytes) -> Iterator[tuple]:
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        try:
            yield from (
                (f"{file_path}#{index:010d}", record)
                for index, record in enumerate(iter_records(stream))
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield f"{file_path}#rest", None

    files = spark.read.format("binaryFile").load(path)
    return _flat_map(
        files.select("path", "content"), parse_file, "record_id string, record binary"
    )


@dataclass(frozen=True)
class WarcArchive:
    """Two Parquet tables in a folder: verbatim record headers (``heads``) and ``payloads`` deduplicated by SHA-256.

    Every input row is stored as a separate record, including duplicates and rows with a null ID. Empty payloads get no
    special treatment, and payloads are never truncated. Empty input produces an empty archive.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, records: DataFrame, folder: str) -> WarcArchive:
        """Write ``record_id`` and ``record`` rows to a folder that does not already contain an archive.

        Payloads are compressed during parsing and deduplicated using only their content addresses.
        """
        records = records.select("record_id", "record")
        schema = (
            f"record_id {records.dtypes[0][1]}, record_type string, head binary, fault string, "
            "address binary, payload_bytes long, compressed binary"
        )
        with temporary_stages():
            row_id = monotonically_increasing_id()
            parsed = materialize(
                _flat_map(records, _parse_record, schema).withColumn("serial", row_id)
            )
            sort_key = struct(
                isnull("record_id").alias("unnamed"), "record_id", "head", "serial"
            )
            payload_groups = (
                parsed.dropna(subset="address")
                .groupBy("address")
                .agg(
                    count("*").alias("copies"),
                    F.min("serial").alias("keeper"),
                    F.min(when(col("record_type") == "response", sort_key)).alias(
                        "original"
                    ),
                )
            )
            heads = join_lookup(
                parsed.drop("compressed"),
                payload_groups.where("copies > 1"),
                "address",
                spread_by="serial",
            )
            duplicate_ids = broadcast_if_small(
                materialize(heads.where("serial != keeper").select("serial"))
            )
            payloads = (
                parsed.join(duplicate_ids, "serial", "left_anti")
                .select("address", "compressed")
                .dropna()
            )
            payloads.write.parquet(f"{folder}/payloads")
            heads.drop("copies", "keeper").write.parquet(f"{folder}/heads")
        return cls(records.sparkSession, folder)

    def records(self) -> DataFrame:
        """Rebuild the original ``record_id`` and ``record`` rows. A payload checksum mismatch fails the job."""

        def rebuild_record(record_id, head: bytes | None, *stored) -> Iterator[tuple]:
            yield record_id, (
                head
                if stored[0] is None
                else head + _decompress_payload(*stored) + TRAILER
            )

        joined = self._joined().select(
            "record_id", "head", "address", "payload_bytes", "compressed"
        )
        return _flat_map(
            joined, rebuild_record, f"record_id {joined.dtypes[0][1]}, record binary"
        )

    def deduplicated(self, min_payload_bytes: int = 0) -> DataFrame:
        """Return the valid records, replacing responses that have a duplicate payload with revisit records.

        Only payloads of at least ``min_payload_bytes`` are deduplicated. For each, exactly one response is kept: the
        one with the smallest ID (nulls last), with ties broken by head. The output has ``record_id``, ``record_type``,
        ``refers_to`` (the original response's ID), ``record``, and the ``payload_bytes`` and SHA-1 ``payload_digest``
        of the full payload as read back from the archive.
        """
        is_duplicate = (
            (col("record_type") == "response")
            & (col("payload_bytes") >= min_payload_bytes)
            & (col("serial") != col("original.serial"))
        )
        original = when(is_duplicate, col("original"))
        original_cols = [
            original[name].alias(f"original_{name}") for name in ("record_id", "head")
        ]
        valid_df = self._joined().where(isnull("fault"))
        input_df = valid_df.select(
            "record_id",
            "record_type",
            "head",
            *original_cols,
            "address",
            "payload_bytes",
            "compressed",
        )
        id_type = input_df.dtypes[0][1]
        schema = f"record_id {id_type}, record_type string, refers_to {id_type}, record binary"
        return _flat_map(
            input_df,
            _build_response_or_revisit,
            f"{schema}, payload_bytes long, payload_digest string",
        )

    def faults(self) -> DataFrame:
        """Return ``record_id`` and ``fault`` for null or malformed records, which are stored intact in ``heads``."""
        return (
            self._table("heads").where(isnotnull("fault")).select("record_id", "fault")
        )

    def _joined(self) -> DataFrame:
        return join_materialized_lookup(
            self._table("heads"), self._table("payloads"), "address", spread_by="serial"
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _parse_record(record_id, record: bytes | None) -> Iterator[tuple]:
    try:
        record_type, head, payload = split_record(record or b"")
    except ValueError as error:
        yield record_id, None, record, str(error), None, None, None
    else:
        compressed = pa.compress(payload, "zstd", asbytes=True)
        yield record_id, record_type, head, None, hashlib.sha256(payload).digest(), len(
            payload
        ), compressed


def _build_response_or_revisit(
    record_id, kind: str, head: bytes, refers_to, original_head: bytes | None, *stored
) -> Iterator[tuple]:
    payload = _decompress_payload(*stored)
    record = (
        build_revisit_record(head, original_head, payload)
        if original_head
        else head + payload + TRAILER
    )
    yield record_id, "revisit" if original_head else kind, refers_to, record, len(
        payload
    ), payload_digest(payload)


def _decompress_payload(address: bytes, length: int, compressed: bytes | None) -> bytes:
    payload = compressed and pa.decompress(compressed, length, "zstd", asbytes=True)
    if payload is None or hashlib.sha256(payload).digest() != address:
        raise ValueError(f"The archive's payload {address.hex()} is missing or damaged")
    return payload


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's values, flushing an output batch every few megabytes."""
    output_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(output_schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for values in (values for batch in batches for values in zip(*batch.columns)):
            for row in func(*(value.as_py() for value in values)):
                buffer.append(row)
                buffered_bytes += sum(
                    len(value) if isinstance(value, bytes) else 16 for value in row
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(map_batches, output_schema)
