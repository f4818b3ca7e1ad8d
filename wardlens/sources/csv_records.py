"""Parse source CSV files into records on the executors, one file at a time.

Spark's CSV reader is unsuitable for these files. It maps columns by position despite header drift, silently replaces
undecodable bytes, rewrites quoted line breaks and cannot number the records in a file, which deterministic IDs and
revision ordering depend on. This module only parses; casting and cleaning are done with column expressions.
"""

import codecs
import csv
import io
from collections.abc import Iterable, Iterator
from itertools import islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.batches import coalesce_batches
from wardlens.functions.numeric import constant_array
from wardlens.sources.files import iter_files
from wardlens.sources.layouts import CsvLayout

_RECORDS_PER_BATCH = 10_000
_MAX_FIELD_SIZE = 2**31 - 1

# Every quoted field must end with a closing quote. Neither UTF-8 nor code page 932 uses the quote, comma or newline
# bytes inside a multibyte character, so quoting can be validated before decoding.
_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*)?"""
_VALID_QUOTING_PATTERN = (
    rf"\A(?:\xef\xbb\xbf)?(?:{_FIELD_PATTERN}[,\r\n])*{_FIELD_PATTERN}\z"
)

_FILE_SUMMARY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "has_bom": pa.bool_(),
        "header": pa.list_(pa.string()),
        "record_count": pa.int64(),
    }
)


def parse_csv_records(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one row per data record: ``file_name``, the 1-based ``record_no`` in the file, and the layout's columns.

    Fields are mapped by header name and kept as raw strings. Empty fields are empty strings, and missing columns are
    null. The job fails on decoding errors, malformed quoting, non-empty extra fields or a header that the layout does
    not allow. Each file is parsed sequentially by a single task, regardless of its size.
    """
    schema = ", ".join(
        [
            "file_name string",
            "record_no bigint",
            *(f"{name} string" for name in layout.names),
        ]
    )

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_quoting_mask = pc.match_substring_regex(
                batch["file_bytes"], _VALID_QUOTING_PATTERN
            ).to_pylist()
            for (name, content), has_valid_quoting in zip(
                iter_files([batch]), valid_quoting_mask
            ):
                try:
                    yield from _iter_record_batches(
                        name, content, has_valid_quoting, layout
                    )
                except (ValueError, csv.Error) as error:
                    raise ValueError(f"Cannot load {name}: {error}") from error

    contents_df = files_df.select("file_name", "file_bytes")
    return contents_df.mapInArrow(
        lambda batches: coalesce_batches(parse_partition(batches), _RECORDS_PER_BATCH),
        schema,
    )


def summarize_csv_files(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return one row per file, even if malformed: BOM flag, header, column and record counts, and header drift flag."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _summarize_file(name, content, layout.encoding)
                for name, content in iter_files([batch])
            ]
            yield pa.RecordBatch.from_pylist(rows, _FILE_SUMMARY_SCHEMA)

    summary_df = files_df.select("file_name", "file_bytes").mapInArrow(
        summarize_partition, from_arrow_schema(_FILE_SUMMARY_SCHEMA)
    )
    return summary_df.select(
        "file_name",
        "has_bom",
        array_join("header", "|").alias("header_text"),
        size("header").cast("bigint").alias("column_count"),
        "record_count",
        (col("header") != constant_array(layout.header, "string")).alias("drifted"),
    )


def _summarize_file(name: str, content: bytes, encoding: str) -> dict:
    records = _iter_records(content, encoding, strict=False)
    return {
        "file_name": name,
        "has_bom": content.startswith(codecs.BOM_UTF8),
        "header": next(records, []),
        "record_count": sum(1 for _ in records),
    }


def _iter_records(content: bytes, encoding: str, strict: bool) -> Iterator[list[str]]:
    """Iterate over a file's records, starting with the header and skipping blank lines."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    byte_stream = io.BytesIO(content.removeprefix(codecs.BOM_UTF8))
    text_stream = io.TextIOWrapper(
        byte_stream, encoding, errors="strict" if strict else "replace", newline=""
    )
    return filter(None, csv.reader(text_stream, strict=strict))


def _iter_record_batches(
    name: str, content: bytes, has_valid_quoting: bool, layout: CsvLayout
) -> Iterator[pa.RecordBatch]:
    records = _iter_records(content, layout.encoding, strict=True)
    header = next(records, [])
    if layout.fixed and header != layout.header:
        raise ValueError(f"unexpected header {header}")
    column_mapping = {**layout.aliases, **layout.columns}
    indices = {
        column: header.index(source_name)
        for source_name, column in column_mapping.items()
        if source_name in header
    }

    uniform_batches = (
        _parse_uniform_records(content, layout.encoding, len(header))
        if has_valid_quoting and header
        else None
    )
    offset = 0
    for batch in (
        _parse_ragged_records(records, header)
        if uniform_batches is None
        else uniform_batches
    ):
        num_rows = len(batch)
        columns = {
            "file_name": pa.repeat(name, num_rows),
            "record_no": np.arange(offset + 1, offset + num_rows + 1),
        }
        for column in layout.names:
            columns[column] = (
                batch[indices[column]]
                if column in indices
                else pa.nulls(num_rows, pa.string())
            )
        yield pa.record_batch(columns)
        offset += num_rows


def _parse_uniform_records(
    content: bytes, encoding: str, num_columns: int
) -> list[pa.RecordBatch] | None:
    """Parse data records without per-field Python objects. Return None unless all have ``num_columns`` fields."""
    names = [str(index) for index in range(num_columns)]
    utf8_bytes = content.removeprefix(codecs.BOM_UTF8).decode(encoding).encode()
    try:
        table = pyarrow.csv.read_csv(
            pa.BufferReader(utf8_bytes),
            pyarrow.csv.ReadOptions(
                use_threads=False,
                block_size=min(len(utf8_bytes), _MAX_FIELD_SIZE),
                column_names=names,
            ),
            pyarrow.csv.ParseOptions(newlines_in_values=True),
            pyarrow.csv.ConvertOptions(
                check_utf8=False, column_types=dict.fromkeys(names, pa.string())
            ),
        )
    except pa.ArrowInvalid:
        return None
    return table[1:].to_batches(_RECORDS_PER_BATCH)


def _parse_ragged_records(
    records: Iterator[list[str]], header: list[str]
) -> Iterator[pa.RecordBatch]:
    """Parse data records row by row, padding short ones with empty strings. Raise if the file is malformed."""
    while chunk := list(islice(records, _RECORDS_PER_BATCH)):
        columns = [values[1:] for values in zip_longest(header, *chunk, fillvalue="")]
        if any(map(any, columns[len(header) :])):
            raise ValueError("a record has more fields than the header")
        yield pa.record_batch(
            [pa.array(values, pa.string()) for values in columns[: len(header)]], header
        )
