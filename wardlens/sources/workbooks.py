"""Parse cell values from xlsx workbooks, unzipping each file on the executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.sources.files import iter_files

_CELL_TYPE = pa.struct([("text", pa.string()), ("number", pa.float64())])
_SHEET_ROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.map_(pa.int64(), _CELL_TYPE)),
        ("problem", pa.string()),
    ]
)
_ROWS_PER_BATCH = 10_000
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# Matches xlsx escapes for characters that XML cannot preserve, such as _x000D_ for a carriage return.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def parse_sheet_rows(files_df: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Return one record per non-empty row of every sheet, or only of ``sheet_name`` if given.

    ``cells`` maps 1-based column numbers to a ``text`` or a ``number``. Keeping a row's cells together lets callers
    look up a value by its label without a shuffle. A file that is unreadable or lacks the sheet produces a single
    record with the error in ``problem``.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for name, content in iter_files(batches)
            for row in _try_parse_workbook(name, content, sheet_name)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _SHEET_ROW_SCHEMA)

    return files_df.select("file_name", "file_bytes").mapInArrow(
        parse_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
    )


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode the output of ``parse_sheet_rows`` into one row per cell."""
    cells_df = df.select(
        "file_name", "sheet_name", "row_no", explode("cells").alias("column_no", "cell")
    )
    return cells_df.withColumns(
        {"text_value": col("cell.text"), "number_value": col("cell.number")}
    ).drop("cell")


def get_rejected_files(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of every file rejected by ``parse_sheet_rows``."""
    return df.where("problem IS NOT NULL").select("file_name", "problem")


def _try_parse_workbook(
    file_name: str, content: bytes, target_sheet: str | None
) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as workbook:
            sheet_paths = _get_sheet_paths(workbook)
            if target_sheet is not None:
                if target_sheet not in sheet_paths:
                    return [
                        {
                            "file_name": file_name,
                            "problem": f"no sheet named {target_sheet}",
                        }
                    ]
                sheet_paths = {target_sheet: sheet_paths[target_sheet]}
            shared_strings = _read_shared_strings(workbook)
            return [
                {
                    "file_name": file_name,
                    "sheet_name": sheet_name,
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet_name, path in sheet_paths.items()
                for row_no, cells in _iter_non_empty_rows(
                    ElementTree.fromstring(workbook.read(path)), shared_strings
                )
            ]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [
            {
                "file_name": file_name,
                "problem": f"not a readable xlsx workbook: {error}",
            }
        ]


def _get_sheet_paths(workbook: zipfile.ZipFile) -> dict[str, str]:
    """Map sheet display names to archive paths. The numbers in the file names do not identify the sheets."""
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    targets = {
        rel.attrib["Id"]: posixpath.join("/xl", rel.attrib["Target"])
        for rel in relationships
    }
    return {
        sheet.attrib["name"]: posixpath.normpath(targets[rel_id]).lstrip("/")
        for sheet in ElementTree.fromstring(workbook.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        )
        for attribute, rel_id in sheet.items()
        if attribute.endswith("}id")
    }


def _read_shared_strings(workbook: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in workbook.namelist():
        return []
    return [
        _extract_text(item)
        for item in ElementTree.fromstring(
            workbook.read("xl/sharedStrings.xml")
        ).iterfind("{*}si")
    ]


def _extract_text(element: ElementTree.Element) -> str:
    """Return plain text or concatenated rich text runs. Phonetic readings are separate elements and are skipped."""
    text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in element.iterfind(path)
    )
    unescaped = _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return (
        text
        if unescaped == text
        else unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    )


def _iter_non_empty_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, list[tuple[int, dict]]]]:
    """Yield each non-empty row's number and cells. A row or cell with no address directly follows the previous one."""
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = {}, 0
        for cell in row.iterfind("{*}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if value := _parse_cell_value(cell, shared_strings):
                cells[column_no] = value
        if cells:
            yield row_no, list(cells.items())


def _parse_column_number(address: str) -> int:
    letters = address.rstrip("0123456789")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**position
        for position, letter in enumerate(reversed(letters))
    )


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> dict | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find("{*}is")
        return None if inline_string is None else {"text": _extract_text(inline_string)}
    raw_value = cell.findtext("{*}v")
    if not raw_value:
        return None
    if cell_type == "n":
        return {"number": float(raw_value)}
    if cell_type == "b":
        return {"text": "TRUE" if raw_value == "1" else "FALSE"}
    return {"text": shared_strings[int(raw_value)] if cell_type == "s" else raw_value}
