"""Round-trip tests for the content-addressed archive. All pages are synthetic; some records are deliberately corrupt."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.made_up import with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows
from wardlens.llm.warc import (
    UNKNOWN_DATE,
    WarcArchive,
    read_warc_records,
    pages_to_records,
)
from wardlens.llm.warc_files import write_warc_files
from wardlens.llm.warc_records import (
    parse_header_fields,
    build_response_record,
    split_record,
)

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    (9, "http://a.test/9", "same"),
    (10, "http://a.test/x y\r\nWARC-Type: evil", "same"),
    (None, None, "same"),
    (3, "", None),
    (4, "http://a.test/4", ""),
    (5, "http://a.test/5", WARC_LIKE_PAYLOAD),
    (5, "http://a.test/5", WARC_LIKE_PAYLOAD),
    (6, "http://a.test/" + "u" * 50_000, "long " * 2_000_000),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_records_round_trip_and_payloads_are_deduplicated(spark, tmp_path, either_join):
    duplicate_pages = [
        (page_id, "http://b.test/", "crowd") for page_id in range(100, 130)
    ]
    records_df = pages_to_records(
        with_conflicting_columns(
            make_pages_df(spark, PAGES + duplicate_pages), "record_id"
        )
    )
    archive = WarcArchive.create(records_df, str(tmp_path))
    assert collect_sorted_rows(archive.records()) == collect_sorted_rows(records_df)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 5
    assert archive.faults().isEmpty()


def test_smallest_id_is_response_and_duplicates_are_revisits(spark, tmp_path):
    archive = WarcArchive.create(
        pages_to_records(make_pages_df(spark, PAGES)), str(tmp_path)
    )
    result = archive.deduplicated().collect()
    assert sort_rows(
        (row.record_id, row.record_type, row.refers_to, row.payload_bytes)
        for row in result
    ) == [
        (None, "revisit", 9, 4),
        (3, "response", None, 0),
        (4, "revisit", 3, 0),
        (5, "response", None, len(WARC_LIKE_PAYLOAD) + 1),
        (5, "revisit", 5, len(WARC_LIKE_PAYLOAD) + 1),
        (6, "response", None, 10_000_000),
        (9, "response", None, 4),
        (10, "revisit", 9, 4),
    ]
    response, revisit = (
        next(row for row in result if row.record_id == record_id)
        for record_id in (9, 10)
    )
    assert (
        revisit.payload_digest
        == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    )
    assert split_record(revisit.record)[::2] == ("revisit", b"")
    assert (
        parse_header_fields(revisit.record)["warc-refers-to"]
        == parse_header_fields(response.record)["warc-record-id"]
    )
    assert collect_sorted_rows(
        archive.deduplicated(5).filter("record_type = 'revisit'"), "record_id"
    ) == [(5,)]


def test_reads_files_and_preserves_malformed_records(spark, tmp_path):
    valid_record = build_response_record(
        "1", "http://a.test/", b"payload", UNKNOWN_DATE
    )
    third_party_record = b"WARC/1.0\r\nwarc-type:  resource\r\nX: a\r\n b\r\ncontent-length: 7\r\n\r\npayload\r\n\r\n"
    stored_records = [
        valid_record,
        third_party_record,
        valid_record.replace(b"payload\r", b"PAYLOAD\r"),
        valid_record[:-9],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, stored_records))
    )
    (tmp_path / "in/b.warc").write_bytes(valid_record + b"debris\nmore")
    records_df = read_warc_records(spark, str(tmp_path / "in")).union(
        spark.sql("SELECT 'none', NULL")
    )
    archive = WarcArchive.create(records_df, str(tmp_path / "out"))
    assert [record for _, record in collect_sorted_rows(archive.records())] == [
        *stored_records,
        valid_record,
        b"debris\nmore",
        None,
    ]
    assert archive.faults().count() == 4
    assert collect_sorted_rows(archive.deduplicated(), "record_type") == [
        ("resource",),
        ("response",),
        ("revisit",),
    ]


def test_tolerates_truncated_file_and_invalid_utf8_url(spark, tmp_path):
    # The inputs are corrupted deliberately for this test.
    valid_record = build_response_record(
        "1", "http://a.test/", b"payload", UNKNOWN_DATE
    )
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(valid_record) * 3)[:-40])
    archive = WarcArchive.create(
        read_warc_records(spark, str(tmp_path / "cut.warc.gz")), str(tmp_path / "out")
    )
    assert [record for _, record in collect_sorted_rows(archive.records())] == [
        valid_record,
        valid_record,
        None,
    ] and archive.faults().count() == 1
    page_df = spark.sql(
        "SELECT 1 AS page_id, concat('http://a.test/', string(X'FF')) AS url, '' AS html"
    )
    assert (
        parse_header_fields(pages_to_records(page_df).first().record)["warc-target-uri"]
        == "http://a.test/\ufffd"
    )


def test_written_files_support_sequential_and_indexed_reads(spark, tmp_path):
    records_df = WarcArchive.create(
        pages_to_records(make_pages_df(spark, PAGES)), f"{tmp_path}/archive"
    ).deduplicated()
    with_null_record_df = records_df.unionByName(
        spark.sql("SELECT 77L AS record_id"), allowMissingColumns=True
    ).coalesce(2)
    output_dir = tmp_path / "files"
    conflicting_df = with_null_record_df.withColumns(
        dict.fromkeys(["file_name", "file_bytes", "entries", "offset"], lit("mine"))
    )
    index = write_warc_files(conflicting_df, str(output_dir), file_bytes=600).collect()

    def read_record(entry):
        return gzip.decompress(
            (output_dir / entry.file_name).read_bytes()[
                entry.offset : entry.offset + entry.length
            ]
        )

    assert sort_rows(
        (entry.record_id, read_record(entry)) for entry in index
    ) == collect_sorted_rows(records_df, "record_id", "record")
    assert collect_sorted_rows(
        read_warc_records(spark, str(output_dir)), "record"
    ) == collect_sorted_rows(records_df, "record")
    assert 2 < len(list(output_dir.iterdir())) < len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc_files(records_df, str(output_dir))


def test_detects_swapped_payload(spark, tmp_path):
    WarcArchive.create(
        pages_to_records(make_pages_df(spark, [(1, "u", "aaa"), (2, "u", "bbb")])),
        f"{tmp_path}/good",
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/good/payloads")
    payloads_df.withColumn(
        "compressed", lit(payloads_df.first().compressed)
    ).write.parquet(f"{tmp_path}/bad/payloads")
    spark.read.parquet(f"{tmp_path}/good/heads").write.parquet(f"{tmp_path}/bad/heads")
    with pytest.raises(Exception, match="missing or damaged"):
        WarcArchive(spark, f"{tmp_path}/bad").records().collect()


def test_handles_empty_input(spark, tmp_path):
    archive = WarcArchive.create(
        pages_to_records(make_pages_df(spark, [])), str(tmp_path)
    )
    assert archive.records().collect() == archive.deduplicated().collect() == []
    assert write_warc_files(archive.records(), f"{tmp_path}/files").collect() == []
