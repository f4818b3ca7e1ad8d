"""Test line deduplication against a pure Python reference implementation."""

import random
import string
from collections import defaultdict

from tests.llm.made_up import ascii_lower, make_documents_df, with_conflicting_columns
from tests.support import sort_rows, get_query_plan, collect_sorted_rows
from wardlens.llm.line_dedup import drop_repeated_lines


def reference_line_dedup(rows, min_documents, min_key_length=1):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_key_length
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_reference_with_null_and_duplicate_rows(spark, either_join):
    rng = random.Random(1)
    lines = [
        "Menu",
        " menu\r",
        "\x0bMENU\x0c",
        "\xa0menu",
        "É",
        "é",
        "Éa",
        "ÉA",
        "",
        " ",
        "\x1fmenu",
        "İ",
        "i",
    ]
    line_pool = lines + [f"line {i}" for i in range(40)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(8))))
        for doc_id in range(60)
    ]
    rows += [
        (None, "menu\nmine"),
        (None, "mine"),
        (60, None),
        (61, ""),
        (5, "other\nmenu"),
        *[rows[7]] * 6,
    ]
    for min_key_length in (1, 3):
        result = drop_repeated_lines(
            make_documents_df(spark, rows), 4, min_key_length, with_counts=True
        )
        assert collect_sorted_rows(result) == sort_rows(
            reference_line_dedup(rows, 4, min_key_length)
        )


def test_threshold_counts_documents_and_is_inclusive(spark):
    rows = [(1, "a\nb\nb\nb"), (2, "A \nb\n"), (3, "\ta")]
    assert collect_sorted_rows(
        drop_repeated_lines(make_documents_df(spark, rows), 3)
    ) == [(1, "b\nb\nb"), (2, "b\n"), (3, "")]


def test_handles_text_with_many_lines(spark):
    rows = [(1, "\n".join(f"own {i}\nshared" for i in range(100_000))), (2, "shared")]
    assert collect_sorted_rows(
        drop_repeated_lines(make_documents_df(spark, rows), 2, with_counts=True)
    ) == list(reference_line_dedup(rows, 2))
    assert collect_sorted_rows(
        drop_repeated_lines(make_documents_df(spark, rows), 2).filter("text != ''"),
        "doc_id",
    ) == [(1,)]


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    df = with_conflicting_columns(
        spark.sql("SELECT * FROM VALUES (1, 'a\\nb'), (2, 'a') AS t(number, body)"),
        "text",
        "doc_id",
    )
    result = drop_repeated_lines(df, 2, id_col="number", text_col="body")
    assert result.columns == df.columns
    assert sorted(result.drop("body").collect()) == sorted(df.drop("body").collect())
    assert collect_sorted_rows(result, "body") == [("",), ("b",)]
    assert not any(name in get_query_plan(result) for name in ("Python", "Arrow"))


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, []), with_counts=True).isEmpty()
