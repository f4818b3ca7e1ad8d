"""Test the positional index against a brute-force scan."""

import random
import re

import pytest
from pyspark.sql import GroupedData

from tests.llm.made_up import ascii_lower, make_documents_df, with_conflicting_columns
from tests.support import (
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
)
from wardlens.llm import decontamination, joins
from wardlens.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    measure_contamination,
)

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, window_words, slop):
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for item_id, item in (
            (item_id, tokenize_words(item))
            for item_id, item in items
            if tokenize_words(item)
        ):
            for window in (
                item[i : i + window_words]
                for i in range(max(len(item) - window_words, 0) + 1)
            ):
                for start in (i for i, word in enumerate(words) if word == window[0]):
                    candidates = iter(
                        range(start, min(start + len(window) + slop, len(words)))
                    )
                    positions = [
                        next((i for i in candidates if words[i] == word), None)
                        for word in window
                    ]
                    if None not in positions:
                        hit_positions.update(range(start, positions[-1] + 1))
                        matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def generate_documents_and_items():
    """Generate documents and benchmark items from a small vocabulary, including null, empty and duplicate texts."""
    rng = random.Random(3)

    def generate_text(n_words):
        words = rng.choices(
            ["a", "A", "b", "c", "é", "É", "7"], [4, 4, 6, 4, 2, 1, 1], k=n_words
        )
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    rows = [(doc_id, generate_text(rng.randrange(40))) for doc_id in range(80)]
    rows += [
        (None, generate_text(30)),
        (80, None),
        (81, ""),
        (82, "..."),
        rows[3],
        (4, generate_text(30)),
    ]
    items = [(item_id, generate_text(rng.randrange(4, 10))) for item_id in range(12)]
    items += [
        (12, "7 7"),
        (13, None),
        (14, "?"),
        (None, "É É"),
        (15, "a b never"),
        items[0],
        (16, items[1][1]),
    ]
    return rows, items


@pytest.fixture
def gathered(monkeypatch):
    """Spy on ``cogroup`` to record the segments whose posting lists are shuffled during a search."""
    segments = set()
    original_cogroup = GroupedData.cogroup

    def cogroup_spy(postings, probes):
        segments.update(collect_sorted_rows(postings._df, "segment"))
        return original_cogroup(postings, probes)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    return segments


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_brute_force_across_segments_and_blocks(
    spark, monkeypatch, either_join, slop
):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_BLOCK", 20)
    rows, items = generate_documents_and_items()
    index = PositionalIndex.build(make_documents_df(spark, rows), segment_bytes=500)
    result = index.contamination(
        make_benchmark_df(spark, items), window_words=5, slop=slop
    )
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == sort_rows(
        brute_force_contamination(rows, items, 5, slop)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_small_benchmark_does_not_shuffle_posting_lists(spark, gathered, slop):
    rows, items = generate_documents_and_items()
    index = PositionalIndex.build(make_documents_df(spark, rows), segment_bytes=500)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = collect_sorted_rows(
            index.contamination(
                make_benchmark_df(spark, items), window_words=5, slop=slop
            ),
            *REPORT_COLUMNS,
        )
    assert result == sort_rows(brute_force_contamination(rows, items, 5, slop))
    assert not gathered


@pytest.mark.parametrize(
    "cuts",
    [
        {"spark.sql.files.maxRecordsPerFile": "40"},
        {
            "spark.sql.files.maxRecordsPerFile": "4",
            "spark.sql.files.maxPartitionNum": "1",
        },
        {
            "parquet.block.row.count.limit": "40",
            "spark.sql.files.maxPartitionBytes": "2k",
        },
    ],
)
def test_reassembles_segments_spanning_files_or_splits(spark, gathered, cuts):
    rows, items = generate_documents_and_items()
    with session_settings(spark, cuts):
        index = PositionalIndex.build(
            make_documents_df(spark, rows).coalesce(1), segment_bytes=500
        )
        result = collect_sorted_rows(
            index.contamination(make_benchmark_df(spark, items), window_words=5),
            *REPORT_COLUMNS,
        )
    assert result == sort_rows(brute_force_contamination(rows, items, 5, 0))
    assert gathered


def test_repartitioned_index_produces_same_report(spark):
    rows, items = generate_documents_and_items()
    index_df = PositionalIndex.build(
        make_documents_df(spark, rows), segment_bytes=500
    ).table
    result = PositionalIndex(index_df.repartition(2, "term")).contamination(
        make_benchmark_df(spark, items), window_words=5
    )
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == sort_rows(
        brute_force_contamination(rows, items, 5, 0)
    )


def test_index_is_never_shuffled_by_term_alone(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            PositionalIndex.build(make_documents_df(spark, [(1, "a b")])).matches(
                make_benchmark_df(spark, [(1, "a")])
            )
        )
    assert "hashpartitioning(term" in plan and not re.search(
        r"hashpartitioning\(term#\d+, \d+\)", plan
    )


def test_saved_index_returns_exact_and_proximity_matches(spark, tmp_path):
    rows = [
        (1, "So: one two three four"),
        (2, "one two and three"),
        (3, "one two"),
        (4, "three two one"),
    ]
    PositionalIndex.build(
        make_documents_df(spark, rows).coalesce(1), f"{tmp_path}/index"
    )
    benchmark_df = spark.sql("SELECT 'q' AS item_id, 'One, two, three, four!' AS text")
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").matches(
        benchmark_df, window_words=3, slop=1
    )
    assert collect_sorted_rows(matches) == [(1, "q", True, 1, 5), (2, "q", False, 0, 4)]


def test_handles_long_text_of_one_repeated_word(spark):
    df = make_documents_df(spark, [(1, "go " * 1_500_000 + "stop")])
    result = measure_contamination(
        df, make_benchmark_df(spark, [(1, "go " * 12), (2, "go stop")])
    )
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == [
        (1, 1_500_001, 1_500_001, [1, 2])
    ]


def test_drops_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    clean_rows = [(None, "fine"), (1, "fine"), (1, "fine"), (2, None)]
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean_rows, (None, "a leak"), (1, "leak"), (1, "leak")]
        ),
        "n_hit",
        "item_id",
    )
    result = drop_contaminated(
        df, with_conflicting_columns(make_benchmark_df(spark, [(1, "LEAK")]), "doc_id")
    )
    assert (
        result.columns == df.columns
        and collect_sorted_rows(result, "doc_id", "text") == clean_rows
    )


def test_handles_empty_inputs(spark):
    assert measure_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    result = measure_contamination(
        make_documents_df(spark, [(1, "a"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result, *REPORT_COLUMNS) == [
        (1, 1, 0, []),
        (2, 0, 0, []),
    ]
