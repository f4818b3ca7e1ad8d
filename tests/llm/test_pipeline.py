"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.made_up import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write the input tables and return their directory with the expected (doc_id, text) output rows."""
    rng = random.Random(17)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_prose(rng, 30)
    clean_rows = [(doc_id, generate_prose(rng, 70 + doc_id)) for doc_id in range(60)]
    edge_case_rows = [
        (None, generate_prose(rng, 50)),
        (200, None),
        (201, ""),
        (202, generate_prose(rng, 60_000)),
    ]
    toxic_rows = [
        (doc_id, generate_prose(rng, doc_id - 20) + " You stupid, worthless idiot.")
        for doc_id in range(100, 130)
    ]
    rows = (
        [
            (doc_id, text + "\nAll rights reserved." * (doc_id < 12))
            for doc_id, text in clean_rows
        ]
        + edge_case_rows
        + toxic_rows
    )
    rows += [
        clean_rows[20],
        (300, clean_rows[21][1]),
        (301, clean_rows[22][1] + " More."),
        (302, generate_prose(rng, 90) + " " + benchmark_text),
    ]
    documents_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_conflicting_columns(documents_df, "n_lines").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in clean_rows[:50] + toxic_rows[:25]
    ]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), clean_rows + edge_case_rows


def test_outputs_only_clean_tokenized_documents(spark, planted):
    data_dir, expected = planted
    result_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert result_df.columns == [
        *input_df.columns,
        "token_ids",
        "round_trips",
        "n_tokens",
    ]
    valid_df = result_df.filter(
        "round_trips AND n_chars <=> length(text) AND n_lines = 'mine'"
    )
    assert valid_df.filter(
        "(n_tokens > 0) = (coalesce(n_chars, 0) > 0)"
    ).count() == len(expected)


def test_every_stage_handles_empty_input(spark, planted):
    data_dir, _ = planted
    empty_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, data_dir)
        assert (
            result_df.dtypes[: len(empty_df.columns)] == empty_df.dtypes
            and result_df.collect() == []
        )


def test_run_on_empty_tables_returns_empty_result(spark, planted, tmp_path):
    data_dir, _ = planted
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert (
        result_df.columns == [*input_df.columns, "token_ids", "round_trips", "n_tokens"]
        and result_df.collect() == []
    )
