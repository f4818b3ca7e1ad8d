"""Test tokenization against the tokenizers library, bin packing against brute force, and packing round trips."""

import os
import random
import zlib
from collections import Counter
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.made_up import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from wardlens.llm import packing, queries, word_tokens
from wardlens.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from wardlens.llm.word_tokens import TextEncoder

# Synthetic edge cases for splitting, lowercasing and Unicode normalization.
TEXT_FRAGMENTS = [
    *"aZÉßÿ×µİΣ日😀7²'.,?=<|_ \n\t\x00\x1c\x85\xa0\u3000\u0301\u0338\u212a",
    *("'s", "'LL", "word", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"),
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_definition())


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


def assert_contiguous(packed_pdf: pd.DataFrame, capacity: int) -> None:
    for _, chunks in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert (
            list(chunks["offset"]) == [0, *chunks["length"].cumsum()[:-1]]
            and chunks["length"].sum() <= capacity
        )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_library_regardless_of_cache_state(monkeypatch, name):
    monkeypatch.setattr(word_tokens, "_REMEMBERED_BYTES", 40_000)
    encoder = TextEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    rng = random.Random(0)
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(200)]
        for _ in range(15)
    ]
    latin_texts = [f"{chr(code)} a{chr(code)}b. A{chr(code)}" for code in range(0x250)]
    for texts in (
        [None, " "],
        latin_texts,
        *batches,
        [""],
        ["x" * 30_000, generate_prose(rng, 500)],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(0, 30))
def test_each_placement_minimizes_sum_of_squares(lengths, bin_budget):
    gaps = {}
    placement = packing.bin_pack_sum_of_squares(lengths, 12, bin_budget)
    for chunk_index, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *placement)
    ):
        candidates = {bin_id: gap for bin_id, gap in gaps.items() if gap >= length}
        if len(gaps) < bin_budget or not candidates:
            candidates[chunk_index] = 12
        costs = {}
        for bin_id, gap in candidates.items():
            gap_counts = Counter(filter(None, (gaps | {bin_id: gap - length}).values()))
            costs[bin_id] = (sum(count**2 for count in gap_counts.values()), gap)
        assert (
            costs[assigned_bin] == min(costs.values())
            and offset == 12 - candidates[assigned_bin]
        )
        gaps[assigned_bin] = candidates[assigned_bin] - length


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([1500] * 600, 300), ([2049] * 300 + [2047] * 300, 300), ([1] * 5000, 2)],
)
def test_repeated_lengths_pack_into_minimum_sequence_count(lengths, fewest):
    assert packing.bin_pack(lengths, 4096).n_sequences == fewest


def test_edge_case_documents_round_trip_through_packing(spark, library):
    rng = random.Random(1)
    rows = [(doc_id, generate_prose(rng, rng.randrange(25))) for doc_id in range(300)]
    rows += [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, "a " * 63),
        (303, "a " * 64),
        (304, generate_prose(rng, 20_000)),
    ]
    rows += [(7, "the same row")] * 150
    packed_df = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(make_documents_df(spark, rows), "ids", "piece"),
            1,
            64,
        ),
        64,
        group_pieces=150,
    )
    unpacked = [
        (
            doc_id,
            chunk_index,
            64 * chunk_index,
            length,
            bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for offset, length, doc_id, chunk_index in sequence.pieces
    ]
    assert sort_rows(unpacked) == sort_rows(reference_chunks(library, rows, 64))
    packed_pdf = packed_df.toPandas()
    assert_contiguous(packed_pdf, 64)
    assert packed_pdf["sequence_id"].nunique() <= packed_pdf["length"].sum() / 64 + 8


def test_handles_conflicting_columns_empty_input_invalid_utf8_and_invalid_lengths(
    spark, library
):
    chunks_df = with_conflicting_columns(
        spark.range(3), "offset", "sequence_id", "group"
    ).withColumn("length", lit(2))
    assert collect_sorted_rows(pack_chunks(chunks_df, 4), "offset", "group") == [
        (0, "mine"),
        (0, "mine"),
        (2, "mine"),
    ]
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), 1))
            )
        )
        == []
    )
    invalid_utf8_df = spark.sql("SELECT 'page' AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_rows(tokenize_and_chunk(invalid_utf8_df, 1)) == list(
        reference_chunks(library, [("page", "a�b")], 4096)
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_chunks(spark.createDataFrame([(None,), (0,), (4,), (5,)], "length int"), 4)


def test_full_table_packs_into_minimum_sequence_count(spark, small_data, library):
    packed_pdf = queries.build_packed_chunks(spark, small_data).toPandas()
    rows = pd.read_parquet(f"{small_data}/documents.parquet")[
        ["doc_id", "text"]
    ].itertuples(index=False)
    expected = (
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(library, rows, 4096)
    )
    assert sort_rows(
        packed_pdf.iloc[:, :5].itertuples(index=False, name=None)
    ) == sort_rows(expected)
    assert_contiguous(packed_pdf, 4096)
    assert packed_pdf["sequence_id"].nunique() == ceil(
        packed_pdf["length"].sum() / 4096
    )
