"""Test the BPE transducer against tiktoken, and the decoder with round trips."""

import os
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows
from wardlens.llm import bpe
from wardlens.llm.pieces import SPLIT_PATTERN, unicode_splitter
from wardlens.llm.texts import TextBlock
from wardlens.llm.transducer import Transducer, decode_stream


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, file):
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(7)
    fragments = [*" \n\t\r\0\x1c\x85\xa0\u2028\u3000\ufeff\u0301.-=_0²Ⅷ٣aeAéß大阪😀"]
    fragments += ["'s", "'LL", " the", "ing", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        None,
        "",
        "a" * 30_000,
        "-=" * 5000,
        " " * 999 + "x",
        generate_prose(rng, 300_000),
        *["same"] * 2,
    ]
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary), vocabulary
    )
    reference_encode = make_tiktoken_encoder(vocabulary.ranks)
    assert collect_sorted_rows(result) == [
        (doc_id, text, reference_encode(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_match_tiktoken_with_frequent_cache_eviction(seed):
    rng = random.Random(seed)
    tokens = [bytes([value]) for value in range(256)]
    tokens += dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randrange(2, 6))) for _ in range(60)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, most_arcs=50)
    reference_encode = make_tiktoken_encoder(ranks, ".+")
    texts = [
        "".join(rng.choices("abc", [5, 2, 1], k=rng.randrange(1, 40)))
        for _ in range(200)
    ]
    assert transducer.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize(
    "member, pattern", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_unicode_character_classes_match_tiktoken(member, pattern):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    matched_bytes = make_tiktoken_encoder(
        {bytes([value]): value for value in range(256)}, pattern
    )("".join(characters))
    pieces = unicode_splitter().split(
        TextBlock.of([(member + character).encode() for character in characters])
    )
    same_class_chars = (
        character for character, count in zip(characters, pieces.counts) if count == 1
    )
    assert set(same_class_chars) == set(bytes(matched_bytes).decode())


def test_pretokenization_matches_split_pattern():
    rng = random.Random(18)
    texts = [
        "".join(rng.choices("'''   \n\xa0\x1cstrevmldSé1².😀", k=rng.randrange(25)))
        for _ in range(20_000)
    ]
    pieces = unicode_splitter().split(TextBlock.of([text.encode() for text in texts]))
    actual = pa.ListArray.from_arrays(
        pieces.bounds, pieces.spellings().cast(pa.string())
    )
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_transducer_state_count_is_bounded_on_repetitive_input(vocabulary):
    transducer = Transducer(vocabulary.ranks)
    transducer.encode(pa.array([b"-" * 200_000 + b"ab" * 100_000]))
    assert len(transducer._states) < 500


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(list(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff")),
            max_size=4,
        )
    )
)
def test_decode_stream_is_independent_of_chunk_boundaries(chunks):
    assert "".join(decode_stream(map(bytes, chunks))) == b"".join(
        map(bytes, chunks)
    ).decode(errors="replace")


def test_decode_stream_emits_characters_as_soon_as_complete():
    assert list(decode_stream([b"a\xf0", b"\x9f\x98", b"\x80", b"\xc3"])) == [
        "a",
        "",
        "😀",
        "",
        "\ufffd",
    ]


def test_decode_handles_unknown_ids_and_null_arrays(spark, vocabulary):
    ascii_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [ascii_id, None, -1, 10**6, lead_byte_id])],
        "n int, token_ids array<int>",
    )
    assert collect_sorted_rows(bpe.decode(df, vocabulary), "n", "decoded") == [
        (1, ""),
        (2, ""),
        (3, "a" + "\ufffd" * 4),
    ]


def test_handles_conflicting_columns_and_empty_input(spark, vocabulary):
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a")] * 2 + [(1, None)] * 9),
        "token_ids",
        "decoded",
    )
    result = bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    assert result.columns == df.columns and "Exchange" not in get_query_plan(result)
    assert collect_sorted_rows(result, "decoded") == [("",)] * 9 + [("a",)] * 2
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_batch_with_valid_and_invalid_utf8_preserves_row_alignment(spark, kind):
    # The invalid UTF-8 byte is synthetic test data.
    df = spark.createDataFrame(
        [(1, b"ab"), (2, b"a\xffb"), (3, None), (4, b"ba")], "doc_id int, text binary"
    )
    byte_vocabulary = bpe.Vocabulary({bytes([value]): value for value in range(256)})
    encoded_df = bpe.encode(
        df.withColumn("text", df.text.cast(kind)).coalesce(1), byte_vocabulary
    )
    actual = {
        row.doc_id: bytes(row.token_ids)
        for row in encoded_df.select("doc_id", "token_ids").collect()
    }
    assert actual == {
        1: b"ab",
        2: "a\N{REPLACEMENT CHARACTER}b".encode(),
        3: b"",
        4: b"ba",
    }
