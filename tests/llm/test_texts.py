"""Test the array helpers shared by all task code."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlens.llm.arrays import batch_slices
from wardlens.llm.texts import NON_SPACE, iter_text_blocks


@settings(max_examples=150)
@given(
    st.lists(st.none() | st.text("ab\0é \n", max_size=40), min_size=1),
    st.integers(1, 100),
)
def test_blocks_preserve_all_words_and_hash_them_consistently(texts, block_bytes):
    words_per_block = [
        block.words(NON_SPACE)
        for block in iter_text_blocks(pa.array(texts, pa.string()), block_bytes)
    ]
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    assert [count for words in words_per_block for count in words.counts] == [
        len(words) for words in expected
    ]
    actual_words = [
        word for words in words_per_block for word in words.spellings().to_pylist()
    ]
    assert actual_words == [word for words in expected for word in words]
    hashes = [value for words in words_per_block for value in words.hashes().tolist()]
    assert (
        len(set(actual_words))
        == len(set(hashes))
        == len(set(zip(actual_words, hashes)))
    )


def test_oversized_item_gets_its_own_batch():
    assert list(batch_slices([2, 2, 9, 1, 0], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
