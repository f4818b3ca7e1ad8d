"""Executor-side text encoding with a ``tokenizers`` definition, caching token IDs per distinct word where possible.

The library spends most of its time tracking offsets, and a corpus repeats the same words many times.
"""

import json
import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardlens.llm.arrays import sizes_to_offsets
from wardlens.llm.texts import (
    NON_SPACE,
    TextBlock,
    WordSpans,
    build_byte_mask,
    iter_text_blocks,
)

TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A tokenizer pipeline that lowercases, drops whitespace and marks word ends. Its tokens never span two words.
_END_OF_WORD_SUFFIX = "</w>"
_PER_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# The pipeline above maps each of these letters independently of context and never splits a run of them.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_ASCII_LETTERS = build_byte_mask(rb"[A-Za-z]")
_PUNCTUATION = build_byte_mask(rb"[.,;:!?]")
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 32 << 20


class TextEncoder:
    """Produces the same token IDs as the library, without adding special tokens, truncating or padding.

    If the tokenizer uses the pipeline above, it is only called for words missing from the cache. Any other tokenizer
    falls back to encoding full texts, which is several times slower.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        if self._by_word:
            self._merger = _PlainWordEncoder(self._tokenizer)
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text. Null texts produce no tokens."""
        if self._by_word:
            id_lists, text_offsets = self._ids_of_words(texts)
        else:
            id_lists = self._by_library(texts.fill_null("").to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _ids_of_words(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_arrays, word_counts = zip(
            *(
                (spans.spellings(), spans.counts)
                for spans in map(_words, iter_text_blocks(texts))
            )
        )
        # Put cached words first so their dictionary indices stay stable.
        dict_encoded = pa.chunked_array([self._words, *word_arrays]).dictionary_encode()
        n_cached = len(self._words)
        if dict_encoded.chunks:
            self._words = dict_encoded.chunks[-1].dictionary
            self._ids = pa.concat_arrays(
                [self._ids, self._new_ids(self._words[n_cached:].cast(pa.string()))]
            )
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )[n_cached:]
        return self._ids.take(word_indices.combine_chunks()), sizes_to_offsets(
            np.concatenate(word_counts)
        )

    def _new_ids(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._merger.merge(words.filter(is_plain).to_pylist()),
            self._by_library(words.filter(~is_plain).to_pylist()),
        ]
        return pa.concat_arrays(ids).take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _by_library(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            TOKEN_IDS_TYPE,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], TOKEN_IDS_TYPE)


class _PlainWordEncoder:
    """Encodes words made of ``_PLAIN_LETTERS`` directly with the model, bypassing the normalizer and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        normalized = map(tokenizer.normalizer.normalize_str, _PLAIN_LETTERS)
        pre_tokenized = (
            tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalized
        )
        self._respelling = str.maketrans(dict(zip(_PLAIN_LETTERS, pre_tokenized)))
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    def merge(self, words: Sequence[str]) -> pa.ListArray:
        lines = (
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._model.encode_batch_fast([line.translate(self._respelling)])[0].ids
            for line in lines
        )
        ids = pa.array(encoded, TOKEN_IDS_TYPE).flatten()
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1), ids
        )


def _supports_per_word_encoding(config: dict) -> bool:
    return (
        all(
            config[step] == expected
            for step, expected in _PER_WORD_TOKENIZER_CONFIG.items()
        )
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _words(block: TextBlock) -> WordSpans:
    """Split on whitespace, and also between a letter and trailing punctuation to reduce the distinct word count."""
    is_non_space = block.mask(NON_SPACE)
    prev_non_space = np.roll(is_non_space, 1)
    is_split = block.mask(_PUNCTUATION) & np.roll(block.mask(_ASCII_LETTERS), 1)
    starts = np.flatnonzero(is_non_space & ~prev_non_space | is_split)
    ends = np.flatnonzero(prev_non_space & ~is_non_space | is_split)
    return WordSpans(block.data, starts, ends, np.searchsorted(starts, block.bounds))
