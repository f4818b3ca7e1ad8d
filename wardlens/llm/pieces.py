"""BPE pre-tokenization in NumPy: split texts into the matches of ``SPLIT_PATTERN``, which are encoded separately."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import changes, pack
from wardlens.llm.texts import END_OF_TEXT, TextBlock, WordSpans

# The published pre-tokenization pattern for GPT-2 style vocabularies, and the contraction suffixes it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)

# Control characters that Arrow treats as whitespace but the pattern does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer that stores each code point's character class, run-length encoded as ``kinds`` and ``lengths``."""

    kinds: np.ndarray
    lengths: np.ndarray

    def split(self, block: TextBlock) -> WordSpans:
        """Split a block of valid UTF-8 into pre-token spans."""
        text = block.data.decode(errors="surrogateescape")
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        char_classes = np.repeat(self.kinds, self.lengths)[code_points]
        is_start = changes(char_classes) | (char_classes == _END)

        # The last character of a whitespace run starts a new pre-token. If it is a space, it attaches to what follows.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        is_start[last_spaces] = True
        is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_start_byte = np.frombuffer(block.data, np.uint8) & 0xC0 != 0x80
        is_start_byte[is_start_byte.copy()] = is_start
        byte_offsets = np.flatnonzero(is_start_byte)
        token_idx = np.flatnonzero(char_classes[is_start] != _END)
        return WordSpans(
            block.data,
            byte_offsets[token_idx],
            byte_offsets[token_idx + 1],
            np.searchsorted(byte_offsets[token_idx], block.bounds),
        )


def unicode_splitter() -> Splitter:
    """Build a splitter that classifies letters, numbers and whitespace using Arrow's Unicode tables."""
    characters = _all_characters()
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    char_classes[_INFORMATION_SEPARATORS] = _OTHER
    char_classes[ord(END_OF_TEXT.decode(errors="surrogateescape"))] = _END
    run_starts = np.flatnonzero(changes(char_classes))
    return Splitter(
        char_classes[run_starts], np.diff(run_starts, append=len(char_classes))
    )


def _all_characters() -> pa.Array:
    """Return every code point as a single-character string, with surrogates replaced by U+FFFD."""
    text = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    data = np.frombuffer(text.encode(), np.uint8)
    return pack(data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))).cast(
        pa.string()
    )
