"""Task-level helpers that pack a few megabytes of texts into one byte string and represent words as offset arrays."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    explode_indices,
    mix64,
    pack,
    release_memory,
    batch_slices,
)

# Terminates each text in a block. This byte never occurs in UTF-8.
END_OF_TEXT = b"\xff"

BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1, and other bytes and ``END_OF_TEXT`` to 0."""
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        byte != END_OF_TEXT and re.fullmatch(pattern, byte, re.DOTALL) is not None
        for byte in all_bytes
    )


NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")
LETTERS = build_byte_mask(rb"[A-Za-z\xC0-\xFF]")
UPPERCASE = build_byte_mask(rb"[A-Z]")
UTF8_START_BYTES = build_byte_mask(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets of the words in a text block.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.full(2 * len(self.starts) + 1, len(self.data), np.int32)
        offsets[0:-1:2], offsets[1::2] = self.starts, self.ends
        words_and_gaps = pack(np.frombuffer(self.data, np.uint8), offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2, dtype=np.int32))


@dataclass(frozen=True)
class TextBlock:
    """A batch of texts concatenated into one byte string.

    ``data[bounds[t]:bounds[t + 1]]`` holds text ``t`` and its terminator. Null texts are treated as empty.
    """

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> TextBlock:
        return cls(
            END_OF_TEXT.join([*texts, b""]),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBlock(self.data.lower(), self.bounds)

    def mask(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes selected by a ``build_byte_mask`` table."""
        return np.frombuffer(self.data.translate(byte_mask), dtype=bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)

    def words(self, byte_mask: bytes) -> WordSpans:
        """Tokenize into maximal runs of the bytes selected by a ``build_byte_mask`` table."""
        return self.runs(self.mask(byte_mask))

    def runs(self, mask: np.ndarray) -> WordSpans:
        """Return the maximal runs of bytes selected by ``mask``."""
        offsets = np.flatnonzero(np.diff(mask, prepend=False))
        starts = offsets[0::2].copy()
        ends = offsets[1::2].copy()
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield the texts in order, in small blocks to limit memory use. A text is never split across blocks."""
    release_memory()
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in batch_slices(pc.binary_length(binary).to_numpy() + 1, block_bytes):
        yield TextBlock.of(binary[row_slice].to_pylist())


def map_text_blocks(
    func: Callable[[TextBlock], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column block by block in an Arrow UDF. It must return one value per text."""

    @arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])

    return process_blocks(text.cast("string"))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    span_idx, chunk_idx = explode_indices(n_chunks)
    remaining = lengths[span_idx] - 8 * chunk_idx
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    values = (
        uint64_windows[starts[span_idx] + 8 * chunk_idx]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(values + remaining.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(n_chunks)[:-1],
    )


def hash_words(words: str) -> np.ndarray:
    """Hash whitespace-separated words with ``WordSpans.hashes``."""
    return TextBlock.of([words.encode()]).words(NON_SPACE).hashes()
