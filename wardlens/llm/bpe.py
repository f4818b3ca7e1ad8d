"""Byte-level BPE encoding and decoding. Rows are processed independently, so no shuffle is needed."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8, struct, when
from pyspark.sql.types import StructType

from wardlens.llm.arrays import sizes_to_offsets, explode_indices, batch_slices
from wardlens.llm.joins import temp_column_name
from wardlens.llm.pieces import unicode_splitter
from wardlens.llm.texts import WordSpans, iter_text_blocks
from wardlens.llm.transducer import Transducer, decode_stream

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_IDS_PER_CHUNK = 1024
_IDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token to its merge rank, which is also its token id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default ``DEFAULT_RANKS_FILE`` in ``$TOKENIZER_DIR``.

        The ranks are serialised with the job, so executors do not need access to the file.
        """
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (
            line.split() for line in file.read_bytes().splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col``, without truncation or special tokens.

    Each match of ``SPLIT_PATTERN`` is encoded separately, and merges of equal rank are applied left to right. If
    ``decoded_col`` is set, the output of ``decode`` for those ids is added in the same pass.

    Null or empty text produces no ids. Duplicate rows are preserved, and empty input gives an empty result. Other
    columns of any type pass through unchanged, except that columns named like the outputs are overwritten.
    """
    splitter = unicode_splitter()

    def make_converter() -> Callable[[pa.Array], Iterator[list[pa.Array]]]:
        transducer = Transducer(vocabulary.ranks)
        token_bytes = _spellings(vocabulary)

        def convert(texts: pa.Array) -> Iterator[list[pa.Array]]:
            for block in iter_text_blocks(texts):
                ids = _encode_pieces(splitter.split(block), transducer)
                yield (
                    [ids, pa.concat_arrays(_decode_batches(ids, token_bytes))]
                    if decoded_col
                    else [ids]
                )

        return convert

    output_types = {ids_col: "array<int>"} | (
        {decoded_col: "string"} if decoded_col else {}
    )
    text = col(text_col).cast("string")
    if (text_col, "string") not in df.dtypes:
        return _with_converted_columns(
            df, make_valid_utf8(text), make_converter, output_types
        )
    # Valid UTF-8 text is already sent as part of the row. A second copy would double each batch in the JVM and Python.
    repaired = when(~is_valid_utf8(text), make_valid_utf8(text))
    return _with_converted_columns(
        df, repaired, make_converter, output_types, otherwise=text_col
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, overwriting any existing column of that name.

    Null and empty lists decode to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def make_converter() -> Callable[[pa.Array], Iterator[list[pa.Array]]]:
        token_bytes = _spellings(vocabulary)
        return lambda id_lists: (
            [texts] for texts in _decode_batches(id_lists, token_bytes)
        )

    return _with_converted_columns(
        df, col(ids_col), make_converter, {text_col: "string"}
    )


def _with_converted_columns(
    df: DataFrame,
    source: Column,
    make_converter: Callable,
    output_types: dict[str, str],
    otherwise: str | None = None,
) -> DataFrame:
    """Apply a per-task converter to ``source`` and add the columns in ``output_types`` (name to type).

    Null values of ``source`` fall back to the column named ``otherwise``. The converter yields a few rows at a time to
    limit memory use: a UDF would have to buffer the output of a whole batch, and token ids are larger than their text.
    """
    fallback_idx = None if otherwise is None else df.columns.index(otherwise)

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make_converter()
        for batch in batches:
            pending = batch["row"]
            sources = (
                batch["source"]
                if fallback_idx is None
                else _coalesce_arrays(batch["source"], pending.field(fallback_idx))
            )
            for arrays in convert(sources):
                processed = pending[: len(arrays[0])]
                pending = pending[len(arrays[0]) :]
                yield pa.record_batch([processed, *arrays], ["row", *temp_cols])

    temp_cols = [temp_column_name() for _ in output_types]
    packed = df.select(struct("*").alias("row"), source.alias("source"))
    output_fields = StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}" for name, dtype in zip(temp_cols, output_types.values())
        )
    )
    converted = packed.mapInArrow(
        convert_batches, StructType([packed.schema["row"], *output_fields])
    ).select("row.*", *temp_cols)
    return converted.withColumns(dict(zip(output_types, map(col, temp_cols)))).drop(
        *temp_cols
    )


def _coalesce_arrays(primary: pa.Array, fallback: pa.Array) -> pa.Array:
    """Fill nulls in ``primary`` from ``fallback``, avoiding a copy when ``primary`` is entirely null."""
    return (
        fallback
        if primary.null_count == len(primary)
        else pc.coalesce(primary, fallback)
    )


def _encode_pieces(pieces: WordSpans, transducer: Transducer) -> pa.Array:
    """Return the token ids of each text. Most pieces repeat, so each distinct piece is encoded only once."""
    distinct = pieces.spellings().dictionary_encode()
    ids = transducer.encode(distinct.dictionary).take(distinct.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.bounds), ids.values)


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup array, ending with the replacement character for unknown ids."""
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array([tokens.get(rank, _REPLACEMENT) for rank in range(max(tokens) + 2)])


def _decode_batches(
    id_lists: pa.ListArray, token_bytes: pa.Array
) -> Iterator[pa.Array]:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    for batch_slice in batch_slices(lengths, _IDS_PER_BATCH):
        yield pa.array(
            _decode_ids(
                id_lists[batch_slice].flatten(), lengths[batch_slice], token_bytes
            ),
            pa.string(),
        )


def _decode_ids(
    ids: pa.Array, lengths: np.ndarray, token_bytes: pa.Array
) -> Iterator[str]:
    """Stream each list's ids through the decoder a chunk at a time."""
    id_values = ids.fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        np.where(
            (id_values >= 0) & (id_values < len(token_bytes)),
            id_values,
            len(token_bytes) - 1,
        )
    )
    n_chunks = -(-lengths // _IDS_PER_CHUNK)
    list_idx, chunk_idx = explode_indices(n_chunks)
    chunk_offsets = np.append(
        sizes_to_offsets(lengths)[list_idx] + chunk_idx * _IDS_PER_CHUNK, len(tokens)
    )
    chunks = pc.binary_join(
        pa.ListArray.from_arrays(chunk_offsets, tokens), b""
    ).to_pylist()
    list_offsets = sizes_to_offsets(n_chunks)
    return (
        "".join(decode_stream(chunks[start:end]))
        for start, end in zip(list_offsets, list_offsets[1:])
    )
