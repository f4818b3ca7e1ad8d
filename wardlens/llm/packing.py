"""Pack tokenized documents into training sequences, splitting only documents that are longer than a sequence.

Chunks are bin-packed with the sum-of-squares algorithm of Csirik, Johnson, Kenyon, Orlin, Shor and Weber (2006). It
keeps the count of open sequences per gap size (remaining capacity) small and even, so later chunks usually fit exactly.
"""

import os
from collections.abc import Iterable, Iterator
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlens.llm.arrays import explode_indices, pack, batch_slices
from wardlens.llm.joins import temp_column_name
from wardlens.llm.word_tokens import TextEncoder
from wardlens.staging import materialize_with_metrics

SEQUENCE_CAPACITY = 4096
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TEXT_BYTES_PER_BATCH = 8 << 20
_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"

# Penalties for choosing a gap size that no open sequence has, and for opening a sequence that may not be needed.
_INFEASIBLE_COST = 1 << 30
_FALLBACK_COST = 1 << 29


class Placement(NamedTuple):
    """For each chunk, the index of the first chunk in its sequence and its own offset within that sequence."""

    openers: list[int]
    offsets: list[int]

    @property
    def n_sequences(self) -> int:
        return self.offsets.count(0)


def tokenize_and_chunk(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    The tokenizer is loaded from a ``tokenizers`` library file, by default the word-level one in ``TOKENIZER_DIR``.
    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. Requires no shuffle.

    A null or empty text yields only ``end_id``, and invalid UTF-8 bytes become replacement characters. Each row is
    chunked independently, even with a null or duplicate id. Other columns are ignored; empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json.value)
        for batch in batches:
            for rows in batch_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
                _TEXT_BYTES_PER_BATCH,
            ):
                token_ids, doc_offsets = encoder.encode(batch["text"][rows])
                terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"][rows],
                    terminated_ids,
                    doc_offsets + np.arange(len(doc_offsets)),
                    capacity,
                )

    texts = documents.select(
        col(id_col), make_valid_utf8(col(text_col).cast("string"))
    ).toDF("doc_id", "text")
    return texts.mapInArrow(
        tokenize_partition,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, group_pieces: int = 32_768
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    A full-length chunk gets its own sequence. The rest are hashed into groups of about ``group_pieces``, which are
    packed in parallel; a group of mixed lengths usually wastes less than one sequence. Row ids come from storage
    position, so duplicate rows are evenly distributed and placed individually, and ties on length follow that order.

    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns
    an empty result. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    row_id_col = temp_column_name()
    length = col("length")
    materialized, metrics = materialize_with_metrics(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        short=count_if(length < capacity),
        unfit=count_if(~length.between(1, capacity).eqNullSafe(True)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), (row_id_col, "ascending")])
        first_chunks, offsets = bin_pack(group["length"].to_pylist(), capacity)
        return pa.table(
            {
                row_id_col: group[row_id_col],
                "sequence_id": group[row_id_col].take(first_chunks),
                "offset": offsets,
            }
        )

    n_groups = ceil(metrics["short"] / group_pieces) or 1
    group_id = pmod(xxhash64(row_id_col), lit(n_groups)).cast("int").alias("group")
    partitioned = (
        materialized.filter(length < capacity)
        .select(row_id_col, length, group_id)
        .repartitionById(n_groups, "group")
    )
    placements = partitioned.groupBy("group").applyInArrow(
        pack_group, f"{row_id_col} long, sequence_id long, offset long"
    )
    full_chunk_defaults = {
        "sequence_id": coalesce("sequence_id", row_id_col),
        "offset": coalesce("offset", lit(0)),
    }
    return (
        materialized.join(placements, row_id_col, "left")
        .withColumns(full_chunk_defaults)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and chunk layout (``pieces``)."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def bin_pack(lengths: list[int], capacity: int) -> Placement:
    """Pack with the lower bound as the sequence budget. If it is exceeded, retry with 0 and keep the better result."""
    lower_bound = ceil(sum(lengths) / capacity)
    candidates = [bin_pack_sum_of_squares(lengths, capacity, lower_bound)]
    if candidates[0].n_sequences > lower_bound:
        candidates.append(bin_pack_sum_of_squares(lengths, capacity, 0))
    return min(candidates, key=lambda placement: placement.n_sequences)


def bin_pack_sum_of_squares(
    lengths: list[int], capacity: int, sequence_budget: int
) -> Placement:
    """Greedily place chunks to minimise the sum of squared open-sequence counts per gap size, breaking ties by best fit.

    A new sequence is a regular candidate until ``sequence_budget`` have been opened. After that, one is opened only for
    a chunk that fits nowhere else, since the remaining chunks might not fill it.
    """
    open_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from removing or adding a sequence at each gap size. Full sequences are not counted.
    remove_cost = np.full(capacity + 1, _INFEASIBLE_COST, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _INFEASIBLE_COST
        ), 2 * count + 1

    first_chunks, offsets = [], []
    for chunk_idx, length in enumerate(lengths):
        remove_cost[capacity] = 0 if sequence_budget > 0 else _FALLBACK_COST
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap < capacity:
            first_chunks.append(open_by_gap[gap].pop())
            update_costs(gap)
        else:
            first_chunks.append(chunk_idx)
            sequence_budget -= 1
        offsets.append(capacity - gap)
        if new_gap:
            open_by_gap[new_gap].append(first_chunks[-1])
            update_costs(new_gap)
    return Placement(first_chunks, offsets)


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_idx, chunk_idx = explode_indices(-(-np.diff(doc_offsets) // capacity))
    chunk_offsets = np.append(
        doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
    )
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx.astype(np.int32),
        chunk_idx * capacity,
        np.diff(chunk_offsets),
        pack(token_ids, chunk_offsets),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
