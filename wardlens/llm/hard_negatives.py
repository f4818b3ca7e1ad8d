"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Rows are hash-partitioned into shards and materialized once as cells with their angles (see ``angular_search``). Each
block of anchors is then searched against each shard twice: first for positives, then for negatives within the score
windows derived from those positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.angular_search import (
    SCORE_LIMIT,
    Cell,
    LabelledVectors,
    WindowSearch,
    index_cells,
)
from wardlens.operators.ranking import top_n_per_group
from wardlens.staging import run_concurrently, materialize, materialize_with_metrics

CELL_ROWS = 256
PIVOTS_PER_ROW = 3

_ANCHORS_PER_BATCH = 2048

# Minimum number of vector components counted per row when sizing shards and blocks.
_MIN_ROW_VALUES = 64

# Shards are made smaller to use idle cores, but not below this many vector components.
_MIN_SHARD_VALUES = 1 << 17

_CELL_LIST_FIELDS = {
    "ids": pa.int64(),
    "labels": pa.int64(),
    "vectors": pa.int32(),
    "norms": pa.float64(),
    "directions": pa.float64(),
    "angles": pa.float32(),
}
_CELL_KEY = {"shard": pa.int32(), "length": pa.int32()}
_CELL_SCHEMA = pa.schema(
    _CELL_KEY
    | {name: pa.list_(element_type) for name, element_type in _CELL_LIST_FIELDS.items()}
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "window", "id", "score"), pa.int64())
)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    scale: int = 256,
    shard_values: int = 1 << 22,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    Each component x is quantised to floor(``scale`` * x), and a score is the exact integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by ascending id. An anchor's positives are the top
    ``n_positives`` other rows with its label. Each positive gets the top ``n_negatives`` rows with a different label
    that score within ``percent_range`` (inclusive) of its score: close enough to be hard, but not so close that they
    are likely mislabelled. A positive scoring below 0 has no such rows and is omitted. The result is identical to a
    brute-force search.

    Each task holds about ``shard_values`` vector components from each table. Both tables are hash-partitioned by id, so
    frequent labels and duplicate vectors cause no skew. Rows are dropped if the integer id, label, vector or any
    component is null, or if a component is not finite. Rows are deduplicated by id, keeping the greatest vector. Only
    vectors of equal length are compared; zero and empty vectors score 0. Labels may be of any type, provided it is the
    same in both tables, and other columns are ignored. Empty input gives an empty result. The job fails if a score
    could overflow 64 bits.
    """
    if (
        min(n_positives, n_negatives, scale, shard_values) < 1
        or not 0 <= percent_range[0] < percent_range[1] <= 100
    ):
        raise ValueError(
            "Counts and scale must be positive, and percent_range must rise within 0 to 100"
        )
    vectors, anchors = (
        table.select(
            col(id_col).cast("long").alias("id"),
            when(isnotnull(label_col), xxhash64(label_col)).alias("label"),
            col(vector_col).cast("array<double>").alias("vector"),
        ).dropna()
        for table in (vectors, anchors)
    )
    index, (anchors, metrics) = run_concurrently(
        vectors.sparkSession,
        lambda: _ShardedIndex.build(vectors, scale, shard_values),
        lambda: materialize_with_metrics(
            _quantise_vectors(anchors, scale), values=_total_values()
        ),
    )
    n_blocks = ceil(metrics["values"] / shard_values) or 1

    full_range = array(_score_window(lit(-SCORE_LIMIT), lit(SCORE_LIMIT)))
    matches = index.search(
        anchors.withColumn("windows", full_range),
        n_blocks,
        n_positives,
        same_label=True,
    )
    positives = materialize(
        matches.selectExpr(
            "anchor_id",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    windows = _negative_score_windows(positives, percent_range, n_positives)
    negatives = index.search(
        anchors.join(windows, "id"), n_blocks, n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "int(rank)",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _ShardedIndex:
    """A sharded vector index, materialized in ``cells`` with one row per cell."""

    cells: DataFrame
    n_shards: int

    @classmethod
    def build(cls, vectors: DataFrame, scale: int, shard_values: int) -> _ShardedIndex:
        n_values = vectors.agg(_total_values()).first()[0]
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        n_shards = (
            ceil(max(n_values / shard_values, min(n_values / _MIN_SHARD_VALUES, cores)))
            or 1
        )
        sharded = (
            _quantise_vectors(vectors, scale)
            .withColumn("shard", _hash_partition_id(n_shards))
            .repartitionById(n_shards, "shard")
        )
        cells = sharded.groupBy("shard", "length").applyInArrow(
            _index_shard, from_arrow_schema(_CELL_SCHEMA)
        )
        return cls(materialize(cells), n_shards)

    def search(
        self, anchors: DataFrame, n_blocks: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``k`` rows per ``anchor_id`` and score window."""

        def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [
                    _RESULT_SCHEMA.empty_table(),
                    *_search_shard(shard, block, k, same_label),
                ]
            )

        shards = self.cells.withColumn("block", _explode_partition_ids(n_blocks))
        blocks = anchors.withColumn(
            "shard", _explode_partition_ids(self.n_shards)
        ).withColumn("block", _hash_partition_id(n_blocks))
        # Use one partition per (shard, block) pair. They are small but compute-heavy, and would otherwise be coalesced.
        shards, blocks = (
            side.withColumn("meeting", col("shard") * n_blocks + col("block"))
            .repartitionById(self.n_shards * n_blocks, "meeting")
            .groupBy("meeting")
            for side in (shards, blocks)
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            search_group, from_arrow_schema(_RESULT_SCHEMA)
        )
        return top_n_per_group(
            candidates, ["anchor_id", "window"], [desc("score"), "id"], k, "rank"
        )


def _quantise_vectors(rows: DataFrame, scale: int) -> DataFrame:
    finite = rows.where(forall("vector", lambda value: F.abs(value) < float("inf")))
    quantised = transform(
        "vector", lambda value: floor(value * scale).cast("int")
    ).alias("vector")
    deduplicated = finite.groupBy("id").agg(
        F.max(struct(quantised, "label")).alias("row")
    )
    return deduplicated.select("id", "row.*", size("row.vector").alias("length"))


def _negative_score_windows(
    positives: DataFrame, percent_range: tuple[int, int], n_windows: int
) -> DataFrame:
    """Return the score ``windows`` for each anchor ``id``, ordered by positive rank and padded with empty windows."""
    low, high = (
        col("positive_score").cast("decimal(20)") * percent / 100
        for percent in percent_range
    )
    indexed_window = struct(
        "window", _score_window(F.ceil(low), floor(high)).alias("ends")
    )
    sorted_windows = sort_array(collect_list(indexed_window))["ends"]
    padded = F.slice(
        concat(sorted_windows, array_repeat(_score_window(lit(1), lit(0)), n_windows)),
        1,
        n_windows,
    )
    return positives.groupBy(col("anchor_id").alias("id")).agg(padded.alias("windows"))


def _score_window(low: Column, high: Column) -> Column:
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _total_values() -> Column:
    return coalesce(F.sum(greatest(size("vector"), lit(_MIN_ROW_VALUES))), lit(0))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _index_shard(shard: pa.Table) -> pa.Table:
    key = [shard[name][0].as_py() for name in _CELL_KEY]
    cells = index_cells(_read_rows(shard.sort_by("id")), CELL_ROWS, PIVOTS_PER_ROW)
    flat_rows = (
        [
            *key,
            *(values.ravel() for values in (*cell.rows, cell.directions, cell.angles)),
        ]
        for cell in cells
    )
    return pa.Table.from_pylist(
        [dict(zip(_CELL_SCHEMA.names, row)) for row in flat_rows], _CELL_SCHEMA
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, same_label: bool
) -> Iterator[pa.Table]:
    cell_lengths = shard["length"].to_numpy()
    anchor_lengths = block["length"].to_numpy()
    for length in np.intersect1d(cell_lengths, anchor_lengths):
        cells = [
            _read_cell(shard, cell_idx)
            for cell_idx in np.flatnonzero(cell_lengths == length)
        ]
        same_length_anchors = block.filter(anchor_lengths == length)
        for offset in range(0, len(same_length_anchors), _ANCHORS_PER_BATCH):
            anchors = same_length_anchors.slice(offset, _ANCHORS_PER_BATCH)
            bounds = anchors["windows"].combine_chunks().flatten().flatten()
            lows, highs = (
                bound.to_numpy().reshape(len(anchors), -1) for bound in bounds
            )
            yield pa.table(
                WindowSearch(_read_rows(anchors), lows, highs, k, same_label).run(
                    cells
                ),
                schema=_RESULT_SCHEMA,
            )


def _read_cell(cells: pa.Table, number: int) -> Cell:
    ids, labels, vectors, norms, directions, angles = (
        cells[name][number].values.to_numpy() for name in _CELL_LIST_FIELDS
    )
    length = cells["length"][number].as_py()
    angles = angles.reshape(len(ids), -1)
    rows = LabelledVectors(ids, labels, vectors.reshape(len(ids), length), norms)
    return Cell(rows, directions.reshape(angles.shape[1], length), angles)


def _read_rows(table: pa.Table) -> LabelledVectors:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), table["length"][0].as_py())
    )
    return LabelledVectors.of(
        table["id"].to_numpy(), table["label"].to_numpy(), vectors
    )
