"""Approximate nearest neighbour search by inner product. Every query block is searched against every vector shard.

Shards are searched in rounds of increasing size, and each query's current k-th score is its threshold for the next
round. The search can then stop early in a shard with none of its neighbours, instead of finding ``k`` distant vectors.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardlens.llm.projected_search import ProjectedIndex, chi_square_quantile
from wardlens.staging import materialize

# Each round multiplies the total number of shards searched by this factor.
ROUND_GROWTH_FACTOR = 4

_QUERIES_PER_BATCH = 512
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.95,
    shard_vectors: int = 32_768,
    block_queries: int = 32_768,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every vector is indexed (see ``projected_search``), and a true neighbour is found with probability at least
    ``confidence``. Scores are exact, in double precision, and ties go to the smaller id. A vector with the query's own
    id is excluded; a query with fewer than ``k`` candidates returns them all. Shards and blocks are hash-partitioned by
    id, so duplicate vectors cause no skew. Each shard is shuffled and indexed once per block, so blocks are smaller
    than ``block_queries`` only when cores would otherwise be idle. The ``confidence`` holds for any number of shards;
    which neighbours are missed depends on both ``shard_vectors`` and ``seed``.

    Both tables need an integer ``id_col`` and a ``vector_col``; other columns are ignored. A row is dropped if its id
    is null or its vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
    keeping the maximum vector. Only vectors of the same dimension are compared. Empty input returns an empty result.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    stopping_ratio = chi_square_quantile(confidence, projections)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        index = ProjectedIndex(*_as_matrix(shard.sort_by("id")), projections, seed)
        results = []
        for batch in _iter_query_batches(block.sort_by("id")):
            (query_ids, query_vectors), thresholds = (
                _as_matrix(batch),
                batch["to_beat"].fill_null(-np.inf).to_numpy(),
            )
            top_k = index.search(
                query_ids, query_vectors, k, stopping_ratio, thresholds
            )
            hits = np.nonzero(top_k.found & (top_k.scores >= thresholds[:, None]))
            results.append(
                pa.table(
                    [query_ids[hits[0]], top_k.ids[hits], top_k.scores[hits]],
                    schema=_RESULT_SCHEMA,
                )
            )
        return pa.concat_tables(results)

    def search_round(shard_ids: range, round_queries: DataFrame) -> DataFrame:
        cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism / len(
            shard_ids
        )
        n_blocks = (
            ceil(
                max(
                    n_queries / block_queries,
                    min(n_queries / _QUERIES_PER_BATCH, cores_per_shard),
                )
            )
            or 1
        )
        shards = vectors.withColumn("shard", _hash_partition_id(n_shards)).filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        shards = shards.withColumn("block", _explode_partition_ids(range(n_blocks)))
        blocks = round_queries.withColumn(
            "shard", _explode_partition_ids(shard_ids)
        ).withColumn("block", _hash_partition_id(n_blocks))
        # An explicit partition count prevents these small but expensive groups from being coalesced into a few tasks.
        n_tasks = min(2 * len(shard_ids) * n_blocks, 1 << 20)
        group_keys = ("length", "shard", "block")
        shards, blocks = (
            df.repartition(n_tasks, *group_keys).groupBy(*group_keys)
            for df in (shards, blocks)
        )
        return shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

    vectors, queries = (
        materialize(_clean_vectors(df, id_col, vector_col)) for df in (vectors, queries)
    )
    n_shards = ceil(vectors.count() / shard_vectors) or 1
    n_queries = queries.count()
    first_round, *later_rounds = _shard_rounds(n_shards)
    neighbours = _rank_top_k(
        search_round(
            first_round, queries.withColumn("to_beat", lit(None).cast("double"))
        ),
        k,
    )
    for shard_ids in later_rounds:
        neighbours = materialize(neighbours)
        kth_scores = neighbours.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS to_beat"
        )
        neighbours = _rank_top_k(
            search_round(shard_ids, queries.join(kth_scores, "id", "left")).unionByName(
                neighbours.drop("rank")
            ),
            k,
        )
    return neighbours


def _shard_rounds(n_shards: int) -> Iterator[range]:
    shard_ids = range(0)
    while shard_ids.stop < n_shards:
        shard_ids = range(
            shard_ids.stop, min(ROUND_GROWTH_FACTOR * max(shard_ids.stop, 1), n_shards)
        )
        yield shard_ids


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", size("vector"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _iter_query_batches(block: pa.Table) -> Iterator[pa.Table]:
    return (
        block.slice(offset, _QUERIES_PER_BATCH)
        for offset in range(0, len(block), _QUERIES_PER_BATCH)
    )
