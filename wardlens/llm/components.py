"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from wardlens.llm.joins import join_lookup, join_materialized_lookup
from wardlens.staging import materialize, materialize_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, given edges between integer ids ``a`` and ``b``.

    A component is identified by one of its node ids. The graph is contracted until no edges remain: each node merges
    into the lowest-ranked node among itself and its neighbours, with ranks re-randomised on each iteration. This takes
    a logarithmic number of iterations even on a long chain (Bögeholz, Brand and Todor, 2020), and never collects a
    node's full adjacency list.
    """
    return materialize_with_cleanup(
        lambda: _contract_graph(_normalise_edges(edges), depth=0)
    )


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    def rank_key(node_col: str) -> Column:
        # The first iteration ranks by node id, so a star centred on its smallest node contracts in one step.
        rank = xxhash64(node_col, lit(depth)) if depth else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("id"))

    symmetric_edges = edges.union(edges.select("b", "a"))
    merges = materialize(
        symmetric_edges.groupBy("a").agg(
            least(F.min(rank_key("b")), rank_key("a"))["id"].alias("into")
        )
    )
    with_new_a = join_materialized_lookup(
        edges, merges.toDF("a", "new_a"), "a", spread_by="b"
    )
    relabelled = join_materialized_lookup(
        with_new_a, merges.toDF("b", "new_b"), "b", spread_by="a"
    )
    remaining = _normalise_edges(
        relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
    if remaining.isEmpty():
        return merges.toDF("node", "component")
    resolved = join_lookup(
        merges,
        _contract_graph(remaining, depth + 1).toDF("into", "component"),
        "into",
        spread_by="a",
    )
    return resolved.select(
        col("a").alias("node"), coalesce("component", "into").alias("component")
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())
