"""The trie of conversation prefixes, which shows how much a prefix cache or tree-shaped training would save.

Identical conversations first collapse into one weighted sequence, and only those are unrolled into prefixes. A prefix
is known by a 128-bit hash of its turns and their depths, so texts are read once and never shuffled. No step walks the
tree, so the number of jobs does not grow with its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.joins import join_lookup, join_materialized_lookup
from wardlens.operators.running import RunningAggregate, with_running
from wardlens.staging import materialize, materialize_with_metrics

# A task sorts the turns of one conversation in stretches of this many numbers.
SEGMENT_TURNS = 1 << 16

# One part of an end list holds the ids of a range this wide.
PART_IDS = 1 << 14

_HASH_COLUMNS = ("high", "low")
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A node for every distinct sequence of first turns; its members are the conversations that start with it.

    ``nodes`` has the ``node``'s hash, its smallest member as ``conv_id``, its ``depth`` (0 for the root), the
    ``parent_conv_id``, ``n_convs``, ``n_children``, and for its subtree, itself included, ``n_leaves`` and
    ``saved_bytes``: the UTF-8 bytes of each last text, once for every member but one.

    ``ends`` lists the ``conv_ids`` that stop at a ``node``, ascending within and across its bounded ``part``s.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> PrefixTrie:
        """The trie of ``turns``: rows with an integer ``conv_id`` and ``turn``, a ``role`` and a ``text``.

        Turns go by their number, null first; equal numbers go by a hash of their content, so in the same order in every
        conversation. A repeated row is one more turn. A null role or text is empty, and texts of any length are read
        whole. Rows with a null id belong to no conversation, and other columns are ignored. Without a conversation
        there is no node, not even a root.

        ``conversations`` may list the only ``conv_id``s to use. One of them without turns ends at the root.
        """
        steps = materialize(_hash_turns(turns, conversations))
        ends = materialize(_group_identical_conversations(steps))
        sequences = materialize(
            ends.groupBy("node", "length", "total_bytes").agg(
                F.min(col("conv_ids")[0]).alias("conv_id"),
                F.sum(size("conv_ids")).alias("weight"),
            )
        )
        prefixes = materialize(_build_prefixes(steps, sequences))
        weighted = join_lookup(
            prefixes,
            _find_leaves_and_branches(prefixes, sequences),
            "conv_id",
            spread_by="depth",
        )
        return cls(_aggregate_nodes(weighted), ends.select("node", "part", "conv_ids"))

    def with_end_digests(self) -> DataFrame:
        """The nodes with ``ends_sha256``, the hex digest of the comma-joined ids that end there, if only of none.

        A digest can only be taken in order, so a node's parts stream through one task, one part at a time.
        """
        listed = self.ends.select(
            "node.*", "part", array_join(col("conv_ids").cast("array<string>"), ",")
        )
        in_order = (
            listed.toDF(*_HASH_COLUMNS, "part", "ids")
            .repartition(*_HASH_COLUMNS)
            .sortWithinPartitions(*_HASH_COLUMNS, "part")
        )
        digests = in_order.mapInArrow(
            _digest_lists, "high long, low long, ends_sha256 string"
        )
        by_node = digests.select(struct(*_HASH_COLUMNS).alias("node"), "ends_sha256")
        return self.nodes.join(by_node, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def _hash_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation and ``depth``: the ``n_bytes`` of its text and a hash. Those that are used have a depth 0."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    content = (xxhash64(lit(half), role, text).alias(half) for half in _HASH_COLUMNS)
    numbers = (col(name).cast("long") for name in ("conv_id", "turn"))
    segment = floor(col("turn") / SEGMENT_TURNS)
    hashed, spread = materialize_with_metrics(
        turns.select(
            *numbers, *content, octet_length(text).cast("long").alias("n_bytes")
        ).dropna(subset="conv_id"),
        segments=F.max(segment) - F.min(segment),
    )
    segment = segment if spread["segments"] else None
    numbered = with_running(
        hashed,
        ["conv_id"],
        ["turn", *_HASH_COLUMNS],
        segment,
        depth=RunningAggregate(lit(1)),
    )
    steps = numbered.select(
        "conv_id",
        "depth",
        *(xxhash64(half, "depth").alias(half) for half in _HASH_COLUMNS),
        "n_bytes",
    )
    used = (
        (hashed if conversations is None else conversations)
        .select(col("conv_id").cast("long"))
        .dropna()
    )
    return steps.unionByName(
        used.distinct().withColumns(dict.fromkeys(steps.columns[1:], lit(0)))
    )


def _group_identical_conversations(steps: DataFrame) -> DataFrame:
    """The end lists: identical conversations grouped under the ``node`` that is the exclusive or of all their steps."""
    whole = steps.groupBy("conv_id").agg(
        struct(*(bit_xor(half).alias(half) for half in _HASH_COLUMNS)).alias("node"),
        F.max("depth").alias("length"),
        F.sum("n_bytes").alias("total_bytes"),
        F.min("depth").alias("first_depth"),
    )
    part = expr(f"conv_id div {PART_IDS} AS part")
    listed = sort_array(collect_list("conv_id")).alias("conv_ids")
    return (
        whole.filter("first_depth = 0")
        .groupBy("node", "length", "total_bytes", part)
        .agg(listed)
    )


def _build_prefixes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """Every prefix of every sequence, with its ``parent`` and the sequence's ``bytes_onward`` from its last turn."""
    unrolled = join_materialized_lookup(
        steps, sequences.drop("node"), "conv_id", spread_by="depth"
    ).dropna(subset="weight")
    is_long = not sequences.filter(col("length") >= SEGMENT_TURNS).isEmpty()
    segment = expr(f"depth div {SEGMENT_TURNS}") if is_long else None
    totals = {
        f"node_{half}": RunningAggregate(col(half), bit_xor, _xor)
        for half in _HASH_COLUMNS
    }
    running = with_running(
        unrolled,
        ["conv_id"],
        ["depth"],
        segment,
        bytes_so_far=RunningAggregate(col("n_bytes")),
        **totals,
    )
    return running.selectExpr(
        *("conv_id", "depth", "length", "weight", "n_bytes"),
        "struct(node_high AS high, node_low AS low) AS node",
        "if(depth > 0, struct(node_high ^ high AS high, node_low ^ low AS low), NULL) AS parent",
        "total_bytes - bytes_so_far + n_bytes AS bytes_onward",
    )


def _find_leaves_and_branches(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Per sequence: whether it ``is_leaf``, and its branch: the nodes of which it is the smallest member, if any.

    Those run from ``branch_depth`` to its end, hold ``branch_bytes``, and hang from a node of ``branch_parent``. The
    branches share no node and leave none out, which lets a sum over sequences count each node of a subtree once.
    """
    smallest = F.min("conv_id").alias("conv_id")
    distinct = materialize(
        prefixes.groupBy("node", "parent", "depth", "n_bytes").agg(smallest)
    )
    continued = distinct.selectExpr("parent AS node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").selectExpr(
        "conv_id", "true AS is_leaf"
    )
    branches = distinct.groupBy("conv_id").agg(
        F.min("depth").alias("branch_depth"),
        F.sum("n_bytes").alias("branch_bytes"),
        min_by("parent", "depth").alias("node"),
    )
    owners = distinct.selectExpr("node", "conv_id AS branch_parent")
    hung = join_materialized_lookup(branches, owners, "node", spread_by="conv_id").drop(
        "node"
    )
    return hung.join(leaves, "conv_id", "left")


def _aggregate_nodes(weighted: DataFrame) -> DataFrame:
    measures = (
        "min(conv_id) AS conv_id",
        "max(if(depth > branch_depth, conv_id, branch_parent)) FILTER (WHERE depth >= branch_depth) AS parent_conv_id",
        "sum(weight) AS n_convs",
        "count_if(depth + 1 BETWEEN branch_depth AND length) AS n_children",
        "count_if(is_leaf) AS n_leaves",
        "sum(weight * bytes_onward - least(bytes_onward, coalesce(branch_bytes, 0))) AS saved_bytes",
    )
    return weighted.groupBy("node", "depth").agg(*map(expr, measures))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def _digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(parts: Iterable[tuple]) -> str:
        running = hashlib.sha256()
        for number, (*_, ids) in enumerate(parts):
            running.update(f",{ids}".encode() if number else ids.encode())
        return running.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in (*_HASH_COLUMNS, "ids")))
    )
    digests = (
        (*node, digest(parts)) for node, parts in groupby(rows, lambda row: row[:2])
    )
    while some := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*some)], [*_HASH_COLUMNS, "ends_sha256"]
        )
