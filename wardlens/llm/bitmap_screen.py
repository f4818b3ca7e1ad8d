"""Bitmap filter that prunes Jaccard join candidates before their shingle sets are shuffled.

Pages generated from one template share signatures with nearly every block from that template, but match very few. Each
token toggles one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of
the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2017). The bound always holds, so there are
no false negatives. Bitmaps are about twenty times smaller than sets, so many blocks can be shuffled as one bundle.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import sizes_to_offsets, explode_indices, pack, unpack
from wardlens.llm.components import connected_components
from wardlens.llm.joins import join_lookup
from wardlens.staging import materialize

# Target bundle size, in full blocks. Smaller blocks count in proportion to their weight, but as at least 1/16.
BLOCKS_PER_BUNDLE = 16
_MIN_FILL = 1 / 16

_BITS_PER_TOKEN = 2
_WORDS_PER_BATCH = 1 << 17
_ASSIGNMENT_COLUMNS = ["left", "right", "block", "node", "component"]


def screened_seats(
    pairs: DataFrame,
    blocks: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_capacity: int,
) -> DataFrame:
    """Return, for each block pair, the nodes that may match a node from a different component on the other side.

    ``block_capacity`` is the total node ``weight`` of a full block.
    """

    def screen_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pairs, members in zip(batch["pairs"], batch["members"]):
                yield _screen_block_pairs(
                    block_pairs.values.flatten().to_numpy().reshape(-1, 2),
                    members.values,
                    threshold,
                )

    bundles = _assign_bundles(
        pairs,
        blocks.groupBy("block").agg((F.sum("weight") / block_capacity).alias("fill")),
    )
    bitmap = arrow_udf(bitmaps, "binary")("shingles").alias("bitmap")
    node_bitmaps = (
        sets.filter(isnotnull("shingles"))
        .select("node", "size", bitmap)
        .join(blocks, "node")
    )
    member = struct("block", "node", "component", "size", "bitmap")
    bundle_members = (
        node_bitmaps.join(bundles, "block")
        .groupBy("bundle")
        .agg(collect_list(member).alias("members"))
    )

    for side in ("left", "right"):
        pairs = pairs.join(bundles.toDF(side, f"{side}_bundle"), side)
    bundle_pair_key = array_sort(
        array_distinct(array("left_bundle", "right_bundle"))
    ).alias("meeting")
    bundle_pairs = (
        pairs.groupBy(bundle_pair_key)
        .agg(collect_list(array("left", "right")).alias("pairs"))
        .withColumn("bundle", explode("meeting"))
        .join(bundle_members, "bundle")
        # Bundle pairs are small but CPU-heavy. Repartition explicitly, or Spark would coalesce them into one task.
        .repartition(4 * pairs.sparkSession.sparkContext.defaultParallelism, "meeting")
        .groupBy("meeting")
        .agg(
            first("pairs").alias("pairs"),
            flatten(collect_list("members")).alias("members"),
        )
    )
    return materialize(
        bundle_pairs.mapInArrow(
            screen_batches, ", ".join(f"{name} long" for name in _ASSIGNMENT_COLUMNS)
        )
    )


def bitmaps(shingles: pa.Array) -> pa.Array:
    """Build a bitmap for each shingle set. Widths are powers of two, so a bitmap can be folded to any smaller width."""
    tokens, token_offsets = unpack(shingles, np.uint64)
    sizes = np.diff(token_offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes * _BITS_PER_TOKEN / 64, 1))).astype(
        np.int64
    )
    word_offsets = sizes_to_offsets(widths)
    word_idx = word_offsets[:-1].repeat(sizes) + (tokens >> np.uint64(6)).view(
        np.int64
    ) % widths.repeat(sizes)
    words = np.zeros(word_offsets[-1], np.uint64)
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (tokens & np.uint64(63)))
    return pack(words, word_offsets)


def may_be_similar(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the (left, right) set pairs that may reach ``threshold``, based on ``size`` and ``bitmap``.

    Each pair is compared at the width of its shorter bitmap, so a small set only weakens pruning for its own pairs.
    """
    is_candidate = np.zeros((len(left), len(right)), dtype=bool)
    numerator, denominator = threshold.as_integer_ratio()
    for (left_idx, left_sizes, left_words), (
        right_idx,
        right_sizes,
        right_words,
    ) in product(_group_by_width(left), _group_by_width(right)):
        if (
            min(left_sizes.max(), right_sizes.max()) * denominator
            < max(left_sizes.min(), right_sizes.min()) * numerator
        ):
            continue
        left_words, right_words = (
            _fold_bitmaps(words, min(left_words.shape[1], right_words.shape[1]))
            for words in (left_words, right_words)
        )
        batch_size = max(_WORDS_PER_BATCH // right_words.size, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(left_idx), batch_size)
        ):
            distance = np.bitwise_count(
                left_words[:, batch, None] ^ right_words[:, None]
            ).sum(axis=0, dtype=np.uint32)
            distance = np.maximum(
                distance, np.abs(left_sizes[batch, None] - right_sizes)
            )
            scaled_limit = (left_sizes[batch, None] + right_sizes) * (
                denominator - numerator
            )
            is_candidate[left_idx[batch, None], right_idx] = (
                distance * (denominator + numerator) <= scaled_limit
            )
    return is_candidate


def _assign_bundles(pairs: DataFrame, fill_ratios: DataFrame) -> DataFrame:
    """Assign each ``block`` to a ``bundle``, sized by ``fill``. Only blocks connected by ``pairs`` share a bundle."""
    components = connected_components(
        pairs.selectExpr("left AS a", "right AS b")
    ).withColumnRenamed("node", "block")
    blocks = (
        pairs.selectExpr("explode(array(left, right)) AS block")
        .distinct()
        .join(components, "block", "left")
    )
    blocks = materialize(
        blocks.join(fill_ratios, "block").withColumn(
            "component", coalesce("component", "block")
        )
    )
    total_fill = F.sum(greatest("fill", lit(_MIN_FILL)))
    counts = blocks.groupBy("component").agg(
        ceil(total_fill / BLOCKS_PER_BUNDLE).alias("n_bundles")
    )
    bundle = xxhash64("component", pmod("block", "n_bundles")).alias("bundle")
    return materialize(
        join_lookup(blocks, counts, "component", spread_by="block").select(
            "block", bundle
        )
    )


def _screen_block_pairs(
    pairs: np.ndarray, members: pa.StructArray, threshold: Fraction
) -> pa.RecordBatch:
    """Filter each block against all its paired blocks in one batch, since most blocks have only one or two nodes."""
    members, assignments = members.sort(by="block"), []
    block_ids, nodes, components = (
        members.field(name).to_numpy() for name in ("block", "node", "component")
    )
    blocks, starts, counts = np.unique(block_ids, return_index=True, return_counts=True)
    left_blocks, right_blocks = np.searchsorted(blocks, pairs).T
    for left in np.unique(left_blocks):
        neighbours = right_blocks[left_blocks == left]
        parent_idx, position = explode_indices(counts[neighbours])
        left_idx = starts[left] + np.arange(counts[left])
        right_idx = starts[neighbours][parent_idx] + position
        is_candidate = may_be_similar(
            members.take(left_idx), members.take(right_idx), threshold
        )
        is_candidate &= components[left_idx, None] != components[right_idx]
        rows, neighbour_idx = np.nonzero(
            np.logical_or.reduceat(
                is_candidate, sizes_to_offsets(counts[neighbours])[:-1], axis=1
            )
        )
        columns = np.flatnonzero(
            is_candidate.any(axis=0) & (neighbours[parent_idx] != left)
        )
        selected = np.append(left_idx[rows], right_idx[columns])
        right = neighbours[np.append(neighbour_idx, parent_idx[columns])]
        pair = np.full(len(selected), blocks[left]), blocks[right]
        assignments.append(
            [*pair, block_ids[selected], nodes[selected], components[selected]]
        )
    return pa.record_batch(list(np.hstack(assignments)), _ASSIGNMENT_COLUMNS)


def _group_by_width(
    sets: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the set indices, set sizes and bitmap words (one row per set) for each bitmap width."""
    sizes = sets.field("size").to_numpy().astype(np.int64)
    lengths = pc.binary_length(sets.field("bitmap")).to_numpy()
    for length in np.unique(lengths).tolist():
        idx = np.flatnonzero(lengths == length)
        data = sets.field("bitmap").take(idx).cast(pa.binary(length)).buffers()[1]
        yield idx, sizes[idx], np.frombuffer(
            data, np.uint64, len(idx) * length // 8
        ).reshape(len(idx), -1)


def _fold_bitmaps(words: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold each row of ``words`` to ``width`` words and transpose the result to one column per bitmap."""
    return np.ascontiguousarray(
        np.bitwise_xor.reduce(words.reshape(len(words), -1, width), axis=1).T
    )
