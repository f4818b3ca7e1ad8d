"""Cluster near-duplicate documents using an exact self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one *node*. Nodes are partitioned into packs of a few megabytes.
2. Shingle counts are aggregated across packs, giving each node the global frequency of each of its shingles.
3. Prefix signatures are computed for each node (``shingles.PrefixFilterScheme``). Most nodes share none and are pruned.
4. Nodes that share signatures are grouped into blocks of bounded size, and blocks are verified pairwise. Each block is
   first compared only with itself and its most typical node (the ``lead``), which connects a cluster of near-duplicates
   in linear time. Every block pair that still shares a signature across components is then verified, so no link is
   missed. When blocks appear in many pairs, ``bitmap_screen`` first filters out nodes that need no verification.

Document pairs exist only as a matrix inside the task that verifies two blocks; they are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wardlens.llm.arrays import unpack
from wardlens.llm.bitmap_screen import screened_seats
from wardlens.llm.components import connected_components
from wardlens.llm.joins import (
    enrich_documents,
    broadcast_if_small,
    document_key,
    join_lookup,
    temp_column_name,
)
from wardlens.llm.shingle_counts import build_signature_nodes
from wardlens.llm.shingles import (
    PrefixFilterScheme,
    compute_similarity_mask,
    label_connected_components,
)
from wardlens.operators.lookups import SkewSafeLookup
from wardlens.staging import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Fixed cost added to each node's text or shingle size, so that packs and blocks of tiny texts are also bounded.
_NODE_OVERHEAD = 256

# Below this average number of pairs per block, screening costs more than it saves. It never changes the result.
PAIRS_WORTH_SCREENING = 3

# Many small clusters can mask a large one in that average, so also screen if any block is in more pairs than this.
MIN_PARTNERS_TO_SCREEN = 16

# Blocks that share a signature are all paired with each other, so salt the join into buckets of about this many blocks.
HOLDERS_PER_SALT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle produces a single
    shingle of all its words. Null texts and texts without words never match, not even each other. Texts are never
    truncated, and shingles are compared by a 64-bit hash. The threshold is inclusive.

    Each row is a separate document, even if its id is null or duplicated, so duplicate rows link like any other exact
    duplicates. Empty input gives an empty result. ``class_limits`` (see ``PrefixFilterScheme``), ``pack_bytes`` (text
    per pack) and ``block_shingles`` (shingles per block) control how work is partitioned and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (16, 512)
    pack_bytes: int = 8 << 20
    block_shingles: int = 1 << 18
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    def components(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for each row.

        ``component_id`` is null only if every id in the component is null. Other columns are ignored. ``count_links``
        adds ``n_links``, the number of rows that each row links to. This requires verifying every candidate pair, which
        is quadratic within a cluster of near-duplicates.
        """

        def compute() -> DataFrame:
            members = self._members(documents, count_links)
            output_cols = [
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
            ]
            return members.select(
                "doc_id", *output_cols, *(["n_links"] if count_links else [])
            )

        return materialize_with_cleanup(compute)

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id (nulls last) in each component, preserving all its columns."""

        def find_canonical_keys() -> DataFrame:
            members = self._members(documents, count_links=False)
            grouped = members.filter(col("first") == _canonical_sort_key()).groupBy(
                "doc_id", "text_hash"
            )
            return grouped.agg((count_if(col("size") > 0) > 1).alias("repeated"))

        def deduplicate_matches(rows: DataFrame, match: Column) -> DataFrame:
            key = temp_column_name()
            return (
                rows.filter(match.isNotNull())
                .withColumn(key, match)
                .dropDuplicates([key])
                .drop(key)
            )

        canonical_keys = materialize_with_cleanup(find_canonical_keys)
        unique_keys = canonical_keys.filter("not repeated")
        duplicate_keys = canonical_keys.filter("repeated")
        columns = (self.id_col, self.text_col)
        unique_rows = enrich_documents(
            documents,
            unique_keys,
            lambda rows, match: rows.filter(match.isNotNull()),
            *columns,
        )
        return (
            unique_rows
            if duplicate_keys.isEmpty()
            else unique_rows.union(
                enrich_documents(
                    documents, duplicate_keys, deduplicate_matches, *columns
                )
            )
        )

    @property
    def _scheme(self) -> PrefixFilterScheme:
        return PrefixFilterScheme(
            Fraction(self.threshold).limit_denominator(1_000_000), self.class_limits
        )

    def _members(self, documents: DataFrame, count_links: bool) -> DataFrame:
        """Return each row's key, shingle set ``size`` and its component's minimum ``_canonical_sort_key`` (``first``)."""
        text = coalesce(col(self.text_col).cast("string"), lit("")).cast("binary")
        digest = unhex(substring(sha2(text, 256), 1, 32)).alias("digest")
        length = F.length(text).alias("length")
        row_id = monotonically_increasing_id().alias("serial")
        rows = materialize(
            documents.select(
                *document_key(self.id_col, self.text_col), digest, length, row_id
            )
        )
        texts = materialize(
            rows.groupBy("digest", "length").agg(
                count("*").alias("copies"), F.min(_canonical_sort_key()).alias("first")
            )
        )
        total_bytes = texts.agg(F.sum(col("length") + _NODE_OVERHEAD)).first()[0] or 0
        n_packs = max(
            ceil(total_bytes / self.pack_bytes),
            4 * documents.sparkSession.sparkContext.defaultParallelism,
        )
        contents = documents.select(digest, length, text.alias("text"))
        nodes = materialize(
            build_signature_nodes(contents, self.shingle_words, self._scheme, n_packs)
        )
        texts = texts.join(nodes.select("digest", "node", "size"), "digest")

        if count_links:
            labels = self._label_and_count(nodes, texts.select("node", "copies"))
        else:
            labels = self._label(nodes.withColumn("copies", lit(1))).withColumn(
                "n_links", lit(0)
            )
        texts = materialize(_with_component(texts, labels))
        canonical_keys = texts.groupBy("component").agg(F.min("first").alias("first"))
        texts = join_lookup(
            texts.drop("first"), canonical_keys, "component", spread_by="node"
        )
        n_links = when(
            col("size") > 0, coalesce("n_links", lit(0)) + col("copies") - 1
        ).otherwise(0)
        members = join_lookup(
            rows,
            texts.select("digest", "size", "first", n_links.alias("n_links")),
            "digest",
            "serial",
        )
        return members.withColumn(
            "first",
            when(col("size") > 0, col("first")).otherwise(_canonical_sort_key()),
        )

    def _label(self, nodes: DataFrame) -> DataFrame:
        """Return the ``component`` of every ``node`` that has at least one link."""
        postings = _postings(nodes)
        blocks = self._blocks(
            _cross_component_postings(postings.withColumn("component", col("node")))
        )
        labels = connected_components(
            self._verify(_self_join_assignments(blocks), nodes)
        )

        unresolved = materialize(
            _cross_component_postings(
                _with_component(postings, broadcast_if_small(labels))
            )
        )
        if unresolved.isEmpty():
            return labels
        new_edges = self._verify(self._seats(unresolved, nodes), nodes)
        return connected_components(new_edges.select("a", "b").union(labels))

    def _label_and_count(
        self, nodes: DataFrame, duplicate_counts: DataFrame
    ) -> DataFrame:
        """Like ``_label``, but also return ``n_links``, the number of linked rows with a different text."""
        postings = materialize(
            _cross_component_postings(
                _postings(nodes).withColumn("component", col("node"))
            )
        )
        links = materialize(
            self._verify(
                self._seats(postings, nodes), nodes.join(duplicate_counts, "node")
            )
        )
        link_counts = links.groupBy(col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        return connected_components(links).join(link_counts, "node")

    def _blocks(self, postings: DataFrame) -> DataFrame:
        """Assign each node to a ``block``, grouping nodes by the ``lead`` of their most frequent signature."""
        node_groups = materialize(
            postings.groupBy("node", "component", "size")
            .agg(F.max(struct("holders", "lead"))["lead"].alias("lead"))
            .withColumn(
                "home",
                xxhash64(
                    "lead", (col("component") == col("lead")) & expr("node != lead")
                ),
            )
        )
        weight = (col("size") + _NODE_OVERHEAD).alias("weight")
        n_blocks = F.ceil(F.sum(weight) / self.block_shingles).alias("n_blocks")
        with_block_counts = join_lookup(
            node_groups,
            node_groups.groupBy("home").agg(n_blocks),
            "home",
            spread_by="node",
        )
        block = xxhash64("home", pmod(xxhash64("node"), "n_blocks")).alias("block")
        return with_block_counts.select("node", "component", "lead", block, weight)

    def _seats(self, postings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Assign nodes to the candidate block pairs in which they must be verified."""
        blocks = self._blocks(postings).drop("lead")
        blocks, block_metrics = materialize_with_metrics(
            blocks, n=approx_count_distinct("block")
        )
        pairs, pair_metrics = materialize_with_metrics(
            _candidate_pairs(postings, blocks), n=count("*")
        )
        pairs_by_block = pairs.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        hot_blocks = (
            pairs_by_block.groupBy("block")
            .count()
            .filter(col("count") > MIN_PARTNERS_TO_SCREEN)
        )
        if (
            pair_metrics["n"] > PAIRS_WORTH_SCREENING * block_metrics["n"]
            or not hot_blocks.isEmpty()
        ):
            return screened_seats(
                pairs, blocks, nodes, self._scheme.threshold, self.block_shingles
            )
        return pairs_by_block.join(blocks, "block")

    def _verify(self, assignments: DataFrame, nodes: DataFrame) -> DataFrame:
        """Verify each block pair. For each linked node, emit an edge from its component ``a`` to ``b`` with ``n_links``."""
        threshold = self._scheme.threshold

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                links = np.hstack(
                    [
                        _find_component_links(group.values, threshold)
                        for group in batch["seated"]
                    ]
                )
                yield pa.record_batch(list(links), ["a", "b", "n_links"])

        shingle_sets = nodes.filter(isnotnull("shingles")).select(
            "node", "copies", "shingles"
        )
        side_flags = [
            (col("block") == col(side)).alias(f"in_{side}")
            for side in ("left", "right")
        ]
        pair_nodes = collect_list(
            struct("component", "copies", "shingles", *side_flags)
        ).alias("seated")
        block_pairs = (
            assignments.join(shingle_sets, "node")
            .groupBy("left", "right")
            .agg(pair_nodes)
        )
        return block_pairs.select("seated").mapInArrow(
            verify_batches, "a long, b long, n_links long"
        )


def _canonical_sort_key() -> Column:
    """Return a sort key that orders rows by id (nulls last), then by text hash."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")


def _postings(nodes: DataFrame) -> DataFrame:
    signatures = posexplode(concat("indexed", "probing")).alias("place", "signature")
    exploded = nodes.select(
        "node", "size", "typicality", size("indexed").alias("n_indexed"), signatures
    )
    return exploded.select(
        "node",
        "size",
        "typicality",
        "signature",
        expr("place < n_indexed").alias("indexed"),
    )


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of indexed signatures that span components, adding the most typical node's component as ``lead``."""
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("holders"),
        F.max(struct("typicality", "component"))["component"].alias("lead"),
        (bool_or("indexed") & (F.min("component") < F.max("component"))).alias(
            "contested"
        ),
    )
    shared_signatures = signature_stats.filter("contested").drop("contested")
    return join_lookup(
        postings, shared_signatures, "signature", spread_by="node"
    ).filter(isnotnull("lead"))


def _self_join_assignments(blocks: DataFrame) -> DataFrame:
    """Return assignments that pair each block with itself, with its lead node added to the block."""
    members = blocks.select(
        "block", explode(array("node", "lead")).alias("node")
    ).distinct()
    return members.withColumns(
        {"component": col("node"), "left": col("block"), "right": col("block")}
    )


def _candidate_pairs(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return block pairs that share a signature, unless both blocks contain it only within its lead component."""
    block_signatures = materialize(
        postings.join(broadcast_if_small(blocks).select("node", "block"), "node")
        .groupBy("signature", "block")
        .agg(
            bool_or("indexed").alias("indexed"),
            bool_or(expr("component != lead")).alias("outside"),
        )
    )
    non_lead_blocks = block_signatures.filter("outside").selectExpr(
        "signature", "block AS other", "indexed AS other_indexed"
    )
    return (
        SkewSafeLookup.salted(
            non_lead_blocks, "signature", block_signatures, HOLDERS_PER_SALT
        )
        .attach_to(block_signatures, "block")
        .filter("other IS NOT NULL AND (indexed OR other_indexed)")
        .select(
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
        )
        .distinct()
    )


def _find_component_links(
    pair_nodes: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return a 3 x N array of each linked node's component, smallest reachable component and number of linked rows."""
    component_ids, duplicate_counts, in_left, in_right = (
        pair_nodes.field(name).to_numpy(zero_copy_only=False)
        for name in ("component", "copies", "in_left", "in_right")
    )
    shingles, offsets = unpack(pair_nodes.field("shingles"), np.uint64)
    adjacency = compute_similarity_mask(
        shingles, offsets, np.flatnonzero(in_left), np.flatnonzero(in_right), threshold
    )
    n_links = adjacency @ duplicate_counts.astype(np.int64)
    return np.vstack(
        [component_ids, label_connected_components(adjacency, component_ids), n_links]
    )[:, n_links > 0]
