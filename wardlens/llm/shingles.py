"""Task-level helpers for the Jaccard join: shingling, prefix signatures and candidate verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

from wardlens.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    explode_indices,
    mix64,
)
from wardlens.llm.texts import NON_SPACE, TextBlock

_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, and the count per text.

    A text with fewer than ``shingle_size`` words has one shingle of all its words. A text with no words has none.
    """
    words = block.lower().words(NON_SPACE)
    padded_bounds = sizes_to_offsets(words.counts + shingle_size)
    padded = np.zeros(padded_bounds[-1] + shingle_size, np.uint64)
    padded[np.arange(len(words.starts)) + shingle_size * words.owners] = words.hashes()
    rolling = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(shingle_size):
        rolling = rolling * GOLDEN_GAMMA + padded[offset : offset + len(rolling)]

    sizes = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    text_idx, shingle_idx = explode_indices(sizes)
    hashes = mix64(rolling[padded_bounds[text_idx] + shingle_idx])
    for text_hashes in np.split(hashes, np.cumsum(sizes)[:-1]):
        text_hashes.sort()
    is_distinct = changes(text_idx, hashes)
    return hashes[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(block))


@dataclass(frozen=True)
class PrefixFilterScheme:
    """Prefix filter guaranteeing that two sets with Jaccard similarity of at least ``threshold`` share a signature.

    Tokens are sorted by ascending frequency. Those in more than ``class_limits[k - 2]`` sets are only used in
    combinations of ``k``, formed within hash groups to keep the signature count linear in the set size (Wang et al.,
    "Local similarity search for unstructured text", 2016). A set that shares no such combination of a group's ``n``
    tokens is missing at least ``n - k + 1`` of them. The prefix is extended until the total exceeds the number of
    tokens a similar set can be missing.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def may_lack(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return a set's index signatures and its additional probe-only signatures.

        Two similar sets always share one of the smaller set's index signatures, because fewer of its tokens can be
        missing from a match of equal or greater size.
        """
        size = len(tokens)
        order = np.lexsort((tokens, frequencies))
        arities = np.where(
            frequencies > 1, np.searchsorted(self.class_limits, frequencies) + 1, 0
        )
        ranked_tokens = list(zip(tokens[order].tolist(), arities[order].tolist()))
        index_limit = size - ceil(2 * self.threshold / (1 + self.threshold) * size)
        index_sigs, probe_sigs = set(), set()
        # The group count depends on the size of the smaller set, bucketed into power-of-two bands.
        for band in range(
            (size - self.may_lack(size)).bit_length(), size.bit_length() + 1
        ):
            for n_missing, signature in self._prefix(
                ranked_tokens, self._groups(1 << band - 1)
            ):
                (
                    index_sigs
                    if band == size.bit_length() and n_missing <= index_limit
                    else probe_sigs
                ).add(signature)
        return sorted(index_sigs), sorted(probe_sigs - index_sigs)

    def _groups(self, min_size: int) -> int:
        """Return the hash group count per class, or 0 to use single tokens if the prefix could run out of tokens."""
        n_groups = max(self.may_lack(min_size) // 2, 1)
        overhead_tokens = n_groups * sum(range(len(self.class_limits) + 1))
        return n_groups if overhead_tokens < self.threshold * min_size else 0

    def _prefix(
        self, ranked_tokens: list[tuple[int, int]], n_groups: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each signature with the number of tokens a set must be missing to match no earlier signature."""
        tokens_by_group: dict[tuple[int, int], list[int]] = {}
        n_missing = 0
        max_missing = self.may_lack(len(ranked_tokens))
        for token, arity in ranked_tokens:
            if n_missing > max_missing:
                return
            if arity < 2 or not n_groups:
                # A token unique to this set (arity 0) counts towards the prefix but is not worth indexing.
                if arity:
                    yield n_missing, token >> 1
                n_missing += 1
                continue
            group_tokens = tokens_by_group.setdefault((arity, token % n_groups), [])
            for combination in combinations(group_tokens, arity - 1):
                yield n_missing, sum(combination, token) % (1 << 63)
            group_tokens.append(token)
            n_missing += len(group_tokens) >= arity


def compute_similarity_mask(
    tokens: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a symmetric mask of the pairs of ``left`` and ``right`` set indices that meet the Jaccard threshold."""
    sizes = np.diff(bounds)
    _, codes, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = frequencies[codes] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(frequencies > 1)[codes[is_shared]] - 1
    n_columns = int((frequencies > 1).sum())

    overlap = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)

    union = sizes[left, None] + sizes[right] - overlap
    is_similar = np.zeros((len(sizes), len(sizes)), dtype=bool)
    is_similar[np.ix_(left, right)] = (
        overlap * threshold.denominator >= union * threshold.numerator
    )
    np.fill_diagonal(is_similar, False)
    return is_similar | is_similar.T


def label_connected_components(
    adjacency: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node id in its connected component."""
    component_ids = node_ids.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(node_ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            component_ids[frontier] = node_ids[root]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids
