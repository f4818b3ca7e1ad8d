"""Executor-side code for the positional index: build a segment's posting lists and run phrase queries against them.

Word positions are numbered consecutively across all texts in a segment. One position before each text is reserved for
the empty term, so its posting list maps any position back to its text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    sizes_to_offsets,
    changes,
    explode_indices,
    pack,
    batch_slices,
    unpack,
)
from wardlens.llm.texts import ALPHANUMERIC, TextBlock, WordSpans

TEXT_START = b""

_CANDIDATES_PER_BATCH = 1 << 20
_SENTINEL_POSITION = 1 << 31


def tokenize_for_index(block: TextBlock) -> WordSpans:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return block.lower().words(ALPHANUMERIC)


def build_posting_lists(words: WordSpans) -> dict[str, pa.Array]:
    """Return each ``term`` in a segment with its ``frequency`` and its ``positions`` in ascending order."""
    encoded = words.spellings().dictionary_encode()
    terms = pa.concat_arrays([encoded.dictionary, pa.array([TEXT_START])])
    postings = np.insert(
        encoded.indices.to_numpy(), words.bounds[:-1], len(terms) - 1
    ).astype(np.int64)
    frequencies = np.bincount(postings, minlength=len(terms))
    postings <<= 32
    postings |= np.arange(len(postings), dtype=np.uint32)
    postings.sort()
    positions = postings.astype(np.uint32)
    return {
        "term": terms,
        "frequency": pa.array(frequencies),
        "positions": pack(positions, sizes_to_offsets(frequencies)),
    }


class Segment:
    """A subset of a segment's posting lists, which must include the list for ``TEXT_START``."""

    def __init__(self, posting_lists: pa.Table):
        self.terms = posting_lists["term"].combine_chunks()
        self.positions, self.bounds = unpack(posting_lists["positions"], np.uint32)
        self.frequencies = np.diff(self.bounds)
        term_ids = np.repeat(np.arange(len(self.terms)), self.frequencies)
        self.postings = np.append(
            term_ids << 32 | self.positions, np.iinfo(np.int64).max
        )
        marker_id = self.terms.index(TEXT_START).as_py()
        self.text_starts = (
            self.positions[self.bounds[marker_id] : self.bounds[marker_id + 1]].astype(
                np.int64
            )
            + 1
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, side="right") - 1

    def passages(
        self, phrases: pa.ListArray, item_ids: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return phrase matches as rows of item id, exact-match flag (0 or 1), start and end, merging overlapping spans.

        A phrase matches where its words appear in order within one text, with at most ``slop`` intervening words in total.
        """
        lengths = phrases.value_lengths().to_numpy()
        flat_term_ids = (
            pc.index_in(phrases.flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        phrase_offsets = sizes_to_offsets(lengths)
        matches = [np.empty((0, 4), np.int64)]
        for length in np.unique(lengths):
            phrase_ids = np.flatnonzero(lengths == length)
            term_ids = flat_term_ids[
                phrase_offsets[phrase_ids, None] + np.arange(length)
            ]
            has_all_terms = (term_ids >= 0).all(axis=1)
            phrase_ids = phrase_ids[has_all_terms]
            term_ids = term_ids[has_all_terms]
            for batch in batch_slices(
                self.frequencies[term_ids].min(axis=1) * (slop + 1),
                _CANDIDATES_PER_BATCH,
            ):
                phrase_idx, start, end = self._occurrences(term_ids[batch], slop)
                matched_item_ids = item_ids[phrase_ids[batch][phrase_idx]]
                matches.append(
                    _merge_spans(
                        np.column_stack(
                            [matched_item_ids, end - start == length, start, end]
                        )
                    )
                )
        return _merge_spans(np.vstack(matches))

    def _occurrences(
        self, term_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Derive candidate starts from the rarest term's postings, then intersect with the other lists, shortest first."""
        offsets = np.argsort(self.frequencies[term_ids], axis=1)
        rarest_terms = np.take_along_axis(term_ids, offsets[:, :1], axis=1).ravel()
        phrase_idx, candidate_idx = explode_indices(
            self.frequencies[rarest_terms] * (slop + 1)
        )
        posting_idx, shift = np.divmod(candidate_idx, slop + 1)
        start = (
            self.positions[self.bounds[rarest_terms[phrase_idx]] + posting_idx]
            - offsets[phrase_idx, 0]
            - shift
        )
        phrase_idx = phrase_idx[start > 0]
        start = start[start > 0]
        for rank in range(1, term_ids.shape[1]):
            offset = offsets[phrase_idx, rank]
            within_slop = (
                self._next(term_ids[phrase_idx, offset], start + offset)
                <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        first_term_matches = self._next(term_ids[phrase_idx, 0], start) == start
        end = start + 1
        for offset in range(1, term_ids.shape[1]):
            end = self._next(term_ids[phrase_idx, offset], end) + 1
        is_match = (
            first_term_matches
            & (end - start <= term_ids.shape[1] + slop)
            & (self.text_at(start) == self.text_at(end - 1))
        )
        return phrase_idx[is_match], start[is_match], end[is_match]

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        next_postings = self.postings[
            np.searchsorted(self.postings, term_ids << 32 | positions)
        ]
        return np.minimum(next_postings - (term_ids << 32), _SENTINEL_POSITION)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that share an item id and exact-match flag."""
    spans = spans[np.lexsort(spans.T[::-1])]
    group_offsets = np.cumsum(changes(spans[:, 0], spans[:, 1])) << 32
    running_max_end = np.maximum.accumulate(group_offsets + spans[:, 3])
    run_starts = np.flatnonzero(
        group_offsets + spans[:, 2] > np.append(-1, running_max_end)[:-1]
    )
    return np.column_stack(
        [spans[run_starts, :3], np.maximum.reduceat(spans[:, 3], run_starts)]
    )
