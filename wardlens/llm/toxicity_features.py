"""Task-level extraction of dense features for the toxicity classifier."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from wardlens.llm.arrays import sizes_to_offsets, changes
from wardlens.llm.texts import (
    ALPHANUMERIC,
    UPPERCASE,
    UTF8_START_BYTES,
    LETTERS,
    TextBlock,
    WordSpans,
    build_byte_mask,
    hash_spans,
    hash_words,
)

# Common English insults and profanities, counted even if they are absent from the training data.
INSULTS = """
    asshole bastard bitch cretin crap dickhead disgusting dumb dumbass fuck fucking idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag shit slut stupid whore worthless
"""

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
"""

# Byte lengths of the word prefixes used as stems, so that the lexicon covers unseen inflections and compounds.
STEM_BYTES = (4, 5, 6, 7, 8)

# Maximum distance in words from a second-person pronoun for an offensive word to count as targeting the reader.
CONTEXT_WINDOW_WORDS = 4

# Minimum weights (toxic rate of texts containing the term) for the strong, likely and weak tiers of learned terms.
LEXICON_TIERS = (0.8, 0.5, 0.01)

# Each density also has a smoothed variant with this many words added to the denominator, so that one match in a very
# short text weighs less. Raw counts would do that too, but would penalize long texts for chance matches.
PADDING_WORDS = 100

# Densities are computed over the most offensive window of this many words, anywhere in the text. Averaging over a
# whole long text would let clean words dilute the signal.
PASSAGE_WORDS = 100

_LEETSPEAK_TRANSLATION = bytes.maketrans(b"013457@$!", b"oieastasi")
_OBFUSCATION_CHARS = build_byte_mask(rb"[013457@$!*]")
_PUNCTUATION = build_byte_mask(rb"[!-/:-@\[-`{-~]")
_EMPHASIS = build_byte_mask(rb"[!?]")
_INSULTS = hash_words(INSULTS)
_SECOND_PERSON = hash_words(SECOND_PERSON)


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes, each weighted by the smoothed toxic rate of the texts containing it."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up each term's weight, returning 0 for terms not in the lexicon."""
        indices = pd.Index(self.terms).get_indexer(terms.ravel())
        return np.append(self.weights, 0)[indices].reshape(terms.shape)


class NormalizedWords:
    """The words of a block, lowercased and with leetspeak digits and symbols (``1d10t``) mapped to letters."""

    def __init__(self, block: TextBlock):
        self.block = block
        letters = block.mask(LETTERS)
        symbols = block.mask(_OBFUSCATION_CHARS)
        after_letter, before_letter = (
            np.roll(letters | symbols & np.roll(letters, shift), shift)
            for shift in (1, -1)
        )
        self.disguised = symbols & after_letter & before_letter
        spans = block.runs(block.mask(ALPHANUMERIC) | self.disguised)
        self.words = WordSpans(
            block.data.lower().translate(_LEETSPEAK_TRANSLATION),
            spans.starts,
            spans.ends,
            spans.bounds,
        )
        self.owners = self.words.owners
        self.codes, unique_hashes = pd.factorize(self.words.hashes())

        occurrence_idx = np.empty(len(unique_hashes), np.int64)
        occurrence_idx[self.codes] = np.arange(len(self.codes))
        starts = self.words.starts[occurrence_idx]
        ends = self.words.ends[occurrence_idx]
        stems = [
            hash_spans(self.words.data, starts, np.minimum(starts + size, ends))
            for size in STEM_BYTES
        ]
        # One row per distinct word: its hash, then its stem hashes, bit-inverted to distinguish stems from whole words.
        self.terms = np.column_stack([unique_hashes, *(~stem for stem in stems)])

    def texts_per_term(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word and stem hashes and their document frequencies within the block."""
        term_codes, terms = pd.factorize(self.terms.ravel())
        text_idx, word_codes = np.divmod(
            pd.unique(self.owners << 32 | self.codes), 1 << 32
        )
        pairs = pd.unique(
            (
                text_idx[:, None] << 32
                | term_codes.reshape(self.terms.shape)[word_codes]
            ).ravel()
        )
        return terms, np.bincount(pairs & 0xFFFFFFFF, minlength=len(terms))

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Build a feature matrix with one row per text.

        Features cover lexicon densities, second-person proximity, capitalization, punctuation, obfuscation and length.
        """
        n_words = np.maximum(self.words.counts, 1)
        weights = lexicon.weigh(self.terms).max(axis=1)[self.codes]
        is_insult = np.isin(self.terms[:, 0], _INSULTS)[self.codes]
        is_second_person = np.isin(self.terms[:, 0], _SECOND_PERSON)[self.codes]
        weights[is_insult] = 1

        offensive_idx = np.flatnonzero(weights)
        pronoun_idx, weights = np.flatnonzero(is_second_person), weights[offensive_idx]
        word_features = [
            is_insult[offensive_idx],
            *(weights >= tier for tier in LEXICON_TIERS),
            weights**2,
            weights * self._near(offensive_idx, pronoun_idx),
        ]
        starts, ends = self._worst_passages(offensive_idx, weights**2)
        totals = [
            _sum_over_ranges(offensive_idx, values, starts, ends)
            for values in word_features
        ]
        totals.append(
            np.searchsorted(pronoun_idx, ends) - np.searchsorted(pronoun_idx, starts)
        )
        lengths = np.minimum(n_words, PASSAGE_WORDS)
        densities = (
            total / (lengths + padding)
            for padding in (0, PADDING_WORDS)
            for total in totals
        )
        return np.column_stack([*densities, *self._styles(n_words), n_words])

    def _worst_passages(
        self, word_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each text's highest-scoring passage, taking the first candidate on ties."""
        text_idx = self.owners[word_idx]
        starts = self.words.bounds[:-1].copy()
        ends = self.words.bounds[1:]
        candidates = np.maximum(
            np.minimum(word_idx, ends[text_idx] - PASSAGE_WORDS), starts[text_idx]
        )
        totals = _sum_over_ranges(
            word_idx,
            scores,
            candidates,
            np.minimum(candidates + PASSAGE_WORDS, ends[text_idx]),
        )
        order = np.lexsort((-totals, text_idx))
        top_idx = order[changes(text_idx[order])]
        starts[text_idx[top_idx]] = candidates[top_idx]
        return starts, np.minimum(starts + PASSAGE_WORDS, ends)

    def _styles(self, n_words: np.ndarray) -> list[np.ndarray]:
        block = self.block
        letters = block.mask(LETTERS)
        uppercase = block.mask(UPPERCASE)
        emphasis = block.mask(_EMPHASIS)
        n_characters = np.maximum(block.count(block.mask(UTF8_START_BYTES)), 1)
        values = np.frombuffer(block.data, np.uint8)
        uppercase_runs = (
            uppercase
            & np.roll(uppercase, 1)
            & np.roll(uppercase, 2)
            & ~np.roll(uppercase, 3)
        )
        repeated_letters = (
            letters & (values == np.roll(values, 1)) & (values == np.roll(values, 2))
        )
        return [
            block.count(uppercase) / np.maximum(block.count(letters), 1),
            block.count(block.mask(_PUNCTUATION)) / n_characters,
            *(
                block.count(mask) / n_words
                for mask in (uppercase_runs, emphasis, self.disguised, repeated_letters)
            ),
        ]

    def _near(self, word_idx: np.ndarray, target_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the words within ``CONTEXT_WINDOW_WORDS`` of a target word in the same text."""
        words, targets = (
            idx + CONTEXT_WINDOW_WORDS * self.owners[idx]
            for idx in (word_idx, target_idx)
        )
        return np.searchsorted(targets, words - CONTEXT_WINDOW_WORDS) < np.searchsorted(
            targets, words + CONTEXT_WINDOW_WORDS, side="right"
        )


def _sum_over_ranges(
    word_idx: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the per-word ``values`` in each range.

    Fixed-point arithmetic (millionths) keeps each sum independent of the preceding texts in the block.
    """
    prefix_sums = sizes_to_offsets(np.rint(values * 1e6).astype(np.int64))
    return (
        prefix_sums[np.searchsorted(word_idx, ends)]
        - prefix_sums[np.searchsorted(word_idx, starts)]
    ) / 1e6
