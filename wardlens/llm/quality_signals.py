"""Task-local computation of heuristic quality labeller votes and of hashed features for the scorer they train."""

import re

import numpy as np
import pandas as pd

from wardlens.llm.arrays import GOLDEN_GAMMA, mix64
from wardlens.llm.texts import (
    UPPERCASE,
    UTF8_START_BYTES,
    LETTERS,
    NON_SPACE,
    TextBlock,
    build_byte_mask,
    hash_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that for it was on as with be by are this at from have not
    der die und den von das zu mit sich des auf für ist nicht im dem ein eine
    de la le et les en un du une que pour est par dans qui pas sur au
    el y los del se las por su con no una para es al
"""

# A negative labeller votes BAD when its statistic is out of range. Otherwise it abstains, as one passed check is weak
# evidence. The checks overlap so that several detect each of menus, leftover markup, all-caps text and repetition.
NEGATIVE_LABELLERS = {
    "function_word_share": (0.06, 0.8),
    "letter_share": (0.82, 1.0),
    "symbol_share": (0.0, 0.05),
    "plain_word_share": (0.7, 1.0),
    "capital_share": (0.0, 0.4),
    "sentence_end_share": (0.005, 0.6),
    "mean_word_length": (2.0, 12.0),
    "variety": (0.7, 1.0),
    "stutter_share": (0.0, 0.2),
    "top_word_share": (0.0, 0.3),
    "repeated_pair_share": (0.0, 0.7),
}

# A positive labeller votes GOOD when all its statistics are in range, and abstains otherwise.
POSITIVE_LABELLERS = {
    "fluent": {"function_word_share": (0.12, 0.6), "stutter_share": (0.0, 0.05)},
    "in_sentences": {
        "sentence_end_share": (0.03, 0.4),
        "plain_word_share": (0.85, 1.0),
        "variety": (0.8, 1.0),
    },
    "tidy": {
        "letter_share": (0.9, 1.0),
        "capital_share": (0.0, 0.15),
        "repeated_pair_share": (0.0, 0.5),
    },
}

LABELLERS = (*NEGATIVE_LABELLERS, *POSITIVE_LABELLERS)

_SYMBOLS = build_byte_mask(rb"[!#$%&*+<=>@\\^_`{|}~]")
_FUNCTION_WORD_HASHES = hash_words(FUNCTION_WORDS)
_SHAPE_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.!?]",
    rb"""[,;:'"()-]""",
    rb"(?s).",
)
_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _OTHER = range(len(_SHAPE_CLASSES))
_SHAPES = bytes(
    next(
        shape
        for shape, pattern in enumerate(_SHAPE_CLASSES)
        if re.match(pattern, bytes([value]))
    )
    for value in range(256)
)


class TextSignals:
    """Quality signals from a block's whitespace-separated words and the shape classes of their first and last two bytes."""

    def __init__(self, block: TextBlock):
        self.block = block
        self.words = block.words(NON_SPACE)
        self.owners, self.hashes = self.words.owners, self.words.hashes()
        shapes = np.frombuffer(block.data.translate(_SHAPES), np.uint8)
        self.first, self.last = shapes[self.words.starts], shapes[self.words.ends - 1]
        self.last_but_one = shapes[np.maximum(self.words.ends - 2, self.words.starts)]

        self.within_text = mix64(
            self.hashes + self.owners.astype(np.uint64) * GOLDEN_GAMMA
        )
        previous = np.roll(self.within_text, 1)
        previous[self.words.bounds[:-1][self.words.counts > 0]] = 0
        self.stutters = self.within_text == previous
        self.repeated_pairs = (
            pd.Series(previous * GOLDEN_GAMMA + self.within_text)
            .duplicated()
            .to_numpy()
        )

    def statistics(self) -> dict[str, np.ndarray]:
        block, n_words = self.block, self.words.counts
        n_letters = block.count(block.mask(LETTERS))
        n_visible = np.maximum(
            block.count(block.mask(UTF8_START_BYTES) & block.mask(NON_SPACE)), 1
        )
        codes = pd.factorize(self.within_text)[0]
        term_counts = np.bincount(codes)
        text_idx_by_code = np.zeros(len(term_counts), np.int64)
        text_idx_by_code[codes] = self.owners
        max_repeats = np.zeros(len(block), np.int64)
        np.maximum.at(max_repeats, text_idx_by_code, term_counts - 1)
        n_distinct = np.bincount(text_idx_by_code, minlength=len(block))
        is_plain = (
            (self.first != _OTHER)
            & (self.last != _OTHER)
            & (self.last_but_one <= _DIGIT)
        )
        return {
            "function_word_share": self._share(
                pd.Series(self.hashes).isin(_FUNCTION_WORD_HASHES).to_numpy()
            ),
            "letter_share": n_letters / n_visible,
            "symbol_share": block.count(block.mask(_SYMBOLS)) / n_visible,
            "plain_word_share": self._share(is_plain),
            "capital_share": block.count(block.mask(UPPERCASE))
            / np.maximum(n_letters, 1),
            "sentence_end_share": self._share((self.last == _STOP) & is_plain),
            "mean_word_length": n_visible / np.maximum(n_words, 1),
            # Unlike the type-token ratio, this Heaps' law exponent stays nearly constant as a text grows.
            "variety": np.log(n_distinct + 1) / np.log(np.maximum(n_words, 1) + 1),
            "stutter_share": self._share(self.stutters),
            "top_word_share": max_repeats / np.maximum(n_words, 1),
            "repeated_pair_share": self._share(self.repeated_pairs),
            "n_words": n_words,
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per entry in ``LABELLERS``."""
        statistics = self.statistics()

        def in_range(name: str, limits: tuple[float, float]) -> np.ndarray:
            return (limits[0] <= statistics[name]) & (statistics[name] <= limits[1])

        negative_votes = [
            np.where(in_range(*labeller), ABSTAIN, BAD)
            for labeller in NEGATIVE_LABELLERS.items()
        ]
        positive_masks = (
            np.all([in_range(*check) for check in checks.items()], axis=0)
            for checks in POSITIVE_LABELLERS.values()
        )
        return np.column_stack(
            [
                *negative_votes,
                *(np.where(mask, GOOD, ABSTAIN) for mask in positive_masks),
            ]
        ).astype(np.int8)

    def hashed_features(
        self, n_features: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed features as COO arrays (text index, feature index, value). Duplicate entries must be summed.

        Each word adds ``1 / n_words`` to the features for its spelling, shape and repetition pattern. Each text has one
        extra feature for the order of magnitude of its length.
        """
        counts = self.words.counts
        shape = (self.first * len(_SHAPE_CLASSES) + self.last_but_one) * len(
            _SHAPE_CLASSES
        ) + self.last
        families = (
            self.hashes,
            shape,
            self.stutters + 2 * self.repeated_pairs,
            np.ceil(np.log2(counts + 1) / 4),
        )
        hashes = [
            mix64(values.astype(np.uint64) + np.uint64(family << 32))
            for family, values in enumerate(families)
        ]
        word_weights = 1 / counts[self.owners]
        return (
            np.concatenate([np.tile(self.owners, 3), np.arange(len(counts))]),
            (np.concatenate(hashes) % np.uint64(n_features)).astype(np.int64),
            np.concatenate([np.tile(word_weights, 3), np.full(len(counts), 0.1)]),
        )

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners[word_mask], minlength=len(self.block)
        ) / np.maximum(self.words.counts, 1)
