"""Scan texts for credentials. All rules share one automaton, so adding a rule does not add a pass over the data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.llm.automaton import (
    Automaton,
    StateLimitError,
    compile_anchored_dfa,
    compile_reverse_dfa,
)
from wardlens.llm.texts import UTF8_START_BYTES, TextBlock, map_text_blocks

FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A rule matching the prefix ``lead`` followed by ``value``. The value starts after the longest ``lead`` match.

    Both are ASCII regular expressions over UTF-8 bytes, without anchors or backreferences. A match whose value is
    shorter than ``min_length`` bytes is dropped, but still suppresses overlapping matches of the same rule.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=32
    ),
    SecretRule(
        "bearer", lead=r"Bearer\x20+", value=r"[A-Za-z0-9+/_.=-]+", min_length=20
    ),
    SecretRule("url_login", lead=r"://", value=r"[^\s:/@]+:[^\s:/@]+@", min_length=6),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with each rule's non-overlapping leftmost-longest matches. No shuffle is needed.

    Each finding has the rule's ``kind`` and the match's ``start``, ``end`` (exclusive) and ``value_start`` as code point
    offsets. Findings are sorted by start, then by rule order. Findings from different rules may overlap.
    Any number of rules is supported: if they exceed the state limit, they are split recursively across automata.

    Every row, including duplicates, is scanned independently and in full. Null or empty texts have no findings. Other
    columns pass through unchanged, except that an existing ``secrets`` is replaced. Empty input gives empty output.
    """
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    start_automata = _build_start_automata(patterns)
    if any(dfa.accepts[dfa.start] for dfa in start_automata.values()):
        raise ValueError("A rule must not match the empty text")
    scanner = _SecretScanner(
        rules,
        start_automata,
        [
            compile_anchored_dfa([pattern, rule.lead])
            for pattern, rule in zip(patterns, rules)
        ],
    )
    return documents.withColumn(
        "secrets", map_text_blocks(scanner.scan, FINDINGS_TYPE, col(text_col))
    )


def _build_start_automata(
    patterns: Sequence[str], rule_offset: int = 0
) -> dict[int, Automaton]:
    """Compile reverse DFAs for consecutive groups of patterns, keyed by the index of each group's first pattern."""
    try:
        return {rule_offset: compile_reverse_dfa(patterns)}
    except StateLimitError:
        if not (middle := len(patterns) // 2):
            raise
        return _build_start_automata(
            patterns[:middle], rule_offset
        ) | _build_start_automata(patterns[middle:], rule_offset + middle)


@dataclass(frozen=True)
class _SecretScanner:
    """Finds candidate match starts in one reverse pass, then scans forward only from those offsets to find the ends."""

    rules: Sequence[SecretRule]
    starts: dict[int, Automaton]
    wholes: Sequence[Automaton]

    def scan(self, block: TextBlock) -> pa.Array:
        matches = np.array(sorted(self._matches(block.data)), dtype=np.int64).reshape(
            -1, 4
        )
        start, rule_indices, end, value_start = matches.T
        text_start = block.bounds[
            np.searchsorted(block.bounds, start, side="right") - 1
        ]
        continuation_offsets = np.flatnonzero(~block.mask(UTF8_START_BYTES))

        def to_code_point_offsets(offsets: np.ndarray) -> np.ndarray:
            return (
                offsets
                - text_start
                - (
                    np.searchsorted(continuation_offsets, offsets)
                    - np.searchsorted(continuation_offsets, text_start)
                )
            )

        kinds = pa.array(
            [self.rules[rule_idx].kind for rule_idx in rule_indices], pa.string()
        )
        findings = pa.StructArray.from_arrays(
            [kinds, *map(to_code_point_offsets, (start, end, value_start))],
            ["kind", "start", "end", "value_start"],
        )
        return pa.ListArray.from_arrays(np.searchsorted(start, block.bounds), findings)

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        for rule_idx, starts in self._possible_starts(data):
            rule = self.rules[rule_idx]
            anchored_dfa = self.wholes[rule_idx]
            cursor = 0
            while cursor < len(starts):
                start = int(starts[cursor])
                end = anchored_dfa.longest_match(data, start, len(data), pattern=0)
                value_start = (
                    anchored_dfa.longest_match(data, start, end, pattern=1)
                    if rule.lead
                    else start
                )
                if end > start and end - value_start >= rule.min_length:
                    yield start, rule_idx, end, value_start
                cursor = max(np.searchsorted(starts, end), cursor + 1)

    def _possible_starts(self, data: bytes) -> Iterator[tuple[int, np.ndarray]]:
        for rule_offset, dfa in self.starts.items():
            states = dfa.run(data[::-1])[::-1]
            positions = np.flatnonzero((dfa.accepts != 0)[states])
            accepting_states, inverse = np.unique(
                states[positions], return_inverse=True
            )
            rule_masks = dfa.accepts[accepting_states]
            for bit in range(max(rule_masks, default=0).bit_length()):
                yield rule_offset + bit, positions[
                    (rule_masks >> bit & 1).astype(bool)[inverse]
                ]
