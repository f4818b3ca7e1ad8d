"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from wardlens.llm.positions import PositionAutomaton

MOST_STATES = 50_000

_LANE_BYTES = 256


class StateLimitError(ValueError):
    """Raised when the patterns exceed the DFA state limit."""


@dataclass(frozen=True)
class Automaton:
    """A DFA with transitions ``moves[state, classes[byte]]``. Bit ``i`` of ``accepts[state]`` accepts pattern ``i``."""

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int | None

    def run(self, data: bytes) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes for a vectorised scan, each speculatively from the start state. Each lane is then
        rescanned from the previous lane's final state until the two runs converge, which usually happens quickly.
        """
        symbols = (data + bytes(-len(data) % _LANE_BYTES)).translate(self.classes)
        symbols_by_step = (
            np.frombuffer(symbols, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        )
        flat_transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        states_by_step = np.empty(symbols_by_step.shape, np.int32)
        current = np.full(symbols_by_step.shape[1], self.start, np.int32)
        for step, step_symbols in enumerate(symbols_by_step):
            current = states_by_step[step] = flat_transitions.take(
                current * n_classes + step_symbols
            )

        states = states_by_step.T.flatten()
        states_view = memoryview(states)
        transitions = memoryview(self.moves)
        for lane_start in range(_LANE_BYTES, len(symbols), _LANE_BYTES):
            for offset in range(lane_start, lane_start + _LANE_BYTES):
                state = transitions[states_view[offset - 1], symbols[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int, stop: int, pattern: int) -> int:
        """Return the end offset of the longest match of ``pattern`` at ``start``, or ``start`` if there is none."""
        transitions = memoryview(self.moves)
        accepts = self.accepts
        state, end = self.start, start
        for offset in range(start, stop):
            state = transitions[state, self.classes[data[offset]]]
            if state == self.dead:
                break
            if accepts[state] >> pattern & 1:
                end = offset + 1
        return end


def compile_anchored_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts at the end of each match anchored at the first input byte."""
    return _compile(PositionAutomaton(patterns), restarting=False)


def compile_reverse_dfa(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans reversed text and accepts at every byte where a match starts.

    Tracking counted repetitions across many patterns would cause a state explosion, so long, non-leading repetitions
    are relaxed. Such patterns may produce false positives where only the repetition count is wrong.
    """
    return _compile(
        PositionAutomaton(patterns, backwards=True, relaxed=True), restarting=True
    )


def _compile(positions: PositionAutomaton, restarting: bool) -> Automaton:
    """Group bytes into equivalence classes, then determinise and minimise the automaton."""
    class_ids = {}
    classes = bytes(
        class_ids.setdefault(mask, len(class_ids))
        for mask in positions.reading_each_byte()
    )
    transitions, accepts = _subset_construction(positions, list(class_ids), restarting)
    groups = _equivalent_states(transitions, accepts)
    representatives = np.unique(groups, return_index=True)[1]
    transitions = groups[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (transitions == np.arange(len(transitions))[:, None]).all(axis=1)
        & (accepts == 0)
    )
    return Automaton(
        classes,
        transitions,
        accepts,
        int(groups[0]),
        int(dead_states[0]) if len(dead_states) else None,
    )


def _subset_construction(
    positions: PositionAutomaton, class_masks: list[int], restarting: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Build a DFA whose states are the position sets that matched the last byte, plus the start if a match may begin."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        candidates = positions.after(subset)
        targets = [candidates & mask | restarting for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MOST_STATES:
            raise StateLimitError(
                f"The patterns need over {MOST_STATES} states; use fewer counted repeats"
            )
    accepts = [
        sum(1 << i for i, ends in enumerate(positions.ends) if subset & ends)
        for subset in subsets
    ]
    return np.array(transitions), np.array(accepts, dtype=object)


def _equivalent_states(transitions: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Group equivalent states by Moore's algorithm: refine groups until their members transition to the same groups."""
    groups, n_groups = pd.factorize(accepts)[0], 0
    while n_groups <= groups.max():
        n_groups = groups.max() + 1
        for targets in transitions.T:
            groups = pd.factorize(groups * len(transitions) + groups[targets])[0]
    return groups
