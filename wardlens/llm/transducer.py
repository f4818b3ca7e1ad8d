"""Byte-pair encoding (BPE) as a finite-state transducer, with streaming decoding back to text.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). The merges therefore define a non-deterministic transducer that hypothesizes
token boundaries, with a transition between two tokens only if no merge would cross their boundary. The determinized
transducer is far too large to build in full, but real text reaches few of its states, so it is built lazily.
"""

import marshal
from collections.abc import Iterable, Iterator, Mapping
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import sizes_to_offsets

# The transition cache is reset once it reaches this size, which bounds memory use for any input.
MAX_TRANSITIONS = 300_000

# With fewer active pieces than this, encoding switches from vectorized to sequential processing.
_MIN_VECTORIZED_BATCH = 32

# A candidate tokenization: the pending tokens (read but not yet emitted) and the prefix read of the next token.
_Hypothesis = tuple[tuple[int, ...], bytes]


class Transducer:
    """BPE encoder over a ``ranks`` vocabulary, which must have a token for every byte. A token's rank is its id.

    Each state is the set of hypotheses that are still viable. Tokens are emitted once all hypotheses agree on them. A
    hypothesis is resolved within the length of the longest token, so lookahead does not grow with the input.
    """

    def __init__(self, ranks: Mapping[bytes, int], most_arcs: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(list(ranks), pa.binary())
        self._ids = list(ranks.values())
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._most_arcs = most_arcs
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self._forget()

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-tokenized piece as token ids. As in tiktoken, a piece in the vocabulary is not split."""
        vocab_idx = pc.index_in(pieces, self._tokens)
        lengths = np.where(vocab_idx.is_valid(), 0, pc.binary_length(pieces))
        starts = np.frombuffer(
            pieces.buffers()[1], np.int32, len(pieces), 4 * pieces.offset
        )
        data = np.frombuffer(pieces.buffers()[2], np.uint8)

        # Each piece gets one output slot per byte, plus one for the tokens flushed at its end.
        slot_offsets = sizes_to_offsets(lengths + 1)
        outputs = []
        output_idx = np.empty(slot_offsets[-1], np.int64)
        states, active = np.zeros(len(pieces), np.int64), np.arange(len(pieces))
        for step in range(lengths.max(initial=0) + 1):
            finished, active = (
                active[lengths[active] == step],
                active[lengths[active] > step],
            )
            codes, final_states = pd.factorize(states[finished])
            output_idx[slot_offsets[finished] + step] = len(outputs) + codes
            outputs += map(self._left_over, final_states.tolist())
            if len(active) < _MIN_VECTORIZED_BATCH:
                break
            if len(self._arcs) >= self._most_arcs:
                states[active] = self._forget(states[active].tolist())
            codes, keys = pd.factorize(states[active] | data[starts[active] + step])
            next_states, emitted = zip(
                *(self._arcs.get(key) or self._add_arc(key) for key in keys.tolist())
            )
            states[active], output_idx[slot_offsets[active] + step] = (
                np.array(next_states)[codes],
                len(outputs) + codes,
            )
            outputs += emitted

        remaining_states = [self._states[state >> 8] for state in states[active]]
        for piece_idx, serialized_state in zip(active, remaining_states):
            remaining_bytes = data[
                starts[piece_idx] + step : starts[piece_idx] + lengths[piece_idx]
            ].tobytes()
            output_idx[slot_offsets[piece_idx] + step : slot_offsets[piece_idx + 1]] = (
                len(outputs)
            )
            output_idx[slot_offsets[piece_idx] + step] += 1
            outputs += [(), self._run(self._number(serialized_state), remaining_bytes)]

        in_vocab = np.flatnonzero(vocab_idx.is_valid())
        output_idx[slot_offsets[in_vocab]] = len(outputs) + np.arange(len(in_vocab))
        outputs += ([self._ids[idx]] for idx in vocab_idx.drop_null().to_pylist())
        emissions = pa.array(outputs, pa.list_(pa.int32())).take(output_idx)
        return pa.ListArray.from_arrays(
            emissions.offsets.take(slot_offsets), emissions.values
        )

    def _run(self, state: int, data: bytes) -> list[int]:
        ids = []
        for byte in data:
            if len(self._arcs) >= self._most_arcs:
                (state,) = self._forget([state])
            state, emitted = self._arcs.get(state | byte) or self._add_arc(state | byte)
            ids += emitted
        return [*ids, *self._left_over(state)]

    def _left_over(self, state: int) -> tuple[int, ...]:
        """Return the tokens to flush at the end of a piece. The last hypothesis always ends on a token boundary."""
        return marshal.loads(self._states[state >> 8])[-1][0]

    def _add_arc(self, key: int) -> tuple[int, tuple[int, ...]]:
        """Compute and cache the next state and emitted tokens for a (state, byte) key by subset construction."""
        hypotheses, completed, next_byte = [], None, bytes([key & 0xFF])
        for pending, prefix in marshal.loads(self._states[key >> 8]):
            prefix += next_byte
            if prefix in self._unfinished:
                hypotheses.append((pending, prefix))
            if (
                completed is None
                and prefix in self._ranks
                and self._may_follow(pending, self._ranks[prefix])
            ):
                completed = (*pending, self._ranks[prefix])

        n_common = len(completed)
        for pending, _ in hypotheses:
            while pending[:n_common] != completed[:n_common]:
                n_common -= 1
        hypotheses.append((completed, b""))
        if n_common:
            hypotheses = [
                (pending[n_common:], prefix) for pending, prefix in hypotheses
            ]
        transition = self._arcs[key] = (
            self._number(_serialize_state(hypotheses)),
            completed[:n_common],
        )
        return transition

    def _may_follow(self, pending: tuple[int, ...], token: int) -> bool:
        """Check that merges produce ``token`` before any merge crosses its boundary with the last ``pending`` token."""
        right = self._history(token)
        if not right or not pending:
            return bool(right)
        left = self._history(pending[-1])
        left_idx = 0
        right_idx = 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                right_idx += 1
            elif left_rank < inf:
                left_idx += 1
            else:
                return True

    def _history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return a token's merge history: the rank of each merge, and the first and last parts before it is applied.

        The history is empty if the merges do not produce the token.
        """
        if token not in self._histories:
            parts = [bytes([byte]) for byte in self._spellings[token]]
            history = []
            while not history or history[-1][0] < inf:
                pair_ranks = [
                    self._ranks.get(first + second, inf)
                    for first, second in zip(parts, parts[1:])
                ]
                history.append(
                    (min_rank := min(pair_ranks, default=inf), parts[0], parts[-1])
                )
                if min_rank < inf:
                    parts[
                        pair_ranks.index(min_rank) : pair_ranks.index(min_rank) + 2
                    ] = [self._spellings[min_rank]]
            self._histories[token] = history if len(parts) == 1 else []
        return self._histories[token]

    def _number(self, serialized_state: bytes) -> int:
        """Get or assign a state's id. The low eight bits are zero so that ``state | byte`` forms a transition key."""
        if serialized_state not in self._numbers:
            self._numbers[serialized_state] = len(self._states) << 8
            self._states.append(serialized_state)
        return self._numbers[serialized_state]

    def _forget(self, active_states: Iterable[int] = ()) -> list[int]:
        """Reset the state and transition caches, and return the new ids of ``active_states``."""
        retained_states = [self._states[state >> 8] for state in active_states]
        for cache in (self._states, self._numbers, self._arcs):
            cache.clear()
        self._number(_serialize_state([((), b"")]))
        return [self._number(serialized_state) for serialized_state in retained_states]


def _serialize_state(hypotheses: list[_Hypothesis]) -> bytes:
    """Serialize a state compactly. Marshal version 2 is the last that writes equal values as identical bytes."""
    return marshal.dumps(hypotheses, 2)


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete trailing character between chunks.

    Invalid bytes are replaced with U+FFFD, regardless of chunk boundaries.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        char_start, n_missing = len(data), 0
        # UTF-8 is self-synchronizing, so only the last three bytes determine the next state.
        for idx in range(max(len(data) - 3, 0), len(data)):
            if 0x80 <= data[idx] <= 0xBF:
                n_missing = max(n_missing - 1, 0)
            else:
                char_start = idx
                n_missing = (
                    (data[idx] >= 0xC2) + (data[idx] >= 0xE0) + (data[idx] >= 0xF0)
                )
        split_idx = char_start if n_missing else len(data)
        self._held = data[split_idx:]
        return data[:split_idx].decode(errors="replace")

    def close(self) -> str:
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the decoded text for each chunk of token bytes, then flush any buffered bytes."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.close()
