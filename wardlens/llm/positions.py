"""Compile regular expressions to a Glushkov automaton, whose states are the pattern positions that consume a byte.

Position sets are stored as integer bitmasks, which keeps subset construction fast for hundreds of patterns.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from wardlens.llm.texts import build_byte_mask

# In relaxed mode, repetitions are counted up to this limit and are unbounded beyond it.
_RELAXED_COUNT = 3

_TOKEN = re.compile(r"""(?sx)
    (?P<open> \( (?: \?P<\w+> | \? (?P<flags>[is]*) : | (?!\?) ) )
    | (?P<close> \) ) | (?P<either> \| ) | \(\? (?P<switch>[is]+) \)
    | (?P<repeat> [*+?] | \{ (?: \d+ | \d*,\d* ) \} ) (?![?+])
    | (?P<byte>
        \[ \^? \]? (?: \\. | [^\]\\] )* \] | \\x[0-9a-fA-F]{2} | \\[dDsSwWafnrtv] | \\[^0-9A-Za-z]
        | (?! \{ [\d,]+ \} ) [^\\\[()^$*+?]
    )
    | (?P<other> . )
    """)
_SHORT_COUNTS = {"*": "0,", "+": "1,", "?": "0,1"}


class _Repeat(NamedTuple):
    """A single-byte expression or an alternation (a list of repeat sequences), repeated ``least`` to ``most`` times."""

    body: str | list
    least: int = 1
    most: int | None = 1


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class PositionAutomaton:
    """An NFA where position ``p`` consumes a byte matching ``reads[p]`` and has follow set ``follows[p]``; 0 is the start.

    ``ends[i]`` holds the accepting positions of pattern ``i``. If ``relaxed``, a long counted repetition that is not at
    the start of its pattern also accepts other counts, which can cause false positives but never false negatives.
    """

    def __init__(
        self, patterns: Sequence[str], backwards: bool = False, relaxed: bool = False
    ):
        self._backwards = backwards
        self._relaxed = relaxed
        self.reads, self.follows = ["(?!)"], [0]
        start = _Fragment(1, 1, False)
        self.ends = [
            self._then(start, self._once(_parse(pattern), leading=True)).last
            for pattern in patterns
        ]

    def reading_each_byte(self) -> list[int]:
        """Return the bitmask of matching positions for each of the 256 byte values."""
        positions_by_expr = dict.fromkeys(self.reads, 0)
        for position, expr in enumerate(self.reads):
            positions_by_expr[expr] |= 1 << position
        byte_classes = [
            (build_byte_mask(expr.encode("ascii")), positions)
            for expr, positions in positions_by_expr.items()
        ]
        return [
            sum(positions for byte_mask, positions in byte_classes if byte_mask[value])
            for value in range(256)
        ]

    def after(self, positions: int) -> int:
        """Return the union of the follow sets of ``positions``."""
        return reduce(
            int.__or__,
            (self.follows[position] for position in _iter_set_bits(positions)),
            0,
        )

    def _once(self, body: str | list, leading: bool) -> _Fragment:
        if isinstance(body, str):
            self.reads.append(body)
            self.follows.append(0)
            return _Fragment(1 << len(self.reads) - 1, 1 << len(self.reads) - 1, False)
        first_sets, last_sets, nullable = zip(
            *(self._sequence(repeats, leading) for repeats in body)
        )
        return _Fragment(sum(first_sets), sum(last_sets), any(nullable))

    def _sequence(self, repeats: Sequence[_Repeat], leading: bool) -> _Fragment:
        fragments = []
        for repeat in repeats:
            fragments.append(
                self._repeated(
                    *repeat,
                    leading and all(fragment.optional for fragment in fragments),
                )
            )
        return reduce(
            self._then,
            reversed(fragments) if self._backwards else fragments,
            _Fragment(),
        )

    def _repeated(
        self, body: str | list, min_count: int, max_count: int | None, leading: bool
    ) -> _Fragment:
        if self._relaxed and not leading and (max_count or min_count) > _RELAXED_COUNT:
            min_count, max_count = min(min_count, _RELAXED_COUNT), None
        copies = [
            self._once(body, leading)
            for _ in range(max(min_count, 1) if max_count is None else max_count)
        ]
        if max_count is None:
            self._then(copies[-1], copies[-1])
        suffix = _Fragment()
        for i in reversed(range(len(copies))):
            suffix = self._then(copies[i], suffix)
            suffix = suffix._replace(optional=suffix.optional or i >= min_count)
        return suffix

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follows[position] |= right.first
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Fragment(first, last, left.optional and right.optional)


def _parse(pattern: str) -> list[list[_Repeat]]:
    groups, flags = [[[]]], [""]
    for token in _TOKEN.finditer(pattern):
        kind, sequence = token.lastgroup, groups[-1][-1]
        if kind == "byte":
            sequence.append(_Repeat(f"(?-s:(?{flags[-1]}:{token[0]}))"))
        elif kind == "repeat" and sequence and sequence[-1][1:] == (1, 1):
            counts = _SHORT_COUNTS.get(token[0], token[0][1:-1]).split(",")
            sequence[-1] = _Repeat(
                sequence[-1].body,
                int(counts[0] or 0),
                int(counts[-1]) if counts[-1] else None,
            )
        elif kind == "either":
            groups[-1].append([])
        elif kind == "switch":
            flags[-1] += token["switch"]
        elif kind == "open":
            groups.append([[]])
            flags.append(flags[-1] + (token["flags"] or ""))
            sequence.append(_Repeat(groups[-1]))
        elif kind == "close" and len(groups) > 1:
            del groups[-1], flags[-1]
        else:
            raise ValueError(
                f"Use literals, classes, groups, | and greedy repeats, not {pattern[token.start():]}"
            )
    if len(groups) > 1:
        raise ValueError(f"A group of {pattern} is not closed")
    return groups[0]


def _iter_set_bits(bitmask: int) -> Iterator[int]:
    while bitmask:
        yield (highest_bit := bitmask.bit_length() - 1)
        bitmask ^= 1 << highest_bit
