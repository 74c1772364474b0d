"""Compile multiple regular expressions into one minimal byte-level DFA.

Patterns may use literals, escapes, character classes, groups, ``|``, greedy quantifiers and a
leading ``(?i)``. Anchors, lookarounds, lazy quantifiers and backreferences are rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 100_000

_LANE_BYTES = 512
_TRAIL_STEP = 32
_TOKEN_RE = re.compile(
    r"\(\?:|\{\d+(?:,\d*)?\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|.",
    re.DOTALL,
)
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_NON_BYTE_TOKEN_RE = re.compile(r"[$^?*+]|\{\d.*|\\[AbBZz1-9]")


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA that starts in state 0. Bit ``i`` of ``accepts`` marks pattern ``i``.

    Bytes are grouped into equivalence classes, and ``moves[state, class]`` is the next state.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    dead_state: int | None

    def longest_match(
        self, text: bytes, start: int, failures: set | None = None
    ) -> int | None:
        """Return the end offset of the longest match at ``start``, or None if there is no match.

        Searches of the same text may share ``failures``, a cache of (position, state) pairs that
        led to no match. This avoids repeating failed scans and keeps the total time linear.
        """
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        failures = set() if failures is None else failures
        visited = []
        state, end = 0, start if accepts[0] else None
        for position in range(start, len(text)):
            state = transitions[state, self.classes[text[position]]]
            if state == self.dead_state:
                break
            if accepts[state]:
                end = position + 1
            elif position % _TRAIL_STEP == 0:
                if (position, state) in failures:
                    break
                visited.append((position, state))
        failures.update(entry for entry in visited if entry[0] >= (end or 0))
        return end

    def scan(
        self, data: bytes, resets: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` and return the accepting positions with their ``accepts`` bitmasks.

        A sentinel symbol inserted at each of the sorted ``resets`` offsets returns the DFA to its
        start state. The data is split into lanes that advance in lockstep, one vectorised operation
        per step. Each lane speculatively begins in the start state, and is then rerun from its
        actual initial state until the two runs converge, which usually takes a few bytes.
        """
        sentinel = self.moves.shape[1]
        transitions = np.pad(self.moves, ((0, 0), (0, 1)))
        n_padding = -(len(data) + len(resets)) % _LANE_BYTES
        resets = np.concatenate([resets, np.full(n_padding, len(data))]).astype(
            np.int64
        )
        symbols = np.frombuffer(data.translate(self.classes), np.uint8)
        symbols = np.insert(
            symbols.astype(np.min_scalar_type(sentinel)), resets, sentinel
        )
        steps = symbols.reshape(-1, _LANE_BYTES).T.copy()
        speculative = np.empty(steps.shape, np.int32)
        current = np.zeros(steps.shape[1], np.int32)
        for step, column in enumerate(steps):
            current = speculative[step] = transitions.take(
                current * transitions.shape[1] + column
            )
        states = speculative.T.ravel()
        _correct_lanes(*map(memoryview, (transitions, states, symbols)))
        matches = np.flatnonzero((self.accepts != 0)[states])
        matches = matches[symbols[matches] != sentinel]
        n_inserted = np.searchsorted(resets + np.arange(len(resets)), matches)
        return matches - n_inserted, self.accepts[states[matches]]


def compile_matcher(*parts: str) -> Automaton:
    """Build a DFA that matches exactly the concatenation of the given patterns."""
    return _compile([parts], finds_starts=False)


def compile_start_finder(patterns: Sequence[Sequence[str]]) -> Automaton:
    """Build a DFA that scans text in reverse and accepts wherever a match starts.

    Each pattern is given as a sequence of parts to concatenate.
    """
    return _compile(patterns, finds_starts=True)


def _correct_lanes(
    transitions: memoryview, states: memoryview, symbols: memoryview
) -> None:
    for start in range(_LANE_BYTES, len(symbols), _LANE_BYTES):
        state = states[start - 1]
        for position in range(start, start + _LANE_BYTES):
            state = transitions[state, symbols[position]]
            if state == states[position]:
                break
            states[position] = state


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset = frozenset()
    last: frozenset = frozenset()
    may_be_empty: bool = True


@dataclass
class _PositionAutomaton:
    """A position automaton (Glushkov): one state for each byte set in the patterns."""

    byte_sets: list[list[bool]] = field(default_factory=list)
    steps: set[tuple[int, int]] = field(default_factory=set)

    def add(self, parts: Sequence[str]) -> _Fragment:
        fragment = _Fragment()
        for part in parts:
            if not part.isascii():
                raise ValueError(f"Write bytes beyond ASCII as \\xNN: {part!r}")
            flags = re.compile(part.encode()).flags
            tokens = _TOKEN_RE.findall(part.removeprefix("(?i)"))
            fragment = self._chain(
                fragment, self._alternatives([*tokens, ")"], 0, flags)[0]
            )
        return fragment

    def _alternatives(
        self, tokens: list[str], index: int, flags: int
    ) -> tuple[_Fragment, int]:
        branches = [_Fragment()]
        while tokens[index] != ")":
            if tokens[index] == "|":
                branches.append(_Fragment())
                index += 1
            else:
                fragment, index = self._repetition(tokens, index, flags)
                branches[-1] = self._chain(branches[-1], fragment)
        firsts, lasts, nullable = zip(*branches)
        union = _Fragment(
            frozenset().union(*firsts), frozenset().union(*lasts), any(nullable)
        )
        return union, index + 1

    def _repetition(
        self, tokens: list[str], index: int, flags: int
    ) -> tuple[_Fragment, int]:
        atom, next_index = self._atom(tokens, index, flags)
        if not (bounds := _parse_quantifier(tokens[next_index])):
            return atom, next_index
        min_count, max_count = bounds
        n_copies = max(min_count, 1) if max_count is None else max_count
        copies = [
            atom,
            *(self._atom(tokens, index, flags)[0] for _ in range(n_copies - 1)),
        ]
        if max_count is None:
            self._chain(copies[-1], copies[-1])
        fragment = _Fragment()
        for i in reversed(range(n_copies)):
            fragment = self._chain(copies[i], fragment)
            if i >= min_count:
                fragment = fragment._replace(may_be_empty=True)
        return fragment, next_index + 1

    def _atom(self, tokens: list[str], index: int, flags: int) -> tuple[_Fragment, int]:
        if tokens[index] in ("(", "(?:"):
            return self._alternatives(tokens, index + 1, flags)
        if _NON_BYTE_TOKEN_RE.fullmatch(tokens[index]):
            raise ValueError(
                f"Unsupported {tokens[index]!r} in the pattern {''.join(tokens[:-1])!r}"
            )
        matched_bytes = set(
            re.findall(tokens[index].encode(), bytes(range(256)), flags)
        )
        self.byte_sets.append([bytes([byte]) in matched_bytes for byte in range(256)])
        position = frozenset([len(self.byte_sets) - 1])
        return _Fragment(position, position, False), index + 1

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.steps.update(
            (source, target) for source in left.last for target in right.first
        )
        return _Fragment(
            left.first | right.first if left.may_be_empty else left.first,
            left.last | right.last if right.may_be_empty else right.last,
            left.may_be_empty and right.may_be_empty,
        )


def _parse_quantifier(token: str) -> tuple[int, int | None] | None:
    if match := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", token):
        min_count, comma, max_count = match.groups()
        return int(min_count), (
            int(max_count or min_count) if max_count or not comma else None
        )
    return _QUANTIFIER_BOUNDS.get(token)


def _compile(patterns: Sequence[Sequence[str]], finds_starts: bool) -> Automaton:
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton holds {MAX_PATTERNS} patterns at most.")
    nfa = _PositionAutomaton()
    fragments = [nfa.add(parts) for parts in patterns]
    edges = nfa.steps
    if finds_starts:
        fragments = [
            _Fragment(last, first, nullable) for first, last, nullable in fragments
        ]
        edges = {(target, source) for source, target in edges}
    # Add a position for the start state. In a start finder, it has a self-loop on every byte.
    start = len(nfa.byte_sets)
    follow = [set() for _ in range(start)] + [{start} if finds_starts else set()]
    follow[start].update(*(fragment.first for fragment in fragments))
    for source, target in edges:
        follow[source].add(target)
    byte_sets = np.array([*nfa.byte_sets, [True] * 256])
    masks, classes = np.unique(byte_sets.T, axis=0, return_inverse=True)
    subsets, transitions = _determinise(
        start, follow, [set(np.flatnonzero(m).tolist()) for m in masks]
    )
    finals = [last | {start} if nullable else last for _, last, nullable in fragments]
    accepts = [
        sum(1 << n for n, last in enumerate(finals) if subset & last)
        for subset in subsets
    ]
    return _minimise_dfa(
        bytes(classes.tolist()), np.array(transitions), np.array(accepts, np.int64)
    )


def _determinise(
    start: int, follow: list[set[int]], class_positions: list[set[int]]
) -> tuple[list[frozenset], list[list[int]]]:
    """Run subset construction. ``class_positions`` lists the positions matching each byte class."""
    subsets, transitions = [frozenset([start])], []
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        reachable = frozenset().union(*(follow[position] for position in subset))
        targets = [reachable & positions for positions in class_positions]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; count fewer repeats."
            )
    return subsets, transitions


def _minimise_dfa(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    prev_blocks = None
    blocks = _factorise_rows(accepts[:, None])
    while not np.array_equal(prev_blocks, blocks):
        prev_blocks = blocks
        blocks = _factorise_rows(np.column_stack([blocks, blocks[transitions]]))
    representatives = np.unique(blocks, return_index=True)[1]
    transitions = blocks[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(len(representatives))[:, None]).all(axis=1) & (
        accepts == 0
    )
    return Automaton(
        classes, transitions, accepts, int(is_dead.argmax()) if is_dead.any() else None
    )


def _factorise_rows(rows: np.ndarray) -> np.ndarray:
    """Assign ids to distinct rows in order of appearance, which keeps the start state at 0."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])
