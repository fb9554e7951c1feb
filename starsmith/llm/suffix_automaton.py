"""A generalised suffix automaton for matching a stream against substrings of given sequences.

The automaton accepts every substring of every sequence and has at most two states per input
symbol. A state represents substrings with the same end positions; its suffix link points to the
state of their longest suffix outside that set. Following transitions, and suffix links on a
mismatch, tracks the longest match ending at each stream position in amortized constant time per
symbol.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """An occurrence of an indexed window: the `length` symbols before stream position `end`."""

    end: int
    length: int
    window: int
    """An index into `SuffixAutomaton.holders`."""
    longest: int
    """The length of the longest substring of any sequence that ends at this position."""


class SuffixAutomaton:
    """Matches windows (n-grams) of sequences. Sequence i uses n = `window_lengths[i]` >= 1."""

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._depths = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.holders: list[list[int]] = []
        """For each distinct window, the indices of the sequences that contain it."""
        self._windows = self._mark_windows(sequences, window_lengths)

    def _add_state(self, depth: int, link: int, transitions: dict[int, int]) -> int:
        self._depths.append(depth)
        self._links.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, last: int, symbol: int) -> int:
        """Return the state for the longest substring of `last` plus `symbol`, adding it if new."""
        if symbol in self._moves[last]:
            return self._split(last, symbol)
        new_state = self._add_state(self._depths[last] + 1, _ROOT, {})
        state = last
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, symbol)
        return new_state

    def _split(self, state: int, symbol: int) -> int:
        """Return a transition's target, cloning it first if it also represents longer substrings."""
        target = self._moves[state][symbol]
        depth = self._depths[state] + 1
        if self._depths[target] == depth:
            return target
        clone = self._add_state(depth, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _mark_windows(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> list[tuple[tuple[int, int], ...]]:
        """Return, per state, (length, window id) for each window ending its longest substring."""
        windows: list[tuple[tuple[int, int], ...]] = [()] * len(self._moves)
        for sequence_id, (sequence, length) in enumerate(
            zip(sequences, window_lengths)
        ):
            state = _ROOT
            for prefix_length, symbol in enumerate(sequence, 1):
                state = self._moves[state][symbol]
                while self._depths[self._links[state]] >= length:
                    state = self._links[state]
                if prefix_length >= length:
                    window_id = dict(windows[state]).get(length, len(self.holders))
                    if window_id == len(self.holders):
                        windows[state] += ((length, window_id),)
                        self.holders.append([sequence_id])
                    elif self.holders[window_id][-1] != sequence_id:
                        self.holders[window_id].append(sequence_id)
        for state in sorted(range(1, len(windows)), key=self._depths.__getitem__):
            windows[state] += windows[self._links[state]]
        return windows

    def matches(self, stream: Iterable[int]) -> Iterator[Match]:
        """Yield every occurrence of a window in the stream, ordered by end position."""
        transitions = self._moves
        links = self._links
        depths = self._depths
        windows = self._windows
        state = match_length = 0
        for end, symbol in enumerate(stream, 1):
            while state != _ROOT and symbol not in transitions[state]:
                state = links[state]
                match_length = depths[state]
            state = transitions[state].get(symbol, _ROOT)
            match_length = 0 if state == _ROOT else match_length + 1
            for length, window_id in windows[state]:
                if length <= match_length:
                    yield Match(end, length, window_id, match_length)
