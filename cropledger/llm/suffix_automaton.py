"""A generalised suffix automaton over words that finds n-grams of test items in a single pass over a text.

Based on Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
The automaton has at most two states per item word and accepts every n-gram of every item.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches item *windows*: ``window_words`` consecutive words, or fewer if they cover ``item_coverage`` of the item."""

    def __init__(
        self,
        items: Iterable[tuple[str | None, list[bytes]]],
        window_words: int,
        item_coverage: float,
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        widths = [
            max(1, min(window_words, math.ceil(item_coverage * len(words))))
            for _, words in items
        ]
        self._shortest_window = min(widths, default=window_words)
        self._windows: dict[int, dict[int, set]] = {}
        for (item_id, words), width in zip(items, widths):
            for state in self._window_states(words, width):
                self._windows.setdefault(state, {}).setdefault(width, set()).add(
                    item_id
                )

        # For each state, precompute the nearest state with a window on its suffix link path (including itself).
        self._nearest_window = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest_window[state] = (
                state
                if state in self._windows
                else self._nearest_window[self._link[state]]
            )

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self._longest[state] + 1, _ROOT, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _window_states(self, words: Sequence[bytes], width: int) -> Iterator[int]:
        """Yield the state for each window of ``width`` words in an item."""
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                yield state

    def longest_matches(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each word, if at least ``min_length`` long."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[_ROOT]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield end, length, state

    def find(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Return the word spans of matched windows, their item ids, and the length of the longest match containing one."""
        spans, windows, longest_match = [], set(), 0
        for end, length, state in self.longest_matches(words, self._shortest_window):
            while (state := self._nearest_window[state]) != _ROOT:
                for width in self._windows[state]:
                    if width <= length:
                        spans.append((end - width, end))
                        windows.add((state, width))
                        longest_match = max(longest_match, length)
                state = self._link[state]
        return (
            spans,
            set().union(*(self._windows[state][width] for state, width in windows)),
            longest_match,
        )
