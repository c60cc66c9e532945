"""A word-level suffix automaton that tracks the first document containing each substring."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

_NO_TRANSITIONS: dict[bytes, int] = {}


class SuffixAutomaton:
    """An automaton that accepts every contiguous word sequence in the given passages.

    State ``n`` represents the first ``n`` words of the passages concatenated in document order, so
    its transition to ``n + 1`` is implicit in the word list. Only the other transitions are stored.
    Higher-numbered states are clones created during construction.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[bytes]]]) -> None:
        self._words: list[bytes | None] = []
        self._holders = [0]
        for doc_id, words in sorted(passages):
            # Words are never empty, so an empty separator stops matches from spanning passages.
            self._words += [*words, b""]
            self._holders += [doc_id] * (len(words) + 1)
        self._lengths = list(range(len(self._holders)))
        self._links = [-1] * len(self._holders)
        self._moves: dict[int, dict[bytes, int]] = {}
        self._words.append(None)
        for state in range(len(self._words) - 1):
            self._extend(state)

    def repeats(
        self, doc_id: int, words: Sequence[bytes], min_length: int
    ) -> list[list[int]]:
        """Return the maximal spans covered by ``min_length``-word matches with earlier documents.

        Scans the words once, tracking the matching statistic: the length of the longest substring
        that ends at the current word and occurs in a passage. It is capped at ``min_length``, since
        a longer match may first occur in a later document than its suffix does.
        """
        lengths = self._lengths
        links = self._links
        transition = self._move
        spans, state, match_length = [], 0, 0
        for end, word in enumerate(words, 1):
            while not (target := transition(state, word)) and state:
                state = links[state]
                match_length = lengths[state]
            state = target
            match_length = match_length + 1 if target else 0
            if match_length >= min_length:
                match_length = min_length
                if lengths[links[state]] >= min_length:
                    state = links[state]
                if self._holders[state] >= doc_id:
                    continue
                if spans and spans[-1][1] >= end - min_length:
                    spans[-1][1] = end
                else:
                    spans.append([end - min_length, end])
        return spans

    def _move(self, state: int, word: bytes) -> int:
        """Return the next state, or 0 if there is no transition on ``word``."""
        if self._words[state] == word:
            return state + 1
        return self._moves.get(state, _NO_TRANSITIONS).get(word, 0)

    def _extend(self, last_state: int) -> None:
        words = self._words
        lengths = self._lengths
        links = self._links
        transitions = self._moves
        word = words[last_state]
        new_state = last_state + 1
        state = links[last_state]
        target = 0
        while state >= 0 and not (target := self._move(state, word)):
            transitions.setdefault(state, {})[word] = new_state
            state = links[state]
        if state < 0 or lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return

        clone = len(words)
        transitions[clone] = dict(transitions.get(target, _NO_TRANSITIONS))
        if words[target] is not None:
            transitions[clone][words[target]] = target + 1
        words.append(None)
        lengths.append(lengths[state] + 1)
        links.append(links[target])
        self._holders.append(self._holders[target])
        links[new_state] = links[target] = clone
        while state >= 0 and self._move(state, word) == target:
            transitions[state][word] = clone
            state = links[state]
