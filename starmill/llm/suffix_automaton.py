"""Generalised suffix automaton over a set of token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every token substring of ``sequences``, using space linear in their total length.

    Each state represents the substrings with the same set of end positions. ``length`` is the length of its
    longest substring, ``link`` its suffix link and ``moves`` its transitions. State 0 is the empty string.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        lengths = self.length
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each window of ``size`` tokens. ``sequence`` must be one of the indexed sequences."""
        state = 0
        for n_consumed, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if n_consumed >= size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add({}, 0, self.length[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1
