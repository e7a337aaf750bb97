"""A generalised suffix automaton that accepts every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built online, with fewer than two states per symbol (Blumer et al., 1987).

    Each state represents the substrings that share a set of end positions. `lengths` stores the
    length of each state's longest substring. `links` stores its suffix link: the state of the
    longest suffix with a larger set of end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.edges: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.edges[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add(self.lengths[state] + 1, ROOT, {})
        while state >= ROOT and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of `state` plus `symbol`.

        Clones the transition's target if no such state exists yet.
        """
        target = self.edges[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(length, self.links[target], dict(self.edges[target]))
        self.links[target] = clone
        while state >= ROOT and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in symbols:
            while (next_state := edges[state].get(symbol)) is None and state != ROOT:
                state = links[state]
                length = lengths[state]
            if next_state is not None:
                state, length = next_state, length + 1
            yield state, length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of `size` symbols.

        `sequence` must be one of the sequences the automaton was built from.
        """
        state = ROOT
        for prefix_length, symbol in enumerate(sequence, 1):
            state = self.edges[state][symbol]
            if prefix_length >= size:
                while self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                yield state
