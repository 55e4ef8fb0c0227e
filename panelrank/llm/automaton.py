"""A word-level suffix automaton: the minimal automaton that accepts every substring of a set of passages."""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Stores each state's transitions by word (`moves`), its suffix link, and the length of its longest substring."""

    moves: list[dict] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])

    def add(self, passage: Sequence[Hashable]) -> None:
        """Extend the automaton to accept all substrings of `passage`. Matches never span two passages."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        last = 0
        for word in passage:
            if word in transitions[last]:
                last = self._exact_successor(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_successor(state, word)

    def matching_statistics(self, words: Sequence[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield length

    def matched_windows(
        self, words: Sequence[Hashable], window: int
    ) -> list[list[int]]:
        """Return the maximal [start, stop) ranges of positions at which a match of `window` words begins."""
        matched_ranges = []
        for start, length in enumerate(self.matching_statistics(words), 1 - window):
            if length < window:
                continue
            if matched_ranges and matched_ranges[-1][1] == start:
                matched_ranges[-1][1] += 1
            else:
                matched_ranges.append([start, start + 1])
        return matched_ranges

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
