"""A suffix automaton for greedily parsing texts into the longest phrases that occur in a sample text."""

import numpy as np


class SuffixAutomaton:
    """Accepts exactly the substrings of ``sample``, using at most two states and three transitions per sample byte."""

    def __init__(self, sample: bytes):
        self.size = len(sample)
        self.alphabet = bytes(sorted(set(sample)))
        transitions = _build_transitions(sample)
        self._states = len(transitions)
        self._sources = np.repeat(
            np.arange(len(transitions), dtype=np.int32),
            [len(outgoing) for outgoing in transitions],
        )
        self._labels = np.array(
            [byte for outgoing in transitions for byte in outgoing], np.uint8
        )
        self._targets = np.array(
            [target for outgoing in transitions for target in outgoing.values()],
            np.int32,
        )

    def phrase_starts(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the phrase starts in each column of ``byte_matrix``, vectorised across columns.

        A phrase is the longest match in the sample, or a single byte that does not occur in the sample.
        """
        symbols, table, width = self._transitions()
        start_mask = np.empty(byte_matrix.shape, bool)
        states = np.zeros(byte_matrix.shape[1], np.int32)
        for row, mask_row in zip(byte_matrix, start_mask):
            states = table.take(states + symbols.take(row))
            np.less(states, width * width, out=mask_row)
        return start_mask

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-symbol map (0 if unknown), a flat transition table with one row per state, and its width.

        The first ``width`` rows are restart states, one for each symbol that can begin a phrase. Every missing
        transition leads to one of them, so a single lookup per byte handles both matching and restarting.
        """
        width = len(self.alphabet) + 1
        symbols = np.zeros(256, np.int32)
        symbols[list(self.alphabet)] = np.arange(1, width)

        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + self._states, 1)
        )
        table[width + self._sources, symbols[self._labels]] = (
            width + self._targets
        ) * width
        table[1:width] = table[table[width, 1:] // width]
        return symbols, table.ravel(), width


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the initial state."""
    transitions: list[dict[int, int]] = [{}]
    lengths, suffix_links, last = [0], [-1], 0

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        lengths.append(length)
        suffix_links.append(suffix_link)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state(lengths[last] + 1, 0, {})
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
