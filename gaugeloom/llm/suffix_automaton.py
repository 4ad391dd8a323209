"""Suffix automaton construction (Blumer et al., 1985) and vectorized greedy parsing of texts against an automaton."""

from typing import NamedTuple

import numpy as np


class Transitions(NamedTuple):
    """Edge list of an automaton whose paths from state 0 correspond exactly to the substrings of a text."""

    states: int
    source: np.ndarray
    symbol: np.ndarray
    target: np.ndarray


def build_suffix_automaton(text: bytes) -> Transitions:
    """Build the suffix automaton of ``text`` in linear time."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(edges) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = edges[state][symbol]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last] = next_state
            continue
        suffix_links[last] = suffix_links[next_state] = clone = add_state(
            dict(edges[next_state]), suffix_links[next_state], max_lengths[state] + 1
        )
        while state >= 0 and edges[state][symbol] == next_state:
            edges[state][symbol] = clone
            state = suffix_links[state]

    edge_list = [
        (source, symbol, target)
        for source, out_edges in enumerate(edges)
        for symbol, target in out_edges.items()
    ]
    source, symbol, target = np.array(edge_list, np.int32).reshape(-1, 3).T
    return Transitions(
        len(edges), source.copy(), symbol.astype(np.uint8), target.copy()
    )


def parsing_table(automaton: Transitions, symbols: int, skipped: int) -> np.ndarray:
    """Build a flat transition table for greedy parsing, with ``symbols`` entries per state.

    Each entry is twice the next state's row offset, plus one if the symbol starts a phrase. A missing transition ends
    the current longest match and starts the next. The ``skipped`` symbol is a no-op.
    """
    from_root = automaton.source == 0
    fallback_row = np.ones(symbols, np.int32)
    fallback_row[automaton.symbol[from_root]] += (
        2 * symbols * automaton.target[from_root]
    )
    table = np.tile(fallback_row, (automaton.states, 1))
    table[automaton.source, automaton.symbol] = (
        2 * symbols * automaton.target + from_root
    )
    table[:, skipped] = 2 * symbols * np.arange(automaton.states)
    return table.ravel()


def count_phrases(table: np.ndarray, symbol_matrix: np.ndarray) -> np.ndarray:
    """Count the greedy longest matches in each column of ``symbol_matrix``.

    A symbol that does not occur in the automaton's text counts as one phrase.
    """
    entries, phrase_counts = np.zeros((2, symbol_matrix.shape[1]), np.int32)
    for symbols in symbol_matrix:
        entries = table.take((entries >> 1) + symbols)
        phrase_counts += entries & 1
    return phrase_counts
