"""Deterministic automata that are compiled as they are used and read many inputs in step.

The states of an automaton over texts can be far more than any input visits.  Here a state is any
hashable value, a function gives the state and the output that follow it on a symbol, and each
such transition is worked out once and kept in a hash table of arrays.  A vector of states then
moves by one table lookup per step, whatever the states mean.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

START = 0
FREE = -1
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Automaton:
    """``follow(state, symbol)`` gives the next state and a small integer as output."""

    def __init__(self, start: Hashable, n_symbols: int, follow: Callable[[Hashable, int], tuple[Hashable, int]]):
        self.follow, self.n_symbols = follow, n_symbols
        self.states: list[Hashable] = [start]
        self.numbers: dict[Hashable, int] = {start: START}
        self.size = 0
        self._allocate(12)

    def _allocate(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.full(1 << bits, FREE, dtype=np.int64)
        self.next = np.zeros(1 << bits, dtype=np.int32)
        self.output = np.zeros(1 << bits, dtype=np.int16)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or the free one where it would stand."""
        slots = ((keys.view(np.uint64) * SPREAD) >> np.uint64(64 - self.bits)).view(np.int64)
        there = self.keys[slots]
        wrong = np.flatnonzero((there != keys) & (there != FREE))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[wrong]]
            wrong = wrong[(there != keys[wrong]) & (there != FREE)]
        return slots

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the next states, and the outputs on the way."""
        keys = states * np.int64(self.n_symbols) + symbols
        slots = self._slots(keys)
        new = self.keys[slots] == FREE
        if new.any():
            for key in np.unique(keys[new]).tolist():
                self._compile(key)
            slots = self._slots(keys)
        return self.next[slots], self.output[slots]

    def _compile(self, key: int) -> None:
        state, symbol = divmod(key, self.n_symbols)
        value, output = self.follow(self.states[state], symbol)
        number = self.numbers.setdefault(value, len(self.states))
        if number == len(self.states):
            self.states.append(value)
        self._insert(key, number, output)
        self.size += 1
        if 3 * self.size > 1 << self.bits:
            full = self.keys != FREE
            kept = self.keys[full], self.next[full], self.output[full]
            self._allocate(self.bits + 2)
            for entry in zip(*(column.tolist() for column in kept)):
                self._insert(*entry)

    def _insert(self, key: int, number: int, output: int) -> None:
        slot = (key * int(SPREAD) & 0xFFFFFFFFFFFFFFFF) >> (64 - self.bits)
        while self.keys[slot] != FREE:
            slot = (slot + 1) & ((1 << self.bits) - 1)
        self.keys[slot], self.next[slot], self.output[slot] = key, number, output

    def read(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of the state in which each input ``symbols[bounds[i]:bounds[i + 1]]`` ends."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = bounds[:-1][order], lengths[order]
        states = np.zeros(len(order), dtype=np.int64)
        for k in range(int(lengths[0]) if len(lengths) else 0):
            active = np.searchsorted(-lengths, -k, side="left")
            states[:active] = self.step(states[:active], symbols[first[:active] + k])[0]
        out = np.empty_like(states)
        out[order] = states
        return out
