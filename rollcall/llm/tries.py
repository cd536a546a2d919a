"""Double-array tries over sequences of numbers, walked from all places of a text at once.

A number is read as ``digits`` bytes, highest first. State ``s`` goes on with byte ``b``
to ``base[s] + b`` if ``check`` there is ``s``. State 0 is the end of every failed walk.
A trie is a plain pair of arrays, so that it can be sent to workers as it is.
"""

from __future__ import annotations

import numpy as np

ROOT = 256  # the slots before it can be reached from state 0 only and lead back there
_FREE = -1
_BLOCK = 4096

Trie = tuple[np.ndarray, np.ndarray]


def _bytes(numbers: np.ndarray, digits: int) -> list[np.ndarray]:
    return [numbers >> 8 * i & 255 for i in reversed(range(digits))]


def step(trie: Trie, states: np.ndarray, numbers: np.ndarray, digits: int) -> np.ndarray:
    """The state that each state reaches with its next number; 0 if there is none."""
    base, check = trie
    for byte in _bytes(numbers, digits):
        slots = base[states] + byte
        states = np.where((check[slots] == states) & (states > 0), slots, 0)
    return states


def walk(trie: Trie, numbers: np.ndarray, length: int, digits: int) -> np.ndarray:
    """The state after ``length`` numbers from every place; 0 where the trie lacks them."""
    states = np.full(max(len(numbers) - length + 1, 0), ROOT, np.int64)
    for i in range(length):
        states = step(trie, states, numbers[i:i + len(states)], digits)
    return states


def _room(trie: Trie, needed: int) -> Trie:
    """The trie with at least ``needed`` slots beyond its last used one."""
    base, check = trie
    more = int(np.flatnonzero(check != _FREE).max()) + needed + 2 * _BLOCK - len(check)
    if more <= 0:
        return trie
    more = max(more, len(check) // 2)
    return np.append(base, np.zeros(more, np.int64)), np.append(check, np.full(more, _FREE, np.int64))


def _add_byte(trie: Trie, states: np.ndarray, byte: np.ndarray) -> tuple[Trie, np.ndarray]:
    """Let each state go on with its byte. The states must have had no next ones before."""
    links, row = np.unique(states << 8 | byte, return_inverse=True)
    owner, byte, slots = links >> 8, links & 255, np.zeros(len(links), np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.diff(first, append=len(owner))
    # States with many next bytes are placed first, while there is room.
    at, before = ROOT, 0
    for i, size in sorted(zip(first[count > 1], count[count > 1]), key=lambda x: -x[1]):
        at, before = (at if size == before else ROOT), size
        wanted = byte[i:i + size]
        while True:
            trie = _room(trie, 512) if at + 2 * _BLOCK > len(trie[1]) else trie
            starts = np.flatnonzero(trie[1][at:at + _BLOCK] == _FREE) + at - wanted[0]
            fits = (trie[1][starts[:, None] + wanted] == _FREE).all(axis=1) if len(starts) else np.zeros(0, bool)
            if fits.any():
                break
            at += _BLOCK
        start = starts[fits.argmax()]
        trie[0][owner[i]] = start
        trie[1][start + wanted] = owner[i]
        slots[i:i + size] = start + wanted
    single = first[count == 1]
    trie = _room(trie, len(single))
    free = np.flatnonzero(trie[1] == _FREE)[:len(single)]
    trie[0][owner[single]] = free - byte[single]
    trie[1][free] = owner[single]
    slots[single] = free
    return trie, slots[row]


def build(sequences: list[np.ndarray], digits: int) -> tuple[Trie, list[np.ndarray]]:
    """A trie of sequences, and the state of each.

    ``sequences`` holds a table for each length, from 1 on, with one sequence of numbers
    above 0 in each row. What a sequence starts with must be in the table before.
    """
    check = np.full(ROOT + 2 * _BLOCK, _FREE, np.int64)
    check[:ROOT + 1] = -2
    trie, found = (np.zeros(len(check), np.int64), check), []
    for table in sequences:
        states = np.full(len(table), ROOT, np.int64)
        for i in range(table.shape[1] - 1):
            states = step(trie, states, table[:, i], digits)
        for byte in _bytes(table[:, -1], digits):
            trie, states = _add_byte(trie, states, byte)
        found.append(states)
    return trie, found
