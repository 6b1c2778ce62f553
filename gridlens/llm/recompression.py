"""Locally consistent naming of word sequences by recompression.

Runs of one word get a name first, then pairs of neighbours, round after
round. A round deals names into left and right ones by a hash and joins each
left one with a right one after it. Names are hashes of what they stand for,
so all tasks give equal sequences equal names without talking to each other.

Which words decided on a symbol is recorded as well. Wherever those words
stand in that order, in any text, the same symbol stands there too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridlens.llm.hashing import mix

FAR = np.int64(1 << 40)


@dataclass
class Symbols:
    """Named stretches of ``size`` words: ``low`` to ``high`` are the deciding
    words; they lie out of reach where the edge of a text took part."""

    name: np.ndarray
    owner: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, joins: np.ndarray, name: np.ndarray, left: np.ndarray, right: np.ndarray) -> Symbols:
        """Join each marked symbol with the next; others keep their name.

        ``left`` and ``right`` mark symbols that stayed because of their
        neighbour on that side.
        """
        low, high = self.low.copy(), self.high.copy()
        same = self.owner[1:] == self.owner[:-1]
        before = np.concatenate([[-FAR], np.where(same, self.low[:-1], -FAR)])
        after = np.concatenate([np.where(same, self.high[1:], FAR), [FAR]])
        low[left] = np.minimum(low[left], before[left])
        high[right] = np.maximum(high[right], after[right])
        first = np.flatnonzero(joins)
        low[first] = np.minimum(self.low[first], self.low[first + 1])
        high[first] = np.maximum(self.high[first], self.high[first + 1])
        size = self.size.copy()
        size[first] += self.size[first + 1]
        keep = np.ones(len(joins), bool)
        keep[first + 1] = False
        return Symbols(name[keep], self.owner[keep], size[keep], low[keep], high[keep])


def name_runs(words: np.ndarray, owner: np.ndarray) -> Symbols:
    """One symbol for each run of an equal word within a text."""
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(words))
    own = owner[start]
    inner_left = np.append(False, own[1:] == own[:-1])[:len(own)]
    inner_right = np.append(own[1:] == own[:-1], False)[:len(own)]
    return Symbols(mix(words[start] + (end - start).astype(np.uint64)), own, end - start,
                   np.where(inner_left, start - 1, -FAR), np.where(inner_right, end + 1, FAR))


def name_pairs(symbols: Symbols, turn: int) -> Symbols:
    """One round of pairing."""
    name = symbols.name
    is_left = mix(name + np.uint64(2 * turn + 1)) >> np.uint64(63) == 0
    joins = np.zeros(len(name), bool)
    joins[:-1] = is_left[:-1] & ~is_left[1:] & (symbols.owner[1:] == symbols.owner[:-1])
    joined = joins.copy()
    joined[1:] |= joins[:-1]
    both = name.copy()
    both[:-1][joins[:-1]] = mix(name[:-1][joins[:-1]] * np.uint64(31) + name[1:][joins[:-1]])
    return symbols.merged(joins, both, ~joined & ~is_left, ~joined & is_left)


def name_sequences(words: np.ndarray, owner: np.ndarray, rounds: int) -> Symbols:
    """Symbols after all rounds; about 0.75 ** rounds of the words."""
    symbols = name_runs(words, owner)
    for turn in range(rounds):
        if len(symbols.name):
            symbols = name_pairs(symbols, turn)
    return symbols
