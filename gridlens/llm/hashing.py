"""Hashes of words and of windows over many texts at once.

A range's hash is a polynomial in its codes, taken modulo two primes. Modulo
a power of two, texts of some regular patterns would have one hash.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PRIMES = (2147483647, 2147483629)
BASES = (1402946773, 987654323)
#: A fixed random number for each byte value.
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, PRIMES[1], 256, np.uint64)

#: Values worked on at a time, so that they stay in the processor's cache.
CHUNK = 1 << 14


def rest(values: np.ndarray, prime: int) -> np.ndarray:
    """``values % prime``; numpy divides by a fixed number faster than it takes rests."""
    return values - values // np.uint64(prime) * np.uint64(prime)


@lru_cache(maxsize=8)
def powers(base: int, prime: int, size: int) -> np.ndarray:
    """1, base, base squared ... modulo the prime: 2 ** ``size`` of them."""
    out = np.ones(1, np.uint64)
    for _ in range(size):
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


def power_table(base: int, prime: int, count: int) -> np.ndarray:
    """At least ``count`` powers; sizes are rounded up, so few are kept."""
    return powers(base, prime, max(20, count.bit_length()))[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit moves every output bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any range follows; see ``range_hashes``."""
    out = np.zeros((2, len(codes) + 1), np.uint64)
    for row, base, prime in zip(out, BASES, PRIMES):
        power = power_table(base, prime, len(codes))
        for at in range(0, len(codes), CHUNK):
            part = slice(at, at + CHUNK)
            row[1:][part] = rest(rest(codes[part], prime) * power[part], prime)
        np.cumsum(row, out=row)
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of codes; equal ranges have equal hashes anywhere."""
    out = np.empty(len(starts), np.uint64)
    inverse = [power_table(pow(base, -1, prime), prime, sums.shape[1]) for base, prime in zip(BASES, PRIMES)]
    for at in range(0, len(starts), CHUNK):
        start, end = starts[at:at + CHUNK], ends[at:at + CHUNK]
        one, two = (rest(rest(row[end] - row[start], prime) * power[start], prime) for row, power, prime in zip(sums, inverse, PRIMES))
        out[at:at + CHUNK] = mix(one << np.uint64(32) | two)
    return out


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, and each text's first.

    The second array has one more entry than there are texts.
    """
    parts = [t.encode() for t in texts]
    raw = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = range_hashes(prefix_sums(BYTE_CODES[raw]), starts, ends)
    places = np.cumsum([1] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, places)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` values; empty if there are fewer."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(prefix_sums(hashes), starts, starts + size)
