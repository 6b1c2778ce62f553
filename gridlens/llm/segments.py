"""Encode texts through a memory of segments that were met before.

Byte-level BPE splits a text into pieces first, and no piece crosses the
place before a single space that a visible character follows. Cutting there
gives segments (mostly one word) that are encoded apart, once for each
worker, and then looked up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice, pairwise

import numpy as np

#: A space that white space or the end follows; the plain split is wrong there.
IRREGULAR = re.compile(r" (?:\s|\Z)")
CUT = re.compile(r" (?=\S)")


class SegmentEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    ``encode`` turns a list of segments into their ids. Once ``limit`` segments
    are remembered they become the old ones, of which those met again are kept.
    A limit below the number of segments in common use has them encoded again
    and again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self.memory = self.nothing()
        self.old = {}, b"", [0]

    @staticmethod
    def nothing() -> tuple[defaultdict[str, int], np.ndarray, np.ndarray]:
        """Each segment's number, the ids of all in that order, and where each one's end."""
        return defaultdict(count().__next__), np.empty(0, np.uint8), np.zeros(1, np.int64)

    def split(self, text: str) -> list[str]:
        """Segments as they are remembered: without the space before them. Only a text's first has one put before it."""
        parts = CUT.split(text) if IRREGULAR.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def learn(self, new: list[str]) -> None:
        """Add the ids of segments that were just numbered."""
        (known, data, ends), (old, raw, edges) = self.memory, self.old
        places = list(map(old.get, new))
        unmet = iter(self.encode([s[1:] if s[0] == " " else " " + s for s, place in zip(new, places) if place is None]))
        ids = [next(unmet) if place is None else raw[edges[place]:edges[place + 1]] for place in places]
        self.memory = (known, np.concatenate([data, np.frombuffer(b"".join(ids), np.uint8)]),
                       np.append(ends, ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))))

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, data, ends = self.memory
        if len(known) > self.limit:
            self.old = dict(known), data.tobytes(), ends.tolist()
            self.memory = known, _, _ = self.nothing()
        before, sizes = len(known), [0]

        def segments() -> Iterator[list[str]]:
            for text in texts:  # one at a time, so that its words are looked up while they are at hand
                parts = self.split(text)
                sizes.append(len(parts))
                yield parts

        numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(segments())), np.int64)
        self.learn(list(islice(reversed(known), len(known) - before))[::-1])
        _, data, ends = self.memory
        lengths = ends[numbers + 1] - ends[numbers]
        edges = np.append(0, np.cumsum(lengths))
        at = np.repeat((ends[numbers] - edges[:-1]).astype(np.int32), lengths) + np.arange(edges[-1], dtype=np.int32)
        raw = data[at].tobytes()
        return [raw[a:b] for a, b in pairwise(edges[np.cumsum(sizes)].tolist())]
