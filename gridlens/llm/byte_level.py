"""Encode texts with a byte-level tokenizer of the ``tokenizers`` library.

Such a tokenizer splits a text into pieces first. A piece always ends before a
single space that a visible character follows, and between an ASCII letter or
digit and a sign or line break. Texts are cut at these places. Arrow finds the
distinct parts of many texts at once, and the library encodes each distinct
part once for each worker.
"""

from __future__ import annotations

from itertools import compress, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: First two bytes of white space; other characters that share them count, too, so a few places aren't cut.
BLANK = np.zeros((256, 256), bool)
for _space in (chr(c).encode() for c in range(0x3001) if chr(c).isspace()):
    BLANK[_space[0], _space[1] if len(_space) > 1 else slice(None)] = True
WORD = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
SIGN = np.array([b < 128 and b != 32 and not chr(b).isalnum() for b in range(256)])


def parts(texts: list[str | None]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Parts of all texts, and where each text's begin; null has none."""
    encoded = [(t or "").encode() for t in texts]
    edges = np.cumsum([0] + [len(t) for t in encoded])
    raw = np.frombuffer(b"".join(encoded) + bytes(2), np.uint8)
    cut = raw == 32
    cut[edges[1:] - 1] = False  # a space at a text's end stays with what is before it
    at = np.flatnonzero(cut)
    cut[at] = ~BLANK[raw[at + 1], raw[at + 2]]
    cut[1:] |= WORD[raw[:-1]] & SIGN[raw[1:]]
    cut[edges] = True
    places = np.flatnonzero(cut[:edges[-1] + 1])
    buffers = [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(places) - 1, buffers), np.searchsorted(places, edges)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class TextEncoder:
    """Token ids of whole texts.

    Once ``limit`` parts are remembered they become the old ones, of which
    those met again are kept.
    """

    def __init__(self, path: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)  # one character stands for each byte
        self.limit = limit
        self.memory = self.old = self.nothing()

    @staticmethod
    def nothing() -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
        """Each part's number, the ids of all in that order, and where each one's end."""
        return {}, np.empty(0, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def lead(part: str) -> str:
        """What to put before a part so that it is split as in its text, whatever stands before."""
        if part[0] == " " and not part[1:2].isspace() and len(part) > 1:
            return ""
        return " a" if part[0].isspace() else " a\n"

    def encode(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and how many each has. Many are encoded as one text and told apart by length."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for at in range(0, len(new), 1000):
            some = [p.decode() for p in new[at:at + 1000]]
            leads = list(map(self.lead, some))
            text = "".join(lead + part for lead, part in zip(leads, some))
            found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            sizes = np.array([list(map(len, leads)), list(map(len, new[at:at + 1000]))]).T.ravel()
            places = np.searchsorted(np.cumsum(self.lengths[found]), np.cumsum(sizes), "right").reshape(-1, 2)
            counts.append(places[:, 1] - places[:, 0])
            ids.append(gathered(found, places[:, 0], counts[-1]))
        return np.concatenate(ids), np.concatenate(counts)

    def numbers(self, distinct: list[bytes]) -> np.ndarray:
        """Each part's number; new ones are encoded and remembered."""
        if len(self.memory[0]) > self.limit:
            self.old, self.memory = self.memory, self.nothing()
        (known, ids, ends), (old, old_ids, old_ends) = self.memory, self.old
        out = np.fromiter(map(known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = list(compress(distinct, out < 0))
        places = np.fromiter(map(old.get, new, repeat(-1)), np.int64, len(new))
        again, fresh = list(compress(new, places >= 0)), list(compress(new, places < 0))
        places = places[places >= 0]
        counts = old_ends[places + 1] - old_ends[places]
        fresh_ids, fresh_counts = self.encode(fresh)
        known.update(zip(again + fresh, count(len(known))))
        self.memory = (known, np.concatenate([ids, gathered(old_ids, old_ends[places], counts), fresh_ids]),
                       np.append(ends, ends[-1] + np.cumsum(np.append(counts, fresh_counts))))
        out[out < 0] = np.fromiter(map(known.__getitem__, new), np.int64, len(new))
        return out

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        found, first = parts(texts)
        found = pc.dictionary_encode(found)
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = self.numbers(distinct)[found.indices.to_numpy()]
        _, ids, ends = self.memory
        lengths = ends[numbers + 1] - ends[numbers]
        edges = np.append(0, np.cumsum(lengths))[first].tolist()
        ids = gathered(ids, ends[numbers], lengths)
        return [ids[a:b] for a, b in pairwise(edges)]
