"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary.

The distinct pieces of many texts are held as one long sequence of symbols.
An inverted index leads from each mergeable pair of neighbours to the places
where it stands; merges are applied in rank order to all their places at
once, and only the neighbours of a merged place are looked at again.

Null texts count as empty and give no ids. Ids are those of a tokenizer
without special tokens. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gridlens.llm.batches import map_text
from gridlens.llm.segments import SegmentEncoder

#: How texts are split before merging; no merge crosses a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class MergeReplay:
    """Encodes and decodes with one table of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        #: All tokens' bytes one after another, and where each begins.
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.find = regex.compile(pattern).findall
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: Every pair of tokens that forms a token: left * 2**20 + right.
        self.pairs = {ranks[token[:cut]] << 20 | ranks[token[cut:]]: rank
                      for token, rank in ranks.items() for cut in range(1, len(token))
                      if token[:cut] in ranks and token[cut:] in ranks}

    def replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece; pieces that are tokens as a whole stay whole."""
        out: list[list[int] | None] = [[self.ranks[p]] if p in self.ranks else None for p in pieces]
        todo = [i for i, ids in enumerate(out) if ids is None]
        symbols: list[int] = []
        starts = []
        for i in todo:
            starts.append(len(symbols))
            symbols.extend(map(self.bytes.__getitem__, pieces[i]))
            symbols.append(-1)  # a wall: negative symbols pair with nothing
        symbols.append(-1)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        formed = self.pairs.get
        places: dict[int, list[int]] = {}
        for at, (left, right) in enumerate(zip(symbols, symbols[1:])):
            token = formed(left << 20 | right)
            if token is not None:
                if token in places:
                    places[token].append(at)
                else:
                    places[token] = [at]
        order = list(places)
        heapq.heapify(order)
        while order:
            token = heapq.heappop(order)
            found = places.pop(token)
            found.sort()
            for at in found:
                gone = after[at]
                if formed(symbols[at] << 20 | symbols[gone]) != token:
                    continue
                merge, place = token, at
                early: list[tuple[int, int]] = []
                while True:
                    gone = after[place]
                    symbols[place], symbols[gone] = merge, -2
                    right = after[place] = after[gone]
                    before[right] = place
                    left = before[place]
                    for new, where in ((formed(merge << 20 | symbols[right]), place),
                                       (formed(symbols[left] << 20 | merge), left)):
                        if new is None:
                            continue
                        if new <= token:
                            heapq.heappush(early, (new, where))
                        elif new in places:
                            places[new].append(where)
                        else:
                            places[new] = [where]
                            heapq.heappush(order, new)
                    # A merge may open one of lower rank: its piece takes that
                    # first, before its other places of the present rank.
                    while early and formed(symbols[early[0][1]] << 20 | symbols[after[early[0][1]]]) != early[0][0]:
                        heapq.heappop(early)
                    if not early or early[0][0] == token:
                        break
                    merge, place = heapq.heappop(early)
                if early:
                    if token not in places:
                        places[token] = []
                        heapq.heappush(order, token)
                    places[token].extend(where for _, where in early)
        for i, at in zip(todo, starts):
            ids = []
            while symbols[at] != -1:
                ids.append(symbols[at])
                at = after[at]
            out[i] = ids
        return out

    def encode_segments(self, segments: list[str]) -> list[bytes]:
        """Packed ids of each segment."""
        split = [self.find(s) for s in segments]
        pieces = list({p for parts in split for p in parts})
        packed = {p: struct.pack(f"<{len(ids)}I", *ids)
                  for p, ids in zip(pieces, self.replay([p.encode() for p in pieces]))}
        return [packed[parts[0]] if len(parts) == 1 else b"".join(map(packed.__getitem__, parts))
                for parts in split]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that the packed ids of each text stand for."""
        ids = np.frombuffer(b"".join(texts), "<u4")
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        at = np.repeat((self.starts[ids] - ends[:-1]).astype(np.int32), sizes) + np.arange(ends[-1], dtype=np.int32)
        raw = self.spelled[at].tobytes()
        edges = ends[np.cumsum([0] + [len(t) // 4 for t in texts])].tolist()
        return [raw[a:b] for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def encoder(name: str) -> tuple[MergeReplay, SegmentEncoder]:
    """One codec for each rank file, kept for all tasks of a worker."""
    with open(SparkFiles.get(name), "rb") as file:
        codec = MergeReplay(parse_ranks(file.read()))
    return codec, SegmentEncoder(codec.encode_segments)


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text.

    ``ranks_file`` is a file of token ranks that the session's driver can
    read; Spark sends it to the executors. Returns the key, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` bytes.
    """
    return _encoded(docs, ranks_file, key, text, {
        "ids": ("binary", pa.binary(), lambda ids, _: ids),
        "decoded": ("binary", pa.binary(), lambda _, decoded: decoded)})


def digest(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode``, with SHA-256 digests in place of ids and decoded bytes."""
    return _encoded(docs, ranks_file, key, text, {
        "ids_sha256": ("string", pa.string(), lambda ids, _: hashlib.sha256(ids).hexdigest()),
        "decoded_sha256": ("string", pa.string(), lambda _, decoded: hashlib.sha256(decoded).hexdigest())})


def _encoded(docs: DataFrame, ranks_file: str, key: str, text: str, outputs: dict) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = ranks_file.rstrip("/").rpartition("/")[2]

    def run(batches):
        codec, encode_texts = encoder(name)
        for batch in batches:
            ids = encode_texts([t or "" for t in batch.column(text).to_pylist()])
            decoded = codec.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([len(i) // 4 for i in ids], pa.int64())]
                + [pa.array(list(map(make, ids, decoded)), kind) for _, kind, make in outputs.values()],
                names=[key, "n_tokens", *outputs])

    kind = docs.schema[key].dataType.simpleString()
    columns = "".join(f", {name} {kind}" for name, (kind, _, _) in outputs.items())
    return map_text(docs, [key, text], f"`{key}` {kind}, n_tokens long{columns}", run, text)
