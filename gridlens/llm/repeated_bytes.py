"""Remove bytes that lie in a long string which stands elsewhere too.

A byte goes if a string of ``length`` bytes over it also starts anywhere
else, in the same text or another; overlapping places count, strings never
cross texts, and they are judged on the input.

Places chosen by a hash of the bytes there serve as anchors, so equal strings
have equal anchors. Strings over an anchor that the corpus has once are
unique. The others form cells: neighbouring strings with the same first
anchor. Equal cells repeat as a whole; only where cells share an anchor but
differ are their strings compared one by one, each distinct cell once.

Null texts count as empty; texts shorter than ``length`` lose nothing. Keys
are integers, unique and never null.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import discard, map_text, saved
from gridlens.llm.hashing import BYTE_CODES, mix, prefix_sums, range_hashes
from gridlens.llm.substrings import free_windows, ragged

LENGTH = 400
#: Bytes that choose an anchor and name it; one place in ``EVERY`` is one.
ANCHOR, EVERY = 64, 64


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, where each text starts, and sums for hashing."""
    parts = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b"".join(parts), np.uint8)
    return raw, np.cumsum([0] + [len(p) for p in parts]), prefix_sums(BYTE_CODES[raw])


def anchors(raw: np.ndarray, first: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, name and text of all anchors. Their first eight bytes choose them."""
    eight, padded = np.empty(len(raw) + 8, np.uint64), raw.tobytes() + bytes(16)
    for at in range(8):
        some = eight[at::8]
        some[:] = np.frombuffer(padded, "<u8", len(some), at)
    at = np.flatnonzero(mix(eight[:len(raw)]) % np.uint64(EVERY) == 0)
    owner = np.searchsorted(first, at, "right") - 1
    inside = at + ANCHOR <= first[owner + 1]
    at = at[inside]
    return at, range_hashes(sums, at, at + ANCHOR), owner[inside]


def cells(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Runs of open strings with one first anchor: text's row, first and last
    start within the text, hash of all their bytes, name of the anchor (0: none)."""
    raw, first, sums = joined(batch.column("text").to_pylist())
    at, names, _ = anchors(raw, first, sums)
    row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("open")).to_numpy())
    place = batch.column("open").flatten().to_numpy().reshape(-1, 2)
    row, sizes = row[::2], place[:, 1] - place[:, 0] + 1
    starts = np.repeat(first[row] + place[:, 0], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(row, sizes)
    anchor = np.searchsorted(at, starts)
    held = np.append(at, np.iinfo(np.int64).max // 2)[anchor] + ANCHOR <= starts + length
    anchor = np.where(held, anchor, -1)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1
    name = np.where(anchor[begin] >= 0, np.append(names, np.uint64(0))[anchor[begin]], 0).astype(np.uint64)
    return (owner[begin], starts[begin] - first[owner[begin]], starts[end] - first[owner[begin]],
            range_hashes(sums, starts[begin], starts[end] + length), name)


def cut(text: str | None, spans: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed runs and what is left; ``spans`` has
    rows of first and last byte + 1."""
    raw = (text or "").encode()
    change = np.zeros(len(raw) + 1, np.int64)
    np.add.at(change, spans[:, 0], 1)
    np.add.at(change, spans[:, 1], -1)
    gone = np.cumsum(change)[:len(raw)] > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def repeated_spans(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """All texts (key, n_bytes, sha256), and those that lose bytes (key, text,
    spans: first byte and last byte + 1 of repeated strings, one after another)."""
    def sketch(batches):
        for batch in batches:
            texts = batch.column(text).to_pylist()
            raw, first, sums = joined(texts)
            at, names, owner = anchors(raw, first, sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), pa.array(np.diff(first)),
                 pa.array([hashlib.sha256((t or "").encode()).hexdigest() for t in texts], pa.string()),
                 ragged(names.view(np.int64), owner, len(texts)), ragged((at - first[owner]).astype(np.int32), owner, len(texts))],
                names=["key", "n_bytes", "sha256", "names", "places"])

    sketches = saved(map_text(docs, [key, text], "key long, n_bytes long, sha256 string, names array<long>, places array<int>",
                              sketch, text))
    long = sketches.where(F.col("n_bytes") >= length)
    once = (long.select("key", F.explode(F.arrays_zip("names", "places")).alias("s")).groupBy("s.names")
            .agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("s.places").alias("place"))
            .where("n = 1").groupBy("key").agg(F.collect_list("place").alias("places")))

    def left_over(batches):
        for batch in batches:
            sizes, places = batch.column("n_bytes").to_numpy(), batch.column("places")
            for at in range(batch.num_rows):  # a mark for each byte of one text at a time
                place = np.array(places[at].as_py() or [], np.int64)
                free = free_windows(place, place + ANCHOR, np.zeros(len(place), np.int64), sizes[at:at + 1], length)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
                if len(edges):
                    edges[1::2] -= 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").slice(at, 1), pa.array([edges.astype(np.int32)], pa.list_(pa.int32()))], names=["key", "open"])

    wanted = long.select("key", "n_bytes").join(once, "key", "left").mapInArrow(left_over, "key long, open array<int>")
    candidates = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(wanted, "key"))
    documents = saved(sketches.select("key", "n_bytes", "sha256"))
    discard(sketches)

    def as_cells(batches):
        for batch in batches:
            row, low, high, cell, name = cells(batch, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("key").to_numpy()[row]), pa.array(low), pa.array(high),
                 pa.array(cell.view(np.int64)), pa.array(name.view(np.int64))], names=["key", "low", "high", "cell", "name"])

    found = saved(map_text(candidates, ["key", "text", "open"], "key long, low long, high long, cell long, name long", as_cells))
    distinct = found.groupBy("cell", "name").agg(F.count("*").alias("n"), F.min(F.struct("key", "low", "high")).alias("one"))
    differ = distinct.groupBy("name").agg(F.count("*").alias("cells")).where("cells > 1 or name = 0").select("name")
    single = saved(distinct.join(differ, "name").select("one.*", (F.col("n") > 1).alias("whole")))
    spots = single.groupBy("key").agg(F.collect_list(F.struct("low", "high", F.col("whole").cast("long").alias("whole"))).alias("cells"))

    def strings(batches):
        for batch in batches:
            _, first, sums = joined(batch.column("text").to_pylist())
            count = pc.list_value_length(batch.column("cells")).to_numpy()
            low, high, whole = (c.to_numpy() for c in batch.column("cells").flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), count)
            sizes = high - low + 1
            place = np.repeat(low, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            owner = np.repeat(row, sizes)
            at = first[owner] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_hashes(sums, at, at + length).view(np.int64)), pa.array(batch.column("key").to_numpy()[owner]),
                 pa.array(place), pa.array(np.repeat(whole, sizes) == 1)], names=["string", "key", "low", "whole"])

    each = saved(map_text(candidates.select("key", "text").join(spots, "key"), ["key", "text", "cells"],
                          "string long, key long, low long, whole boolean", strings))
    discard(single)
    again = each.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    parts = each.where("not whole").join(again, "string").select("key", "low", F.col("low").alias("high"))
    copies = found.join(distinct.where("n > 1").select("cell", "name"), ["cell", "name"]).select("key", "low", "high")
    repeated = saved(parts.union(copies))
    discard(found, each)
    spans = saved(repeated.groupBy("key").agg(F.flatten(F.collect_list(F.array("low", F.col("high") + length))).alias("spans")))
    discard(repeated)
    return documents, candidates.select("key", "text").join(spans, "key")


def removals(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What goes from each text: key, n_bytes, n_removed, n_spans, kept_sha256."""
    documents, changed = repeated_spans(docs, length, key, text)

    def digest(batches):
        for batch in batches:
            rows = [cut(t, np.array(s).reshape(-1, 2)) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r[2]).hexdigest() for r in rows], pa.string())], names=["key", "removed", "runs", "kept"])

    lost = map_text(changed, ["key", "text", "spans"], "key long, removed long, runs long, kept string", digest)
    return documents.join(lost, "key", "left").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"), F.coalesce("kept", "sha256").alias("kept_sha256"))
