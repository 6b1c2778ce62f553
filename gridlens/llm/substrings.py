"""Remove passages of words that an earlier document has.

Recompression gives equal passages equal symbols. A window of words in which
some symbol was decided that no other document has can't stand in another
document; only the windows left over are compared, by a hash of all their
words. A word goes if any window over it also starts in a document with a
smaller key. Windows are judged on the input, so the order of removal plays
no part.

Words are those between ASCII white space, unchanged. Null, empty and blank
texts have no words; texts shorter than the window lose none. A passage that
repeats only within one document stays. Keys are integers and never null;
rows that repeat a key count as one document's copies, so none removes words
of another with the same key.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import discard, map_text, saved, slices
from gridlens.llm.hashing import prefix_sums, range_hashes, word_hashes
from gridlens.llm.recompression import name_sequences

#: Rounds of naming, and words that a symbol needs to be told apart by: short
#: ones are in many texts by chance.
WINDOW, ROUNDS, LEAST = 50, 6, 5


def decided_symbols(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols that a window can decide alone: name, text, low and high word."""
    found = name_sequences(words, np.repeat(np.arange(len(first) - 1), np.diff(first)), ROUNDS)
    inside = (found.low >= 0) & (found.high - found.low <= window) & (found.size >= LEAST)
    return found.name[inside], found.owner[inside], found.low[inside], found.high[inside]


def free_windows(low: np.ndarray, high: np.ndarray, owner: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Marks each word where a whole window starts that holds none of the ranges.

    ``low`` and ``high`` count the words of the range's own text.
    """
    first = np.cumsum(np.concatenate([[0], counts]))
    total = first[-1]
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, first[owner] + np.maximum(high - window, 0), 1)
    np.add.at(change, first[owner] + low + 1, -1)
    whole = np.arange(total) + window <= np.repeat(first[1:], counts)
    return whole & (np.cumsum(change)[:total] == 0)


def ragged(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    """One list for each row from values in the order of their rows."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def kept_text(text: str | None, starts: list[int], window: int = WINDOW) -> tuple[int, bytes]:
    """Number of words that the windows at ``starts`` cover, and the others."""
    words, out, at = (text or "").encode().split(), [], 0
    removed = 0
    for start in sorted(starts):
        out.extend(words[at:start])
        removed += start + window - max(at, start)
        at = max(at, start + window)
    return removed, b" ".join(out + words[at:])


def repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: ``documents`` has key, n_words, a digest of all its words
    and ``copied`` (an earlier document has exactly these words); ``starts``
    has the windows to remove from others: key, text, starts.
    """
    def sketch(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            words, first = word_hashes(texts)
            name, owner, low, high = decided_symbols(words, first, window)
            yield pa.RecordBatch.from_arrays([
                batch.column(key).cast(pa.int64()), pa.array(np.diff(first)),
                pa.array([hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in texts], pa.string()),
                ragged(name.view(np.int64), owner, len(texts)),
                ragged((low - first[owner]).astype(np.int32), owner, len(texts)),
                ragged((high - low).astype(np.int8), owner, len(texts))],
                names=["key", "n_words", "sha256", "names", "lows", "lengths"])

    sketches = saved(map_text(docs, [key, text], "key long, n_words long, sha256 string, "
                              "names array<long>, lows array<int>, lengths array<byte>", sketch, text))
    earliest = sketches.groupBy("sha256").agg(F.min("key").alias("earliest"))
    documents = saved(sketches.select("key", "n_words", "sha256").join(earliest, "sha256")
                      .select("key", "n_words", "sha256",
                              ((F.col("n_words") >= window) & (F.col("earliest") < F.col("key"))).alias("copied")))
    others = documents.where(~F.col("copied") & (F.col("n_words") >= window)).select("key", "n_words")

    # Symbols of one document only, back at that document.
    names = (sketches.join(others.select("key"), "key", "left_semi")
             .select("key", F.explode(F.arrays_zip("names", "lows", "lengths")).alias("s"))
             .select("key", "s.names", F.struct("s.lows", "s.lengths").alias("place")))
    own = (names.groupBy("names").agg(F.min("key").alias("key"), F.max("key").alias("last"), F.min("place").alias("place"))
           .where(F.col("key") == F.col("last")).groupBy("key").agg(F.collect_list("place").alias("places")))

    def left_over(batches):
        for batch in (part for b in batches for part in slices(b, b.column("n_words").to_numpy(), 1 << 18)):
            counts, places = batch.column("n_words").to_numpy(), batch.column("places")
            owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).fill_null(0).to_numpy())
            low, length = (c.to_numpy().astype(np.int64) for c in places.flatten().flatten())
            free = free_windows(low, low + length, owner, counts, window)
            starts, first = np.flatnonzero(free), np.cumsum(counts) - counts
            row = np.searchsorted(first, starts, "right") - 1
            out = ragged((starts - first[row]).astype(np.int32), row, batch.num_rows)
            some = pc.greater(pc.list_value_length(out), 0)
            yield pa.RecordBatch.from_arrays([batch.column("key"), out], names=["key", "open"]).filter(some)

    wanted = others.join(own, "key", "left").mapInArrow(left_over, "key long, open array<int>")
    candidates = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(wanted, "key"))
    discard(sketches)

    def compared(batches):
        for batch in batches:
            words, first = word_hashes([t or "" for t in batch.column("text").to_pylist()])
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("open")).to_numpy())
            place = batch.column("open").flatten().to_numpy()
            starts = first[row] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_hashes(prefix_sums(words), starts, starts + window).view(np.int64)),
                 pa.array(batch.column("key").to_numpy()[row]), pa.array(place)], names=["window", "key", "start"])

    windows = map_text(candidates, ["key", "text", "open"], "window long, key long, start int", compared)
    earlier = windows.groupBy("window").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b").select("window", "a")
    starts = saved(windows.join(earlier, "window").where(F.col("key") > F.col("a"))
                   .groupBy("key").agg(F.collect_set("start").alias("starts")))
    return documents, candidates.select("key", "text").join(starts, "key")


def removals(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What goes from each document: key, n_words, n_removed, kept_sha256."""
    documents, starts = repeats(docs, window, key, text)

    def cut(batches):
        for batch in batches:
            kept = [kept_text(t, s, window) for t, s in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([n for n, _ in kept], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for _, k in kept], pa.string())], names=["key", "removed", "kept"])

    changed = map_text(starts, ["key", "text", "starts"], "key long, removed long, kept string", cut)
    nothing = hashlib.sha256(b"").hexdigest()
    return documents.join(changed, "key", "left").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), nothing).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"))


def without_repeats(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without repeated passages, in the columns of ``docs``.

    Changed texts are their remaining words joined by spaces; documents of
    which nothing remains go.
    """
    documents, starts = repeats(docs, window, key, text)

    def cut(batches):
        for batch in batches:
            kept = [kept_text(t, s, window)[1].decode() for t, s in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(kept, pa.string())], names=["key", "kept"])

    changed = map_text(starts, ["key", "text", "starts"], "key long, kept string", cut)
    copies = documents.where("copied").select("key", F.lit("").alias("kept"))
    edits = changed.union(copies).select(F.col("key").alias("edit_key"), F.col("kept").alias("edit_text"))
    return (docs.join(edits, F.col(key) == F.col("edit_key"), "left")
            .where(F.col("edit_text").isNull() | (F.col("edit_text") != ""))
            .withColumn(text, F.coalesce("edit_text", text)).select(*docs.columns))
