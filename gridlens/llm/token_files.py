"""Token ids of a corpus in files of fixed-width bit-packed integers.

Every id takes the fewest bits that the vocabulary needs. A file holds blocks
of ids, each starting on a whole byte, then an index: the documents' keys and
where each begins, and the blocks' offsets. So numpy unpacks a block at once,
and any range of ids can be read without the rest.

Documents lie in ascending order of their keys over all files; copies of a
key are ordered by text. A null text counts as empty, and every document ends
with one end id, so each has at least one. An empty table gives no documents.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import parallelism, text_slices
from gridlens.llm.byte_level import TextEncoder

MAGIC = b"IDBITS01"
#: Ids in a block; a multiple of 8, so any width fills whole bytes.
BLOCK_IDS = 1 << 16
#: Text encoded at a time; the more, the fewer distinct words are looked up.
TEXT_BYTES = 1 << 22
TRAILER = struct.Struct("<QQQII8s")  # ids, documents, index offset, bits, ids in a block, magic


def id_bits(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide integers, lowest bit first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, :bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    out = np.zeros((count, 4), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    if bits % 8 == 0:
        out[:, :bits // 8] = raw[:count * bits // 8].reshape(count, -1)
    else:
        flags = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        whole = np.packbits(flags, axis=1, bitorder="little")
        out[:, :whole.shape[1]] = whole
    return out.view("<u4").ravel()


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]], bits: int) -> tuple[int, int]:
    """Write documents in the order given; returns how many and their ids."""
    store, name = fs.FileSystem.from_uri(path)
    keys, starts, offsets = [], [0], [0]
    rest: list[np.ndarray] = []
    held = 0
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        def flush(last: bool) -> None:
            nonlocal rest, held
            ids = np.concatenate([np.empty(0, np.uint32), *rest])
            whole = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                data = pack(ids[at:min(at + BLOCK_IDS, whole)], bits)
                out.write(data)
                offsets.append(offsets[-1] + len(data))
            rest, held = [ids[whole:]], len(ids) - whole

        for key, ids in documents:
            keys.append(key)
            starts.append(starts[-1] + len(ids))
            rest.append(ids)
            held += len(ids)
            if held >= 16 * BLOCK_IDS:
                flush(False)
        flush(True)
        for part in (keys, starts, offsets):
            out.write(np.array(part, "<i8").tobytes())
        out.write(TRAILER.pack(starts[-1], len(keys), offsets[-1], bits, BLOCK_IDS, MAGIC))
    return len(keys), starts[-1]


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        end = self.file.size() - TRAILER.size
        self.count, documents, at, self.bits, self.block, magic = TRAILER.unpack(
            self.file.read_at(TRAILER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = np.frombuffer(self.file.read_at(end - at, at), "<i8")
        self.keys, self.starts, self.offsets = np.split(index, [documents, 2 * documents + 1])
        self.cached: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint32))

    def block_ids(self, number: int) -> np.ndarray:
        """All ids of one block."""
        if self.cached[0] != number:
            start, end = map(int, self.offsets[number:number + 2])
            count = min(self.block, self.count - number * self.block)
            self.cached = number, unpack(self.file.read_at(end - start, start), self.bits, count)
        return self.cached[1]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``."""
        parts = [np.empty(0, np.uint32)]
        while start < end:
            number, at = divmod(start, self.block)
            stop = min(end, (number + 1) * self.block)
            parts.append(self.block_ids(number)[at:at + stop - start])
            start = stop
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def encoder(name: str) -> TextEncoder:
    """One tokenizer and its memory for all tasks of a worker."""
    return TextEncoder(SparkFiles.get(name))


def write(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
          key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids of the corpus under ``folder``.

    Keys are integers and never null. Each task writes files of its own
    name; only files that its successful attempt reports enter the manifest,
    so lost executors and repeated tasks leave no wrong rows.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]

    def run(batches):
        encode = encoder(name)
        first: list[int] = []

        def documents():
            for batch in text_slices(batches, text, most=TEXT_BYTES):
                for number, ids in zip(batch.column(key).to_pylist(), encode(batch.column(text).to_pylist())):
                    first[:] = first or [number]
                    yield number, np.append(ids, np.uint32(end_id))

        path = f"{folder}/files/{uuid.uuid4().hex}.ids"
        count, ids = write_file(path, documents(), id_bits(len(encode.lengths)))
        if count:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_key": first, "documents": [count], "ids": [ids]})

    files = (docs.select(F.col(key).cast("long").alias(key), text)
             .repartitionByRange(parallelism(spark), key).sortWithinPartitions(key, text)
             .mapInArrow(run, "path string, first_key long, documents long, ids long"))
    files.write.parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: key, start, n_tokens, ids and their CRC-32.

    ``start`` counts the ids of all documents before. The running total is
    over files, one row each. ``ids`` are little-endian unsigned 32-bit.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("ids").over(Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches):
        for batch in batches:
            for path, base in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                for at in range(0, len(file.keys), 500):
                    bounds = file.starts[at:at + 501].tolist()
                    data = [file.ids(a, b).tobytes() for a, b in zip(bounds, bounds[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array(file.keys[at:at + 500]),
                        "start": pa.array([base + a for a in bounds[:-1]], pa.int64()),
                        "n_tokens": pa.array([len(d) // 4 for d in data], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(d) for d in data], pa.int64()),
                        "ids": pa.array(data, pa.binary())})

    return (placed.repartition(parallelism(spark), "path")
            .mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long, ids binary"))
