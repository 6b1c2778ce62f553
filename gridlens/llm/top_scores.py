"""Exact highest inner products from bounds over sorted lists.

Vectors are dealt into shards, queries into blocks, and each pair of them is
one group of work. In a shard every component has a list sorted by value. A
query counts as known what the best ends of its lists hold, to equal depth;
that gives each vector a lower and an upper bound. It stops once no vector
outside a small set can still be among the best; the scores of that set are
then summed in full. The bounds of a depth are computed for a whole block of
queries at once, as products of the shard's matrix with unknown entries masked.

Components become floor(scale * x). Vectors that are null or hold a null or
non-finite component take no part; a shorter vector counts as filled up with
zeros. Equal scores go to the smaller key. Rows with the query's own key are
no candidates. Fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import saved

SHARD, QUERIES = 4096, 1024


class SortedLists:
    """The vectors of one shard, each component a list sorted by value."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors, self.plain = keys, vectors, vectors.astype(np.float32)
        order = np.argsort(vectors, 0, kind="stable")
        self.sorted = np.take_along_axis(self.plain, order, 0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(keys))[:, None], 0)

    def bounds(self, depth: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score of each vector (row) for each query (column)
        after reading ``depth`` entries of every list from its best end."""
        size = len(self.keys)
        low = high = 0
        for sign, read, front, worst in (
                (1, self.place >= size - depth, max(size - depth - 1, 0), 0),
                (-1, self.place < depth, min(depth, size - 1), size - 1)):
            weight = np.where(queries * sign > 0, queries, 0).astype(np.float32).T
            unread = (~read).astype(np.float32)
            known = (self.plain * read) @ weight
            low = low + known + unread @ (weight * self.sorted[worst][:, None])
            high = high + known + unread @ (weight * self.sorted[front][:, None])
        return low, high

    def best(self, own: np.ndarray, queries: np.ndarray, count: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its key, and keys and scores of its best candidates."""
        out, size = [], len(self.keys)
        waiting = np.arange(len(own))
        # What rounding to single precision can move a bound by.
        slack = 1e-5 * (np.abs(queries).astype(float) @ np.abs(self.vectors).max(0, initial=0)) + 1e-3
        for depth in (size // 8, size // 4, size // 2, size):
            if not len(waiting):
                break
            low, high = self.bounds(depth, queries[waiting])
            same = self.keys[:, None] == own[waiting]
            low[same] = high[same] = -np.inf
            bar = np.partition(low, -count, 0)[-count] if size >= count else np.full(len(waiting), -np.inf)
            possible = (high >= bar - 2 * slack[waiting]) & ~same
            done = (possible.sum(0) <= max(64, 4 * count)) | (depth == size)
            for column in np.flatnonzero(done):
                query = waiting[column]
                rows = np.flatnonzero(possible[:, column])
                full = self.vectors[rows] @ queries[query]
                first = np.lexsort((self.keys[rows], -full))[:count]
                out.append((own[query], self.keys[rows][first], full[first]))
            waiting = waiting[~done]
        return out


def top_scores(vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256,
               key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` best candidates of each query: query_id, rank, key, score."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = saved(vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(sound(x), F.lit(False))))
                  .select(F.col(key).cast("long").alias("key"), is_query.alias("is_query"),
                          F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    sizes = whole.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = -(-sizes.all // SHARD) or 1, -(-sizes.queries // QUERIES) or 1
    home = lambda n: F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = whole.select("key", "vector", home(shards).alias("shard"), every(blocks).alias("block"))
    queries = whole.where("is_query").select("key", "vector", home(blocks).alias("block"), every(shards).alias("shard"))

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        rows = table.column("vector").combine_chunks()
        sizes = np.diff(rows.offsets.to_numpy())
        out = np.zeros((len(rows), width), np.int64)
        out[np.repeat(np.arange(len(rows)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
            rows.flatten().to_numpy()
        return out

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        width = max([0, *(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (asked, held))])
        lists = SortedLists(held.column("key").to_numpy(), matrix(held, width))
        found = lists.best(asked.column("key").to_numpy(), matrix(asked, width), count) if len(held) else []
        return pa.table({
            "query_id": pa.array(np.concatenate([np.empty(0, np.int64), *(np.full(len(k), own) for own, k, _ in found)])),
            "key": pa.array(np.concatenate([np.empty(0, np.int64), *(k for _, k, _ in found)])),
            "score": pa.array(np.concatenate([np.empty(0, np.int64), *(s for _, _, s in found)]))})

    found = (queries.groupBy("block", "shard").cogroup(candidates.groupBy("block", "shard"))
             .applyInArrow(search, "query_id long, key long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("key").alias(key), "score"))
