"""Near-duplicate vectors by an inverted multi-index.

Each half of the unit vectors has a codebook of its own; a pair of nearest
codes is a vector's cell. From every vector the cells are visited in the order
of their distance, and the walk ends at a margin that was fitted so that the
``recall`` wanted is reached for pairs at the very limit. Vectors are compared
with all members of the cells they visit, in double precision, so every link
found is true.

Equal vectors are compared once and always linked. Vectors that are null, zero
or hold a null or non-finite component link with nothing; shorter ones count
as filled up with zeros. Keys are integers, unique and never null.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import discard, saved
from gridlens.llm.near_duplicates import connected

#: Vectors that a cell should hold, and vectors and visitors compared at a time.
CELL, MEMBERS, VISITORS = 64, 1024, 2048
#: Bytes of vectors that codebooks and margin are fitted to, and the largest codebook.
SAMPLE_BYTES, CODES = 16 << 20, 1024


def squares(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distance of each row from each code."""
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ codes.T + (codes ** 2).sum(1)


def codebook(rows: np.ndarray, count: int, random: np.random.Generator, turns: int = 12) -> np.ndarray:
    """Centres of ``count`` groups of like rows."""
    codes = rows[random.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(turns):
        nearest = squares(rows, codes).argmin(1)
        size = np.bincount(nearest, minlength=len(codes))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(size)
        sums = np.add.reduceat(rows[order], (np.cumsum(size) - size)[filled])
        codes[filled] = sums / size[filled, None]
    return codes


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how much farther than its own cell a vector looks."""

    left: np.ndarray
    right: np.ndarray
    margin: float = 0.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return squares(vectors[:, :half], self.left), squares(vectors[:, half:], self.right)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest cell of each vector."""
        left, right = self.distances(vectors)
        return left.argmin(1) * len(self.right) + right.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every visit, nearest cells first.

        Both lists of codes are sorted by distance. The walk takes the next
        code of the left list as long as it is within the margin together with
        the nearest right one, and there goes along the right list.
        """
        left, right = self.distances(vectors)
        far_left, far_right = left - left.min(1, keepdims=True), right - right.min(1, keepdims=True)
        row, a = np.nonzero(far_left <= self.margin)
        open_row, b = np.nonzero(far_right <= self.margin)
        first = np.searchsorted(open_row, np.arange(len(vectors) + 1))
        count = np.diff(first)[row]
        pair = np.repeat(np.arange(len(row)), count)
        other = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count) + first[row][pair]
        total = far_left[row, a][pair] + far_right[open_row, b][other]
        use = np.flatnonzero(total <= self.margin)
        use = use[np.lexsort((total[use], row[pair[use]]))]
        return row[pair[use]], a[pair[use]] * len(self.right) + b[other[use]]

    @staticmethod
    def fit(sample: np.ndarray, vectors: int, cosine: float, recall: float) -> MultiIndex:
        """An index for so many ``vectors``, whose walk finds the share ``recall``
        of pairs at the limit: sampled vectors, each turned by that angle in a
        random direction."""
        random, half = np.random.default_rng(7), -(-sample.shape[1] // 2)
        codes = int(np.clip(np.sqrt(vectors / CELL), 1, CODES))
        index = MultiIndex(codebook(sample[:, :half], codes, random), codebook(sample[:, half:], codes, random))
        some = sample[:4096]
        aside = random.normal(size=some.shape)
        aside -= (aside * some).sum(1, keepdims=True) * some
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        turned = cosine * some + np.sqrt(1 - cosine ** 2) * aside
        needed = np.minimum(index.farther(some, turned), index.farther(turned, some))
        index.margin = float(np.quantile(needed, recall)) + 1e-9
        return index

    def farther(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Margin that each vector needs to visit the other's cell."""
        own, cell = self.distances(vectors), self.home(others)
        rows = np.arange(len(vectors))
        return (own[0][rows, cell // len(self.right)] - own[0].min(1)) + (own[1][rows, cell % len(self.right)] - own[1].min(1))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision."""
    sizes = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy()
    out /= np.abs(out).max(1, initial=0, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def smallest_reachable(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` places the smallest that the links a-b lead to."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def links(vectors: DataFrame, width: int, cosine: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """For distinct ``vectors`` (key, n, vector): how many are linked with each
    (key, n_links), copies counted, and links (a, b) that connect the same groups."""
    spark = vectors.sparkSession
    total = vectors.count()
    rows = min(total, max(1, SAMPLE_BYTES // (8 * width)))
    sample = vectors.select("vector").orderBy(F.xxhash64("key"), "key").limit(rows).toArrow().column(0).combine_chunks()
    index = spark.sparkContext.broadcast(MultiIndex.fit(unit_rows(sample, width), total, cosine, recall))  # at most 2 x CODES codes

    def walk(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                unit = unit_rows(some.column("vector"), width)
                row, cell = index.value.visits(unit)
                cells = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(unit) + 1)).astype(np.int32)), pa.array(cell))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(index.value.home(unit)), cells], names=[*some.schema.names, "home", "cells"])

    kind = vectors.schema["vector"].dataType.simpleString()
    walks = saved(vectors.mapInArrow(walk, f"key long, n long, vector {kind}, home long, cells array<long>"))
    members = walks.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("members"))
    visitors = walks.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("visitors"))
    # Full cells are cut into parts, and every part of members meets every part of visitors.
    parts = saved(members.join(visitors, "cell").select(
        "cell", F.ceil(F.col("members") / MEMBERS).alias("parts"), F.ceil(F.col("visitors") / VISITORS).alias("turns")))
    deal = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = (walks.withColumnRenamed("home", "cell").join(parts, "cell")
            .select("cell", deal("parts").alias("part"), every("turns").alias("turn"), "key", "n", "vector", "cells"))
    asking = (walks.select("key", "n", "vector", "home", F.explode("cells").alias("cell")).join(parts, "cell")
              .select("cell", every("parts").alias("part"), deal("turns").alias("turn"),
                      *(F.col(c).alias(f"own_{c}") for c in ("key", "n", "vector", "home"))))

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not len(asked) or not len(known):
            return pa.table({"key": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64())})
        (key_a, n_a, home), (key_b, n_b) = ([t.column(c).to_numpy() for c in names] for t, names in (
            (asked, ("own_key", "own_n", "own_home")), (known, ("key", "n"))))
        one, two = (unit_rows(c.combine_chunks(), width) for c in (asked.column("own_vector"), known.column("vector")))
        a, b = np.nonzero(one @ two.T >= cosine)
        other = key_a[a] != key_b[b]
        a, b = a[other], b[other]
        # A link is counted for both ends here, unless the member finds the visitor itself.
        homes, place = np.unique(home, return_inverse=True)
        cells = known.column("cells").combine_chunks()
        owner, cell = np.repeat(np.arange(len(known)), pc.list_value_length(cells).to_numpy()), cells.flatten().to_numpy()
        at = np.minimum(np.searchsorted(homes, cell), len(homes) - 1)
        finds = np.zeros((len(known), len(homes)), bool)
        known_home = homes[at] == cell
        finds[owner[known_home], at[known_home]] = True
        alone = ~finds[b, place[a]]
        count_a = np.bincount(a, n_b[b], len(asked))
        count_b = np.bincount(b[alone], n_a[a[alone]], len(known))
        keys, where = np.unique(np.concatenate([key_a, key_b]), return_inverse=True)
        count = np.bincount(where, np.concatenate([count_a, count_b]), len(keys)).astype(np.int64)
        root = keys[smallest_reachable(where[a], where[len(asked) + b], len(keys))]
        some = (count > 0) | (root != keys)
        return pa.table({"key": keys[some], "root": root[some], "n_links": count[some]})

    found = saved(asking.groupBy("cell", "part", "turn").cogroup(held.groupBy("cell", "part", "turn"))
                  .applyInArrow(compare, "key long, root long, n_links long"))
    discard(walks, parts)
    return (found.groupBy("key").agg(F.sum("n_links").alias("n_links")),
            found.where("key != root").select(F.col("root").alias("a"), F.col("key").alias("b")).distinct())


def groups(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector with its number of links and the smallest key it is connected with."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = F.forall(vector, lambda x: F.coalesce(sound(x), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    keys = F.col(key).cast("long").alias("key")
    usable = vectors.where(F.col(vector).isNotNull() & good).select(keys, F.col(vector).alias("vector"))
    distinct = saved(usable.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("n")).select("key", "n", "vector"))
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    first = usable.join(distinct.select("vector", F.col("key").alias("first"), "n"), "vector").select("key", "first", "n")
    if width is None:
        first = first.select("key", "first", F.lit(0).alias("n_links"), F.col("first").alias("component"))
    else:
        counts, joins = links(distinct, width, cosine, recall)
        first = (first.join(counts.withColumnRenamed("key", "first"), "first", "left")
                 .join(connected(joins).select(F.col("key").alias("first"), F.col("class").alias("component")), "first", "left")
                 .select("key", "first", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                         F.coalesce("component", "first").alias("component")))
    kind = vectors.schema[key].dataType
    return (vectors.select(keys).join(first, "key", "left")
            .select(F.col("key").cast(kind).alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "key").cast(kind).alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
