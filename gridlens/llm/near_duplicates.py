"""Near duplicates by weighted MinHash with darts, banded joining and an exact check.

Each distinct run of five words is an element; how often a text has it is its
weight. Darts are thrown at it by
hashing, so the same element gets the same darts in every document, and more
of them hit where it weighs more; the earliest dart at each coordinate makes the signature, and only about
``k log k`` darts are needed for a document of any length. Documents that
agree on a band of coordinates share a bucket. Its members are compared with
leaders by the exact weighted Jaccard similarity of their elements, and links join
classes. Where members that didn't lead are still of several classes, a filter
on their rarest elements finds every pair that can be similar. So two similar
texts of a bucket always end in one class.

Words are those between ASCII white space, unchanged. Texts of equal words
are always one class. Texts of under five words have one element, all their
words; null, empty and blank texts have none and stay alone. Keys are
integers and never null; the class is named by its smallest key.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import discard, map_text, saved
from gridlens.llm.hashing import mix, range_hashes, prefix_sums, window_hashes, word_hashes

COORDINATES, BAND = 125, 5


def elements(texts: list[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``size`` words and the text each belongs to; a shorter
    text has one element, all its words."""
    hashes, first = word_hashes(texts)
    counts = np.diff(first)
    runs = window_hashes(hashes, size)
    owner = np.repeat(np.arange(len(texts)), counts)[:len(runs)]
    inside = np.arange(len(runs)) + size <= first[1:][owner] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = range_hashes(prefix_sums(hashes), first[short], first[short + 1])
    return np.concatenate([runs[inside], whole]), np.concatenate([owner[inside], short])


def weighted(items: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text, in order, and how often it has them."""
    order = np.lexsort((items, owner))
    items, owner = items[order], owner[order]
    first = np.ones(len(items), bool)
    first[1:] = (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    return items[at], owner[at], np.diff(np.append(at, len(items)))


def units(items: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut weighted elements into units with names of their own: names, texts, and room (1, or less for a last part)."""
    count = np.ceil(weights).astype(np.int64)
    level = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    names = mix(np.repeat(items, count) + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return names, np.repeat(owner, count), np.minimum(np.repeat(weights, count) - level, 1)


def throw_darts(items: np.ndarray, owner: np.ndarray, texts: int, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """Signature of each weighted set: for each coordinate the earliest dart.

    A whole unit of weight is a region of its own, and a last part of a unit
    takes only the darts that fall into it. Sets without items keep zeros.
    """
    items, owner, room = units(items, owner, weights)
    if (room == 1).all():
        room = None
    sizes = np.bincount(owner, minlength=texts)
    out = np.zeros((texts, k), np.uint64)
    until = (np.log(k) + 4) * k / np.maximum(sizes, 1)
    todo = sizes > 0
    while todo.any():
        use = np.flatnonzero(todo[owner])
        item, own, time = items[use], owner[use], np.zeros(len(use))
        space = None if room is None else room[use]
        darts, throw = [], 0
        while len(item):
            throw += 1
            code = mix(item ^ np.uint64(throw * 0xA24BAED4963EE407 & 0xFFFFFFFFFFFFFFFF))
            time = time - np.log(((code >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            early = time < until[own]
            item, own, time, code = item[early], own[early], time[early], code[early]
            name = mix(code + np.uint64(1))
            hit = slice(None)
            if space is not None:
                space = space[early]
                hit = (mix(code + np.uint64(2)) >> np.uint64(11)) * 2.0 ** -53 < space
            darts.append((time[hit], own[hit] * k + (name[hit] % np.uint64(k)).astype(np.int64), name[hit]))
        when, where, name = (np.concatenate(x) for x in zip(*darts))
        order = np.argsort(-when, kind="stable")  # of several darts at one place the last written stays
        found = np.zeros(texts * k, np.uint64)
        found[where[order]] = name[order] | np.uint64(1)
        found = found.reshape(texts, k)
        full = todo & found.all(1)
        out[full] = found[full]
        todo &= ~full
        until[todo] *= 2
    return out


def bands(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """Bucket names: one for each band, and one for each two bands in a row."""
    rows = signatures.reshape(len(signatures), -1, band)
    single = reduce(lambda a, b: mix(a * np.uint64(31) + b), np.moveaxis(rows, 2, 0),
                    np.arange(rows.shape[1], dtype=np.uint64))
    return np.concatenate([single, mix(single * np.uint64(33) + np.roll(single, 1, 1))], 1)


def connected(links: DataFrame) -> DataFrame:
    """Smallest key that each key of ``links`` (a, b) can reach: key, class.

    Each turn takes the smallest class among neighbours and then the class's
    own class, so long chains shorten quickly.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("class")).withColumnRenamed("a", "key"))
    moving = True
    while moving:
        near = (both.join(labels, both.b == labels.key).groupBy("a").agg(F.min("class").alias("near")))
        moved = labels.join(near, labels.key == near.a).select(
            "key", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        up = labels.select(F.col("key").alias("up_key"), F.col("class").alias("up"))
        after = saved(moved.join(up, moved["class"] == up.up_key).select(
            "key", "old", F.least("class", "up").alias("class")))
        discard(labels)
        labels, moving = after, not after.where(F.col("old") != F.col("class")).isEmpty()
    discard(both)
    return labels.select("key", "class")


def unsettled(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (bucket, key) of buckets with several classes, with the ``class`` of each key."""
    known = followers.join(labels, "key", "left").select("bucket", "key", F.coalesce("class", "key").alias("class"))
    mixed = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return known.join(mixed, "bucket", "left_semi")


def similar_by_rarest(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (key, class, text) of different classes that can be similar.

    With the elements of all texts in one order, the first that two similar
    texts share stands so early in both that enough others can follow. Rare
    elements come first, so few texts share an early one. Their frequencies
    are counted by hash slots: a collision changes the order, not the result.
    """
    slots = 1 << 20

    def distinct(some: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return units(*weighted(*elements(some.column("text").to_pylist())))[:2]

    def count(batches):
        total = np.zeros(slots, np.int64)
        for batch in batches:
            total += np.bincount((distinct(batch)[0] % np.uint64(slots)).astype(np.int64), minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    found = map_text(texts, ["text"], "slot long, n long", count).groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(slots, np.int64)
    frequency[found["slot"].to_numpy(np.int64)] = found["n"]
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def early(batches):
        for batch in batches:
            items, owner = distinct(batch)
            order = np.lexsort((items, shared.value[(items % np.uint64(slots)).astype(np.int64)], owner))
            items, owner = items[order], owner[order]
            sizes = np.bincount(owner, minlength=batch.num_rows)
            left = sizes[owner] - (np.arange(len(items)) - (np.cumsum(sizes) - sizes)[owner])
            use = left >= similarity * sizes[owner] - 1e-6
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(owner[use])), batch.column("class").take(pa.array(owner[use])),
                 pa.array(items[use].view(np.int64)), pa.array(left[use]), pa.array(sizes[owner[use]])],
                names=["key", "class", "item", "left", "size"])

    all_rows = saved(map_text(texts, ["key", "class", "text"], "key long, class long, item long, left long, size long", early))
    several = all_rows.groupBy("item").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rows = saved(all_rows.join(several, "item", "left_semi"))
    discard(all_rows)
    a, b = rows.alias("a"), rows.alias("b")
    enough = F.least("a.left", "b.left") >= similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    pairs = saved(a.join(b, (F.col("a.item") == F.col("b.item")) & (F.col("a.key") < F.col("b.key"))
                         & (F.col("a.class") != F.col("b.class")) & enough)
                  .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())
    discard(rows)
    return pairs


def classes(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: key, ``class_id`` and ``n_links``.

    ``n_links`` counts the verified links of the document's text to others.
    """
    def sketch(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            items, owner, weights = weighted(*elements(texts))
            names = bands(throw_darts(items, owner, len(texts), weights)).view(np.int64)
            words = [t.encode().split() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), pa.array([hashlib.sha256(b" ".join(w)).digest() if w else None for w in words], pa.binary()),
                 pa.FixedSizeListArray.from_arrays(pa.array(names.ravel()), names.shape[1]).cast(pa.list_(pa.int64()))],
                names=["key", "words", "bands"])

    sketches = saved(map_text(docs, [key, text], "key long, words binary, bands array<long>", sketch, text))
    texts = sketches.where("words is not null").groupBy("words").agg(F.min("key").alias("first"))
    members = saved(sketches.select("key", "words").join(texts, "words", "left").select("key", F.coalesce("first", "key").alias("first")))
    distinct = members.where("key = first").select("key").distinct()
    buckets = saved(sketches.where("words is not null").join(distinct, "key", "left_semi").select("key", F.explode("bands").alias("bucket")).distinct())
    discard(sketches)
    order = F.struct(F.xxhash64("key").alias("h"), F.col("key").alias("key"))
    leaders = saved(buckets.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.min(order).alias("any"))
                    .where(F.col("low") < F.col("high")).select("bucket", F.array_distinct(F.array("low", "any.key")).alias("leaders")))
    shared = saved(buckets.join(leaders, "bucket"))  # buckets of one member are most and not needed again
    discard(buckets, leaders)
    pairs = saved(shared.select("key", F.explode("leaders").alias("leader"))
                  .where(F.col("key") != F.col("leader"))
                  .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct())

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    whole = saved(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(wanted, "key"))

    def compare(batches):
        for some in batches:
            sides = [some.column(n).to_pylist() for n in ("text_a", "text_b")]
            items, owner, _ = units(*weighted(*elements(sides[0] + sides[1])))
            rows = owner % some.num_rows
            order = np.lexsort((items, rows))
            items, rows = items[order], rows[order]
            both = (items[1:] == items[:-1]) & (rows[1:] == rows[:-1])  # each unit stands once on a side
            common = np.bincount(rows[1:][both], minlength=some.num_rows)
            union = np.bincount(rows, minlength=some.num_rows) - common
            yield some.select(["a", "b"]).filter(pa.array(common >= similarity * union - 1e-9))

    left = whole.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = whole.select(F.col("key").alias("b"), F.col("text").alias("text_b"))

    def verified(pairs: DataFrame) -> DataFrame:
        return saved(map_text(pairs.join(left, "a").join(right, "b"), ["a", "b", "text_a", "text_b"],
                              "a long, b long", compare, "text_a", "text_b"))

    def degrees(links: DataFrame) -> DataFrame:
        return links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("n_links"))

    direct = verified(pairs)
    labels = connected(direct)
    followers = shared.where(~F.array_contains("leaders", F.col("key"))).select("bucket", "key")
    crowd = saved(unsettled(followers, labels))
    # The member with most links is mostly the text that the others were copied from.
    most = F.max(F.struct(F.coalesce("n_links", F.lit(0)), F.xxhash64("key"), "key", "class")).alias("most")
    central = saved(crowd.join(degrees(direct), crowd.key == F.col("first"), "left").groupBy("bucket").agg(most)
                    .select("bucket", F.col("most.key").alias("leader"), F.col("most.class").alias("leader_class")))
    again = saved(crowd.join(central, "bucket").where(F.col("class") != F.col("leader_class"))
                  .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
                  .join(pairs, ["a", "b"], "left_anti"))
    second = verified(again)
    links = direct.union(second)
    labels = connected(links)

    followers = crowd.join(central, "bucket").where(F.col("key") != F.col("leader"))
    rest = unsettled(followers.select("bucket", "key"), labels).select("key", "class").distinct()
    mixed = saved(whole.join(rest, "key"))
    last = similar_by_rarest(mixed, similarity)
    third = verified(last.join(pairs.union(again), ["a", "b"], "left_anti"))
    if not third.isEmpty():
        links = links.union(third)
        labels = connected(links)
    found = saved(labels.select(F.col("key").alias("first"), F.col("class").alias("class_id")).join(degrees(links), "first"))
    discard(shared, pairs, whole, crowd, central, again, mixed, last, direct, second, third)
    kind = docs.schema[key].dataType
    return members.join(found, "first", "left").select(
        F.col("key").cast(kind).alias(key), F.coalesce("class_id", "first").cast(kind).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
