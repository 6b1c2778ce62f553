"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples. A word also weighs
more, the more unevenly it is spread over toxic and other examples: without
that, texts are near if they share a subject, whatever their tone. Words that
no example has weigh nothing.

The examples lie in an inverted index. Rare words have short lists, read in
full. For common words the examples are cut into blocks; a word's highest
weight in a block bounds every cosine there, so blocks that can't reach a
text's nearest examples are left out and the nearest ones are exact. The
neighbours vote, closer ones more, and the vote is turned into a probability
that holds for the labels' real proportions.

Null texts count as empty. A text that shares no word with any example has no
neighbour and gets the share of toxic labels as its score, as does every text
when only one class is labelled (0 without any label). Ties between
neighbours go to the earlier example of the index. A key with several labels
is toxic if one of them says so.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import map_text
from gridlens.llm.language import PLAIN

BLOCK = 64
#: Words in more than one of so many examples are common.
COMMON = 32
#: Parts of the examples that are scored by the others to fit the probabilities.
PARTS = 5
#: Texts compared with the examples at a time.
BATCH = 250


def plain(text: str | None) -> bytes:
    """The text in small letters, with spaces for all other ASCII characters."""
    return (text or "").lower().encode().translate(PLAIN)


@dataclass
class Counts:
    """How often texts have words: one entry for each text's row and word."""

    row: np.ndarray
    word: np.ndarray
    count: np.ndarray
    rows: int

    def take(self, chosen: np.ndarray) -> Counts:
        """The chosen rows, numbered anew in their order."""
        place = np.full(self.rows, -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.row] >= 0
        return Counts(place[self.row[kept]], self.word[kept], self.count[kept], len(chosen))

    def weights(self, worth: np.ndarray) -> np.ndarray:
        """Each entry's weight in its text's unit vector."""
        weight = np.log1p(self.count) * worth[self.word]
        norm = np.sqrt(np.bincount(self.row, weight ** 2, self.rows))
        return weight / np.maximum(norm, 1e-12)[self.row]


def known_words(texts: list[str | None], vocabulary: pa.Array) -> Counts:
    """Counts of the vocabulary's words in some texts."""
    parts = pc.ascii_split_whitespace(pa.array([plain(t) for t in texts], pa.large_binary()).cast(pa.large_string()))
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    word = pc.index_in(parts.flatten(), vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    size, found = max(len(vocabulary), 1), word >= 0
    both, count = np.unique(row[found] * size + word[found], return_counts=True)
    return Counts(both // size, both % size, count, len(texts))


def unevenness(words: Counts, toxic: np.ndarray, size: int) -> np.ndarray:
    """Root of each word's chi-squared statistic over the two classes of examples."""
    has, bad = np.bincount(words.word, minlength=size), np.bincount(words.word, toxic[words.row], size)
    rows, share = words.rows, toxic.mean()
    spread = has * share * (1 - share) * np.maximum(rows - has, 1) / rows
    return np.abs(bad - has * share) / np.sqrt(np.maximum(spread, 1e-12))


class BlockIndex:
    """Labelled examples as unit vectors, found by their words."""

    def __init__(self, keys: np.ndarray, toxic: np.ndarray, words: Counts, idf: np.ndarray):
        """Like examples stand together, which keeps the blocks' bounds low."""
        self.worth = idf * unevenness(words, toxic, len(idf))
        weight = words.weights(self.worth)
        heaviest = np.zeros(words.rows, np.int64)
        rising = np.lexsort((words.word, weight))
        heaviest[words.row[rising]] = words.word[rising]
        order = np.lexsort((keys, heaviest, toxic))
        self.keys, self.toxic = keys[order], toxic[order]
        place = np.argsort(order)[words.row]

        lists = np.bincount(words.word, minlength=len(idf))
        common = np.flatnonzero(lists * COMMON > words.rows)
        self.common = np.full(len(idf), -1)
        self.common[common] = np.arange(len(common))
        often = self.common[words.word] >= 0
        self.table = np.zeros((len(common), words.rows), np.float32)
        self.table[self.common[words.word[often]], place[often]] = weight[often]
        self.ceilings = np.maximum.reduceat(self.table, np.arange(0, words.rows, BLOCK), 1)

        by_word = np.flatnonzero(~often)[np.argsort(words.word[~often], kind="stable")]
        self.examples, self.weights = place[by_word].astype(np.int32), weight[by_word].astype(np.float32)
        self.ends = np.cumsum(np.where(self.common >= 0, 0, lists))

    def nearest(self, words: Counts, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the nearest examples, -1 where there are fewer."""
        weight, many = words.weights(self.worth), len(self.keys)
        often = self.common[words.word] >= 0
        queries = np.zeros((words.rows, len(self.table)), np.float32)
        queries[words.row[often], self.common[words.word[often]]] = weight[often]

        word, row, weight = words.word[~often], words.row[~often], weight[~often]
        end = self.ends[word]
        length = end - np.where(word > 0, self.ends[word - 1], 0)
        entry = np.arange(length.sum()) + np.repeat(end - np.cumsum(length), length)
        found = np.bincount(np.repeat(row, length) * many + self.examples[entry],
                            np.repeat(weight, length) * self.weights[entry], words.rows * many)
        found = found.reshape(words.rows, many).astype(np.float32)

        starts = np.arange(0, many, BLOCK)
        bounds = (queries @ self.ceilings + np.maximum.reduceat(found, starts, 1)) * 1.0001  # above any rounding
        cosines = np.zeros((words.rows, count), np.float32)
        places = np.full((words.rows, count), -1)
        for block, start in enumerate(starts):
            rows = np.flatnonzero(bounds[:, block] > cosines[:, -1])
            if not len(rows):
                continue
            part = slice(start, start + BLOCK)
            exact = found[rows, part] + queries[rows] @ self.table[:, part]
            both = np.concatenate([cosines[rows], exact], 1)
            where = np.concatenate([places[rows], np.broadcast_to(np.arange(many)[part], exact.shape)], 1)
            best = np.argsort(-both, 1, kind="stable")[:, :count]
            cosines[rows] = np.take_along_axis(both, best, 1)
            places[rows] = np.where(cosines[rows] > 0, np.take_along_axis(where, best, 1), -1)
        return cosines, places

    def votes(self, cosines: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log odds of the neighbours' votes, weighted by closeness."""
        weight = np.where(places >= 0, 1 / (1.02 - np.minimum(cosines, 1)), 0)
        toxic = (weight * self.toxic[places]).sum(1)
        part = (toxic + 0.5) / (weight.sum(1) + 1)
        return np.log(part / (1 - part))


@dataclass
class ToxicityModel:
    """Vocabulary, examples and calibration."""

    vocabulary: pa.Array
    index: BlockIndex | None
    share: float
    neighbours: int
    curve: tuple[float, float] = (1.0, 0.0)

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[int]]]:
        """Probability of the toxic label, and the keys of the nearest examples."""
        if self.index is None:
            return np.full(len(texts), self.share), [[] for _ in texts]
        cosines, places = self.index.nearest(known_words(texts, self.vocabulary), self.neighbours)
        slope, shift = self.curve
        score = 1 / (1 + np.exp(-(slope * self.index.votes(cosines, places) + shift)))
        score = np.where(places[:, 0] >= 0, score, self.share)
        return score, [self.index.keys[p[p >= 0][:3]].tolist() for p in places]


def calibration(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic curve from votes to probability at the labels' real share."""
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    x, beta = np.stack([votes, np.ones_like(votes)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(bend, slope), -2, 2)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 2000, neighbours: int = 25,
          key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Examples, word weights and calibration from labelled texts.

    At most ``per_class`` examples of each class are taken, those with the
    smallest hashed keys; only they pass through the driver. In how many
    texts each of their words occurs is counted over all of ``docs``.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("long").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    some = [known.where(F.col("toxic") == side).orderBy(F.xxhash64(key), key).limit(per_class) for side in (0, 1)]

    def counted(batches):
        for batch in batches:
            found = [Counter(plain(t).decode().split(" ")) for t in batch.column(text).to_pylist()]
            for words in found:
                words.pop("", None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).cast(pa.int64()), batch.column("toxic"),
                 pa.array([list(f) for f in found], pa.list_(pa.string())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], names=["key", "toxic", "words", "counts"])

    labelled = docs.select(key, text).join(F.broadcast(some[0].union(some[1])), key)  # at most 2 * per_class keys
    examples = map_text(labelled, [key, text, "toxic"], "key long, toxic long, words array<string>, counts array<long>",
                        counted, text).toArrow().combine_chunks().sort_by("key")
    toxic = examples["toxic"].to_numpy()
    lists = examples["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    if len(np.unique(toxic)) < 2 or not len(coded):
        return ToxicityModel(pa.array([], pa.string()), None, share, neighbours)
    words = Counts(np.repeat(np.arange(len(toxic)), pc.list_value_length(lists).to_numpy()),
                   coded.indices.to_numpy().astype(np.int64), examples["counts"].combine_chunks().flatten().to_numpy(), len(toxic))
    vocabulary = coded.dictionary
    shared = spark.sparkContext.broadcast(vocabulary)  # bounded by the examples

    def occurrences(batches):
        total = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            found = known_words(batch.column(text).to_pylist(), shared.value)
            total[:-1] += np.bincount(found.word, minlength=len(shared.value))
            total[-1] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["word", "n"])

    sums = map_text(docs, [text], "word long, n long", occurrences, text).groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(vocabulary) + 1)
    counts[sums["word"].to_numpy()] += sums["n"].to_numpy()
    idf = np.log(counts[-1] / counts[:-1]).clip(0.01)

    keys, part = examples["key"].to_numpy(), np.zeros(len(toxic), np.int64)
    for side in (0, 1):
        part[toxic == side] = np.arange((toxic == side).sum()) % PARTS
    votes = np.zeros(len(toxic))
    for number in range(PARTS):  # word weights must not come from the examples they are tried on
        own, others = np.flatnonzero(part == number), np.flatnonzero(part != number)
        if len(own) and len(others):
            index = BlockIndex(keys[others], toxic[others], words.take(others), idf)
            for at in range(0, len(own), BATCH):
                some = own[at:at + BATCH]
                votes[some] = index.votes(*index.nearest(words.take(some), neighbours))
    return ToxicityModel(vocabulary, BlockIndex(keys, toxic, words, idf), share, neighbours, calibration(votes, toxic, share))


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``evidence`` (keys of the closest examples) for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by examples and vocabulary

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                found, evidence = shared.value.score(some.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column(key), pa.array(found.astype(float)), pa.array(evidence, pa.list_(pa.int64()))],
                    names=[key, "score", "evidence"])

    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs, [key, text], f"`{key}` {kind}, score double, evidence array<long>", run, text)
