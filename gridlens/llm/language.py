"""Language of texts from n-gram filters that answer for all languages at once.

A row of the filter table holds one bit for each language. An n-gram's rows,
combined by AND, are the set of languages in which it is usual (a Bloom
filter sliced by bits). A text's n-grams are counted for each language,
corrected for the filter's false positives, and the largest count decides.

Texts that are null or have no letter get "und" and score 0. A text in which
no n-gram is known gets the most frequent learned language and score 0, ties
go to the more frequent language, then to the smaller name. Without learning
rows every text is "und".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import map_text, saved

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII bytes other than letters count as spaces; capitals as small letters.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SLOTS = 1 << 20
HASHES = (0x9E3779B1, 0x85EBCA77)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte n-grams of some texts, and the text each belongs to.

    Words are set apart by one space; n-grams over two spaces are left out.
    """
    parts = [b" " + b" ".join(t.lower().encode().translate(PLAIN).split()) + b" " for t in texts]
    raw = np.frombuffer(b"".join(parts) + b"   ", np.uint8)
    gram = raw[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        gram |= raw[i:len(raw) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    space = raw == 32
    double = space[:-1] & space[1:]
    good = ~(double[:-2] | double[1:-1] | double[2:])
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    return gram[good], owner[good]


def slots(gram: np.ndarray, factor: int) -> np.ndarray:
    """The filter row of each n-gram under one hash function."""
    return ((gram * np.uint32(factor)) >> np.uint32(12)).astype(np.intp)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit l % 8 of byte l // 8 in a row belongs to language l."""

    languages: list[str]
    table: np.ndarray

    @staticmethod
    def build(languages: list[str], gram: np.ndarray, language: np.ndarray) -> LanguageFilters:
        table = np.zeros((-(-len(languages) // 8), SLOTS), np.uint8)
        for factor in HASHES:
            np.bitwise_or.at(table, (language // 8, slots(gram, factor)), (1 << language % 8).astype(np.uint8))
        return LanguageFilters(languages, table)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its score."""
        gram, owner = grams(texts)
        total = np.bincount(owner, minlength=len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for part, rows in enumerate(self.table):
            found = rows[slots(gram, HASHES[0])] & rows[slots(gram, HASHES[1])]
            for bit, language in enumerate(range(8 * part, min(8 * part + 8, len(hits)))):
                false = np.mean(rows >> bit & 1) ** len(HASHES)
                count = np.bincount(owner, found >> bit & 1, minlength=len(texts))
                hits[language] = np.maximum(count - false * total, 0) / (1 - false)
        best = hits.argmax(0)
        return best, hits.max(0) / np.maximum(hits.sum(0), 1e-9)


def learn(docs: DataFrame, learn_from: Column, per_language: int = 1500, usual: float = 3e-5,
          share: float = 0.25, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters from at most ``per_language`` texts of each language.

    The texts are those with the smallest hashed keys. An n-gram is usual in a
    language if its rate there is at least ``usual`` and at least ``share`` of
    its highest rate in any language, so at most 1 / ``usual`` n-grams of each
    language reach the driver.
    """
    rows = docs.where(learn_from & F.col(lang).isNotNull() & F.col(text).isNotNull())
    place = F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(key), key))
    chosen = rows.select(key, lang).withColumn("place", place).where(F.col("place") <= per_language)
    sample = docs.select(key, text).join(chosen.select(key, lang), key)

    def run(batches):
        for batch in batches:
            names, number = np.unique(np.array(batch.column(lang).to_pylist(), object), return_inverse=True)
            gram, owner = grams(batch.column(text).to_pylist())
            both, count = np.unique(number[owner].astype(np.int64) << 32 | gram, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[both >> 32], pa.string()), pa.array(both & 0xFFFFFFFF), pa.array(count)],
                names=["lang", "gram", "n"])

    counts = saved(map_text(sample, [lang, text], "lang string, gram long, n long", run, text)
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    sizes = {r.lang: r["count"] for r in rows.groupBy(F.col(lang).alias("lang")).count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    rate = F.col("n") / F.col("total")
    found = (counts.join(totals, "lang").withColumn("rate", rate)
             .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
             .where((F.col("rate") >= usual) & (F.col("rate") >= share * F.col("top")))
             .select("lang", "gram").toPandas())
    number = found["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilters.build(languages, found["gram"].to_numpy(np.int64).astype(np.uint32), number)


def identify(docs: DataFrame, filters: LanguageFilters, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) for every text."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # SLOTS bytes for eight languages

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            told = [bool(model.languages and LETTER.search(t)) for t in texts]
            best, score = model.predict(texts) if any(told) else (np.zeros(len(texts), int), np.zeros(len(texts)))
            yield pa.RecordBatch.from_arrays([
                batch.column(key),
                pa.array([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, told)], pa.string()),
                pa.array(np.where(told, score, 0.0), pa.float64())], names=[key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs, [key, text], f"`{key}` {kind}, lang_pred string, score double", run, text)
