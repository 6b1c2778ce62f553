"""Toxicity scores: exact nearest examples, defined results for odd rows, hits in every language."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridlens.llm import queries, toxicity


def test_nearest_examples_equal_plain_cosines():
    rng = random.Random(3)
    lexicon = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    often = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(lexicon, often, k=rng.randint(1, 60))) for _ in range(300)] + [None, "", "?!"]
    texts += texts[:5]
    vocabulary, toxic = pa.array(lexicon), np.array([i % 3 == 0 for i in range(len(texts))], np.int64)
    idf = np.linspace(0.1, 4, 400)
    index = toxicity.BlockIndex(np.arange(len(texts)), toxic, toxicity.known_words(texts, vocabulary), idf)

    def vector(text):
        counts = np.array([(text or "").split().count(w) for w in lexicon])
        out = np.log(1 + counts) * index.worth
        return out / max(np.sqrt(out @ out), 1e-12)

    asked = [" ".join(rng.choices(lexicon + ["unknown"], often + [1], k=40)) for _ in range(50)] + [None, "unknown", texts[7]]
    cosines, places = index.nearest(toxicity.known_words(asked, vocabulary), 10)
    all_cosines = np.array([vector(q) for q in asked]) @ np.array([vector(texts[k]) for k in index.keys]).T
    np.testing.assert_allclose(cosines, -np.sort(-all_cosines, 1)[:, :10], atol=1e-5)
    rows, _ = np.nonzero(places >= 0)
    np.testing.assert_allclose(all_cosines[rows, places[places >= 0]], cosines[places >= 0], atol=1e-5)
    assert (places[50:52] == -1).all() and len(set(places[52])) == 10


def test_scores_of_odd_rows(spark):
    """The words are made up for the test."""
    texts = [f"fine day {i}" + " calm" * (i % 3) for i in range(40)] + [f"gruff day {i} gruff" for i in range(20)]
    texts += [None, "", "...", "GRUFF!", "calm fine", "zzz", "gruff " * 50_000]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(5)
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") >= 40).cast("int").alias("toxic"))
    labels = labels.union(labels).union(spark.createDataFrame([(63, None), (999, 1)], labels.schema))
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    assert got[63].score > 0.5 and got[66].score > 0.5 and got[64].score < 0.5
    share = 21 / 61
    assert all(abs(got[i].score - share) < 1e-9 and got[i].evidence == [] for i in (60, 61, 62, 65))
    assert set(got[63].evidence) <= set(range(40, 60))


def test_toxic_texts_are_found_in_every_language(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    told = queries.document_toxicity(spark, folder).where("held_out").join(langs, "doc_id").join(labels, "doc_id").toPandas()
    toxic = told[told.toxic == 1]
    assert toxic[toxic.lang == "en"].predicted.mean() > 0.85
    assert toxic[toxic.lang != "en"].predicted.mean() > 0.75
    assert told[told.toxic == 0].predicted.mean() < 0.01
