"""The corpus pipeline from documents to token ids. All texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, note string"


def sentences(seed: int, count: int = 12) -> str:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioubdfklmnprst") for _ in range(rng.randint(3, 8)))
    return "\n".join(" ".join(word() for _ in range(11)).capitalize() + "." for _ in range(count))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Keys and texts after each stage but the last, and the rows of the last."""
    passage = sentences(99, 8)  # 88 words
    texts = [sentences(i) for i in range(12)]
    texts[3] = texts[1]                          # a copy
    texts[5] += "\n" + passage
    texts[7] += "\n" + passage
    texts += [None, "", "too short"]
    rows = [(i, t, None, ["web", "books", None][i % 3], None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    docs, out = spark.createDataFrame(rows, COLUMNS), []
    folder = tmp_path_factory.mktemp("stages")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        out.append((docs.columns, docs.collect()))
    return dict(enumerate(texts)), passage, out


def test_each_stage_takes_effect(results):
    texts, passage, (good, single, cleaned, mixed, encoded) = results
    for columns, _ in (good, single, cleaned, mixed):
        assert sorted(columns) == sorted(c.split()[0] for c in COLUMNS.split(", "))
    keys = lambda stage: {r.doc_id for r in stage[1]}
    assert keys(good) == set(range(12))          # null, empty and very short texts go
    assert keys(single) == set(range(12)) - {3}
    after = {r.doc_id: r for r in cleaned[1]}
    assert after[5].text.split() == texts[5].split()
    assert after[7].text.split() == texts[7].split()[:-len(passage.split())]
    assert all(r.n_chars == len(r.text) for r in cleaned[1] + mixed[1])
    assert keys(mixed) <= keys(cleaned)
    assert keys(encoded) == keys(mixed) and all(4 * r.n_tokens == len(r.ids) > 0 for r in encoded[1])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
