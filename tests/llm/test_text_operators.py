"""Text operators against brute force, round trips and held-out labels.

All texts, labels and vectors in these tests are made up for them.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import (
    bpe, language, mixing, near_duplicates, quality, repeated_bytes, substrings, token_files, top_scores, toxicity)
from gridlens.llm.byte_level import TextEncoder
from gridlens.llm.segments import SegmentEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, words long"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeio", k=rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, null, empty, blank, odd and long texts."""
    rng = random.Random(5)
    passage, first = prose(rng, 90), prose(rng, 200)
    changed = first.split()
    changed[100] = "changed"
    return [first, prose(rng, 30) + " " + passage + "\n" + prose(rng, 40), None, "", " \t\n", first, " ".join(changed),
            passage + " end", prose(rng, 60), "word " * 300, "é🙂\x00 <|endoftext|>  tab\tbreak\n\n x", prose(rng, 8000), "abc" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b"][i % 3], 1, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "quality": quality.judge,
    "near duplicates": near_duplicates.classes,
    "passages": substrings.removals,
    "strings": repeated_bytes.removals,
    "mixing": mixing.mixed_documents,
    "language": lambda d: language.identify(d, language.learn(d, F.lit(True))),
    "toxicity": lambda d: toxicity.score(d, toxicity.learn(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    "tokens": lambda d: bpe.encode(d, tokenizer("byte_bpe_multi_50k.tiktoken")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def words(text):
    return (text or "").encode().split()


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        again = {j + k for j in range(len(w) - 2) if grams[tuple(w[j:j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (
            len(w), len(again), sum(len(x.decode()) for x in w))
        assert got[i].base_failed == (len(w) < 50 or 2 * len(again) > len(w))
        assert not (got[i].base_failed and got[i].kept)


def test_votes_are_weighed_by_how_rules_agree():
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.8
    right = rng.random((4000, 5)) < [0.95, 0.9, 0.9, 0.85, 0.8]
    votes = np.where(right, good[:, None], ~good[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.1] = quality.ABSTAIN
    belief = quality.fit_votes(votes, np.ones(4000)).posterior(votes)
    assert ((belief > 0.5) == good).mean() > 0.95


def test_near_duplicate_classes(docs, texts):
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert found == {i: 0 if i in (0, 5, 6) else i for i in range(len(texts))}


def test_copies_stay_with_an_original_of_any_key(spark):
    """Copies with six changed words each are near the original, but not near each other."""
    rng = random.Random(8)
    original = prose(rng, 400).split()
    rows = []
    for i in range(120):
        copy = list(original)
        for at in range(rng.randrange(10, 60), 400, 60) if i != 60 else ():
            copy[at] = f"changed{i}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}


def test_rarest_elements_find_every_similar_pair(spark):
    """Texts of one family, from equal to unlike, each a class of its own."""
    rng = random.Random(9)
    base, rows = prose(rng, 200).split(), []
    for i in range(40):
        text = list(base)
        for at in rng.sample(range(200), i % 8):
            text[at] = f"changed{rng.randrange(60)}"
        rows.append((i, i, " ".join(text[:200 - 3 * (i % 5)])))
    runs = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in (r[2].split() for r in rows)]
    similar = {(a, b) for b in range(40) for a in range(b) if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])}
    table = spark.createDataFrame(rows, "key long, class long, text string")
    found = {tuple(r) for r in near_duplicates.similar_by_rarest(table, 0.8).collect()}
    assert similar and similar <= found and len(found) < 40 * 39 // 2


def test_repeated_runs_weigh_more(spark):
    """Texts of the same runs in other numbers are alike only as far as the numbers are."""
    first, second = prose(random.Random(3), 60), prose(random.Random(4), 60)
    rows = [(0, f"{first} " * 9 + second), (1, f"{first} " * 8 + second), (2, f"{first} " * 2 + second)]
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {0: 0, 1: 0, 2: 2}


def test_weighted_darts_estimate_similarity():
    rng = np.random.default_rng(2)
    items = rng.integers(0, 1 << 62, 600).astype(np.uint64)
    a, b = rng.random(600) * 3, rng.random(600) * 3
    signatures = near_duplicates.throw_darts(np.tile(items, 2), np.repeat([0, 1], 600), 2, np.concatenate([a, b]), k=2000)
    assert abs((signatures[0] == signatures[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_repeated_passages_against_all_windows(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = words(text)
        windows = [tuple(w[j:j + 50]) for j in range(len(w) - 49)]
        gone = {j + k for j, x in enumerate(windows) if x in seen for k in range(50)}
        seen.update(windows)
        want[i] = len(w), len(gone), hashlib.sha256(b" ".join(x for j, x in enumerate(w) if j not in gone)).hexdigest()
    assert {r[0]: tuple(r)[1:] for r in substrings.removals(docs).collect()} == want
    left = {r.doc_id: r.text for r in substrings.without_repeats(docs).collect()}
    assert 5 not in left and left[7] == " ".join(texts[7].split()[90:]) or want[7][1] == 91


def test_repeated_strings_against_all_windows(docs, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[j:j + 400] for b in raw for j in range(len(b) - 399))
    for r in repeated_bytes.removals(docs).collect():
        b = raw[r.doc_id]
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - 399):
            if count[b[j:j + 400]] > 1:
                gone[j:j + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), r.doc_id


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 1000), (3, None, 90)], "key long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 270 and got["b"] == 800


def test_mix_meets_targets_and_repeats_no_document_too_often(spark):
    rng = random.Random(1)
    sizes = spark.createDataFrame([(i, rng.choice("aaaabcd"), rng.randint(0, 900)) for i in range(900)],
                                  "key long, source string, size long")
    targets = mixing.source_targets(sizes)
    taken = [mixing.mix(sizes, targets).groupBy("source", "key", "size").agg(F.sum("words").alias("n")).toPandas() for _ in range(2)]
    assert (taken[0].n <= 3 * taken[0]["size"]).all()
    assert sorted(map(tuple, taken[0].values)) == sorted(map(tuple, taken[1].values))
    total = taken[0].groupby("source").n.sum()
    for r in targets.collect():
        assert abs(total[r.source] / r.target - 1) < 0.02


def test_mixed_documents_hold_whole_texts_or_their_words(docs, texts):
    for r in mixing.mixed_documents(docs).collect():
        assert r.text == texts[r.doc_id] or f" {r.text} " in f" {' '.join(words(texts[r.doc_id]) and [w.decode() for w in words(texts[r.doc_id])])} " \
            or set(r.text.split(" ")) <= {w.decode() for w in words(texts[r.doc_id])}


def test_merge_replay_matches_tiktoken(docs, texts):
    import tiktoken

    with open(tokenizer("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.encode(docs, tokenizer("byte_bpe_multi_50k.tiktoken")).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text) and r.decoded.decode() == text


@pytest.mark.parametrize("bits", [1, 7, 8, 11, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


def test_common_segments_are_encoded_once():
    """Texts that take turns with two vocabularies, half a million words in all."""
    encoded = []
    encode = SegmentEncoder(lambda segments: encoded.extend(segments) or [s.encode() for s in segments])
    texts = [" ".join(f"{kind}{i}" for i in range(255_000)) for kind in "ab"]
    for text in texts * 3:
        assert encode([text]) == [text.encode()]
    assert len(encoded) == len(set(encoded)) == 510_000


def test_words_are_looked_up_before_the_next_text_is_split():
    """So only one text's words take room at a time. A text's first word differs from the same after a space."""
    known = []

    class Watched(SegmentEncoder):
        def split(self, text):
            known.append(len(self.memory[0]))
            return super().split(text)

    encode = Watched(lambda segments: [f"<{s}>".encode() for s in segments], limit=3)
    for _ in range(3):
        assert encode(["a b", "b a b", "", " a  b "]) == [b"<a>< b>", b"<b>< a>< b>", b"<>", b"<>< a >< b >"]
    assert known[:4] == [0, 2, 4, 5]


def test_tokenizer_sees_a_word_once_whatever_sign_follows(monkeypatch):
    seen = []
    encode, plain = TextEncoder(tokenizer("byte_bpe_50k.json")), TextEncoder.encode
    monkeypatch.setattr(TextEncoder, "encode", lambda self, new: seen.extend(new) or plain(self, new))
    for text in ("a word, a word. a word", "a word! a word\nword"):
        assert encode([text])[0].tolist() == encode.tokenizer.encode(text).ids
    assert sorted(seen) == [b"\nword", b" a", b" word", b"!", b",", b".", b"a"]


@pytest.mark.parametrize("limit", [50, 500_000])
def test_texts_of_odd_characters_are_encoded_as_by_the_library(limit):
    rng = random.Random(limit)
    odd = [*" \n\t\x1c\x85\xa0\u2003\u3000\u200b\x00a7_$.,'\u2014\u201cé²½🙂ა", " ", "  ", "\r\n", "e\u0301", "Don", "'t", "'re", "日本", "<|endoftext|>"]
    encode = TextEncoder(tokenizer("byte_bpe_50k.json"), limit)
    for _ in range(20):
        texts = [None, "", *("".join(rng.choices(odd, k=rng.randint(1, 14))) for _ in range(500))]
        found = encode.tokenizer.encode_batch([t or "" for t in texts])
        assert [ids.tolist() for ids in encode(texts)] == [e.ids for e in found]
    assert [len(ids) for ids in encode([None, ""])] == [0, 0] and encode([]) == []


def test_token_files_hold_all_documents_in_order(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    token_files.write(docs, scratch, tokenizer("byte_bpe_50k.json"))
    start = 0
    for i, r in enumerate(token_files.read(spark, scratch).orderBy("key").collect()):
        ids = np.array(library.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert (r.key, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) == (i, start, len(ids) // 4, zlib.crc32(ids), ids)
        start += r.n_tokens
    assert i + 1 == len(texts)


def test_top_scores_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SHARD", 300)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(900, 6)), 1)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None]), (951, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    got = {}
    for r in top_scores.top_scores(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {}
    for q in range(0, 900, 50):
        score = whole @ whole[q]
        want[q] = [(i, score[i]) for i in sorted(range(900), key=lambda i: (-score[i], i)) if i != q][:5]
    assert got == want


def test_held_out_language_and_toxicity(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    from gridlens.llm import queries

    table = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    told = queries.document_language(spark, base).where("held_out").join(table, "doc_id")
    assert told.where("lang = lang_pred").count() > 0.98 * told.count()
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = queries.document_toxicity(spark, base).where("held_out").join(labels, "doc_id")
    means = dict(scored.groupBy("toxic").agg(F.avg("score")).collect())
    assert means[1] > 2 * means[0]
