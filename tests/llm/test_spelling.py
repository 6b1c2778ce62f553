"""Near words against all pairs. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from gridlens.llm import spelling


def near(a: str, b: str) -> bool:
    """True if one insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    out, form = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * n else None
        out[w] = len(others)
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n, out[w], counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng, words = random.Random(4), set()
    while len(words) < 500:
        word = "".join(rng.choices("abé", k=rng.randint(1, 8)))
        words |= {word, word[:-1] + "b", word + "a", "long" * 30 + word[:3]} - {""}
    counts = {w: rng.choice([1, 2, 3, 30, 400, 5000]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r[0]: tuple(r)[1:] for r in spelling.variants(table).collect()} == expected(counts)


def test_words_of_texts(spark):
    texts = ["Übung übung ÀB-cdłef", None, "", "x÷y×Z 12 \U0001F642z", "naïve NAïVE"]
    got = spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n long")).collect()
    assert {r.word: r.n for r in got} == Counter(["Übung", "übung", "Àb", "cd", "ef", "x÷y×z", "z", "naïve", "naïve"])


def test_rare_and_short_words_are_left_out(spark):
    docs = spark.createDataFrame([("example " * 20 + "exampel exampl exampl examplle examplle tiny tiny",)], "text string")
    got = {r.word: r.form for r in spelling.spelling_variants(docs).collect()}
    assert got == {"example": None, "examplle": "example"}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
