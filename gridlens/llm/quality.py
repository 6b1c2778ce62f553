"""Quality of documents by weak supervision.

Simple rules each vote "good", "bad" or abstain on a document. How far each
rule can be trusted is estimated from how the rules agree over the whole
corpus (expectation-maximisation of a model with one hidden class), and a
document is kept by its posterior probability of being good.

Texts that are null count as empty. An empty text has zero in every count and
fails the base check. Repeated rows are scored alike; other columns of the
input take no part.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import map_text, saved

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
BAD, GOOD, ABSTAIN = 0, 1, 2


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    counts = Counter(grams)
    covered = total = 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def measures(text: str) -> dict[str, int]:
    """Counts over one whole text that the rules look at."""
    raw = text.encode()
    words = raw.split()
    without = lambda drop: len(raw) - len(raw.translate(None, drop))
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - without(SPACES),
        "n_symbols": without(SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": without(CAPITALS),
        "n_letters": without(LETTERS),
        "n_bytes": len(raw) - without(SPACES),
        "n_shouts": without(b"!?"),
        "n_stops": without(b"."),
    }


MEASURES = list(measures(""))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of counts per document."""
    def run(batches):
        for batch in batches:
            rows = [measures(t or "") for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key)] + [pa.array([r[m] for r in rows], pa.int64()) for m in MEASURES],
                names=[key, *MEASURES])

    kind = docs.schema[key].dataType.simpleString()
    return map_text(docs, [key, text], f"`{key}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES), run, text)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is above ``bad``, good where it is at most ``good``."""

    name: str
    value: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.3),
    Rule("capitals", "n_capitals / n_letters", 0.2, 0.4),
    Rule("shouting", "n_shouts / n_words", 0.05, 0.2),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.1, 0.3),
    Rule("repeated words", "n_repeat_words / n_words", 0.15, 0.4),
    Rule("long words", "word_chars / n_words", 9.0, 13.0),
    Rule("not letters", "1 - n_letters / n_bytes", 0.09, 0.12),
    Rule("no sentences", "n_words / (n_stops + 1)", 40.0, 100.0),
)


@dataclass(frozen=True)
class VoteModel:
    """Chance of a good document and of each rule's vote given the class."""

    good: float
    rates: np.ndarray  # rule, class (bad, good), vote (bad, good)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of "good" for rows of votes; abstentions say nothing."""
        odds = np.full(len(votes), np.log(self.good) - np.log1p(-self.good))
        ratio = np.log(self.rates[:, 1]) - np.log(self.rates[:, 0])
        for rule in range(votes.shape[1]):
            cast = votes[:, rule] != ABSTAIN
            odds[cast] += ratio[rule, votes[cast, rule]]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_votes(votes: np.ndarray, weight: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and how often each occurs.

    It starts from the unweighted opinion that a document with any "bad"
    vote is doubtful, and keeps every rule at least as likely to vote bad on
    a bad document as on a good one, so the classes can't change places.
    """
    bad, good = (votes == BAD).sum(1), (votes == GOOD).sum(1)
    belief = np.where(bad > 0, 0.5 * good / np.maximum(good + 4 * bad, 1), 0.95)
    model = None
    for _ in range(rounds):
        share = np.stack([(1 - belief) * weight, belief * weight])
        counts = np.stack([[share[:, votes[:, r] == v].sum(1) for v in (BAD, GOOD)]
                           for r in range(votes.shape[1])]).transpose(0, 2, 1) + 1.0
        rates = counts / counts.sum(2, keepdims=True)
        low = np.minimum(rates[:, 1, 0], rates[:, 0, 0])
        rates[:, 1] = np.stack([low, 1 - low], 1)
        prior = float(np.clip(share[1].sum() / max(share.sum(), 1e-9), 0.01, 0.99))
        model = VoteModel(prior, rates)
        after = model.posterior(votes)
        if np.abs(after - belief).max(initial=0) < 1e-6:
            break
        belief = after
    return model


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id",
          text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Counts, posterior and verdict for every document.

    Adds ``base_failed`` (under 50 words, or over half of the words in
    repeated windows), ``quality`` (posterior probability of "good") and
    ``kept``. What reaches the driver is one count per pattern of votes, at
    most 3 to the power of the number of rules.
    """
    vote = lambda r: (F.when(F.expr(f"coalesce({r.value}, 0)") > r.bad, BAD)
                      .when(F.expr(f"coalesce({r.value}, 0)") <= r.good, GOOD).otherwise(ABSTAIN))
    pattern = F.concat(*(vote(r).cast("string") for r in rules))
    safe = measure(docs, key, text)
    for name in ("n_words", "n_letters", "n_lines", "n_bytes"):
        safe = safe.withColumn(f"{name}_", F.col(name)).withColumn(name, F.nullif(name, F.lit(0)))
    safe = safe.withColumn("votes", pattern)
    for name in ("n_words", "n_letters", "n_lines", "n_bytes"):
        safe = safe.withColumn(name, F.col(f"{name}_")).drop(f"{name}_")
    counted = saved(safe)
    found = counted.groupBy("votes").count().collect()
    if not found:
        posterior = F.lit(None).cast("double")
    else:
        votes = np.array([[int(v) for v in row.votes] for row in found])
        quality = fit_votes(votes, np.array([row["count"] for row in found], float)).posterior(votes)
        table = counted.sparkSession.createDataFrame(
            [(row.votes, float(q)) for row, q in zip(found, quality)], "votes string, quality double")
        counted = counted.join(table, "votes")
        posterior = F.col("quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("quality", posterior).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= threshold)))
