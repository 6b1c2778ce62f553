"""Group rare spellings of words under a frequent word one edit away.

Two words are near if one inserted, deleted or replaced character turns one
into the other. They are found by walking a trie of all words: states (word,
position, node, edits) meet a table of the trie's edges level by level, and a
state that ends in a word after one edit is a pair. There is a trie for each
word length and direction. Words are walked from the half without the edit,
so walks begin deep down, where few words share a node; where only one word
is left below a node, its remaining letters end the walk at once.

Words are runs of letters from A to Z and from À to ÿ; only A to Z become
small letters. Null texts have none. The number of levels grows with the
longest word that shares its beginning with two others.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.batches import discard, map_text, saved

#: Latin-1 letters from A to Z as small letters, À to ÿ unchanged, others as spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))
END = "."


def runs(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts and how often it occurs: word, n."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for t in batch.column(text).to_pylist():
                seen.update(runs(t))
            if len(seen) > 200_000:
                yield table(seen)
                seen = Counter()
        yield table(seen)

    def table(seen):
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()),
                                           pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return map_text(docs, [text], "word string, n long", count, text).groupBy("word").agg(F.sum("n").alias("n"))


def paths(words: DataFrame, backward: bool) -> DataFrame:
    """A row for each letter in a word's second half, and for its end.

    ``node`` is everything before the letter and ``rest`` everything after it.
    """
    spelled = F.reverse("word") if backward else F.col("word")
    half = F.floor((F.length("word") + int(backward)) / 2).cast("int")
    at = F.col("at")
    return (words.select("word", F.length("word").alias("size"), F.concat(spelled, F.lit(END)).alias("s"), half.alias("half"))
            .select("*", F.explode(F.sequence(F.col("half") + 1, F.col("size") + 1)).alias("at"))
            .select("word", "size", F.left("s", at - 1).alias("node"), F.substring("s", at, F.lit(1)).alias("letter"),
                    F.substring("s", at + 1, F.col("size")).alias("rest")))


def walked(states: DataFrame, edges: DataFrame, follows: Column) -> DataFrame:
    """States after one edge; ``found`` is true where the walk ended in a word.

    An edge with one word below it either completes the walk or ends it. Its
    letters are told by a hash; a word made up by a collision is no known word
    and drops out when the counts are joined.
    """
    s, e = states.alias("s"), edges.alias("e")
    met = s.join(e, (F.col("s.size") == F.col("e.size")) & (F.col("s.node") == F.col("e.node")) & follows)
    return (met.where((F.col("words") > 1) | (F.xxhash64("s.rest") == F.col("below")))
            .select("s.word", "s.size", F.concat("s.node", "e.letter").alias("node"), "s.rest", (F.col("words") == 1).alias("found")))


def near_words(words: DataFrame, backward: bool) -> DataFrame:
    """Pairs (a, b) of ``words`` whose edit lies in the second half of ``a`` (as
    walked): b has a smaller letter there, or lacks one."""
    rows = saved(paths(words, backward))
    edges = saved(rows.groupBy("size", "node", "letter").agg(F.count("*").alias("words"), F.bit_xor(F.xxhash64("rest")).alias("below")))
    letters = rows.where(F.col("letter") != END)
    replaced = walked(letters, edges.where(F.col("letter") != END), F.col("e.letter") < F.col("s.letter"))
    # Of equal letters in a row only the last is deleted: the result is the same.
    shorter = letters.where(F.left("rest", F.lit(1)) != F.col("letter")).select(
        "word", (F.col("size") - 1).alias("size"), "node", F.left("rest", F.lit(1)).alias("letter"), F.substring("rest", F.lit(2), F.col("size")).alias("rest"))
    along = F.col("s.letter") == F.col("e.letter")
    states = saved(replaced.unionByName(walked(shorter, edges, along)))
    done = [states]
    while not (open_states := states.where(~F.col("found"))).isEmpty():
        following = open_states.select("word", "size", "node", F.left("rest", F.lit(1)).alias("letter"),
                                       F.substring("rest", F.lit(2), F.length("rest")).alias("rest"))
        states = saved(walked(following, edges, along))
        done.append(states)
    spelled = F.substring(F.concat("node", "rest"), F.lit(1), F.col("size"))
    pairs = saved(reduce(DataFrame.unionByName, done).where("found")
                  .select(F.col("word").alias("a"), (F.reverse(spelled) if backward else spelled).alias("b")).distinct())
    discard(rows, edges, *done)
    return pairs


def variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """For each word of ``counts`` (word, n) the form it is a variant of.

    ``form`` is the near word of largest n (ties: the smallest in code-point
    order) if that is at least ``times`` the word's own, else null; ``form_n``
    its n; ``n_near`` the number of near words. ``root`` follows forms to the last.
    """
    words = counts.select("word")
    pairs = [near_words(words, backward) for backward in (False, True)]
    one_way = pairs[0].union(pairs[1]).distinct()
    both = one_way.union(one_way.select("b", "a"))
    best = (both.join(counts.select(F.col("word").alias("b"), "n"), "b").groupBy("a")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best")))
    large = -F.col("best.less") >= times * F.col("n")
    formed = saved(counts.join(best, F.col("word") == F.col("a"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(large, F.col("best.b")).alias("form"), F.when(large, -F.col("best.less")).alias("form_n")))
    discard(*pairs)
    # Each turn doubles how far a root lies ahead; n grows along every chain, so it ends.
    roots = saved(formed.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = saved(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        discard(roots)
        roots = after
    return formed.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, length: int = 7, occurrences: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """``variants`` of all words of the texts with so many letters and occurrences at least."""
    usual = word_counts(docs, text).where((F.length("word") >= length) & (F.col("n") >= occurrences))
    return variants(saved(usual), times)
