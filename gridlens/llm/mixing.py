"""Mix sources of text to target weights.

The words of a source's documents, one after another, fill blocks of fixed
length; the last may be shorter. The mix is a row of slots, cut into output
shards of equal size. Every source gets as many slots as its target needs,
and one pseudorandom permutation deals all slots out, so a shard's counts of
each source are a multinomial draw tied to the exact totals. A source's slots
run through permutations of its blocks, one permutation for each pass, and
slots and blocks are joined by index. Everything is decided by hashes: equal
input gives the same mix.

Null texts have no words and take no part, as do empty ones; a null source is
a source of its own, the last in order. Rows that repeat a key are documents
of their own. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.batches import parallelism, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block, slots in an output shard, rounds of the permutation.
BLOCK, SHARD, ROUNDS = 64, 8192, 24


def shuffled(place: Column, count: Column, *salt: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. count - 1 puts ``place``.

    Each round pairs all places up and swaps a pair or not, as a hash says.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *salt), count) - at, count)
        return F.when(F.xxhash64(F.greatest(at, partner), turn, *salt) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place.cast("long"), swap)


def word_counts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Number of words of each document: key, source, size."""
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(text).alias("digest"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Words that the mix takes from each source, one row per source.

    Sources in order of their names take the weights in turn and share the
    size of the corpus by them. None gets more than ``most`` times its size;
    what that leaves over goes to the others by weight.
    """
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("number") % len(weights))
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
            .withColumn("number", number).withColumn("weight", turn)
            .withColumn("cap", most * F.col("source_size")))
    # In order of how soon a source is full, those before it are full already.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - before) / waiting
    full = F.col("cap") <= F.col("weight") * F.col("level")
    return (rows.withColumn("level", level)
            .withColumn("level", F.max(F.when(~full, F.col("level"))).over(every))
            .withColumn("target", F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").cast("double"))
            .select("source", "number", "source_size", "documents", "target"))


def mix(sizes: DataFrame, targets: DataFrame, seed: int = 0, block: int = BLOCK, shard: int = SHARD) -> DataFrame:
    """The pieces of documents that fill the mix's slots.

    ``sizes`` has key, source, size and any further columns that tell its
    rows apart. Returns these columns with ``shard``, ``slot``, ``pass`` (how
    often the source was used up before), ``from_word`` and ``words``.
    """
    spark = sizes.sparkSession
    own = [c for c in sizes.columns if c not in ("source", "size")]
    salt = F.lit(seed)

    # Place of each document in its source's row of words: sums over groups
    # of documents, then within each group; both are about a square root long.
    filled = sizes.where(F.col("size") > 0).join(
        targets.select(F.col("source").alias("name"), "number", "documents"), F.col("source").eqNullSafe(F.col("name")))
    filled = filled.withColumn("group", F.pmod(F.xxhash64("key", salt), F.ceil(F.sqrt("documents"))))
    groups = filled.groupBy("number", "group").agg(F.sum("size").alias("group_size")).select(
        F.col("number").alias("n"), F.col("group").alias("g"),
        F.coalesce(F.sum("group_size").over(Window.partitionBy("number").orderBy("group").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("group_start"))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy("number", "group").orderBy("key", "size", *own).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    placed = (filled.withColumn("start", inside)
              .join(groups, (F.col("number") == F.col("n")) & (F.col("group") == F.col("g")))
              .withColumn("start", F.col("start") + F.col("group_start")))
    end, index = F.col("start") + F.col("size"), F.col("block")
    blocks = (placed.withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("start") / block), F.floor((end - 1) / block))))
              .withColumn("from_word", F.greatest(F.lit(0), index * block - F.col("start")))
              .withColumn("words", F.least(F.col("size"), (index + 1) * block - F.col("start")) - F.col("from_word"))
              .select("number", "block", "source", "size", *own, "from_word", "words"))

    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - passes * F.col("source_size")) / block)
    whole = Window.orderBy("number")
    quotas = (targets.where(F.col("source_size") > 0)
              .withColumn("blocks", F.ceil(F.col("source_size") / block))
              .withColumn("slots", (passes * F.col("blocks") + F.least("blocks", rest)).cast("long"))
              .withColumn("first", F.coalesce(F.sum("slots").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("all", F.sum("slots").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .where(F.col("slots") > 0))
    some = 4096
    slots = (quotas.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / some))))
             .repartition(parallelism(spark), "number", "part")
             .withColumn("turn", F.explode(F.sequence(
                 F.col("part") * some, F.least("slots", (F.col("part") + 1) * some) - 1)))
             .withColumn("pass", F.floor(F.col("turn") / F.col("blocks")))
             .withColumn("place", shuffled(F.col("first") + F.col("turn"), F.col("all"), salt))
             .select(F.col("number").alias("to_number"), "pass",
                     F.floor(F.col("place") / shard).alias("shard"), (F.col("place") % shard).alias("slot"),
                     shuffled(F.col("turn") % F.col("blocks"), F.col("blocks"), salt, F.col("number"), F.col("pass")).alias("to_block")))
    # The planner takes slots for few, as it doesn't foresee how many rows a
    # sequence makes; unless told to shuffle them it would broadcast them all.
    return (slots.hint("merge").join(blocks, (F.col("to_number") == F.col("number")) & (F.col("to_block") == F.col("block")))
            .select("source", "size", *own, "shard", "slot", "pass", "from_word", "words"))


def mixed_documents(docs: DataFrame, seed: int = 0, key: str = "doc_id", source: str = "source",
                    text: str = "text") -> DataFrame:
    """Documents as the mix takes them, in the columns of ``docs``.

    A document comes once for each pass over its source that takes any of
    it: its whole text if all is taken, else the words taken, joined by
    spaces. Exact copies of a row are taken alike.
    """
    sizes = saved(word_counts(docs, key, source, text).distinct())
    pieces = mix(sizes, source_targets(sizes), seed)
    taken = (pieces.groupBy("key", "digest", "size", "pass")
             .agg(F.sum("words").alias("taken"), F.collect_list(F.struct("from_word", "words")).alias("ranges"))
             .select(F.col("key").alias("mix_key"), F.col("digest").alias("mix_digest"),
                     F.when(F.col("taken") < F.col("size"), F.array_sort("ranges")).alias("mix_ranges")))
    # The words are bound to a name, or they would be split anew for each range.
    cut = F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), lambda words: F.array_join(F.flatten(
        F.transform("mix_ranges", lambda r: F.slice(words, r.from_word.cast("int") + 1, r.words.cast("int")))), " "))[0]
    return (docs.join(taken, F.col(key).eqNullSafe(F.col("mix_key")) & (F.xxhash64(text) == F.col("mix_digest")))
            .withColumn(text, F.when(F.col("mix_ranges").isNull(), F.col(text)).otherwise(cut))
            .select(*docs.columns))
