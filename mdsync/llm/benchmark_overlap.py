"""Find benchmark passages in documents, also with words replaced.

Spaced seeds: each mask picks some of SPAN neighbouring words and ignores the
others, so a replaced word breaks only the windows in which it is picked. The
hashes of all windows of the benchmark, which is small, are broadcast; a match
tells how document and item lie against each other. The words around a match
are then compared one by one. Items shorter than a mask have one seed each, the
hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdsync.llm.columns import words_of
from mdsync.llm.store import written

SPAN = 10
# No word of a span is in all masks.
MASKS = ((0, 1, 3, 6, 7, 9), (0, 2, 3, 5, 8, 9), (1, 2, 4, 5, 7, 8))
LEAST_WORDS = 5
BROADCAST_SEEDS = 2_000_000
BROADCAST_IDS = 5_000_000
WINDOW = 12
LEAST_EQUAL = 0.8


def seeds(words: Column, mask: tuple[int, ...], span: int) -> Column:
    """The hash of each window's picked words; none for texts under `span` words."""
    return F.when(F.size(words) >= span, F.transform(
        F.sequence(F.lit(0), F.size(words) - span),
        lambda i: F.xxhash64(F.lit(span * 100 + mask[1]), *(F.get(words, i + k) for k in mask)))) \
        .otherwise(F.array().cast("array<bigint>"))


def seed_rows(texts: DataFrame, key: str, short: list[int]) -> DataFrame:
    """One row for each window of each text and each mask, and for each window of
    one of the `short` lengths: key, at, seed."""
    masks = [(mask, SPAN) for mask in MASKS] + [(tuple(range(length)), length) for length in short]
    hashed = texts.select(key, F.posexplode(F.arrays_zip(*(seeds(F.col("words"), *mask).alias(f"m{k}")
                                                           for k, mask in enumerate(masks)))).alias("at", "s"))
    return (hashed.select(key, "at", F.explode(F.array(*(f"s.m{k}" for k in range(len(masks))))).alias("seed"))
            .where("seed is not null"))


def most_equal(words: Column, item: Column, offset: Column) -> Column:
    """The most equal words in any WINDOW neighbouring words of an item laid
    against a text from `offset` on. Shorter items count as a whole."""
    equal = F.transform(item, lambda w, k: F.coalesce(
        (F.when(offset + k >= 0, F.get(words, offset + k)) == w).cast("int"), F.lit(0)))
    begins = F.sequence(F.lit(1), F.greatest(F.size(item) - WINDOW + 1, F.lit(1)))
    return F.array_max(F.transform(begins, lambda b: F.aggregate(
        F.slice(equal, b, WINDOW), F.lit(0), lambda total, e: total + e)))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage: id, item,
    word position of the item in the document, equal words in the best window.

    A passage counts with LEAST_EQUAL of WINDOW neighbouring words equal,
    ignoring case. An item under SPAN words must occur word for word. Null texts
    and items under LEAST_WORDS words match nothing.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words_of(F.lower(text_col)).alias("item_words"))
    sized = items.select("item", F.col("item_words").alias("words"), F.size("item_words").alias("n"))
    short = sorted(row.n for row in sized.where(F.col("n").between(LEAST_WORDS, SPAN - 1)).select("n").distinct().collect())
    wanted = seed_rows(sized.where(F.col("n") >= SPAN), "item", [])
    for length in short:
        wanted = wanted.union(seed_rows(sized.where(F.col("n") == length), "item", [length]))
    wanted = wanted.withColumnRenamed("at", "item_at").distinct()
    small = wanted.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS
    near = F.broadcast if small else lambda df: df
    texts = docs.select(F.col(id_col).alias("doc"), words_of(F.lower(text_col)).alias("words"))
    hits = written(seed_rows(texts, "doc", short).join(near(wanted), "seed")
                   .select("doc", "item", (F.col("at") - F.col("item_at")).alias("offset")).distinct(), "seed-hits")
    found = hits.select("doc").distinct()
    if found.count() <= BROADCAST_IDS:
        found = F.broadcast(found)  # else all texts would be shuffled to find a few
    equal = most_equal(F.col("words"), F.col("item_words"), F.col("offset"))
    least = F.when(F.size("item_words") < SPAN, F.size("item_words")).otherwise(
        LEAST_EQUAL * F.least(F.size("item_words"), F.lit(WINDOW)))
    return (texts.join(found, "doc", "left_semi").join(hits, "doc").join(near(items), "item").withColumn("equal", equal)
            .where(F.col("equal") >= least)
            .groupBy("doc", "item").agg(F.max_by("offset", "equal").alias("at_word"), F.max("equal").alias("equal_words"))
            .withColumnsRenamed({"doc": id_col, "item": item_col}))
