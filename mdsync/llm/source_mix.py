"""Mix sources to target weights by repeating and thinning documents.

Sizes are added up per source, which gives each source a repetition rate. A
document is emitted floor(rate) times, and once more with a probability equal
to the fraction, drawn from a hash of its id: no shuffle of the documents, the
same result on every run, and no document is repeated more often than the rate
allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdsync.llm.columns import chance
from mdsync.llm.store import written

BROADCAST_SOURCES = 1_000_000


def cyclic_weights(totals: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give sources, in code point order with null last, the weights of `cycle`
    in turn. `totals` has one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in cycle)),
                                                    (rank % len(cycle) + 1).cast("int")))


def target_sizes(totals: DataFrame, share: float, most: float) -> DataFrame:
    """Add `target` to a table of source, source_size and weight.

    The targets add up to `share` times all sizes in proportion to the weights.
    A target stops at `most` times its source's size, and what is left over goes
    to the other sources, until none is above.
    """
    ceiling = most * F.col("source_size")
    goal = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        stopped = ceiling <= level * F.col("weight")
        row = totals.agg(F.count_if(stopped), F.sum(F.when(stopped, ceiling).otherwise(0.0)),
                         F.sum(F.when(stopped, 0.0).otherwise(F.col("weight")))).first()
        if row[0] == full or not row[2]:
            return totals.withColumn("target", F.least(ceiling, level * F.col("weight")))
        full, level = row[0], (goal - row[1]) / row[2]


def with_copies(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id",
                source_col: str = "source", seed: int = 17) -> DataFrame:
    """Add each document's `copies` and its source's `source_size` and `target`.

    `targets` has one row per source and is broadcast up to BROADCAST_SOURCES
    rows; beyond that the join is left to adaptive execution, which splits hot
    sources. Null is a source of its own. Sources of size 0 are taken once.
    """
    own = targets.select(F.col("source").alias("_source"), "source_size", "target")
    if own.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        own = F.broadcast(own)
    added = [c for c in ("source_size", "target", "copies") if c in docs.columns]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    extra = chance(seed, F.col(id_col)) < rate - F.floor(rate)
    return (docs.drop(*added).join(own, F.col(source_col).eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("copies", F.floor(rate).cast("int") + extra.cast("int")))


def mix(docs: DataFrame, size: Column, cycle: tuple[float, ...], share: float, most: float,
        id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """Documents with the number of copies that mixes their sources to weights."""
    totals = docs.select(F.col(source_col).alias("source"), size.alias("size")) \
        .groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(written(cyclic_weights(totals, cycle), "source-sizes"), share, most)
    return with_copies(docs, targets, id_col, source_col, seed)


def emitted(docs: DataFrame) -> DataFrame:
    """One row for each copy of a document."""
    return docs.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
