"""Uniform shuffle into shards of exact size.

Rows lie in source parts by a hash of their id. How many rows each part sends to
each target block follows a multivariate hypergeometric law: the counts that a
uniform shuffle would give, with exact block sizes. Every task draws its own
part's counts by halving the range of parts with seeds that all tasks share, so
no matrix passes through the driver. A random order in the part says which rows
go where, and a random order in the block says where they end up. A shard is a
run of blocks, so its slots need no sort of a whole shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mdsync.llm.columns import chance

PART_ROWS = 100_000
NUMPY_MOST = 10 ** 9  # numpy draws from fewer places than this


def even_sizes(total: int, pieces: int) -> np.ndarray:
    return total // pieces + (np.arange(pieces) < total % pieces)


def block_sizes(rows: int, shards: int) -> tuple[np.ndarray, int]:
    """Sizes of all blocks, shard after shard, and the blocks of a shard."""
    blocks = max(1, -(-rows // (shards * PART_ROWS)))
    return np.concatenate([even_sizes(int(n), blocks) for n in even_sizes(rows, shards)]), blocks


def successes(good: int, bad: int, take: int, rng: np.random.Generator) -> int:
    """How many of `take` places drawn from `good` and `bad` ones are good.

    The exact law by inversion, from the ratios of neighbouring probabilities. What
    lies over 12 standard deviations from the mean is less than a double can tell.
    """
    share = good / (good + bad)
    mean = take * share
    reach = 12 * np.sqrt(mean * (1 - share) * (good + bad - take) / max(good + bad - 1, 1)) + 50
    low, high = max(0, take - bad, int(mean - reach)), min(good, take, int(mean + reach))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(take - k) - np.log(k + 1) - np.log(bad - take + k + 1)
    logs = np.concatenate([[0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], "right"))


def draw(left: np.ndarray, take: int, rng: np.random.Generator) -> np.ndarray:
    """How many of `take` rows fall to each block with `left` free places.

    Where there are too many places for numpy, the blocks are halved: one draw
    tells how many rows fall to the first half, and each half goes on alone.
    """
    total = int(left.sum())
    if total < NUMPY_MOST or len(left) == 1:
        return rng.multivariate_hypergeometric(left, take, method="marginals") if len(left) > 1 else np.array([take])
    middle = len(left) // 2
    good = int(left[:middle].sum())
    first = successes(good, total - good, take, rng)
    return np.concatenate([draw(left[:middle], first, rng), draw(left[middle:], take - first, rng)])


def part_counts(part: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """One part's row of the communication matrix; `ends` are running totals of
    the parts' rows. All rows together add up to `sizes`."""
    low, high, left = 0, len(ends), sizes
    while high - low > 1:
        middle = (low + high) // 2
        rows = int(ends[middle - 1] - (ends[low - 1] if low else 0))
        first = draw(left, rows, np.random.default_rng([seed, low, high]))
        low, high, left = (low, middle, first) if part < middle else (middle, high, left - first)
    return left


def assign(rows: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 29) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0, without gaps) to rows
    with a unique id. Shards differ by one row at most. An empty table stays empty;
    nulls in other columns are kept.

    The rows are shuffled twice: pass ids and small columns, and join wide ones.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    parts = max(1, -(-total // PART_ROWS))
    placed = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(parts)).cast("int"))
    found = {r._part: r["count"] for r in placed.groupBy("_part").count().collect()}
    ends = np.cumsum([found.get(p, 0) for p in range(parts)])
    sizes, blocks = block_sizes(total, shards)

    @F.pandas_udf("int")
    def block_of(part: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(part), np.int32)
        for p in part.unique():
            own = (part == p).to_numpy()
            out[own] = np.searchsorted(np.cumsum(part_counts(int(p), ends, sizes, seed)), rank[own], "right")
        return pd.Series(out)

    def order(by: str, salt: int) -> Column:
        return F.row_number().over(Window.partitionBy(by).orderBy(chance(seed + salt, F.col(id_col)), id_col)) - 1

    begins = np.cumsum(sizes) - sizes
    offsets = begins - np.repeat(begins[::blocks], blocks)
    dealt = placed.withColumn("_rank", order("_part", 1)).withColumn("_block", block_of("_part", "_rank"))
    lookup = rows.sparkSession.createDataFrame(pd.DataFrame({
        "_block": np.arange(len(sizes), dtype=np.int32), "_offset": offsets.astype(np.int64)}))
    return (dealt.withColumn("_place", order("_block", 2)).join(F.broadcast(lookup), "_block")
            .withColumn("shard", F.floor(F.col("_block") / blocks).cast("int"))
            .withColumn("slot", (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_part", "_rank", "_block", "_offset", "_place"))
