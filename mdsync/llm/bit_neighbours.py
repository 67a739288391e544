"""Groups of texts whose SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most BITS bits differ in at most one bit of
one of their thirds. So each third has its own vantage-point tree. A node holds a
vantage value and a limit: values nearer to it go to one side, farther ones to the
other. By the triangle inequality, of two values one bit apart on different sides
the nearer one lies just at the limit. Only such values go to both sides. So the
two fingerprints of any pair meet in a leaf of one of the trees.

The upper levels come from a sample and deal the fingerprints out to tasks, which
grow their shard's tree on and compare all 64 bits in its leaves. A task returns
one link for each fingerprint at most, so a large group never becomes all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.llm.columns import chance
from mdsync.llm.near_copies import components
from mdsync.llm.store import written
from mdsync.llm.words import ragged, slices, text_bytes, word_spans

SHINGLE = 4
SEED = 42
BITS = 4
THIRDS = tuple(np.uint64(mask) for mask in ((1 << 22) - 1, ((1 << 21) - 1) << 22, ((1 << 21) - 1) << 43))
SAMPLE = 100_000
SHARD = 50_000
LEAF = 512


def joined_words(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with A-Z in lower case and a space after each, with
    each word's begin and end and each text's first word."""
    text = text_bytes(column)
    starts, ends = word_spans(text)
    lengths = ends - starts + 1
    finish = np.cumsum(lengths)
    data = np.append(text.data, np.uint8(32))[ragged(starts, lengths)]
    data[finish - 1] = 32
    data[(data >= 65) & (data <= 90)] += 32
    return data.tobytes(), finish - lengths, finish - 1, np.searchsorted(starts, text.offsets)


def fingerprints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A bit of a fingerprint is 1 if over half the shingles' hashes have it."""
    data, starts, ends, bounds = joined_words(column)
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    first = ragged(bounds[:-1], count)
    last = np.minimum(first + SHINGLE, np.repeat(bounds[1:], count)) - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(data[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)],
                      np.uint64)
    out = np.zeros(len(sizes), np.uint64)
    cuts = np.cumsum(count) - count
    full = np.flatnonzero(count)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        for k in full:
            ones = np.add.reduce(bits[cuts[k]:cuts[k] + count[k]], axis=0, dtype=np.uint32)
            out[k] = np.packbits(2 * ones > count[k], bitorder="little").view("<u8")[0]
    return out


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ other)


class Node:
    """A vantage value and the greatest distance of the values on its near side."""

    def __init__(self, vantage: np.uint64, limit: int) -> None:
        self.vantage, self.limit = vantage, limit
        self.near: Node | int = 0
        self.far: Node | int = 0


def split(values: np.ndarray, mask: np.uint64, seed: int) -> tuple[Node, np.ndarray, np.ndarray] | None:
    """Divide values as evenly as a vantage point does, or not at all if no side
    would get much smaller. Returns which go to the near and to the far side."""
    best = None
    for vantage in np.random.default_rng(seed).choice(values, 3):
        away = distance(values & mask, vantage & mask)
        within = np.cumsum(np.bincount(away, minlength=66))
        # Those at the limit itself go to the far side as well.
        larger = np.maximum(within[:65], len(values) - np.concatenate([[0], within[:64]]))
        limit = int(larger.argmin())
        if best is None or larger[limit] < best[0]:
            best = larger[limit], vantage, limit, away
    larger, vantage, limit, away = best
    return (Node(vantage, limit), away <= limit, away >= limit) if larger < 0.9 * len(values) else None


def grow(sample: np.ndarray, mask: np.uint64, most: int, leaves: list[int], seed: int = 1) -> Node | int:
    """A tree whose leaves hold at most `most` of the sample where it can be split."""
    parts = split(sample, mask, seed) if len(sample) > most else None
    if parts is None:
        leaves.append(len(leaves))
        return leaves[-1]
    node, near, far = parts
    node.near, node.far = (grow(sample[side], mask, most, leaves, seed + 1) for side in (near, far))
    return node


def dealt(values: np.ndarray, tree: Node | int, mask: np.uint64) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf that gets some of the values, with their places."""
    open_ = [(tree, np.arange(len(values)))]
    while open_:
        node, at = open_.pop()
        if isinstance(node, int):
            yield node, at
            continue
        away = distance(values[at] & mask, node.vantage & mask)
        open_ += [(side, part) for side, part in ((node.near, at[away <= node.limit]), (node.far, at[away >= node.limit]))
                  if len(part)]


def near_groups(values: np.ndarray) -> np.ndarray:
    """For each value the place of one value of its component. Each new member is
    compared only with values that no component has yet."""
    group = np.arange(len(values))
    left = np.arange(len(values))
    if len(values) <= LEAF:
        left = np.flatnonzero((distance(values[:, None], values) <= BITS).sum(1) > 1)
    while len(left):
        first, left = left[0], left[1:]
        open_ = [first]
        while open_ and len(left):
            close = distance(values[left], values[open_.pop()]) <= BITS
            group[left[close]] = first
            open_ += left[close].tolist()
            left = left[~close]
    return group


def links_within(values: np.ndarray, mask: np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of values that belong together, found leaf by leaf."""
    open_ = [(np.arange(len(values)), 1)]
    while open_:
        at, depth = open_.pop()
        parts = split(values[at], mask, depth) if len(at) > LEAF else None
        if parts:
            open_ += [(at[parts[1]], depth + 1), (at[parts[2]], depth + 1)]
            continue
        group = near_groups(values[at])
        linked = group != np.arange(len(at))
        yield at[linked], at[group[linked]]


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fingerprint (a signed 64-bit number) and component of each document:
    id, `fingerprint` and `component_id`, the lowest id that its links reach.

    Null texts and texts without a word have the fingerprint 0. Ids must be
    unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1)).view(np.int64))],
                                             names=["id", "fingerprint"])

    members = written(texts.mapInArrow(marked, "id long, fingerprint long"), "fingerprints")
    values = written(members.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    number = values.count()
    sample = values.where(chance(SEED, F.col("fingerprint")) < SAMPLE / max(number, 1)).select("fingerprint").toPandas()
    sample = np.sort(sample["fingerprint"].to_numpy(np.int64).view(np.uint64))
    most = max(math.ceil(SHARD * len(sample) / max(number, 1)), 16)
    leaves: list[int] = []
    trees = []
    for mask in THIRDS:
        first = len(leaves)
        trees.append((grow(sample, mask, most, leaves), mask, first))
    held = docs.sparkSession.sparkContext.broadcast(trees)
    firsts = [first for _, _, first in trees]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for tree, mask, _ in held.value:
                for leaf, at in dealt(own, tree, mask):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), leaf)), *(column.take(pa.array(at)) for column in batch.columns)],
                        names=["shard", "fingerprint", "id"])

    def link(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        mask = THIRDS[int(np.searchsorted(firsts, key[0].as_py(), "right")) - 1]
        shard = shard.combine_chunks()
        ids = shard["id"].to_numpy()
        found = [np.stack([ids[a], ids[b]]) for a, b in links_within(shard["fingerprint"].to_numpy().view(np.uint64), mask)]
        pairs = np.unique(np.concatenate([np.empty((2, 0), np.int64), *found], 1), axis=1)
        return pa.table({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    shards = values.mapInArrow(deal, "shard long, fingerprint long, id long")
    links = written(shards.groupBy("shard").applyInArrow(link, "a long, b long").distinct(), "fingerprint-links")
    labels = values.join(components(links), "id", "left").select("fingerprint", F.coalesce("label", "id").alias("component_id"))
    return members.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
