"""Near copies of texts by ProbMinHash over weighted word shingles.

Equal texts are first reduced to one. The registers of the others are cut into
bands, and each band also counts with the registers after it, as longer bands.
Texts that share a band are first compared with the group's lowest and highest
id only, which brings most of a group into one class. Longer bands hold more
similar texts, so a chain of gradual changes stays connected. Where a group's
texts are still in several classes, all of its texts of different classes are
compared too, in tiles of bounded size. So any two texts that share a band and
are similar on their whole texts' shingles end in one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.llm.store import written
from mdsync.llm.words import hash_words, mix, ragged, slices

SHINGLE = 5
SIMILAR = 0.8
REGISTERS = 64
BAND = 4
BAND_LENGTHS = (4, 8, 16)
BROADCAST_IDS = 5_000_000
TILE_SHINGLES = 2 ** 20


def shingles(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, the shingle's hash and
    how often it occurs. A text of fewer words than a shingle is one itself."""
    words = hash_words(column)
    sizes = np.diff(words.bounds)
    count = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    at = ragged(words.bounds[:-1], count)
    text = np.repeat(np.arange(len(sizes)), count)
    last = words.bounds[1:][text]
    hashes = np.full(len(at), len(sizes) and 1, np.uint64)
    for k in range(SHINGLE):
        word = np.where(at + k < last, words.hashes[np.minimum(at + k, len(words.hashes) - 1)], np.uint64(0))
        hashes = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    own = mix(hashes + text.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    _, first, times = np.unique(own, return_index=True, return_counts=True)
    order = np.argsort(text[first], kind="stable")
    return text[first][order], hashes[first][order], times[order]


def signatures(text: np.ndarray, hashes: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash: registers of each text, equal in two texts with a chance of
    their probability Jaccard similarity.

    Each shingle sends points into random registers as a Poisson process whose
    rate is its weight, 1 + log(times). A register keeps the shingle of its
    earliest point. A shingle stops once its next point is later than all
    registers of its text, which for long texts is after one or two points.
    """
    earliest = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    weight = 1 + np.log(times)
    clock = np.zeros(len(text))
    turn = 0
    while len(text):
        turn += 1
        dice = mix(hashes + np.uint64(turn * 0xD1342543DE82EF95 & (2 ** 64 - 1)))
        clock = clock - np.log(((dice >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / weight
        cell = text * REGISTERS + (mix(dice) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, cell, clock)
        won = earliest[cell] == clock
        winner[cell[won]] = hashes[won]
        on = clock < earliest.reshape(-1, REGISTERS).max(1)[text]
        text, hashes, weight, clock = text[on], hashes[on], weight[on], clock[on]
    return (winner & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each begin and length of a band."""
    twice = np.concatenate([registers, registers], 1).astype(np.uint64)
    keys = []
    for begin in range(0, REGISTERS, BAND):
        key = np.full(len(registers), begin + 1, np.uint64)
        for k in range(max(BAND_LENGTHS)):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + twice[:, begin + k])
            if k + 1 in BAND_LENGTHS:
                keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's id, a 128-bit hash of its words in order, and its band keys."""
    for batch in slices(batches, 1):
        words = hash_words(batch.column(1))
        sizes = np.diff(words.bounds)
        place = (np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)).astype(np.uint64)
        same = []
        for salt in (0x9FB21C651E98DF25, 0xD6E8FEB86659FD93):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes ^ place * np.uint64(salt)))])
            same.append(pa.array((sums[words.bounds[1:]] - sums[words.bounds[:-1]]).view(np.int64)))
        keys = band_keys(signatures(*shingles(batch.column(1)), batch.num_rows))
        yield pa.RecordBatch.from_arrays([batch.column(0), *same, pa.ListArray.from_arrays(
            pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))],
            names=["id", "same_a", "same_b", "keys"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        text, hashes, _ = shingles(batch.column(1))
        cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
            [np.sort(hashes[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            pa.array(np.diff(cuts))], names=["id", "shingles", "size"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose shingle sets have a Jaccard similarity of SIMILAR."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(shared >= SIMILAR * (len(a) + len(b) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def shingle_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of each text that is in one of the pairs (a, b) of ids."""
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired-ids")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)  # else all texts would be shuffled to find a few
    return written(texts.join(wanted, "id", "left_semi").select("id", "text")
                   .mapInArrow(_sets, "id long, shingles binary, size long"), "shingle-sets")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar enough."""
    left, right = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
            .mapInArrow(_compared, "a long, b long"))


def class_links(labels: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of labels that join all classes with similar texts.

    Of two texts in different classes, one at least is outside the largest class,
    so only those are compared with all others. Classes are joined on the way.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, labels = sizes[order], labels[order].copy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, shingle = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    held = np.zeros(len(shingle) + 1, np.int32)
    kinds, members = np.unique(labels, return_counts=True)
    links = []
    for x in np.flatnonzero(labels != kinds[members.argmax()]):
        # Similar sets have similar sizes; the margin leaves rounding to the comparison.
        begin = np.searchsorted(sizes, SIMILAR * sizes[x] - 1)
        end = np.searchsorted(sizes, sizes[x] / SIMILAR + 1, "right")
        if (labels[begin:end] == labels[x]).all():
            continue
        own = shingle[bounds[x]:bounds[x + 1]]
        held[own] = 1
        shared = np.add.reduceat(held[shingle[bounds[begin]:bounds[end]]], bounds[begin:end] - bounds[begin])
        held[own] = 0
        similar = shared >= SIMILAR * (sizes[begin:end] + sizes[x] - shared)
        joined = np.unique(labels[begin:end][similar])
        links += [(int(joined[0]), int(other)) for other in joined[1:]]
        labels[np.isin(labels, joined)] = joined[0]
    return links


def _tile_links(tile: pa.Table) -> pa.Table:
    sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
    links = class_links(tile["label"].to_numpy(), sets)
    return pa.table({k: pa.array([link[at] for link in links], pa.int64()) for at, k in enumerate("ab")})


def remaining_links(keyed: DataFrame, groups: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between classes that a comparison with hubs left apart though
    they hold similar texts of one band group."""
    # The longer bands' groups lie within those of the shortest. Up to three texts are all compared with a hub.
    others = (keyed.where("shortest").join(groups.where("n > 3"), "key").where("id <> low and id <> high")
              .join(labels, "id", "left").select("key", "low", "id", F.coalesce("label", "id").alias("label")))
    apart = written(others.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
                    .where("least < most").select("key"), "groups-apart")
    # Groups with the same lowest id share most of their texts and are compared as one.
    members = written(others.join(apart, "key").select("low", "id", "label").distinct()
                      .join(sets.select("id", "size"), "id"), "members-apart")
    parts = members.groupBy("low").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts")
    tiles = (members.join(parts, "low").withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("own <> other or parts = 1")
             .select("low", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "id", "label"))
    return (tiles.join(sets.select("id", "shingles"), "id").groupBy("low", "row", "column")
            .applyInArrow(_tile_links, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """The lowest id that each linked id reaches: id, label.

    Every turn takes the lowest label among the neighbours and then that label's
    own label, so the turns grow with the logarithm of a chain's length.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    labels = written(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnsRenamed({"id": "other", "label": "near"}), "other")
                .groupBy("id").agg(F.min("near").alias("near")))
        hooked = written(labels.join(near, "id").select("id", "label", F.least("label", "near").alias("low")), "labels")
        up = hooked.select(F.col("id").alias("low"), F.col("low").alias("top"))
        turned = written(hooked.join(up, "low").select("id", "label", F.col("top").alias("new")), "labels")
        labels = turned.select("id", F.col("new").alias("label"))
        if turned.where("new <> label").isEmpty():
            return labels


def classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document: id and `class_id`, the lowest id of its class.

    Texts are linked if they have the same words, ignoring the case of A-Z, or
    share SIMILAR of their distinct shingles. Texts without a word, null ones
    included, are copies of each other. Ids must be unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(texts.mapInArrow(
        _sketched, "id long, same_a long, same_b long, keys array<long>"), "sketches")
    copies = written(sketches.groupBy("same_a", "same_b").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "copies")
    members = sketches.join(copies, ["same_a", "same_b"], "left").withColumn("first", F.coalesce("first", "id"))
    keyed = members.where("id = first").select("id", F.posexplode("keys").alias("at", "key")).select(
        "id", "key", (F.col("at") % len(BAND_LENGTHS) == 0).alias("shortest"))
    groups = written(keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
                     .where("low < high"), "band-groups")
    pairs = written(keyed.join(groups, "key").select("id", F.explode(F.array("low", "high")).alias("hub"))
                    .where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
                    .distinct(), "pairs")
    sets = shingle_sets(pairs, texts)
    links = written(verified(pairs, sets), "links")
    more = written(remaining_links(keyed, groups, components(links), sets), "remaining-links")
    labels = components(links.union(more)).withColumnRenamed("id", "first")
    return members.select("id", "first").join(labels, "first", "left").select(
        F.col("id").alias(id_col), F.coalesce("label", "first").alias("class_id"))
