"""Bigram language model held in a log-frequency Bloom filter.

Counting: each task hashes its words, then its bigrams, adds equal ones up, and
sends them on in packed blocks of nearby hashes. A block becomes one segment of
the filter. A count of `STEP ** k` is stored as k + 1 entries (hash, level), so a
reader probes level after level until one is missing and takes the level reached
as the quantised count. Every word and bigram of the texts is held.

Where the filter lies: the segments of all words, and those of bigrams with more
than one in 2 ** 21 tokens (at most 2 ** 21 of them), are broadcast. The segments of
the other bigrams, which grow with the corpus, stay on the executors: bigrams to
score are sent to the block of their hash, packed by slices of texts, and come
back as one sum for each text. The exact word counts that the unigram baseline
needs are looked up in the same way. The scores don't depend on where a segment lies.

Smoothing: absolute discounting. What the bigrams after a word lose is shared out
by the words' own probabilities, and what the words lose by an estimate of how
many words are still unseen.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdsync.llm.store import written
from mdsync.llm.words import hash_words, mix, slices

STEP = 2 ** 0.5
BITS_PER_ENTRY, PROBES = 16, 8
FREQUENT_SHARE = 2.0 ** -21
PSEUDO_COUNT = 0.1
END = np.uint64(0x0E0D0E0D0E0D0E0D)
BLOCK_TOKENS = 4_000_000
SLICE_TEXTS = 2 ** 16
#: Within its block, an n-gram is known by the lower half of its hash.
LOW = np.uint64(2 ** 32 - 1)

# Packed records. `at` is the place of a text in its slice.
TEXT = np.dtype([("id", "<i8"), ("size", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8")])
WORD = np.dtype([("key", "<u8"), ("at", "<u2")])
PAIR = np.dtype([("key", "<u4"), ("at", "<u2"), ("level", "u1"), ("context", "u1")])
WORD_SUM = np.dtype([("at", "<u2"), ("known", "<u4"), ("base", "<f8")])
PAIR_SUM = np.dtype([("at", "<u2"), ("score", "<f4")])
TEXTS, WORDS, PAIRS = 0, 1, 2


def with_ends(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with one end token after each text, and the new text bounds."""
    texts = np.arange(len(bounds))
    return np.insert(hashes, bounds[1:], END), bounds + texts


def bigrams(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's left neighbour (the end token before a text's first), and
    the hash of the two."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = END
    return before, mix(before * np.uint64(0xD6E8FEB86659FD93) ^ tokens)


def block_of(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def by_block(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings the hashes of a block together, and each block's
    number, begin and end in it."""
    block = block_of(hashes, blocks)
    order = np.argsort(block, kind="stable")
    block = block[order]
    cuts = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block)).tolist()
    return order, [(int(block[a]), a, z) for a, z in itertools.pairwise(cuts)]


def probe_bits(hashes: np.ndarray, level: int, probe: int, sizes: np.ndarray) -> np.ndarray:
    """Bit of an entry (hash, level) within its segment."""
    salt = np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 & (2 ** 64 - 1))
    return (mix((hashes & LOW) + salt) >> np.uint64(32)) * sizes >> np.uint64(32)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of a count of 1 or more."""
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


def segment(hashes: np.ndarray, levels: np.ndarray, first: int = 1) -> bytes:
    """The Bloom filter segment of a block's n-grams, from level `first` on."""
    size = max(64, -(-int((levels - first + 1).sum()) * BITS_PER_ENTRY // 64) * 64)
    bits = np.zeros(size, bool)
    for level in range(first, int(levels.max(initial=0)) + 1):
        held = hashes[levels >= level]
        for probe in range(PROBES):
            bits[probe_bits(held, level, probe, np.uint64(size)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class LogFrequencyFilter:
    """The segments of all blocks, with levels from `first` to `last`."""

    def __init__(self, segments: list[bytes], last: int, first: int = 1):
        self.data = np.frombuffer(b"".join(segments), np.uint8)
        self.sizes = np.array([8 * len(s) for s in segments], np.uint64)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.first, self.last = first, last

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The level reached by each hash; 0 if not even the first is held."""
        found = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        for level in range(self.first, self.last + 1):
            for probe in range(PROBES):
                keys = hashes[left]
                block = block_of(keys, len(self.sizes))
                at = self.begins[block] + probe_bits(keys, level, probe, self.sizes[block])
                held = self.data[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1
                left = left[held == 1]
            if not len(left):
                break
            found[left] = level
        return found

    def levels_in_texts(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The level of each word, and that of the one before it."""
        distinct, where = np.unique(tokens, return_inverse=True)
        level = self.levels(distinct)[where]
        before = np.empty_like(level)
        before[1:] = level[:-1]
        before[bounds[:-1]] = self.levels(np.array([END]))[0]
        return level, before


@dataclass
class LanguageModel:
    """What scoring broadcasts. By level: `singles` has a word's probability,
    `ahead` its mean count, `backoff` the share that its bigrams leave to single
    words, and `together` a bigram's mean count less the discount."""

    words: LogFrequencyFilter
    pairs: LogFrequencyFilter
    tokens: int
    types: int
    singles: np.ndarray
    ahead: np.ndarray
    backoff: np.ndarray
    together: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def log10(self, level: np.ndarray, context: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Log probability of words from the levels of the word, of the one
        before it and of both together."""
        seen = np.minimum(self.together[pair] / self.ahead[context], 1)
        return np.log10(self.backoff[context] * self.singles[level] + seen)


def _counted_words(blocks: int):
    """Per slice of texts: packed blocks of word hashes and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found = hash_words(batch.column(0))
            keys, counts = np.unique(with_ends(found.hashes, found.bounds)[0], return_counts=True)
            yield _packed(blocks, keys, keys, counts.astype(np.uint32))

    return run


def _counted_pairs(blocks: int, words: Broadcast):
    """Per slice of texts: packed blocks of bigrams, their counts, and the level
    of their first word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            found = hash_words(batch.column(0))
            tokens, bounds = with_ends(found.hashes, found.bounds)
            if len(tokens):
                keys, first, counts = np.unique(bigrams(tokens, bounds)[1], return_index=True, return_counts=True)
                context = words.value.levels_in_texts(tokens, bounds)[1][first]
                yield _packed(blocks, keys, (keys & LOW).astype(np.uint32), counts.astype(np.uint32),
                              context.astype(np.uint8))

    return run


def _packed(blocks: int, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    order, parts = by_block(hashes, blocks)
    columns = [c[order] for c in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _, _ in parts], pa.int64()),
         *(pa.array([c[a:z].tobytes() for _, a, z in parts], pa.binary()) for c in columns)],
        names=["block", "hashes", "counts", "contexts"][:1 + len(columns)])


def _summed(block: pd.DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of a block, their counts, and where each was found first."""
    hashes = np.frombuffer(b"".join(block["hashes"]), kind)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    counts = np.frombuffer(b"".join(block["counts"]), np.uint32)[order].astype(np.int64)
    return hashes[order[first]], np.add.reduceat(counts, first), order[first]


def _facts(block: pd.DataFrame, counts: np.ndarray, levels: np.ndarray) -> dict:
    return {"block": int(block["block"].iloc[0]), "once": int((counts == 1).sum()), "twice": int((counts == 2).sum()),
            "level_types": np.bincount(levels).tolist(), "level_tokens": np.bincount(levels, counts).tolist()}


_FACTS = "block long, once long, twice long, level_types array<long>, level_tokens array<double>"


def _word_segment(often: float):
    """Per block: the words' filter segment and exact counts."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        hashes, counts, _ = _summed(block, np.uint64)
        levels, top = levels_of(counts), counts >= often
        return pd.DataFrame([_facts(block, counts, levels) | {
            "bits": segment(hashes, levels), "frequent": hashes[top].tobytes(), "frequent_counts": counts[top].tobytes(),
            "hashes": hashes.tobytes(), "counts": counts.tobytes()}])

    return run


def _pair_segment(first: int):
    """Per block: one filter segment of the bigrams from level `first` on, and one of the others."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        hashes, counts, at = _summed(block, np.uint32)
        hashes, levels = hashes.astype(np.uint64), levels_of(counts)
        context = np.frombuffer(b"".join(block["contexts"]), np.uint8)[at]
        top = levels >= first
        return pd.DataFrame([_facts(block, counts, levels) | {
            "after_types": np.bincount(context).tolist(), "after_tokens": np.bincount(context, counts).tolist(),
            "frequent": segment(hashes[top], levels[top], first), "bits": segment(hashes[~top], levels[~top])}])

    return run


def _padded_sum(arrays: list, least: int = 1) -> np.ndarray:
    out = np.zeros(max([least, *map(len, arrays)]))
    for a in arrays:
        out[:len(a)] += a
    return out


def _means(rows: list) -> np.ndarray:
    """Mean count by level. A false hit can reach a level that holds no n-gram: take its middle."""
    kinds, mass = (_padded_sum([r[k] for r in rows]) for k in ("level_types", "level_tokens"))
    means = np.divide(mass, kinds, out=STEP ** (np.arange(len(kinds)) - 0.5), where=kinds > 0)
    means[0] = 0
    return means


def _discount(rows: list) -> float:
    """What absolute discounting takes from each count, by those of one and two."""
    once, twice = (sum(r[k] for r in rows) for k in ("once", "twice"))
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


def train(texts: DataFrame, frequent_share: float = FREQUENT_SHARE,
          block_tokens: int = BLOCK_TOKENS) -> tuple[LanguageModel, DataFrame]:
    """Learn a model from a one-column table of texts.

    Returns what scoring broadcasts, and the table of blocks that it looks n-grams
    up in. Null texts count as empty ones, which hold only the end token. A table
    without rows gives a model in which every word is unknown.
    """
    tokens = texts.mapInArrow(_token_totals, "tokens long").agg(F.sum("tokens")).first()[0] or 0
    blocks = max(1, -(-tokens // block_tokens))
    often = max(tokens * frequent_share, 1.0)
    empty = segment(np.empty(0, np.uint64), np.empty(0, np.int64))

    def joined(rows: list, column: str, last: int, first: int = 1) -> LogFrequencyFilter:
        own = {r.block: bytes(r[column]) for r in rows}
        return LogFrequencyFilter([own.get(b, empty) for b in range(blocks)], last, first)

    word_table = written(
        texts.mapInArrow(_counted_words(blocks), "block long, hashes binary, counts binary").groupBy("block")
        .applyInPandas(_word_segment(often), f"{_FACTS}, bits binary, frequent binary, frequent_counts binary, "
                                             "hashes binary, counts binary"), "word-counts")
    rows = word_table.drop("hashes", "counts").collect()
    ahead, lost = _means(rows), _discount(rows)
    once, twice, types = sum(r.once for r in rows), sum(r.twice for r in rows), sum(sum(r.level_types) for r in rows)
    words = joined(rows, "bits", len(ahead) - 1)
    singles = (ahead - lost) / max(tokens, 1)
    singles[0] = lost * max(types, 1) / max(tokens, 1) / (once * once / (2 * twice + 1) + 1)
    frequent, frequent_counts = (np.frombuffer(b"".join(r[k] for r in rows), kind)
                                 for k, kind in (("frequent", np.uint64), ("frequent_counts", np.int64)))

    first = int(levels_of(np.array([often]))[0])
    held = texts.sparkSession.sparkContext.broadcast(words)
    pair_table = written(
        texts.mapInArrow(_counted_pairs(blocks, held), "block long, hashes binary, counts binary, contexts binary")
        .groupBy("block").applyInPandas(_pair_segment(first), f"{_FACTS}, after_types array<long>, "
                                        "after_tokens array<double>, frequent binary, bits binary"), "pair-counts")
    rows = pair_table.drop("bits").collect()
    together, lost = _means(rows), _discount(rows)
    after, size = (_padded_sum([r[k] for r in rows], len(ahead)) for k in ("after_types", "after_tokens"))
    backoff = np.divide(lost * after, size, out=np.ones(len(size)), where=size > 0)
    model = LanguageModel(words, joined(rows, "frequent", len(together) - 1, first), tokens, types, singles,
                          np.maximum(ahead, 1), backoff, np.maximum(together - lost, 0), frequent, frequent_counts)
    nothing = F.lit(None).cast("binary")
    return model, (word_table.select(F.lit(WORDS).alias("kind"), "block", nothing.alias("bits"), "hashes", "counts")
                   .unionByName(pair_table.select(F.lit(PAIRS).alias("kind"), "block", "bits",
                                                  nothing.alias("hashes"), nothing.alias("counts"))))


def _token_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 0):
        found = hash_words(batch.column(0))
        yield pa.RecordBatch.from_pydict({"tokens": [len(found.hashes) + batch.num_rows]})


def _records(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    out = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        out[name] = values
    return out


def _scored(model: Broadcast):
    """Per slice of texts: what the broadcast part of the model tells of each
    text, and packed blocks of the words and bigrams to look up elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: LanguageModel = model.value
        blocks = len(m.words.sizes)
        order = np.argsort(m.frequent)
        keys, logs = np.append(m.frequent[order], END), np.append(np.log10(m.frequent_counts[order] + PSEUDO_COUNT), 0)
        for batch in (b.slice(a, SLICE_TEXTS) for b in slices(batches, 1) for a in range(0, b.num_rows, SLICE_TEXTS)):
            found = hash_words(batch.column(1))
            tokens, bounds = with_ends(found.hashes, found.bounds)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.minimum(np.searchsorted(keys[:-1], tokens), max(len(keys) - 2, 0))
            often = (keys[place] == tokens) & (len(keys) > 1)
            level, context = m.words.levels_in_texts(tokens, bounds)
            pairs = bigrams(tokens, bounds)[1]
            pair = m.pairs.levels(pairs)
            held = pair > 0

            def total(where: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
                return np.bincount(text[where], values, batch.num_rows)

            ids = batch.column(0).to_numpy()
            rows = [(TEXTS, int(ids[0]) % blocks, _records(
                TEXT, id=ids, size=np.diff(bounds), known=total(often), base=total(often, logs[place[often]]),
                score=total(held, m.log10(level[held], context[held], pair[held]))))]
            for kind, hashes, records in (
                    (WORDS, tokens[~often], _records(WORD, key=tokens[~often], at=text[~often])),
                    (PAIRS, pairs[~held], _records(PAIR, key=pairs[~held] & LOW, at=text[~held],
                                                   level=level[~held], context=context[~held]))):
                order, parts = by_block(hashes, blocks)
                records = records[order]
                rows += [(kind, block, records[a:z]) for block, a, z in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array(np.full(len(rows), ids[0])), pa.array([r[2].tobytes() for r in rows], pa.binary())],
                names=["kind", "block", "slice", "records"])

    return run


def _looked_up(model: Broadcast):
    """Per block: look up what was sent to it, and sum it up for each text."""

    def run(key: tuple, sent: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        kind = int(key[0])
        if kind == TEXTS or not len(sent):
            return sent[["kind", "slice", "records"]]
        records = np.frombuffer(b"".join(sent["records"]), WORD if kind == WORDS else PAIR)
        source = np.repeat(np.arange(len(sent)), sent["records"].str.len() // records.itemsize)
        # Texts lie in order within each slice, so those of one text stand side by side.
        begins = np.flatnonzero(np.diff(source * SLICE_TEXTS + records["at"], prepend=-1))
        at = records["at"][begins]
        if kind == WORDS:
            counts = np.zeros(len(records), np.int64)
            if len(table):
                hashes = np.frombuffer(table["hashes"].iloc[0], np.uint64)
                place = np.minimum(np.searchsorted(hashes, records["key"]), len(hashes) - 1)
                counts = np.where(hashes[place] == records["key"],
                                  np.frombuffer(table["counts"].iloc[0], np.int64)[place], 0)
            sums = _records(WORD_SUM, at=at, known=np.add.reduceat((counts > 0).astype(np.int64), begins),
                            base=np.add.reduceat(np.log10(counts + PSEUDO_COUNT), begins))
        else:
            m: LanguageModel = model.value
            pair = np.zeros(len(records), np.int64)
            if len(table):
                own = LogFrequencyFilter([table["bits"].iloc[0]], min(m.pairs.first, len(m.together)) - 1)
                pair = own.levels(records["key"].astype(np.uint64))
            sums = _records(PAIR_SUM, at=at, score=np.add.reduceat(
                m.log10(records["level"], records["context"], pair), begins))
        cuts = np.searchsorted(source[begins], np.arange(len(sent) + 1))
        return pd.DataFrame({"kind": kind, "slice": sent["slice"].to_numpy(),
                             "records": [sums[a:z].tobytes() for a, z in zip(cuts, cuts[1:], strict=False)]})

    return run


def _totalled(parts: pd.DataFrame) -> pd.DataFrame:
    """Per slice: add what the blocks found to each text's own sums."""
    packed = {kind: b"".join(parts["records"][parts["kind"] == kind]) for kind in (TEXTS, WORDS, PAIRS)}
    texts = np.frombuffer(packed[TEXTS], TEXT).copy()
    for kind, record, names in ((WORDS, WORD_SUM, ("known", "base")), (PAIRS, PAIR_SUM, ("score",))):
        sums = np.frombuffer(packed[kind], record)
        for name in names:
            texts[name] += np.bincount(sums["at"], sums[name], len(texts)).astype(texts[name].dtype)
    return pd.DataFrame({name: texts[name] for name in TEXT.names})


def score(docs: DataFrame, model: LanguageModel, blocks: DataFrame,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text: columns id, n_tokens, n_known, score (log10) and
    base_score (unigrams with a pseudo count), besides train_tokens.

    The integer id must be unique. Null and empty texts score their end token.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    sent = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        _scored(held), "kind int, block long, slice long, records binary")
    rows = (sent.groupBy("kind", "block").cogroup(blocks.groupBy("kind", "block"))
            .applyInPandas(_looked_up(held), "kind int, slice long, records binary")
            .groupBy("slice").applyInPandas(_totalled, "id long, size long, known long, base double, score double"))
    scale = float(np.log10(max(model.tokens, 1) + PSEUDO_COUNT * (model.types + 1)))
    return rows.select(
        F.col("id").alias(id_col), F.col("size").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("size") * F.lit(scale)).alias("base_score"), "score")
