"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its byte n-grams with its boundaries, so a misspelling
never seen in training shares most of its vectors with the word it hides. The
vectors of a window of words are averaged and classified; embeddings and
softmax are trained together. A text scores as its most toxic window, so one
insult counts the same in a short text and in a very long one. In training,
too, each text stands for its highest window, which is chosen anew each epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdsync.llm.words import TextBytes, hash_words, mix, ragged, slices, text_bytes

WINDOW = 8
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 16
EPOCHS, LEAST_STEPS = 12, 300
BATCH = 256
RATE = 0.3
SAMPLE_PER_CLASS = 4_000
SAMPLE_BYTES = 16 << 20
WORDS_AT_ONCE = 1 << 14  # words cut into n-grams at once, which bounds the working arrays


def subwords(text: TextBytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, word after word, and their number.

    Every word gives at least one: a short one is an n-gram of its own.
    """
    lengths = ends - starts
    letters = text.data[ragged(starts, lengths)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    at = np.cumsum(lengths + 2) - lengths - 2
    padded = np.full(int((lengths + 2).sum()) + max(GRAMS), 32, np.uint64)
    padded[ragged(at + 1, lengths)] = letters
    rolling = np.full(len(padded), 0, np.uint64)
    owners, found = [], []
    for n in range(1, max(GRAMS) + 1):
        rolling[:len(padded) - n + 1] = rolling[:len(padded) - n + 1] * np.uint64(0x100000001B3) + padded[n - 1:] + np.uint64(1)
        if n in GRAMS:
            count = np.maximum(lengths + 3 - n, n == GRAMS[0])
            found.append(mix(rolling[ragged(at, count)]) % np.uint64(BUCKETS))
            owners.append(np.repeat(np.arange(len(starts)), count))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int32), np.bincount(owner, minlength=len(starts))


@dataclass
class Vocabulary:
    """Distinct words of a batch; token i is word `where[i]`."""

    where: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray

    def means(self, margins: np.ndarray) -> np.ndarray:
        """The mean margin of each distinct word's n-grams."""
        out = np.empty(len(self.sizes))
        for at in range(0, len(out), WORDS_AT_ONCE):
            part = slice(at, at + WORDS_AT_ONCE)
            begins, sizes = self.begins[part], self.sizes[part]
            grams = self.grams[begins[0]:begins[-1] + sizes[-1]]
            out[part] = np.add.reduceat(margins[grams], begins - begins[0]) / sizes
        return out


def vocabulary(column: pa.Array | pa.ChunkedArray) -> Vocabulary:
    found = hash_words(column)
    _, first, where = np.unique(found.hashes, return_index=True, return_inverse=True)
    text = text_bytes(column)
    parts = [subwords(text, found.starts[part], found.ends[part])
             for part in np.split(first, range(WORDS_AT_ONCE, len(first), WORDS_AT_ONCE))]
    grams, sizes = map(np.concatenate, zip(*parts, strict=True))
    return Vocabulary(where, found.bounds, grams, np.cumsum(sizes) - sizes, sizes)


def best_windows(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest mean of WINDOW neighbouring values of each text (of all its
    values if it has fewer), and where it begins. Texts must not be empty."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    begins, sizes = bounds[:-1], np.diff(bounds)
    places = np.maximum(sizes - WINDOW, 0) + 1
    start = ragged(begins, places)
    length = np.repeat(np.minimum(sizes, WINDOW), places)
    means = (sums[start + length] - sums[start]) / length
    cuts = np.cumsum(places) - places
    best = np.maximum.reduceat(means, cuts)
    hits = np.flatnonzero(means == np.repeat(best, places))
    return best, start[hits[np.searchsorted(hits, cuts)]]


@dataclass
class Classifier:
    """For two classes the softmax needs one margin per n-gram: its vector
    times the difference of the classes' weights."""

    margins: np.ndarray
    bias: float

    def score(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        words = vocabulary(column)
        out = np.zeros(len(words.bounds) - 1)
        full = np.diff(words.bounds) > 0
        if full.any():
            margin = words.means(self.margins)
            kept = np.append(words.bounds[:-1][full], words.bounds[-1])
            out[full] = 1 / (1 + np.exp(-best_windows(margin[words.where], kept)[0] - self.bias))
        return out


def fit(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Classifier:
    """Train embeddings and softmax on labelled texts. Texts without words are
    passed over; with no text of one of the classes, nothing is toxic."""
    words = vocabulary(texts)
    full = np.diff(words.bounds) > 0
    labels = np.asarray(toxic, np.int64)[full]
    if len(np.unique(labels)) < 2:
        return Classifier(np.zeros(BUCKETS), -10.0)
    bounds = np.append(words.bounds[:-1][full], words.bounds[-1])
    sizes = np.minimum(np.diff(bounds), WINDOW)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    spread, spread_out = np.full(BUCKETS, 1e-8), 1e-8
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    parts = -(-len(labels) // BATCH)
    for epoch in range(max(EPOCHS, LEAST_STEPS // parts)):
        if epoch < 2:
            # No window is known to be toxic yet: a text stands for a long random one.
            lengths = np.minimum(np.diff(bounds), 8 * WINDOW)
            starts = bounds[:-1] + rng.integers(np.diff(bounds) - lengths + 1)
        else:
            margin = words.means(vectors @ (weights[:, 1] - weights[:, 0]))
            starts, lengths = best_windows(margin[words.where], bounds)[1], sizes
        order = rng.permutation(len(labels))
        for part in np.array_split(order, parts):
            token = words.where[ragged(starts[part], lengths[part])]
            grams = words.grams[ragged(words.begins[token], words.sizes[token])]
            share = np.repeat(1 / words.sizes[token] / np.repeat(lengths[part], lengths[part]), words.sizes[token])
            text = np.repeat(np.repeat(np.arange(len(part)), lengths[part]), words.sizes[token])
            cuts = np.searchsorted(text, np.arange(len(part)))
            hidden = np.add.reduceat(vectors[grams] * share[:, None], cuts)
            logits = hidden @ weights + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            error *= balance[part][:, None]
            back = error @ weights.T
            slope = hidden.T @ error / len(part)
            # Adagrad, with one spread for each n-gram's vector.
            step = back[text] * share[:, None]
            spread += np.bincount(grams, (step ** 2).mean(1), BUCKETS)
            rate = RATE / np.sqrt(spread[grams])
            used, where = np.unique(grams, return_inverse=True)
            for k in range(DIMENSIONS):
                vectors[used, k] -= np.bincount(where, step[:, k] * rate, len(used))
            spread_out += (slope ** 2).mean()
            weights -= 0.05 * slope / np.sqrt(spread_out)
            bias -= 0.05 * error.mean(0)
    return Classifier(vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def sampled_ids(texts: DataFrame, per_class: int, most_bytes: int) -> list[int]:
    """Ids of at most `per_class` different texts, those with the lowest hashes,
    of at most `most_bytes` together. No single text takes over a twentieth of them."""
    different = texts.groupBy("hash").agg(F.min("id").alias("id"), F.max("size").alias("size"))
    rows = different.where(F.col("size") <= most_bytes // 20).orderBy("hash").limit(per_class).collect()
    total = np.cumsum([row.size for row in rows], dtype=np.int64)
    return [row.id for row, size in zip(rows, total, strict=True) if size <= most_bytes]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          per_class: int = SAMPLE_PER_CLASS, most_bytes: int = SAMPLE_BYTES) -> Classifier:
    """Fit on a sample of each class in one task: at most `per_class` different
    texts of at most `most_bytes` together.

    `labels` has a label for some ids; those that are neither 0 nor 1 are passed
    over. The sample is drawn from hashes and sizes, so no text is read or moved
    for it but the chosen ones. Ids must be integers.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"))
    ids = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    labelled = hashed.join(ids, "id")
    chosen = [(i, label) for label in (0, 1)
              for i in sampled_ids(labelled.where(F.col("label") == label), per_class, most_bytes)]
    sample = docs.sparkSession.createDataFrame(chosen, "id long, label int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        texts = pa.chunked_array([b.column(0) for b in held], pa.string())
        fitted = fit(texts, np.array([label for b in held for label in b.column(1).to_pylist()], np.int64))
        yield pa.RecordBatch.from_pydict({"margins": [fitted.margins.tobytes()], "bias": [fitted.bias]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    row = (texts.repartition(1).sortWithinPartitions("id").select("text", "label")
           .mapInArrow(run, "margins binary, bias double").first())
    return Classifier(np.frombuffer(row.margins), row.bias) if row else fit(pa.array([], pa.string()), np.empty(0))


def score(docs: DataFrame, classifier: Classifier, text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """Add each text's probability of being toxic. Null texts and texts without
    a word score 0. A column named like `score_col` is replaced."""
    held = docs.sparkSession.sparkContext.broadcast(classifier)
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            scores = held.value.score(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             names=[*batch.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))
