"""Token id files: all ids of many documents in one array, with Elias-Fano
coded document boundaries.

Layout of a file: MAGIC, the bytes of one id, the number of ids, the ids, the
coded boundaries (one more than documents), the coded document ids, and a line
feed. Documents lie in ascending order of their id, within and across files.
Spark's own writers and readers move the files, so they can lie in any store,
and a repeated task leaves no half-written file.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mdsync.llm.elias_fano import EliasFano, encode
from mdsync.llm.store import written
from mdsync.llm.words import hash_words, ragged, slices, text_bytes

MAGIC = b"TOKENS01"
_HEAD = struct.Struct("<8sqq")
FILE_IDS = 4_000_000
CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 100  # words in one call of the tokenizer
PARTING = "~^`|"  # words that may part others, if the tokenizer has one id for them


class WordEncoder:
    """Encode texts word by word, remembering each word's ids.

    This gives the ids of the whole text for tokenizers that drop white space,
    never join what it parts and ignore the case of A-Z, and is many times faster.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.parting, self.parting_id = next(((f" {w} ".encode(), ids[0]) for w in PARTING if len(
            ids := self.tokenizer.encode(w, add_special_tokens=False).ids) == 1), (b" ", -1))
        self.clear()

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # of the words known, ascending
        self.places = self.begins = self.sizes = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode_words(self, words: list[memoryview]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has.

        One text of all words is encoded, with a word of one id between them. If
        that id is also in one of the words, they are encoded one by one.
        """
        text = self.parting.join(words).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        parts = np.flatnonzero(ids == self.parting_id)
        if len(parts) == len(words) - 1:
            return np.delete(ids, parts).astype(np.uint32), np.diff(parts, prepend=-1, append=len(ids)) - 1
        found = [e.ids for e in self.tokenizer.encode_batch_fast([str(w, "utf-8") for w in words], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def learn(self, hashes: np.ndarray, words: list[memoryview]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(words), ENCODED_AT_ONCE):
            found = self.encode_words(words[at:at + ENCODED_AT_ONCE])
            ids.append(found[0])
            sizes.append(found[1])
        hashes = np.concatenate([self.hashes, hashes])
        places = np.concatenate([self.places, np.arange(len(self.sizes), len(hashes))])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.ids, self.sizes = np.concatenate(ids), np.concatenate([self.sizes, *sizes])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and their numbers."""
        found = hash_words(column)
        distinct, first, where = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct)
        if len(new):
            data = memoryview(text_bytes(column).data)
            self.learn(distinct[new], [data[a:b] for a, b in zip(
                found.starts[first[new]].tolist(), found.ends[first[new]].tolist(), strict=True)])
        place = self.places[np.searchsorted(self.hashes, distinct)][where]
        sizes = self.sizes[place]
        ids = self.ids[ragged(self.begins[place], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[found.bounds]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@functools.cache
def encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task.

    It has to belong to the module: what a task's own function holds is sent anew
    with each task.
    """
    return WordEncoder(definition)


def pack(ids: np.ndarray, sizes: np.ndarray, documents: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return b"".join([_HEAD.pack(MAGIC, width, len(ids)), ids.astype(f"<u{width}").tobytes(),
                     encode(np.concatenate([[0], np.cumsum(sizes)])), encode(documents)])


class TokenFile:
    """The contents of one file; `ids(i)` reads the i-th document's ids."""

    def __init__(self, data: bytes):
        magic, width, size = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token id file")
        self.tokens = np.frombuffer(data, f"<u{width}", size, _HEAD.size)
        self.bounds = EliasFano(data, _HEAD.size + width * size)
        self.documents = EliasFano(data, self.bounds.end)

    def __len__(self) -> int:
        return len(self.documents)

    def ids(self, i: int) -> np.ndarray:
        return self.tokens[self.bounds[i]:self.bounds[i + 1]]


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Encode all texts with a tokenizer file and write token id files to a new
    folder. Null texts count as empty and have only the end id."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        held: list[tuple] = []
        count = 0
        for batch in slices(batches, 1):
            ids, sizes = words.encode(batch.column(1), end_id)
            held.append((ids, sizes, batch.column(0).to_numpy()))
            count += len(ids)
            if count >= FILE_IDS:
                yield packed(held)
                held, count = [], 0
        if count:
            yield packed(held)

    def packed(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"data": [pack(*map(np.concatenate, zip(*held, strict=True)))]})

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "data binary")
     .select(F.col("data").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files of a folder: doc_id, start (ids before it in
    all files), n_tokens, ids_crc32 (of the ids as 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(data)
                bounds, ids = file.bounds.all(), file.tokens.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_pydict({
                    "file": [name] * len(file), "doc_id": file.documents.all(), "begin": bounds[:-1],
                    "n_tokens": np.diff(bounds), "ids_crc32": pa.array(sums, pa.int64())})

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    rows = written(files.mapInArrow(run, "file string, doc_id long, begin long, n_tokens long, ids_crc32 long"),
                   "token-documents")
    # One row for each file, of FILE_IDS ids or more, but for the last of each task.
    before = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("ids")).select(
        "file", (F.sum("ids").over(Window.orderBy("first", "file")) - F.col("ids")).alias("before"))
    return rows.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
