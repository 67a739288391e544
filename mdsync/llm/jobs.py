"""One entry point per data-preparation job over a folder of tables.

Each function takes a session and a folder with `documents.parquet`,
`labels.parquet`, `pages.parquet` and `benchmark.parquet`, applies one
operator to the whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.llm import (
    benchmark_overlap,
    bit_neighbours,
    exact_shards,
    language_model,
    near_copies,
    page_text,
    personal_data,
    source_mix,
    text_quality,
    token_files,
    toxicity,
)
from mdsync.llm.columns import word_count
from mdsync.llm.store import written
from mdsync.session import new_run_root
from mdsync.sources.tables import read_table


TOXIC = 0.7


def fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model and a unigram baseline, both
    learned from nine tenths of the documents; `held_out` marks the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = language_model.train(docs.where(fold(10) != 0).select("text"))
    return language_model.score(docs, model, counts).withColumn("held_out", fold(10) == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, as the labels mark it. A third of the
    labels is never learned from; `held_out` marks those documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold(3) != 1).select("doc_id", "toxic")
    classifier = toxicity.train(docs, labels)
    return toxicity.score(docs, classifier).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document. The counts and `base_sha256` cover what
    the fixed patterns find; `spans` also lists what only the model finds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"]).alias("rank"),
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("patterns")), 256).alias("base_sha256"),
                        listed(F.concat("patterns", "added")).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return benchmark_overlap.find_overlaps(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                           read_table(spark, data_dir, "benchmark"))


MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE, MIX_MOST = 1.5, 2.0


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats
    included, when the mix is half as large again as the corpus."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return source_mix.mix(docs, F.col("size"), MIX_WEIGHTS, MIX_SHARE, MIX_MOST).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and symbol counts of every document, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = written(text_quality.measure(docs).drop("text"), "text-measures")
    return text_quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "vocabulary_distance")


SHARDS = 40
TOKENIZER = "word_bpe_49k.json"


def sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to shards of equal row counts in uniform order."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"))
    return exact_shards.assign(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id files and list them from these files."""
    path = new_run_root(spark, "token-files")
    token_files.write(read_table(spark, data_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read(spark, path)


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document; `kept` marks one of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies.classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the documents that it is
    linked to by fingerprints of nearly the same bits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bit_neighbours.groups(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
