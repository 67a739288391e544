"""From raw documents to token id files, in stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. `run` writes each stage's result as Parquet and
reads it back, so a lost executor or a failed stage repeats only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdsync.llm import benchmark_overlap, near_copies, source_mix, token_files, toxicity
from mdsync.llm.columns import word_count
from mdsync.llm.jobs import MIX_MOST, MIX_SHARE, MIX_WEIGHTS, TOKENIZER, TOXIC, fold
from mdsync.llm.store import written
from mdsync.session import new_run_root
from mdsync.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels calls toxic."""
    labels = read_table(spark, data_dir, "labels").where(fold(3) != 1)
    classifier = toxicity.train(docs, labels)
    return toxicity.score(docs, classifier, score_col="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near copies."""
    copies = near_copies.classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = benchmark_overlap.find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that their sources meet the target weights."""
    own = {name: f"_own_{name}" for name in docs.columns if name in ("source_size", "target", "copies")}
    mixed = source_mix.mix(docs.withColumnsRenamed(own), word_count(F.col("text")), MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return source_mix.emitted(mixed).select([F.col(own.get(name, name)).alias(name) for name in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token id files and list the documents in them."""
    path = new_run_root(spark, "token-files")
    token_files.write(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_files.read(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one lists."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
