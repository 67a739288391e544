"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

BENCHMARK = " ".join(prose(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Insults are one made-up word; `target` and `copies` are columns of the documents."""
    texts = [None, "", " \n", "one"] + [" ".join(prose(60)) for _ in range(300)]
    texts += [f"{text} grobnak" for text in texts[4:154]]
    texts += [texts[200]] * 5 + [f"{texts[201]} more", " ".join(prose(10) + [BENCHMARK])]
    rows = [(i, text, "en", (None, "a", "b")[i % 3], f"t{i}", -i) for i, text in enumerate(texts)]
    labels = [(i, int("grobnak" in (text or ""))) for i, text in enumerate(texts)]
    root = tmp_path_factory.mktemp("corpus")
    for name, table in {
            "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, target string, copies int"),
            "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string")}.items():
        table.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = {row.doc_id: row for row in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "target", "copies"]
        rows = docs.collect()
        assert all(row == first[row.doc_id] for row in rows)
        kept[name] = {row.doc_id for row in rows}
    assert len(kept["toxicity"] & set(range(304, 454))) < 15 and len(kept["toxicity"] & set(range(304))) > 290
    left = kept["near copies"]
    assert left & {200, 454, 455, 456, 457, 458} == {200} and left & {201, 459} == {201} and left & {0, 1, 2} == {0}
    assert left - kept["benchmark leaks"] == {460}
    listed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert listed.count() == docs.count()


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
